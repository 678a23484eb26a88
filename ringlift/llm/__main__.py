"""CLI entry point for the corpus queries."""

from ringlift import cli
from ringlift.llm import queries

OPTIONS = {
    "tokenizer_dir": {
        "help": "folder of the tokenizer files, instead of TOKENIZER_DIR"
    },
    "ledger_dir": {"help": "folder that remembers what has been scanned"},
    "limit": {
        "type": int,
        "help": "the number of tokens above which a document is marked",
    },
    "threshold": {
        "type": float,
        "help": "the least Jaccard similarity of near duplicates",
    },
    "max_edits": {
        "type": int,
        "help": "one greatest edit distance for all lengths, instead of a share",
    },
    "edit_share": {
        "type": float,
        "help": "the greatest edit distance of near duplicates as a share of their length",
    },
    "k": {"type": int, "help": "how many vectors to list per query"},
    "max_examples": {
        "type": int,
        "help": "how many labelled documents to learn from at most",
    },
}

if __name__ == "__main__":
    cli.main(modules=[queries], known_options=OPTIONS)
