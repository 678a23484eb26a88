"""Build training sequences from raw documents: toxicity filtering, near-deduplication, secret masking and packing.

Each stage takes the SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input schema, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from ringlift.llm.minhash import CirculantMinHash, drop_near_duplicates
from ringlift.llm.packing import pack_by_retrieval
from ringlift.llm.queries import END_OF_DOCUMENT, WORD_VOCABULARY
from ringlift.llm.secret_scan import SecretLedger
from ringlift.llm.tables import read_corpus, read_documents
from ringlift.llm.token_counts import VerifiedVocabulary
from ringlift.llm.toxicity import drop_toxic, fit_toxicity
from ringlift.sources.releases import new_release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in `sf_dir` and drop rows with toxicity probability above 0.5.

    Scores depend only on the text, so duplicate rows get the same result. Null text is treated as an empty string.
    """
    model = fit_toxicity(
        read_corpus(spark, sf_dir, "documents"), read_corpus(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    A null id is kept only if its cluster has no non-null id. Identical rows are deduplicated to one.
    Null and empty texts are never clustered.
    """
    return drop_near_duplicates(docs, CirculantMinHash(threshold=0.8, shingle_words=5))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and update `n_chars` for the affected rows. No rows are dropped, and null text stays null."""
    return SecretLedger(spark).redact(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into 4,096-token sequences and return the chunks with their token ids.

    Every row is packed regardless of its id. Null or empty text yields only the end-of-document token.
    """
    return pack_by_retrieval(
        docs, VerifiedVocabulary.from_file(WORD_VOCABULARY), END_OF_DOCUMENT
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and publish each stage's output as a table in a single release."""
    docs = read_documents(spark, sf_dir)
    with new_release(spark, output_dir) as release:
        for name, stage in STAGES:
            docs = release.save(name, stage(spark, docs, sf_dir))
    return release.read(STAGES[-1][0])
