"""Queries that run each corpus operator on a full table in a data directory and return a compact per-item report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ringlift.functions.sql import array_literal, literal, is_in
from ringlift.llm.byte_bpe import BytePairModel, encode_and_decode
from ringlift.llm.edit_fingerprints import (
    MAX_EDIT_RATIO,
    EditEmbedding,
    find_edit_duplicates,
)
from ringlift.llm.licenses import scan_licenses
from ringlift.llm.minhash import CirculantMinHash, find_near_duplicates
from ringlift.llm.packing import pack_by_retrieval
from ringlift.llm.secret_scan import BASE_RULES, RULES, SecretLedger, SecretRule
from ringlift.llm.tables import read_corpus, read_documents
from ringlift.llm.token_counts import VerifiedVocabulary, count_tokens
from ringlift.llm.toxicity import MAX_EXAMPLES, fit_toxicity, score_toxicity
from ringlift.llm.url_filter import ALLOW, BLOCK, SiteRule, classify_urls
from ringlift.llm.vector_search import quantise, top_inner_products
from ringlift.operators.frames import with_columns, project

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded bytes."""
    round_trip_df = encode_and_decode(
        read_documents(spark, data_dir),
        BytePairModel.from_file(BYTE_VOCABULARY, tokenizer_dir),
    )
    return project(
        round_trip_df,
        "doc_id",
        n_tokens="bigint(size(ids))",
        ids_sha256="sha2(concat_ws(' ', CAST(ids AS ARRAY<STRING>)), 256)",
        decoded_sha256="sha2(decoded, 256)",
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `limit` tokens."""
    counts = count_tokens(
        read_documents(spark, data_dir),
        VerifiedVocabulary.from_file(WORD_VOCABULARY, tokenizer_dir),
    )
    return with_columns(counts, over_limit=f"n_tokens > {literal(limit)}")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the matching passages."""
    return scan_licenses(read_corpus(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the site rules, falling back to the terms in its URL."""
    return classify_urls(read_corpus(spark, data_dir, "pages"), SITE_RULES)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and a checksum of its token ids."""
    vocabulary = VerifiedVocabulary.from_file(WORD_VOCABULARY, tokenizer_dir)
    pieces = pack_by_retrieval(
        read_corpus(spark, data_dir, "documents"), vocabulary, END_OF_DOCUMENT
    )
    checksum_df = with_columns(pieces, ids_crc32="crc32(ids)")
    return checksum_df.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least `threshold`."""
    return find_near_duplicates(
        read_documents(spark, data_dir), CirculantMinHash(threshold)
    )


def top_scoring_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top `k` other embeddings by integer inner product for each one whose id is divisible by 50."""
    vectors = quantise(read_corpus(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k)


def edit_duplicate_classes(
    spark: SparkSession,
    data_dir: str,
    max_edits: int | None = None,
    edit_share: float = MAX_EDIT_RATIO,
) -> DataFrame:
    """Cluster documents that share an LSH band and have a small edit distance relative to their length."""
    return find_edit_duplicates(
        read_documents(spark, data_dir), EditEmbedding(), max_edits, edit_share
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return each document's toxicity score and evidence. A fifth of the ids are `held_out` from training."""
    is_held_out = "coalesce(crc32(string(doc_id)) % 5 = 0, FALSE)"
    train_labels = read_corpus(spark, data_dir, "labels").filter(f"NOT {is_held_out}")
    model = fit_toxicity(
        read_corpus(spark, data_dir, "documents"),
        train_labels,
        max_examples=max_examples,
    )
    scores = score_toxicity(read_documents(spark, data_dir), model)
    predictions = with_columns(
        scores, held_out=is_held_out, predicted="int(score >= 0.5)"
    )
    return predictions.select(
        "doc_id", "held_out", "score", "predicted", "terms", "neighbours"
    )


def _format_spans(rules: Sequence[SecretRule]) -> str:
    """Build SQL that formats the findings of `rules` as `kind:start:end`, sorted by start and then by rule order."""
    kinds = [rule.kind for rule in rules]
    entry = f"struct(hit.start, array_position({array_literal(kinds)}, hit.kind) AS place, hit.kind, hit.end)"
    sorted_hits = f"sort_array(transform(filter(findings, hit -> {is_in('hit.kind', kinds)}), hit -> {entry}))"
    return f"array_join(transform({sorted_hits}, hit -> concat_ws(':', hit.kind, hit.start, hit.end)), ',')"


def secret_scan(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Locate the secrets in each document. With `ledger_dir`, a rerun scans only new texts and changed rules."""
    findings = SecretLedger(spark, ledger_dir).scan(
        read_corpus(spark, data_dir, "documents")
    )
    counts = {
        f"n_{rule.kind}": f"bigint(size(filter(findings, hit -> hit.kind = {literal(rule.kind)})))"
        for rule in BASE_RULES
    }
    digest = f"sha2({_format_spans(BASE_RULES)}, 256)"
    return project(
        findings, "doc_id", **counts, base_sha256=digest, spans=_format_spans(RULES)
    )
