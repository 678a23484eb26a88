import random

import pytest

import corpus_pipeline
from ringlift.operators.frames import with_columns, create_small_df
from ringlift.sources.releases import latest_release
from tests.llm.support import (
    LONG_TEXT,
    make_documents_df,
    make_labelled_texts,
    reference_tokenizer,
    random_text,
)
from tests.support.compare import assert_rows


def write_data_dir(spark, data_dir, input_rows, labels) -> str:
    docs = with_columns(
        make_documents_df(spark, input_rows),
        lang="string(NULL)",
        n_chars="bigint(length(text))",
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    create_small_df(spark, enumerate(labels), "doc_id bigint, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    texts, labels = make_labelled_texts(rng, 200)
    # The password is a dummy test value.
    clean_text = random_text(rng, 100)
    text_with_secret = "its password: madeup123 is here"
    unchanged_rows = [
        (301, clean_text),
        (303, LONG_TEXT),
        (304, None),
        (305, ""),
        (None, "a text without an id"),
    ]
    dropped_rows = [
        (300, f"{clean_text} grubnik snollop vexwort"),
        (302, f"{clean_text.upper()} and more"),
        (303, LONG_TEXT),
    ]
    data_dir = write_data_dir(
        spark,
        tmp_path,
        [*enumerate(texts), *unchanged_rows, *dropped_rows, (306, text_with_secret)],
        labels,
    )

    chunks = corpus_pipeline.run_pipeline(spark, data_dir, tmp_path / "out")
    non_toxic_rows = [row for row, label in zip(enumerate(texts), labels) if not label]
    expected = [
        *non_toxic_rows,
        *unchanged_rows,
        (306, "its password: [REDACTED] is here"),
    ]
    stage_dfs = [
        latest_release(spark, tmp_path / "out").read(name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [df.count() for df in stage_dfs] == [
        len(expected) + 2,
        len(expected),
        len(expected),
    ]
    assert all(
        df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for df in stage_dfs
    )
    expected_with_lengths = [
        (doc_id, text, None if text is None else len(text)) for doc_id, text in expected
    ]
    assert_rows(
        stage_dfs[-1].select("doc_id", "text", "n_chars"), expected_with_lengths
    )
    tokenizer = reference_tokenizer()
    token_counts = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)) + 1)
        for doc_id, text in expected
    ]
    assert_rows(chunks.groupBy("doc_id").sum("length"), token_counts)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, tmp_path, name, stage):
    data_dir = write_data_dir(spark, tmp_path, [], [])
    assert (
        stage(
            spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
        ).count()
        == 0
    )
