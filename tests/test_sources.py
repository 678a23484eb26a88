import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote

import pytest

from ringlift.errors import MissingColumnError
from ringlift.plans import call_counts, feeds, feeds_sql, intake, modelling
from ringlift.session import get_shared_dir
from ringlift.sources.contact_store import ContactStore
from ringlift.sources.lines import read_lines
from ringlift.sources.releases import (
    find_release,
    latest_release_number,
    latest_release,
    new_release,
    publish,
)
from ringlift.sources.scored_csv import (
    read_scored_csv,
    write_scored_csv,
    write_scored_files,
)
from ringlift.sources.tables import read_table
from tests.support import tables
from tests.support.compare import assert_matches_sql, assert_rows, rows


def test_failed_run_preserves_previous_release(spark, tmp_path):
    publish(spark, tmp_path, numbers=spark.range(3))
    with pytest.raises(RuntimeError, match="stopped"), new_release(
        spark, tmp_path
    ) as release:
        release.save("numbers", spark.range(100))
        raise RuntimeError("stopped")
    assert latest_release(spark, tmp_path).read("numbers").count() == 3
    assert sorted(path.name[:14] for path in tmp_path.iterdir()) == [
        "_releases",
        "release-000001",
    ]


def test_orphaned_directories_are_ignored_and_not_deleted(spark, tmp_path):
    orphaned_dirs = [
        tmp_path / "_staging-dead" / "tables",
        tmp_path / "release-000001-half",
        tmp_path / "notes",
    ]
    for directory in orphaned_dirs:
        directory.mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        latest_release(spark, tmp_path)
    publish(spark, tmp_path, numbers=spark.range(3))
    assert latest_release(spark, tmp_path).read("numbers").count() == 3
    assert all(directory.exists() for directory in orphaned_dirs)


def test_release_lookup_by_number(spark, tmp_path):
    for release_number in (0, 99, 100, 10_000):
        with new_release(spark, tmp_path, release_number):
            pass
    (tmp_path / "_releases" / "00" / "07").mkdir()
    assert latest_release_number(spark, tmp_path) == 10_000
    assert (
        "release-000099-" in find_release(spark, tmp_path, 99).path
        and find_release(spark, tmp_path, 98) is None
    )


@pytest.fixture(scope="module")
def loaded_exports(spark, small_data, tmp_path_factory) -> str:
    intake.load_contact_files(
        spark, small_data, output_dir := tmp_path_factory.mktemp("loaded")
    )
    return latest_release(spark, output_dir).path


@pytest.mark.parametrize(
    ("job", "column"),
    [
        (call_counts.stop_rules_by_list, "list_id"),
        (modelling.time_split_validation, "called_at"),
        (modelling.quarterly_retrain_backtest, "called_at"),
    ],
)
def test_job_reports_column_missing_from_loaded_exports(
    spark, loaded_exports, job, column
):
    with pytest.raises(MissingColumnError, match=column):
        job(spark, loaded_exports)


def test_load_contact_files_is_idempotent(spark, awkward_data, tmp_path):
    first_df, second_df = (
        intake.load_contact_files(spark, awkward_data, tmp_path) for _ in range(2)
    )
    assert (
        rows(first_df) == rows(second_df)
        and latest_release_number(spark, tmp_path) == 2
    )
    release = latest_release(spark, tmp_path)
    assert release.read("contacts").count() == first_df.filter("status = 'ok'").count()
    files = tables.make_export_files()
    assert all(
        files[row.file_id - 1][row.line_no - 1] == row.line
        for row in release.read("quarantine").collect()
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {n}\r" if n % 7 else "" for n in range(1, 3_000)],
        "short.csv": ["a\rb", "c"],
    }
    files |= {"with spaces & é.csv": ["a"], "zero bytes.csv": [""]}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    actual = read_lines(session, tmp_path).collect()
    assert len({row.file_id for row in actual}) == 4
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    assert (
        sorted(
            (unquote(Path(row.file_path).name), row.line_no, row.line) for row in actual
        )
        == expected
    )


def test_multipart_csv_round_trips_special_characters(spark, many_slices, tmp_path):
    # Generate random notes from characters that have special meaning in CSV.
    rng = random.Random(0)
    notes = [
        "".join(rng.choices('a,"\\\n\r \t#\x00\ufeffé', k=rng.randrange(6)))
        for _ in range(900)
    ]
    input_rows = [(n % 2, n, note) for n, note in enumerate(notes)]
    df = spark.createDataFrame(input_rows, "batch_id int, row_pos int, note string")
    write_scored_csv(df, str(tmp_path / "out"), "batch_id", "row_pos", part_rows=300)
    assert len(list(tmp_path.glob("out/batch=0/*.csv"))) > 1
    expected = [(n % 2, n, note or None) for n, note in enumerate(notes)]
    assert_rows(read_scored_csv(spark, str(tmp_path / "out"), df.schema), expected)


def test_each_part_file_of_large_upload_includes_header(spark, tmp_path):
    scored_df = spark.range(2, 12).selectExpr(
        "7 AS file_id",
        "id AS line_no",
        "'no' AS recommended",
        "string(id) AS full_line",
        "0.5D AS p",
    )
    headers_df = spark.createDataFrame([(7, "age")], "file_id int, full_line string")
    write_scored_files(scored_df, headers_df, ["p"], str(tmp_path / "out"), part_rows=5)
    parts = [
        part.read_text().splitlines()
        for part in sorted(tmp_path.glob("out/file_id=7/part=*/part-*.csv"))
    ]
    assert [part[0] for part in parts] == ["recommended,age,p"] * 3
    assert [line for part in parts for line in part[1:]] == [
        f"no,{line_no},0.5" for line_no in range(2, 12)
    ]


def test_uploaded_lines_are_written_verbatim(spark, tmp_path):
    # Generate random lines from characters that have special meaning in CSV.
    rng = random.Random(0)
    lines = [
        "".join(rng.choices('a,"\\\r \t#\x00\ufeffé', k=rng.randrange(8)))
        for _ in range(500)
    ]
    input_rows = [
        (7, line_no, "no", line, 0.5) for line_no, line in enumerate(lines, start=2)
    ]
    scored_df = spark.createDataFrame(
        input_rows,
        "file_id int, line_no int, recommended string, full_line string, p double",
    )
    headers_df = spark.createDataFrame([(7, '"a,b"')], "file_id int, full_line string")
    write_scored_files(scored_df, headers_df, ["p"], str(tmp_path / "out"))
    (part_file,) = tmp_path.glob("out/file_id=7/part=0/*.csv")
    assert part_file.read_bytes().decode() == 'recommended,"a,b",p\n' + "".join(
        f"no,{line},0.5\n" for line in lines
    )


def test_upsert_rewrites_only_recent_reports(spark, tmp_path):
    store = ContactStore(spark, str(tmp_path))
    store.seed(spark.range(3).selectExpr("id AS contact_id", "'old' AS y"))
    assert_rows(
        store.read(), [(contact_id, "kept", None, "old") for contact_id in range(3)]
    )
    rows_written = []
    for contact_id in range(2, 9):
        store.upsert(
            spark.sql(
                f"SELECT {contact_id}L AS contact_id, 1 AS revision, string(NULL) AS y"
            )
        )
        rows_written.append(
            latest_release(spark, tmp_path / "reports").read("reports").count()
        )
    assert rows_written == [1, 2, 1, 4, 1, 2, 1]
    upserted_rows = [
        (2, "updated", 1, None),
        *((contact_id, "inserted", 1, None) for contact_id in range(3, 9)),
    ]
    assert_rows(
        store.read(),
        [(0, "kept", None, "old"), (1, "kept", None, "old"), *upserted_rows],
    )


def test_merge_handles_out_of_order_and_replayed_batches(spark, awkward_data, tmp_path):
    source_tables = tables.make_edge_case_tables()
    newest_first = sorted(
        source_tables["contact_feed"], key=lambda report: -report["revision"]
    )
    for i, batch in enumerate(
        [newest_first[:200], newest_first[200:], newest_first[300:]]
    ):
        data_dir = tables.write_tables(
            tmp_path / f"in{i}", contacts=source_tables["contacts"], contact_feed=batch
        )
        merged_df = feeds.merge_contact_feed(spark, data_dir, tmp_path / "store")
    assert_matches_sql(merged_df, feeds_sql.MERGED_CONTACTS, awkward_data)


def test_session_uses_rocksdb_state_store(spark):
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_shared_dir_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
