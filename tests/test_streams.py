"""Streaming results match batch results regardless of micro-batch boundaries and restarts."""

from pathlib import Path

import pytest

from ringlift.plans import feeds, feeds_sql
from ringlift.plans.inputs import input_rules
from ringlift.sources.folders import Folder
from ringlift.sources.tables import stream_table
from ringlift.streaming import prospects, sinks
from tests.support import tables
from tests.support.compare import assert_matches_sql, assert_rows

STREAMS = {
    feeds.stream_conversion_curve: ("contact_feed", feeds_sql.FEED_CONVERSION_CURVE),
    feeds.stream_daily_conversion: ("contact_feed", feeds_sql.DAILY_CONVERSION),
    feeds.stream_batch_validation: ("prospects", feeds_sql.BATCH_VERDICTS),
    feeds.stream_score_prospects: ("prospects", feeds_sql.SCORED_OR_QUARANTINED),
}


def remove_checkpoint_commit(output_dir: Path, batch_id: int) -> None:
    """Simulate a failure after a micro-batch is written but before it is committed to the checkpoint."""
    file_names = (f"{batch_id}", f".{batch_id}.crc")
    commit_files = [
        path
        for path in output_dir.glob("_checkpoint/**/commits/*")
        if path.name in file_names
    ]
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_stream_matches_batch_result_after_each_restart(
    spark, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 2)
    table_name, sql = STREAMS[query]
    source_tables = tables.make_edge_case_tables()
    data_dir = tables.write_tables(tmp_path / "in", contacts=source_tables["contacts"])
    output_dir = tmp_path / "out"
    for batch_id in range(4):
        tables.append_rows(data_dir, table_name, source_tables[table_name][batch_id::4])
        assert_matches_sql(query(spark, data_dir, output_dir), sql, data_dir)
        if batch_id == 1:
            remove_checkpoint_commit(output_dir, batch_id)
    assert_matches_sql(query(spark, data_dir, output_dir), sql, data_dir)


def test_file_listing_cost_does_not_grow_with_batch_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "SNAPSHOT_EVERY", 2)
    original_entries = Folder.entries
    listing_costs = []

    def spy_on_entries(folder: Folder, name: str) -> list[str]:
        listing_costs[-1] += 1 + len(entries := original_entries(folder, name))
        return entries

    monkeypatch.setattr(Folder, "entries", spy_on_entries)
    data_dir = tables.write_tables(tmp_path / "in")
    stream_df = stream_table(spark, data_dir, "prospects").select(
        "batch_id", "prospect_id"
    )
    for batch_index in range(7):
        listing_costs.append(0)
        tables.append_rows(
            data_dir, "prospects", [{"prospect_id": batch_index, "batch_id": 1}]
        )
        sinks.await_termination(
            sinks.KeyedTable(tmp_path / "out", ["batch_id"], stream_df.schema).follow(
                stream_df
            )
        )
    assert listing_costs[1:3] == listing_costs[3:5] == listing_costs[5:7] and all(
        listing_costs
    )


def test_running_stream_detects_late_invalid_row(spark, tmp_path):
    data_dir = tables.write_tables(
        tmp_path / "in", prospects=[{"prospect_id": 1, "batch_id": 1, "row_pos": 5}]
    )
    stream_df = stream_table(spark, data_dir, "prospects")
    sink = prospects.batch_validation_table(tmp_path / "out")
    query = prospects.start_batch_validation(
        stream_df, input_rules(spark, data_dir), tmp_path / "out", "1 second"
    )
    try:
        query.processAllAvailable()
        assert_rows(sink.read(spark), [(1, 1, 0, 0, None, True)])
        tables.append_rows(
            data_dir,
            "prospects",
            [{"prospect_id": 2, "batch_id": 1, "row_pos": 0, "age": "old"}],
        )
        query.processAllAvailable()
        assert_rows(sink.read(spark), [(1, 2, 1, 1, 2, False)])
    finally:
        query.stop()


def test_quarantined_rows_include_rejection_reasons(spark, tmp_path):
    bad_row = {
        "prospect_id": 1,
        "batch_id": 1,
        "row_pos": 0,
        "age": "old",
        "loan": " Yes ",
        "campaign": "101",
    }
    feeds.stream_score_prospects(
        spark,
        tables.write_tables(tmp_path / "in", prospects=[bad_row]),
        tmp_path / "out",
    )
    reasons = spark.read.parquet(str(tmp_path / "out" / "prospects")).first().reasons
    expected = [
        ("campaign", "out_of_range", "101"),
        ("age", "not_numeric", "old"),
        ("loan", "not_allowed", "Yes"),
    ]
    assert [(error.feature, error.reason, error.found) for error in reasons] == expected
