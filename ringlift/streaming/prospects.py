"""Streaming validation and scoring of prospects."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ringlift.functions.sql import quote_all
from ringlift.functions.values import to_yes_no
from ringlift.models.blend import SCORES, Blender
from ringlift.operators.frames import with_columns, project
from ringlift.operators.validation import (
    Rules,
    invalid_cell_count,
    invalid_cell_array,
    validate_batches,
)
from ringlift.sources.tables import with_sheet_row
from ringlift.streaming.sinks import KeyedTable, start

VERDICT_SCHEMA = "batch_id bigint, total bigint, bad_cells bigint, bad_rows bigint, first_bad_row bigint, accepted boolean"


def batch_validation_table(output_dir: str) -> KeyedTable:
    """Return the table of validation results by batch."""
    return KeyedTable(output_dir, ["batch_id"], VERDICT_SCHEMA)


def start_batch_validation(
    prospects: DataFrame, rules: Rules, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that validates each batch. An invalid row rejects its batch no matter how late it arrives."""
    validation_results = validate_batches(
        with_sheet_row(prospects), rules, "batch_id", "sheet_row"
    )
    return batch_validation_table(output_dir).follow(validation_results, interval)


def score_or_quarantine(
    prospects: DataFrame, rules: Rules, blender: Blender
) -> DataFrame:
    """Validate and score each row independently, in a single pass.

    Valid rows get the `outcome` 'scored' and their scores. Invalid rows get 'quarantine', the failure `reasons`
    and their original `cells`.
    """
    scored = blender.score_cells(
        with_columns(prospects, bad_cells=invalid_cell_count(rules))
    )
    result_exprs = {name: name for name in SCORES} | {
        "recommended": to_yes_no("recommended")
    }
    return project(
        scored,
        "prospect_id",
        "batch_id",
        "bad_cells",
        **{
            name: f"IF(bad_cells = 0, {expr}, NULL)"
            for name, expr in result_exprs.items()
        },
        reasons=f"IF(bad_cells = 0, NULL, {invalid_cell_array(rules)})",
        cells=f"IF(bad_cells = 0, NULL, struct({quote_all(prospects.columns)}))",
        outcome="IF(bad_cells = 0, 'scored', 'quarantine')",
    )


def start_parquet_append(
    results: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append to the Parquet table `prospects`, partitioned by `outcome`. The sink's log hides uncommitted files."""
    writer = (
        results.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", f"{output_dir}/prospects")
    )
    return start(writer, f"{output_dir}/_checkpoint", interval)
