"""Campaign Parquet tables. Table NAME is stored as the file or directory `NAME.parquet` in a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ringlift.errors import MissingColumnError
from ringlift.functions.values import encode_label, is_finite
from ringlift.layout import (
    FEATURES,
    TARGET_COLUMN,
    SOURCE_COLUMNS,
    TOP7_FEATURES,
    TOP12_FEATURES,
)
from ringlift.operators.frames import with_columns
from ringlift.sources.folders import Folder


def _string_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


_CALL_COLUMNS_DDL = "list_id bigint, called_at timestamp_ntz, " + ", ".join(
    f"{name} {data_type}" for name, data_type in SOURCE_COLUMNS.items()
)
_FORM_FIELDS = (
    "form",
    "calls",
    *(name for name in FEATURES if name in TOP7_FEATURES + TOP12_FEATURES),
)

SCHEMAS = {
    "contacts": f"contact_id bigint, {_CALL_COLUMNS_DDL}",
    "contact_feed": f"contact_id bigint, revision int, sent_at timestamp_ntz, {_CALL_COLUMNS_DDL}",
    "dialer_scores": "contact_id bigint, model string, score double",
    "legacy_contacts": (
        "legacy_id bigint, age int, job string, marital string, education string, credit_default string, "
        "balance int, housing string, loan string, contact string, day int, month string, duration int, "
        "campaign int, pdays int, previous int, poutcome string, y string"
    ),
    "contact_lines": "file_id bigint, line_no bigint, line string",
    "upload_lines": "file_id bigint, line_no bigint, line string",
    "prospects": f"prospect_id bigint, batch_id bigint, row_pos bigint, {_string_columns_ddl([*FEATURES, 'note'])}",
    "scenarios": f"scenario_id bigint, {_string_columns_ddl(_FORM_FIELDS)}",
    "input_rules": "feature string, rule_order int, allowed array<string>, min_value double, max_value double",
    "scorecards": "model string, feature string, category string, weight double",
}


def has_table(spark: SparkSession, data_dir: str, table: str) -> bool:
    """Return whether the table exists in the data directory."""
    return Folder(spark, str(data_dir)).holds(f"{table}.parquet")


def require_column(
    spark: SparkSession, data_dir: str, column: str, table: str = "contacts"
) -> None:
    """Raise `MissingColumnError` if the column is missing, as `list_id` and `called_at` are in loaded exports."""
    if column not in spark.read.parquet(f"{data_dir}/{table}.parquet").columns:
        raise MissingColumnError(
            f"This job needs the column {column}, which {table} in {data_dir} lacks."
        )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema. Missing columns are filled with nulls."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, table: str, bytes_per_trigger: int = 64 << 30
) -> DataFrame:
    """Read a table as a stream that also picks up files added to it later."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", bytes_per_trigger
    )
    # A plain path must be a directory, so use a glob pattern to also match single-file tables.
    return reader.parquet(f"{data_dir}/{{{table}.parquet}}")


def read_labelled(
    spark: SparkSession, data_dir: str, table: str = "contacts"
) -> DataFrame:
    """Read a table of calls and add a 0/1 `label` indicating a subscription."""
    return with_columns(
        read_table(spark, data_dir, table), label=encode_label(TARGET_COLUMN)
    )


def read_scored_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the finite dialer scores, joined to the label, list ID and timestamp of the corresponding call."""
    scores = read_table(spark, data_dir, "dialer_scores").filter(is_finite("score"))
    calls = read_labelled(spark, data_dir).select(
        "contact_id", "label", "list_id", "called_at"
    )
    return scores.join(calls, "contact_id")


def with_sheet_row(prospects: DataFrame) -> DataFrame:
    """Add `sheet_row`, the 1-based row number in the sender's spreadsheet, where row 1 is the header."""
    return with_columns(prospects, sheet_row="row_pos + 2")
