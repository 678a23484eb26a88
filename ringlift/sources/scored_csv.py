"""Scored CSV output: `recommended`, followed by the unmodified input columns and then the scores."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from ringlift.functions.sql import literal, quote
from ringlift.layout import SOURCE_HEADERS
from ringlift.operators.frames import with_columns, project
from ringlift.sources.folders import Folder

# Input rows per part file. Each part includes the header and is written by its own task.
ROWS_PER_PART = 1_000_000

# RFC 4180 quoting, without Spark's default whitespace trimming and line-ending changes.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_scored_csv(
    df: DataFrame,
    path: str,
    batch_col: str,
    position_col: str,
    part_rows: int = ROWS_PER_PART,
) -> None:
    """Write rows with their source headers to `path/batch=B`, sorting each file by `position_col`."""
    cell_exprs = {
        SOURCE_HEADERS.get(field.name, field.name): (
            f"nullif({quote(field.name)}, '')"
            if field.dataType == StringType()
            else quote(field.name)
        )
        for field in df.schema
    }
    parts = project(
        df,
        **cell_exprs,
        batch=quote(batch_col),
        part=f"{quote(position_col)} DIV {part_rows}",
    )
    ordered = parts.repartition("batch", "part").sortWithinPartitions(
        "batch", "part", position_col
    )
    ordered.drop("part").write.partitionBy("batch").options(**_CSV_OPTIONS).csv(path)


def read_scored_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of `write_scored_csv`. CSV cannot distinguish empty strings from nulls, so both are null."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, recursiveFileLookup=True
    )
    return reader.csv(path)


def _write_lines(
    scored: DataFrame,
    headers: DataFrame,
    appended_cols: Sequence[str],
    path: str,
    partition_cols: Sequence[str],
    position_col: str,
) -> None:
    """Write one text file per partition, containing the upload's header and its lines sorted by `position_col`.

    Both DataFrames must have `file_id` and `full_line`. Values are concatenated onto each line instead of
    rebuilding it from its cells, which preserves the original columns and quoting. Only Spark's text writer
    outputs lines verbatim.
    """
    keys = list(dict.fromkeys(["file_id", *partition_cols]))
    cell_exprs = (
        f"nvl(string({quote(column)}), '')"
        for column in ("recommended", "full_line", *appended_cols)
    )
    data_lines = project(
        scored,
        *keys,
        place=quote(position_col),
        text=f"concat_ws(',', {', '.join(cell_exprs)})",
    )
    file_headers = project(
        headers,
        "file_id",
        text=f"concat('recommended,', full_line, {literal(',' + ','.join(appended_cols))})",
    )
    partition_headers = with_columns(
        data_lines.select(keys).distinct().join(file_headers, "file_id"), place="0L"
    )
    ordered = (
        data_lines.unionByName(partition_headers)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "place")
    )
    ordered.select(*partition_cols, "text").write.partitionBy(*partition_cols).option(
        "maxRecordsPerFile", 0
    ).text(path)


def write_scored_files(
    scored: DataFrame,
    headers: DataFrame,
    score_cols: Sequence[str],
    path: str,
    part_rows: int = ROWS_PER_PART,
) -> None:
    """Write scored uploads to `path/file_id=F/part=P/*.csv`, each with its own header."""
    parts = with_columns(scored, part=f"line_no DIV {part_rows}")
    _write_lines(parts, headers, score_cols, path, ["file_id", "part"], "line_no")
    Folder(scored.sparkSession, path).change_extensions(".txt", ".csv")


def with_sheet_names(calls: DataFrame, part_rows: int = ROWS_PER_PART) -> DataFrame:
    """Add `sheet`, each line's output file name, derived only from `file_id` and `call_order`."""
    return with_columns(
        calls,
        sheet=f"format_string('calls-%d-%04d.csv', file_id, (call_order - 1) DIV {part_rows} + 1)",
    )


def write_call_sheets(calls: DataFrame, headers: DataFrame, path: str) -> None:
    """Write ranked lines to `path/SHEET`, sorted by `call_order`, with the upload's header in each sheet."""
    folder = Folder(calls.sparkSession, path)
    staging_dir = f"_draft-{uuid.uuid4().hex}"
    _write_lines(
        calls,
        headers,
        ["line_no", "score", "call_order"],
        f"{path}/{staging_dir}",
        ["sheet"],
        "call_order",
    )
    folder.name_after_partitions(staging_dir, ".txt")
    folder.remove(staging_dir)
