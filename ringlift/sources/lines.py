"""Read text files as numbered lines, `(file_id, line_no, line)`, the input format of all file-based jobs."""

from pyspark.sql import DataFrame, SparkSession

from ringlift.functions.delimited import clean_line, split_cells
from ringlift.operators.frames import aggregate, with_columns, project
from ringlift.operators.joins import join_lookup
from ringlift.session import checkpoint


def _listed_files(text_df: DataFrame) -> DataFrame:
    """Return the `file_path` of each input file of a scan. The paths are already in the JVM and stay there."""
    spark = text_df.sparkSession
    jvm = text_df.sparkSession._jvm
    file_paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        text_df._jdf.inputFiles()
    )
    files_jdf = spark._jsparkSession.createDataset(
        file_paths, jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    # Normalize local URIs: inputFiles() includes the empty host, but the row metadata omits it.
    return project(
        DataFrame(files_jdf, spark),
        file_path="regexp_replace(value, '^([^/]*):///', '$1:/')",
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, directory or glob pattern as `(file_id, line_no, line, file_path)`.

    Large files are read as multiple splits in parallel. Lines within a split get consecutive IDs, so line
    numbers can be derived from the line counts of the preceding splits. A zero-byte file yields one empty
    line so that jobs can report it.
    """
    text_df = spark.read.text(str(path), lineSep="\n")
    split_key = (
        "struct(_metadata.file_path AS path, _metadata.file_block_start AS start)"
    )
    raw_lines = checkpoint(
        project(
            text_df,
            line="value",
            piece=split_key,
            row_id="monotonically_increasing_id()",
        )
    )
    split_stats = checkpoint(
        aggregate(raw_lines, ["piece"], first_id="min(row_id)", lines="count(*)")
    )
    preceding_count = (
        "sum(lines) OVER (PARTITION BY piece.path ORDER BY piece.start) - lines"
    )
    with_offsets = join_lookup(
        raw_lines,
        project(split_stats, "piece", shift=f"{preceding_count} - first_id + 1"),
        "piece",
    )
    numbered = project(
        with_offsets, line_no="row_id + shift", line="line", file_path="piece.path"
    )

    placeholders = with_columns(_listed_files(text_df), line_no="1L", line="''")
    lines = numbered.unionByName(
        placeholders.join(
            project(split_stats, file_path="piece.path"), "file_path", "left_anti"
        )
    )
    return lines.selectExpr("xxhash64(file_path) >>> 1 AS file_id", "*")


def split_lines(lines: DataFrame, separator: str) -> DataFrame:
    """Add each line's cleaned `content`, its `cells` (null if malformed) and an `is_data` flag.

    Line 1 is the header, and every subsequent non-empty line is a data line.
    """
    cleaned = with_columns(lines, content=clean_line("line", "line_no"))
    return with_columns(
        cleaned,
        cells=split_cells("content", separator),
        is_data="line_no > 1 AND content <> ''",
    )
