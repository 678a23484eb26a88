"""Ingestion jobs that parse files and sheets using their own headers and report validation errors."""

from pyspark.sql import DataFrame, SparkSession

from ringlift.layout import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    SOURCE_COLUMNS,
)
from ringlift.operators import validation
from ringlift.operators.frames import aggregate, with_columns, project
from ringlift.operators.joins import join_lookup
from ringlift.operators.ordering import running_totals
from ringlift.plans.inputs import input_rules
from ringlift.session import checkpoint
from ringlift.sources.exports import scan_contacts_csv
from ringlift.sources.lines import read_lines
from ringlift.sources.releases import Release, publish
from ringlift.sources.tables import read_table, with_sheet_row
from ringlift.sources.uploads import (
    validate_files,
    filter_lines_by_file_status,
    scan_scoring_csv,
)


def load_file_lines(
    spark: SparkSession, data_dir: str, table: str, files: str | None
) -> DataFrame:
    """Read lines from the text files at `files` if given, otherwise from `table` in the data directory."""
    return read_lines(spark, files) if files else read_table(spark, data_dir, table)


def build_file_manifest(lines: DataFrame) -> dict[str, DataFrame]:
    """Build a release's `files` table of file IDs and paths, if the lines were read from files."""
    return (
        {"files": lines.select("file_id", "file_path").distinct()}
        if "file_path" in lines.columns
        else {}
    )


def _with_contact_ids(lines: DataFrame) -> DataFrame:
    """Add `contact_id` as a global line number in `file_id` order, so IDs don't depend on partitioning."""
    lengths_df = aggregate(lines, ["file_id"], length="max(line_no)")
    offsets_df = project(
        running_totals(lengths_df, ["file_id"], lines="length"),
        "file_id",
        _start="lines_through - length",
    )
    return with_columns(
        join_lookup(lines, offsets_df, "file_id"), contact_id="_start + line_no"
    )


def load_contact_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Load training exports into the typed `contacts` table and write malformed lines to `quarantine`.

    Each contact is assigned an ID, so the release can be used as the data directory for analysis and scoring jobs.
    Returns every data line with its status.
    """
    lines_df = load_file_lines(spark, data_dir, "contact_lines", files)
    parsed_df = checkpoint(
        with_columns(scan_contacts_csv(lines_df), line="IF(status = 'ok', NULL, line)")
    )
    contacts_df = _with_contact_ids(parsed_df.filter("status = 'ok'"))
    release = publish(
        spark,
        output_dir,
        contacts=contacts_df.select(
            "contact_id", "file_id", "line_no", *SOURCE_COLUMNS
        ),
        quarantine=parsed_df.filter("status <> 'ok'").select(
            "file_id", "line_no", "status", "line"
        ),
        **build_file_manifest(lines_df),
    )
    loaded_df = with_columns(release.read("contacts").drop("contact_id"), status="'ok'")
    return (
        release.read("quarantine")
        .drop("line")
        .unionByName(loaded_df, allowMissingColumns=True)
    )


def read_upload_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Parse the data lines of readable uploads into string fields and publish a list of unreadable and empty files."""
    lines_df = load_file_lines(spark, data_dir, "upload_lines", files)
    parsed_df = scan_scoring_csv(lines_df)
    file_status_df = checkpoint(
        validate_files(parsed_df).select("file_id", "status", "data_lines")
    )
    publish(
        spark,
        output_dir,
        skipped_files=file_status_df.filter("status <> 'accepted'"),
        **build_file_manifest(lines_df),
    )
    accepted_df = filter_lines_by_file_status(parsed_df, file_status_df, "accepted")
    return accepted_df.filter("is_data").select(
        "file_id", "line_no", *FEATURES, "extras"
    )


def load_accepted_uploads(
    spark: SparkSession, data_dir: str, files: str | None, release: Release
) -> DataFrame:
    """Return the parsed lines of the uploads that pass validation.

    Saves every file's status to `verdicts` and the first errors of each invalid file to `bad_cells`.
    """
    lines_df = load_file_lines(spark, data_dir, "upload_lines", files)
    parsed_df = checkpoint(scan_scoring_csv(lines_df).drop("extras"))
    rules = input_rules(spark, data_dir)
    file_status_df = release.save("verdicts", validate_files(parsed_df, rules))
    errors_df = validation.bad_cells(
        filter_lines_by_file_status(parsed_df, file_status_df, "invalid"),
        rules,
        "file_id",
        "line_no",
    )
    report_df = validation.validation_report(
        errors_df, "file_id", ["line_no", "rule_order", "feature"]
    )
    release.save_all(
        bad_cells=report_df.drop("rule_order"), **build_file_manifest(lines_df)
    )
    return filter_lines_by_file_status(parsed_df, file_status_df, "accepted")


def upload_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each uploaded file's validation status: accepted for scoring, or the rejection reason."""
    return validate_files(
        scan_scoring_csv(read_table(spark, data_dir, "upload_lines")),
        input_rules(spark, data_dir),
    )


def validate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prospects' categorical cells whose values are not in the allowed list."""
    rules = input_rules(spark, data_dir, CATEGORICAL_FEATURES)
    errors_df = validation.bad_cells(
        read_table(spark, data_dir, "prospects"), rules, "prospect_id", "batch_id"
    )
    return errors_df.drop("rule_order", "reason")


def validate_numerics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prospects' numeric cells that fail to parse or are out of range."""
    rules = input_rules(spark, data_dir, NUMERIC_FEATURES)
    errors_df = validation.bad_cells(
        read_table(spark, data_dir, "prospects"), rules, "prospect_id", "batch_id"
    )
    return errors_df.drop("rule_order")


def validation_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the first 50 invalid cells per batch in sheet order, and publish them with the rejected batches."""
    prospects_df = with_sheet_row(read_table(spark, data_dir, "prospects"))
    errors_df = validation.bad_cells(
        prospects_df,
        input_rules(spark, data_dir),
        "batch_id",
        "sheet_row",
        "prospect_id",
    )
    first_errors_df = validation.validation_report(
        errors_df, "batch_id", ["sheet_row", "rule_order", "prospect_id", "feature"]
    )
    report_df = checkpoint(
        first_errors_df.select(
            "batch_id",
            "position",
            "sheet_row",
            "feature",
            "reason",
            "found",
            "has_more",
        )
    )
    rejected_df = report_df.filter("position = 1").selectExpr(
        "batch_id", "sheet_row AS first_bad_row"
    )
    return publish(
        spark, output_dir, bad_cells=report_df, rejected_batches=rejected_df
    ).read("bad_cells")
