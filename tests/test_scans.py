"""Test that jobs avoid redundant scans of large tables and run in the JVM where possible."""

from functools import partial

import pytest
from pyspark.sql import DataFrame

from ringlift.layout import ECONOMIC_INDICATORS
from ringlift.plans import call_counts, intake, profiling, scoring
from ringlift.sources import tables
from ringlift.sources.releases import latest_release
from tests.support.compare import assert_rows, get_physical_plan, rows


@pytest.fixture
def scans_of(spark, monkeypatch):
    """Return a function that runs a job and counts its scans of a table, as rows read divided by total rows."""
    read_table = tables.read_table

    def count_scans(table_name: str, job, data_dir: str, output_dir) -> float:
        rows_read = spark.sparkContext.accumulator(0)

        def read_table_spy(*args) -> DataFrame:
            df = read_table(*args)
            instrumented_df = df.mapInArrow(
                lambda batches: (
                    rows_read.add(len(batch)) or batch for batch in batches
                ),
                df.schema,
            )
            return instrumented_df if args[-1] == table_name else df

        with monkeypatch.context() as patch:
            for module in (tables, intake):
                patch.setattr(module, "read_table", read_table_spy)
            job(spark, data_dir, output_dir)
        return rows_read.value / read_table(spark, data_dir, table_name).count()

    return count_scans


def test_profile_report_uses_three_scans_and_matches_standalone_jobs(
    spark, scans_of, awkward_data, tmp_path
):
    assert (
        scans_of("contacts", profiling.campaign_profile_report, awkward_data, tmp_path)
        == 3
    )
    sections = {
        "overview": profiling.table_overview,
        "columns": profiling.column_overview,
        "class_counts": profiling.class_distribution,
        "numeric_summary": profiling.numeric_summary,
        "age_histogram": profiling.age_histogram,
        "rates_by_category": profiling.conversion_by_category,
        "outcome_crosstabs": profiling.outcome_crosstabs,
        "rates_by_call_count": call_counts.conversion_curve,
        "rates_by_call_band": call_counts.call_band_summary,
        "indicator_correlations": partial(
            profiling.target_correlation, columns=ECONOMIC_INDICATORS
        ),
    }
    for name, job in sections.items():
        assert_rows(
            latest_release(spark, tmp_path).read(name), rows(job(spark, awkward_data))
        )


def test_uploads_are_scanned_once_for_headers_and_once_for_data(
    scans_of, awkward_data, tmp_path
):
    assert (
        scans_of("upload_lines", scoring.score_upload_files, awkward_data, tmp_path)
        == 2
    )


@pytest.mark.parametrize(
    "job", [profiling.target_correlation, profiling.correlation_matrix]
)
def test_correlation_plans_contain_no_python_operators(spark, awkward_data, job):
    plan_nodes = [
        line.split("[")[0]
        for line in get_physical_plan(job(spark, awkward_data)).splitlines()
    ]
    assert not any(
        keyword in node
        for node in plan_nodes
        for keyword in ("Python", "Arrow", "Pandas")
    )
