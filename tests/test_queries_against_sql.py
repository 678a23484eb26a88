"""Compare every query expressible in SQL with its reference SQL, on realistic and edge-case datasets."""

import pytest

from ringlift.plans import (
    call_counts,
    call_counts_sql,
    deployment,
    deployment_sql,
    feeds,
    feeds_sql,
    intake,
    intake_sql,
    profiling,
    profiling_sql,
    scoring,
    scoring_sql,
)
from tests.support.compare import assert_matches_sql
from tests.support.running import running_ahead

REFERENCE_SQL_BY_QUERY = {
    profiling.table_overview: profiling_sql.TABLE_OVERVIEW,
    profiling.column_overview: profiling_sql.COLUMN_OVERVIEW,
    profiling.class_distribution: profiling_sql.CLASS_DISTRIBUTION,
    profiling.numeric_summary: profiling_sql.NUMERIC_SUMMARY,
    profiling.feature_defaults: profiling_sql.FEATURE_DEFAULTS,
    profiling.age_histogram: profiling_sql.AGE_HISTOGRAM,
    profiling.outcome_density: profiling_sql.OUTCOME_DENSITY,
    profiling.target_correlation: profiling_sql.TARGET_CORRELATION,
    profiling.correlation_matrix: profiling_sql.CORRELATION_MATRIX,
    profiling.conversion_by_category: profiling_sql.CONVERSION_BY_CATEGORY,
    profiling.outcome_crosstabs: profiling_sql.OUTCOME_CROSSTABS,
    profiling.segment_lift: profiling_sql.SEGMENT_LIFT,
    profiling.pair_segment_lift: profiling_sql.PAIR_SEGMENT_LIFT,
    profiling.legacy_segment_rates: profiling_sql.LEGACY_SEGMENT_RATES,
    profiling.campaign_profile_report: profiling_sql.CLIENT_SEGMENT_RATES,
    call_counts.conversion_curve: call_counts_sql.CONVERSION_CURVE,
    call_counts.call_band_summary: call_counts_sql.CALL_BAND_SUMMARY,
    call_counts.call_count_summary: call_counts_sql.CALL_COUNT_SUMMARY,
    call_counts.before_after_peak: call_counts_sql.PEAK_SIDES,
    call_counts.reduction_thresholds: call_counts_sql.REDUCTION_THRESHOLDS,
    call_counts.stop_rules_by_list: call_counts_sql.STOP_RULES_BY_LIST,
    call_counts.stop_rule_savings: call_counts_sql.STOP_RULE_SAVINGS,
    call_counts.call_advice: call_counts_sql.CALL_ADVICE,
    intake.load_contact_files: intake_sql.TYPED_CONTACT_LINES,
    intake.read_upload_files: intake_sql.UPLOADED_CELLS,
    intake.upload_file_verdicts: intake_sql.UPLOAD_FILE_VERDICTS,
    intake.validate_categories: intake_sql.BAD_CATEGORY_CELLS,
    intake.validate_numerics: intake_sql.BAD_NUMERIC_CELLS,
    intake.validation_report: intake_sql.VALIDATION_REPORT,
    scoring.fill_defaults: scoring_sql.FILLED_PROSPECTS,
    scoring.blend_scorecards: scoring_sql.BLENDED_SCORES,
    scoring.write_scored_batches: scoring_sql.SCORED_BATCHES,
    scoring.ranked_call_list: scoring_sql.RANKED_CALL_LIST,
    feeds.merge_contact_feed: feeds_sql.MERGED_CONTACTS,
    feeds.stream_conversion_curve: feeds_sql.FEED_CONVERSION_CURVE,
    feeds.stream_daily_conversion: feeds_sql.DAILY_CONVERSION,
    deployment.batch_drift_report: deployment_sql.BATCH_DRIFT,
    feeds.stream_batch_validation: feeds_sql.BATCH_VERDICTS,
    feeds.stream_score_prospects: feeds_sql.SCORED_OR_QUARANTINED,
}


@pytest.fixture(
    scope="module", params=["medium_data", "awkward_data", "uniform_data", "empty_data"]
)
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, request, data_dir, awkward_data):
    session = spark.newSession()
    # Disable AQE coalescing for the edge-case tables so they span many partitions, as a large table would.
    session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", data_dir != awkward_data
    )
    with running_ahead(request, session, data_dir) as futures:
        yield futures


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_result_matches_reference_sql(results, data_dir, query):
    assert_matches_sql(results[query].result(), REFERENCE_SQL_BY_QUERY[query], data_dir)
