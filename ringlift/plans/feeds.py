"""Incremental jobs. Each run processes the data that is new since the last run on the same output directory.

Streaming jobs stop after processing all available data, or keep running if `interval` is set.
"""

from pyspark.sql import DataFrame, SparkSession

from ringlift.models.blend import SCORES
from ringlift.plans import inputs
from ringlift.session import run_concurrently
from ringlift.sources.contact_store import ContactStore
from ringlift.sources.releases import resolve_output_dir
from ringlift.sources.tables import read_table, stream_table
from ringlift.streaming import conversion, prospects
from ringlift.streaming.sinks import await_termination


def merge_contact_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert call reports and corrections into a stored copy of the contacts and return the merged table."""
    store = ContactStore(spark, resolve_output_dir(spark, output_dir))
    store.seed(read_table(spark, data_dir, "contacts"))
    store.upsert(read_table(spark, data_dir, "contact_feed"))
    return store.read()


def stream_conversion_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Compute the conversion curve and its peak from the feed, using the latest revision of each report."""
    output_dir = resolve_output_dir(spark, output_dir)
    await_termination(
        conversion.start_conversion_curve(
            stream_table(spark, data_dir, "contact_feed"), output_dir, interval
        )
    )
    return conversion.read_conversion_curve(spark, output_dir)


def stream_daily_conversion(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Count reports, subscriptions and late reports by day and contact type.

    Late-arriving reports update the day of the call (event time).
    """
    output_dir = resolve_output_dir(spark, output_dir)
    await_termination(
        conversion.start_daily_conversion(
            stream_table(spark, data_dir, "contact_feed"), output_dir, interval
        )
    )
    return conversion.daily_conversion_table(output_dir).read(spark)


def stream_batch_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Return the validation result of each prospect batch for the rows received so far."""
    output_dir = resolve_output_dir(spark, output_dir)
    prospects_stream = stream_table(spark, data_dir, "prospects")
    await_termination(
        prospects.start_batch_validation(
            prospects_stream, inputs.input_rules(spark, data_dir), output_dir, interval
        )
    )
    return prospects.batch_validation_table(output_dir).read(spark)


def stream_score_prospects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score and append incoming prospects, then return all stored prospects.

    Invalid prospects are quarantined: they are stored with their validation errors instead of scores.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    rules, blender = run_concurrently(
        spark,
        lambda: inputs.input_rules(spark, data_dir),
        lambda: inputs.load_blender(spark, data_dir, models_dir),
    )
    scored_stream = prospects.score_or_quarantine(
        stream_table(spark, data_dir, "prospects"), rules, blender
    )
    await_termination(
        prospects.start_parquet_append(scored_stream, output_dir, interval)
    )
    stored_df = spark.read.schema(scored_stream.schema).parquet(
        f"{output_dir}/prospects"
    )
    return stored_df.select("prospect_id", "bad_cells", *SCORES, "recommended")
