"""Conversion rates from a stream of call reports, which may be late, duplicated or out of order."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ringlift.functions.values import encode_label
from ringlift.layout import CALL_COUNT_COLUMN, TARGET_COLUMN
from ringlift.operators.frames import aggregate, with_columns, project, create_small_df
from ringlift.operators.frequency import curve_from_counts, with_peak_point
from ringlift.session import checkpoint
from ringlift.sources.releases import Release, find_release, latest_release_number
from ringlift.streaming.sinks import KeyedTable, start_publishing

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"
CURVE_SCHEMA = (
    "calls int, total bigint, yes_count bigint, conversion_rate double, is_peak boolean"
)
DAILY_SCHEMA = "call_date date, contact string, reports bigint, yes_count bigint, late_reports bigint, conversion_rate double"

# Contacts whose IDs differ only in this many low-order bits share a state entry. This bounds the size of
# each entry and allows vectorized updates instead of per-contact ones.
_BUCKET_BITS = 10
_STATE_DTYPE = np.dtype(
    [("contact_id", "<i8"), ("revision", "<i4"), ("calls", "<f8"), ("label", "i1")]
)


def _latest_per_key(reports: pd.DataFrame, keys: Sequence[str]) -> pd.DataFrame:
    return reports.sort_values(
        "revision", ascending=False, kind="stable"
    ).drop_duplicates(list(keys))


def _deduplicate_within_partitions(reports: DataFrame, *keys: str) -> DataFrame:
    """Drop superseded reports within each task so that a hot key does not skew the shuffle."""
    return reports.mapInPandas(
        lambda batches: (_latest_per_key(pdf, keys) for pdf in batches), reports.schema
    )


def _emit_curve_deltas(
    _: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update the state with each contact's latest report and emit the resulting deltas to the curve's counts."""
    previous = current = pd.DataFrame(
        np.frombuffer(state.get[0] if state.exists else b"", _STATE_DTYPE)
    )
    for reports in arrivals:
        current = _latest_per_key(
            pd.concat([current, reports[previous.columns].astype(previous.dtypes)]),
            ["contact_id"],
        )
    state.update((current.to_records(index=False).astype(_STATE_DTYPE).tobytes(),))
    signed_counts = pd.concat([previous.assign(total=-1), current.assign(total=1)])
    deltas = (
        signed_counts.assign(yes_count=signed_counts.total * signed_counts.label)
        .groupby("calls")[["total", "yes_count"]]
        .sum()
    )
    yield deltas.reset_index().astype({"calls": "int32"})


def _read_curve_at_batch(
    spark: SparkSession, output_dir: str, batch_id: int | None
) -> DataFrame:
    if batch_id is None:
        return create_small_df(spark, [], CURVE_SCHEMA)
    return find_release(spark, output_dir, batch_id).read("curve")


def read_conversion_curve(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the conversion curve as of the last completed micro-batch."""
    return _read_curve_at_batch(
        spark, output_dir, latest_release_number(spark, output_dir)
    )


def start_conversion_curve(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the conversion curve and its peak using each contact's highest revision."""

    def write_batch(release: Release, deltas: DataFrame, batch_id: int) -> None:
        previous_counts = _read_curve_at_batch(
            deltas.sparkSession, output_dir, batch_id - 1 if batch_id else None
        ).select(*deltas.columns)
        counts = aggregate(
            previous_counts.union(deltas),
            ["calls"],
            total="sum(total)",
            yes_count="sum(yes_count)",
        )
        curve = checkpoint(curve_from_counts(counts.where("total > 0")))
        release.save(
            "curve",
            with_columns(
                with_peak_point(curve, curve), is_peak="calls <=> peak.calls"
            ).drop("peak", "supported"),
        )

    reports = project(
        feed,
        "contact_id",
        "revision",
        calls=f"double({CALL_COUNT_COLUMN})",
        label=encode_label(TARGET_COLUMN),
    )
    buckets = with_columns(
        _deduplicate_within_partitions(reports, "contact_id"),
        bucket=f"contact_id >> {_BUCKET_BITS}",
    ).groupBy("bucket")
    deltas = buckets.applyInPandasWithState(
        _emit_curve_deltas,
        outputStructType="calls int, total bigint, yes_count bigint",
        stateStructType="reports binary",
        outputMode="update",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return start_publishing(deltas, str(output_dir), write_batch, interval)


def daily_conversion_table(output_dir: str) -> KeyedTable:
    """Return the table of conversion rates by day and contact type."""
    return KeyedTable(output_dir, ["call_date", "contact"], DAILY_SCHEMA)


def start_daily_conversion(
    feed: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains daily rates by contact type, counting each revision once even if redelivered."""
    reports = project(
        feed,
        "contact_id",
        "revision",
        call_date="date(called_at)",
        contact="nvl(contact, 'unknown')",
        label=encode_label(TARGET_COLUMN),
        is_late=f"sent_at > called_at + {LATENESS_THRESHOLD}",
    )
    daily_rates = aggregate(
        _deduplicate_within_partitions(
            reports, "contact_id", "revision"
        ).dropDuplicates(["contact_id", "revision"]),
        ["call_date", "contact"],
        reports="count(*)",
        yes_count="sum(label)",
        late_reports="count_if(is_late)",
        conversion_rate="sum(label) / count(*)",
    )
    return daily_conversion_table(output_dir).follow(daily_rates, interval)
