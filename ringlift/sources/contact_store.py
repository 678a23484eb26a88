"""Training table maintained by upserting a feed of full-row call reports.

The store consists of a base snapshot of the contacts, written once, and one release of deduplicated reports per
merge. A merge never reads the base snapshot. Merge n compacts only the last 2^k merges, where 2^k is the highest
power of two that divides n. Over n merges, a report is rewritten about log n times and a read opens about log n
releases.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from ringlift.functions.sql import case_when, quote_all
from ringlift.operators.frames import aggregate, project, union_all
from ringlift.sources.releases import (
    find_release,
    latest_release_number,
    latest_release,
    publish,
)

KEY = "contact_id"


def latest_revisions(reports: DataFrame) -> DataFrame:
    """Return the highest revision of each contact. Partial aggregation removes duplicates before the shuffle."""
    value_columns = [column for column in reports.columns if column != KEY]
    return aggregate(
        reports, [KEY], winner=f"max_by(struct({quote_all(value_columns)}), revision)"
    ).select(KEY, "winner.*")


def upsert_reports(contacts: DataFrame, reports: DataFrame) -> DataFrame:
    """Upsert the latest revision of each reported contact as a full row, without persisting the result."""
    latest_reports = latest_revisions(reports).select(contacts.columns)
    return contacts.join(latest_reports.select(KEY), KEY, "anti").unionByName(
        latest_reports
    )


class ContactStore:
    """A contact table stored under `path`. Concurrent merges are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._base = f"{path}/base"
        self._reports = f"{path}/reports"

    def seed(self, contacts: DataFrame) -> None:
        """Write the base snapshot if it does not exist yet."""
        if latest_release_number(self._spark, self._base) is None:
            publish(self._spark, self._base, contacts=contacts)

    def upsert(self, feed: DataFrame) -> None:
        """Merge reports into the store. The highest revision is kept, so this is idempotent and order-independent."""
        last_number = latest_release_number(self._spark, self._reports) or 0
        reports = union_all(
            [
                feed,
                *self._stored_reports(
                    last_number, after=last_number & (last_number + 1)
                ),
            ]
        )
        publish(self._spark, self._reports, reports=latest_revisions(reports))

    def read(self) -> DataFrame:
        """Return the current row for each contact, with the `action` and `revision` that produced it."""
        base = latest_release(self._spark, self._base).read("contacts")
        state_expr = f"struct({quote_all(base.drop(KEY).columns)})"
        report_dfs = list(
            self._stored_reports(latest_release_number(self._spark, self._reports) or 0)
        )
        reports = union_all(
            report_dfs or [project(base.limit(0), *base.columns, revision="int(NULL)")]
        )
        latest_reports = project(
            latest_revisions(reports) if len(report_dfs) > 1 else reports,
            KEY,
            "revision",
            reported=state_expr,
        )
        joined = project(base, KEY, original=state_expr).join(
            latest_reports, KEY, "full"
        )
        action_expr = case_when(
            [("reported IS NULL", "'kept'"), ("original IS NULL", "'inserted'")],
            otherwise="'updated'",
        )
        current = project(
            joined,
            KEY,
            action=action_expr,
            revision="revision",
            state="coalesce(reported, original)",
        )
        return current.select(KEY, "action", "revision", "state.*")

    def _stored_reports(self, last_number: int, after: int = 0) -> Iterator[DataFrame]:
        """Yield the reports from the releases that cover the merges in the range (`after`, `last_number`]."""
        while last_number > after:
            yield find_release(self._spark, self._reports, last_number).read("reports")
            last_number &= last_number - 1
