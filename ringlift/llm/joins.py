"""Join helpers for tables with skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ringlift.operators.frames import with_columns, project
from ringlift.operators.ordering import top_k
from ringlift.session import shuffle_partitions

# Maximum number of small, fixed-width keys to broadcast.
BROADCAST_KEYS = 1_000_000
# Keys with at most this many rows aren't worth salting.
HOT_ROWS = 256


def skew_join(
    rows: DataFrame,
    groups: DataFrame,
    key: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join `rows` to `groups`, which has one row per `key`, salting hot keys to reduce skew.

    Row counts come from the `members` column of `sizes` if given, otherwise of `groups`. The largest groups, at
    most one per shuffle partition, are salted. No other group can exceed the average partition size.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    hot_keys = top_k(
        (groups if sizes is None else sizes).filter(f"members > {HOT_ROWS}"),
        ["-members", key],
        num_partitions,
    )
    salts = broadcast(
        project(
            hot_keys,
            key,
            _salts=f"int(least(ceil(4 * members / {HOT_ROWS}), {num_partitions}))",
        )
    )
    salted = with_columns(
        rows.join(salts, key, "left"),
        _salt="IF(_salts IS NULL, 0, pmod(hash(*), _salts))",
    )
    replicated = with_columns(
        groups.join(salts, key, "left"),
        _salt="explode(sequence(0, coalesce(_salts, 1) - 1))",
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Count a materialized key table and add a broadcast hint if it is small, to avoid shuffling the texts."""
    return broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys
