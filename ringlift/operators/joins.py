"""Skew-tolerant joins to per-file, per-batch or per-model lookup tables, where one key may cover most rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ringlift.functions.sql import group_key, is_in, quote
from ringlift.operators.frames import (
    aggregate,
    with_columns,
    project,
    with_scalar_columns,
)
from ringlift.session import checkpoint, shuffle_partitions

BROADCAST_BYTES = 32 << 20
_MIN_HOT_KEY_SHARE = 1e-4


class LookupTable:
    """A checkpointed lookup table with one row per `key`. `totals` holds the results of any `agg_exprs`.

    If its estimated size is at most `BROADCAST_BYTES`, the table is broadcast to avoid a shuffle. Otherwise, a salted
    join spreads the rows of hot keys across the shuffle partitions.
    """

    def __init__(self, lookup_df: DataFrame, key: str, *agg_exprs: str):
        self._facts = checkpoint(lookup_df)
        self._key = key
        size_expr = "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
        self._size, *self.totals = self._facts.selectExpr(size_expr, *agg_exprs).first()

    def attach_to(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join `rows` to the lookup table."""
        if self._size <= BROADCAST_BYTES:
            return rows.join(broadcast(self._facts), self._key, how)
        return _salted_join(rows, self._facts, self._key, how)


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `rows` to `lookup_df`, which has one row per `key`, using a broadcast or salted join to avoid skew."""
    return LookupTable(lookup_df, key).attach_to(rows, how)


def join_group_aggregates(
    rows: DataFrame, by: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Add group aggregates to every row. Unlike a window aggregate, this scales to groups of any size."""
    if not by:
        return with_scalar_columns(rows, aggregate(rows, [], **agg_exprs))
    keyed_df = with_columns(rows, _group=group_key(by))
    return join_lookup(
        keyed_df, aggregate(keyed_df, ["_group"], **agg_exprs), "_group"
    ).drop("_group")


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str
) -> DataFrame:
    num_salts = shuffle_partitions(rows.sparkSession)
    key_hash = f"xxhash64({quote(key)})"
    hot_keys_df = project(rows, key_hash=key_hash).freqItems(
        ["key_hash"], max(_MIN_HOT_KEY_SHARE, 0.5 / num_salts)
    )
    is_hot_key = is_in(key_hash, hot_keys_df.first()[0])
    salted_df = with_columns(
        rows,
        _salt=f"IF({is_hot_key}, int(pmod(xxhash64(string(struct(*))), {num_salts})), 0)",
    )
    replicated_df = with_columns(
        lookup_df, _salt=f"explode(sequence(0, IF({is_hot_key}, {num_salts - 1}, 0)))"
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )
