"""Deterministic random splits with exact sizes.

Rows are ordered by a seeded hash of their key, so the order doesn't depend on partitioning and a
retried task gives the same result. Instead of a global sort, two counting passes find the hash at
each target rank. The split is then a comparison with those constants, so the rows are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from ringlift.functions.sql import case_when, literal, is_in, quote
from ringlift.functions.values import to_exact_fraction, to_month_index
from ringlift.operators.frames import aggregate, with_columns, project
from ringlift.operators.ordering import running_totals
from ringlift.session import checkpoint

SEED = 42
TEST_FRACTION = 0.2

# Each pass counts at most 2 ** _BITS_PER_PASS hash ranges per stratum and target rank.
_BITS_PER_PASS = 11

Ranks = Callable[[Mapping[int, int]], Mapping[int, Sequence[int]]]


@dataclass
class _RankSearch:
    """Radix selection state for the hash at 1-based `rank` among a stratum's `size` hashes starting with `prefix`."""

    stratum: int
    rank: int
    prefix: int | None = None
    size: int = 0

    def narrow(self, ranges: Sequence[tuple[int, int]], new_bits: int) -> None:
        """Narrow the search to the range containing the rank, given sorted (extended prefix, size) pairs."""
        for prefix, size in ranges:
            if self.prefix is None or prefix >> new_bits == self.prefix:
                if self.rank <= size:
                    self.prefix, self.size = prefix, size
                    return
                self.rank -= size


def random_order_expr(key: str, seed: int, salt: str) -> str:
    """Return SQL for a pseudo-random bigint per row. Distinct bigint keys never collide; salts are independent."""
    return f"xxhash64({literal(seed)}, {literal(salt)}, {quote(key)})"


def _count_hash_ranges(
    hashes: DataFrame, shift: int
) -> dict[int, list[tuple[int, int]]]:
    counts = aggregate(
        project(hashes, "stratum", prefix=f"draw >> {shift}"),
        ["stratum", "prefix"],
        size="count(*)",
    )
    ranges = defaultdict(list)
    for stratum, prefix, size in sorted(counts.collect()):
        ranges[stratum].append((prefix, size))
    return ranges


def _resolve_rank_searches(
    hashes: DataFrame, searches: Collection[_RankSearch], shift: int
) -> None:
    """Resolve the remaining `shift` bits of each search in place, until its prefix is a full hash."""
    while searches and shift:
        few_candidates = all(search.size <= 1 << _BITS_PER_PASS for search in searches)
        new_bits = shift if few_candidates else min(shift, _BITS_PER_PASS)
        hashes = hashes.filter(
            is_in(f"(draw >> {shift})", sorted({search.prefix for search in searches}))
        )
        if not few_candidates:
            # Checkpoint the remaining candidates so the source table is scanned at most twice, regardless of size.
            hashes = checkpoint(hashes)
        shift -= new_bits
        ranges = _count_hash_ranges(hashes, shift)
        for search in searches:
            search.narrow(ranges[search.stratum], new_bits)


def _stratified_bucket_expr(
    frame: DataFrame, draw: str, stratum: str, get_cutoff_ranks: Ranks
) -> str:
    """Return SQL for a row's bucket index: the number of its stratum's cutoffs that precede it in hash order.

    `get_cutoff_ranks` takes the size of each stratum and returns the ranks after which to split it.
    """
    hashes = project(frame, stratum=stratum, draw=draw)
    ranges = _count_hash_ranges(hashes, 64 - _BITS_PER_PASS)
    ranks = get_cutoff_ranks(
        {
            label: sum(size for _, size in label_ranges)
            for label, label_ranges in ranges.items()
        }
    )
    searches = {
        (label, rank): _RankSearch(label, rank)
        for label in ranks
        for rank in ranks[label]
        if rank
    }
    for search in searches.values():
        search.narrow(ranges[search.stratum], _BITS_PER_PASS)
    _resolve_rank_searches(hashes, searches.values(), 64 - _BITS_PER_PASS)

    def above_cutoff_expr(label: int, rank: int) -> str:
        return f"int({draw} > {literal(searches[label, rank].prefix)})" if rank else "1"

    bucket_exprs = {
        label: " + ".join(above_cutoff_expr(label, rank) for rank in ranks[label])
        for label in ranks
    }
    return case_when(
        ((f"{stratum} = {label}", expr) for label, expr in bucket_exprs.items()),
        otherwise="int(NULL)",
    )


def _assign_split(
    frame: DataFrame, key: str, stratum: str, test_share: float, seed: int
) -> DataFrame:
    def allocate_test_sizes(sizes: Mapping[int, int]) -> dict[int, list[int]]:
        total = sum(sizes.values())
        test_size = math.ceil(total * to_exact_fraction(test_share))
        quotas = {label: test_size * size // total for label, size in sizes.items()}
        by_remainder = sorted(
            sizes, key=lambda label: -(test_size * sizes[label] % total)
        )
        rounded_up = by_remainder[: test_size - sum(quotas.values())]
        return {
            label: [quota + (label in rounded_up)] for label, quota in quotas.items()
        }

    bucket_expr = _stratified_bucket_expr(
        frame, random_order_expr(key, seed, "split"), stratum, allocate_test_sizes
    )
    return with_columns(frame, split=f"IF({bucket_expr} = 0, 'test', 'train')")


def random_split(
    frame: DataFrame, key: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add `split`: 'test' for exactly `test_share` of the rows, rounded up, else 'train'. `key` must be unique."""
    return _assign_split(frame, key, "0", test_share, seed)


def stratified_split(
    frame: DataFrame, key: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Split like `random_split`, allocating test rows between the two labels by the largest remainder method."""
    return _assign_split(frame, key, "label", test_share, seed)


def stratified_folds(
    frame: DataFrame, key: str, folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Add a 0-based `fold` column. Fold sizes differ by at most one, both within each label and overall."""

    def get_fold_boundaries(sizes: Mapping[int, int]) -> dict[int, list[int]]:
        boundaries, offset = {}, 0
        for label, size in sizes.items():
            # Assign remainder rows round-robin, continuing from the fold where the previous label stopped.
            fold_sizes = [
                size // folds + ((fold - offset) % folds < size % folds)
                for fold in range(folds)
            ]
            boundaries[label] = list(accumulate(fold_sizes))[:-1]
            offset += size
        return boundaries

    if folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")
    return with_columns(
        frame,
        fold=_stratified_bucket_expr(
            frame, random_order_expr(key, seed, "folds"), "label", get_fold_boundaries
        ),
    )


def time_split(
    frame: DataFrame, timestamp_col: str, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Add `split`: 'test' for the fewest trailing calendar months that cover at least `test_share` of the rows."""
    month = to_month_index(quote(timestamp_col))
    counts = aggregate(project(frame, period=month), ["period"], total="count(*)")
    numerator, denominator = to_exact_fraction(test_share).as_integer_ratio()
    candidate_months = running_totals(counts, ["-period"], rows="total").filter(
        f"rows_through * {denominator} >= rows_all * {numerator}"
    )
    first_test_month = candidate_months.selectExpr("max(period)").first()[0]
    return with_columns(
        frame, split=f"IF({month} >= {literal(first_test_month)}, 'test', 'train')"
    )


def training_rows(frame: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return frame.filter("split = 'train'")


def holdout_rows(frame: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return frame.filter("split = 'test'")
