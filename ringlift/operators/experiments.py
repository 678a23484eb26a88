"""Randomized A/B tests of two call targeting strategies.

Randomization uses seeded hashes of each row's experiment and key, so it is independent of labels and row order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ringlift.functions.sql import group_key, literal
from ringlift.functions.values import safe_divide
from ringlift.operators.frames import aggregate, with_columns, project
from ringlift.operators.ranking import CALL_CAPACITY, with_call_order
from ringlift.operators.splits import SEED, random_order_expr

CONTROL, TREATMENT = "control", "treatment"


def _with_random_hash(
    df: DataFrame, key: str, by: Sequence[str], seed: int, salt: str
) -> DataFrame:
    return with_columns(
        df, _draw=f"xxhash64({group_key(by)}, {random_order_expr(key, seed, salt)})"
    )


def assign_arms(
    df: DataFrame, key: str, by: Sequence[str] = (), seed: int = SEED
) -> DataFrame:
    """Add a random `arm`, splitting each experiment (`by` group) 50/50. Control gets any extra row."""
    ranked_df = with_call_order(
        _with_random_hash(df, key, by, seed, "arms"), ["_draw", key], by, capacity=0.5
    )
    return project(
        ranked_df,
        *df.columns,
        arm=f"IF(within_capacity, {literal(CONTROL)}, {literal(TREATMENT)})",
    )


def select_top_priority_calls(
    df: DataFrame,
    key: str,
    by: Sequence[str] = (),
    capacity: float = CALL_CAPACITY,
    seed: int = SEED,
) -> DataFrame:
    """Flag each arm's top `capacity` fraction by `priority`, rounded up, as `called`. Ties are broken randomly."""
    hashed_df = _with_random_hash(df, key, by, seed, "ties")
    ranked_df = with_call_order(
        hashed_df, ["-priority", "_draw", key], [*by, "arm"], capacity
    )
    return project(ranked_df, *df.columns, called="within_capacity")


def compare_arms(calls_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each arm's size, calls, conversions and conversion rate, and a two-proportion z-test, per experiment.

    `uplift` is the treatment rate minus the control rate, or null if either arm made no calls. `z_score` is also null
    if all calls had the same outcome.
    """
    agg_exprs = {}
    for arm in (CONTROL, TREATMENT):
        in_arm = f"arm = {literal(arm)}"
        calls = f"count_if({in_arm} AND called)"
        conversions = f"count_if({in_arm} AND called AND label = 1)"
        arm_metrics = {
            "size": f"count_if({in_arm})",
            "calls": calls,
            "subscribers": conversions,
            "rate": safe_divide(conversions, calls),
        }
        agg_exprs |= {f"{arm}_{name}": expr for name, expr in arm_metrics.items()}
    pooled_rate = safe_divide(
        "control_subscribers + treatment_subscribers", "control_calls + treatment_calls"
    )
    variance = f"{pooled_rate} * (1 - {pooled_rate}) * ({safe_divide('1', 'control_calls')} + {safe_divide('1', 'treatment_calls')})"
    uplift = "treatment_rate - control_rate"
    return with_columns(
        aggregate(calls_df, by, **agg_exprs),
        uplift=uplift,
        z_score=safe_divide(uplift, f"sqrt({variance})"),
    )
