"""DuckDB SQL equivalents of the `scoring` plans that do not require model fitting."""

from ringlift.layout import CATEGORICAL_FEATURES, FEATURES
from ringlift.plans.inputs_sql import (
    CURVE,
    PROSPECT_VALIDATION_ERRORS,
    has_value,
    parse_number,
    null_if_missing,
    trimmed,
)


def _default_value_sql(feature: str) -> str:
    from_clause = f"FROM contacts WHERE {has_value(feature)}"
    if feature in CATEGORICAL_FEATURES:
        return f"(SELECT {feature} {from_clause} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
    return f"(SELECT median({feature}::DOUBLE) {from_clause})"


def _impute_sql(feature: str) -> str:
    value_expr = (
        trimmed(null_if_missing(f"p.{feature}"))
        if feature in CATEGORICAL_FEATURES
        else parse_number(f"p.{feature}")
    )
    return f"coalesce({value_expr}, {_default_value_sql(feature)}) AS {feature}"


def _probability(model_expr: str, campaign_expr: str) -> str:
    feature_exprs = {
        name: f"({name} = category)::DOUBLE" if name in CATEGORICAL_FEATURES else name
        for name in FEATURES
    }
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {expr}"
        for name, expr in (feature_exprs | {"campaign": campaign_expr}).items()
    )
    log_odds = f"sum(weight * CASE feature WHEN 'intercept' THEN 1 {when_clauses} END) FILTER (model = {model_expr})"
    return f"1 / (1 + exp(-{log_odds}))"


_IMPUTED = f"""
typed AS (SELECT prospect_id, {', '.join(map(_impute_sql, FEATURES))} FROM prospects p),
filled AS (SELECT *, trunc(if(trunc(campaign) < 0, {_default_value_sql('campaign')}, campaign)) AS whole_calls FROM typed)"""

BLENDED = f"""{_IMPUTED},
blended AS (
    SELECT prospect_id, preset, whole_calls, {_probability("'calls'", 'whole_calls')} AS call_prob,
           {_probability('preset', 'campaign')} AS full_prob, {_probability("'all19'", 'whole_calls')} AS q2_prob,
           0.15 * call_prob + 0.50 * full_prob + 0.35 * q2_prob AS combined_score
    FROM (SELECT *, unnest(['top7', 'top12']) AS preset FROM filled)
    JOIN scorecards ON model IN ('calls', preset, 'all19') GROUP BY prospect_id, preset, whole_calls)"""

_VALID_PROSPECTS = f"""{BLENDED}, {PROSPECT_VALIDATION_ERRORS},
clean AS (
    SELECT * FROM prospects JOIN blended USING (prospect_id)
    WHERE preset = 'top7' AND batch_id NOT IN (SELECT batch_id FROM faults))"""

FILLED_PROSPECTS = f"""
WITH {_IMPUTED}
SELECT * EXCLUDE (whole_calls),
       coalesce(TRY_CAST(whole_calls AS BIGINT), trunc({_default_value_sql('campaign')})::BIGINT) AS call_count
FROM filled"""

BLENDED_SCORES = f"""
WITH {BLENDED}
SELECT * EXCLUDE (whole_calls), call_prob >= if(preset = 'top7', 0.1, 0.5) AS call_yes,
       full_prob >= if(preset = 'top7', 0.4, 0.2) AS full_yes, q2_prob >= 0.5 AS q2_yes,
       combined_score >= if(preset = 'top7', 0.4, 0.2) AS recommended
FROM blended"""

SCORED_BATCHES = f"""
WITH {_VALID_PROSPECTS}
SELECT if(combined_score >= 0.4, 'yes', 'no') AS recommended, prospect_id, batch_id, row_pos,
       {', '.join(f"nullif({column}, '') AS {column}" for column in (*FEATURES, 'note'))},
       call_prob, full_prob, q2_prob, combined_score
FROM clean"""

RANKED_CALL_LIST = f"""
WITH {CURVE}, {_VALID_PROSPECTS}
SELECT prospect_id, whole_calls::INT AS calls, combined_score,
       row_number() OVER (ORDER BY round(combined_score, 9) DESC, prospect_id) AS call_order,
       call_order <= ceil(count(*) OVER () / 5) AS within_capacity
FROM clean WHERE coalesce(whole_calls < (SELECT calls FROM half_peak), true)"""
