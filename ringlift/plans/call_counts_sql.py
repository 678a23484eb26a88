"""DuckDB reference queries for `call_counts`."""

from ringlift.plans.inputs_sql import CURVE, LABELLED, parse_number

CONVERSION_CURVE = f"""
WITH {CURVE},
ranked AS (SELECT *, row_number() OVER (ORDER BY supported DESC, conversion_rate DESC, calls) AS place FROM curve)
SELECT * EXCLUDE (place), (CASE WHEN supported AND place <= 10 THEN place END)::INT AS top_position FROM ranked"""

CALL_BAND_SUMMARY = """
SELECT band_index, band, count(campaign) AS total, count(*) FILTER (y = 'yes') AS yes_count,
       100 * yes_count / nullif(total, 0) AS yes_pct
FROM (VALUES (0, '1 contact', 1, 1), (1, '2 contacts', 2, 2), (2, '3 contacts', 3, 3), (3, '4-5 contacts', 4, 5),
             (4, '6-10 contacts', 6, 10), (5, '11-20 contacts', 11, 20), (6, '21+ contacts', 21, 2147483647))
     bands(band_index, band, low, high)
LEFT JOIN contacts ON campaign BETWEEN low AND high GROUP BY band_index, band"""

CALL_COUNT_SUMMARY = f"""
WITH {CURVE},
found AS (
    SELECT (SELECT calls FROM peak) AS peak_calls, (SELECT conversion_rate FROM peak) AS peak_rate,
           (SELECT calls FROM half_peak) AS half_peak_calls,
           (SELECT min(calls) FROM curve WHERE supported AND 100 * yes_count < total) AS hard_stop_calls,
           count(campaign) AS converters, avg(campaign) AS mean_calls, median(campaign::DOUBLE) AS median_calls,
           min(campaign) AS min_calls, max(campaign) AS max_calls,
           (SELECT avg(label) FROM labelled WHERE campaign <= (SELECT calls FROM peak)) AS before_rate,
           (SELECT avg(label) FROM labelled WHERE campaign > (SELECT calls FROM peak)) AS after_rate
    FROM labelled WHERE label = 1)
SELECT *, (before_rate - after_rate) / nullif(before_rate, 0) AS relative_drop FROM found"""

PEAK_SIDES = f"""
WITH {CURVE},
sides AS (
    SELECT campaign <= (SELECT calls FROM peak) AS before_peak, count(*) AS total, sum(label)::BIGINT AS yes_count,
           avg(label) AS conversion_rate
    FROM labelled GROUP BY 1)
SELECT own.*, own.conversion_rate - other.conversion_rate AS rate_difference
FROM sides own LEFT JOIN sides other ON own.before_peak <> other.before_peak WHERE own.before_peak IS NOT NULL"""

REDUCTION_THRESHOLDS = f"""
WITH {CURVE}
SELECT reduction_pct, p.calls AS peak_calls, p.conversion_rate * (1 - reduction_pct / 100) AS target_rate,
       min(c.calls) AS first_below_calls, arg_min(c.conversion_rate, c.calls) AS rate_there,
       min(c.calls) - 1 AS stop_after
FROM (SELECT unnest([5, 15, 29, 36]) AS reduction_pct) LEFT JOIN peak p ON p.supported
LEFT JOIN curve c ON c.supported AND c.calls > p.calls
    AND 100 * c.yes_count * p.total < (100 - reduction_pct) * p.yes_count * c.total
GROUP BY reduction_pct, p.calls, p.conversion_rate"""

STOP_RULES_BY_LIST = f"""
WITH {LABELLED},
curves AS (
    SELECT list_id, campaign AS calls, count(*) AS size, sum(label) AS yes_count, size >= 10 AS supported
    FROM labelled WHERE list_id IS NOT NULL AND campaign IS NOT NULL GROUP BY list_id, campaign),
peaks AS (
    SELECT * FROM curves WHERE supported
    QUALIFY row_number() OVER (PARTITION BY list_id ORDER BY yes_count / size DESC, calls) = 1)
SELECT list_id, sum(c.size)::BIGINT AS total, (count(*) FILTER (c.supported))::INT AS supported_points,
       min(p.calls) AS peak_calls, min(p.yes_count / p.size) AS peak_rate,
       min(c.calls) FILTER (c.supported AND c.calls > p.calls AND 2 * c.yes_count * p.size < p.yes_count * c.size)
           AS half_peak_calls,
       min(c.calls) FILTER (c.supported AND 100 * c.yes_count < c.size) AS hard_stop_calls
FROM curves c LEFT JOIN peaks p USING (list_id) GROUP BY list_id"""

STOP_RULE_SAVINGS = f"""
WITH {LABELLED},
called AS (SELECT * FROM labelled WHERE campaign >= 1),
tried AS (SELECT campaign, label, unnest((SELECT list(DISTINCT campaign) FROM called)) AS call_limit FROM called)
SELECT call_limit, sum(least(campaign, call_limit))::BIGINT AS calls_made,
       (sum(campaign) - calls_made)::BIGINT AS calls_saved,
       count(*) FILTER (label = 1 AND campaign <= call_limit) AS subscribers_kept,
       subscribers_kept / nullif(sum(label), 0) AS kept_share,
       calls_made / nullif(subscribers_kept, 0) AS calls_per_subscriber
FROM tried GROUP BY call_limit"""

CALL_ADVICE = f"""
WITH {CURVE},
clients AS (
    SELECT prospect_id, trunc(given)::INT AS calls
    FROM (SELECT prospect_id, {parse_number('campaign')} AS given FROM prospects) WHERE given BETWEEN 0 AND 100),
compared AS (
    SELECT prospect_id, k.calls, p.calls AS peak_calls, coalesce(c.conversion_rate, 0) AS observed_rate,
           p.yes_count * coalesce(c.total, 1) AS whole, 100 * (whole - coalesce(c.yes_count, 0) * p.total) AS lost
    FROM clients k LEFT JOIN curve c USING (calls) JOIN peak p ON p.supported)
SELECT prospect_id, calls,
       1 / (1 + exp(-(SELECT sum(weight * CASE feature WHEN 'intercept' THEN 1 WHEN 'campaign' THEN calls END)
                      FROM scorecards WHERE model = 'calls'))) AS model_prob,
       observed_rate, calls <= peak_calls AS before_peak, if(whole = 0, 0, lost / whole) AS reduction_pct,
       CASE WHEN calls = peak_calls THEN 'optimal' WHEN lost <= 5 * whole THEN 'near_optimal'
            WHEN lost <= 15 * whole THEN 'high' WHEN calls < peak_calls THEN 'building'
            WHEN lost <= 29 * whole THEN 'not_recommended' WHEN lost <= 36 * whole THEN 'stop_soon'
            ELSE 'stop' END AS advice
FROM compared"""
