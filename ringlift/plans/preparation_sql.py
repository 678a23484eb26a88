"""DuckDB SQL equivalents of the `preparation` plans."""

from collections.abc import Sequence

from ringlift.layout import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from ringlift.plans.inputs_sql import (
    CURVE,
    IS_COMPLETE,
    LABELLED,
    unpivot_sql,
    null_if_missing,
    trimmed,
)


def _slots(table: str, columns: Sequence[str], first: int = 0) -> str:
    return f"""
cells AS ({unpivot_sql(table, columns)}),
slots AS (
    SELECT feature, value, (row_number() OVER (ORDER BY place, number, value) + {first - 1})::INT AS slot
    FROM cells GROUP BY place, feature, number, value)"""


def _scaled_cte(table: str) -> str:
    return f"""
scaled AS (
    SELECT contact_id, place, feature,
           if(min(number) OVER w = max(number) OVER w, 1, stddev_pop(number) OVER w) AS spread,
           (number - avg(number) OVER w) / spread AS z, number / spread AS s
    FROM ({unpivot_sql(table, NUMERIC_FEATURES)}) WINDOW w AS (PARTITION BY feature))"""


MODEL_TABLE_FLAGS = f"""
WITH {CURVE}
SELECT contact_id, label, CASE y WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS strict_label,
       (CASE WHEN age BETWEEN 18 AND 99 THEN least((age - 15) // 10, 6) END)::INT AS age_band,
       CASE WHEN campaign > 20 THEN 6 WHEN campaign > 10 THEN 5 WHEN campaign > 5 THEN 4 WHEN campaign > 3 THEN 3
            WHEN campaign > 0 THEN campaign - 1 END AS call_band,
       pdays IS DISTINCT FROM 999 AS contacted_before, campaign <= (SELECT calls FROM peak) AS before_peak,
       {IS_COMPLETE} AS complete
FROM labelled"""

CLASS_WEIGHTS = f"""
WITH {LABELLED}
SELECT contact_id, label,
       count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
FROM labelled"""

_SCALED_COLUMNS = ", ".join(
    f"min({prefix}) FILTER (feature = '{column}') AS {prefix}_{column}"
    for prefix in "zs"
    for column in NUMERIC_FEATURES
)

STANDARDIZED_NUMERICS = f"""
WITH {LABELLED}, {_scaled_cte('labelled')}
SELECT contact_id, {_SCALED_COLUMNS} FROM contacts LEFT JOIN scaled USING (contact_id) GROUP BY contact_id"""

_PROSPECT_CELLS = " UNION ALL ".join(
    f"SELECT prospect_id, '{column}' AS feature, {trimmed(null_if_missing(column))} AS value FROM prospects"
    for column in CATEGORICAL_FEATURES
)

PROSPECT_INDICATORS = f"""
WITH {LABELLED}, {_slots('labelled', CATEGORICAL_FEATURES)}
SELECT prospect_id, (SELECT count(*) FROM slots)::INT AS width,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS active_slots,
       (count(value) - count(slot))::INT AS unseen
FROM ({_PROSPECT_CELLS}) LEFT JOIN slots USING (feature, value) GROUP BY prospect_id"""

ALL_VALUE_INDICATORS = f"""
WITH {LABELLED}, {_slots('complete', FEATURES)}
SELECT contact_id, (SELECT count(*) FROM slots)::INT AS width, list(slot ORDER BY slot) AS active_slots
FROM cells JOIN slots USING (feature, value) GROUP BY contact_id"""

ASSEMBLED_FEATURES = f"""
WITH {LABELLED}, {_slots('complete', CATEGORICAL_FEATURES, first=9)}, {_scaled_cte('complete')}
SELECT contact_id, label, (SELECT 9 + count(*) FROM slots)::INT AS width,
       list(slot ORDER BY slot) AS slots, list(z ORDER BY slot) AS slot_values
FROM (SELECT contact_id, place AS slot, z FROM scaled
      UNION ALL SELECT contact_id, slot, 1 FROM cells JOIN slots USING (feature, value))
JOIN complete USING (contact_id) GROUP BY contact_id, label"""
