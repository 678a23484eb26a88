"""DuckDB reference queries for the results of `feeds` after all input has been processed."""

from ringlift.plans.inputs_sql import PROSPECT_VALIDATION_ERRORS
from ringlift.plans.scoring_sql import BLENDED

_LATEST_REVISIONS = """
winners AS (
    SELECT * EXCLUDE (sent_at) FROM contact_feed
    QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY revision DESC) = 1)"""

MERGED_CONTACTS = f"""
WITH {_LATEST_REVISIONS}
SELECT contact_id, if(contact_id IN (SELECT contact_id FROM contacts), 'updated', 'inserted') AS action,
       * EXCLUDE (contact_id)
FROM winners
UNION ALL
SELECT contact_id, 'kept', NULL, * EXCLUDE (contact_id) FROM contacts ANTI JOIN winners USING (contact_id)"""

FEED_CONVERSION_CURVE = f"""
WITH {_LATEST_REVISIONS}
SELECT campaign AS calls, count(*) AS total, count(*) FILTER (y = 'yes') AS yes_count,
       yes_count / total AS conversion_rate,
       total >= 10 AND row_number() OVER (ORDER BY total >= 10 DESC, conversion_rate DESC, campaign) = 1 AS is_peak
FROM winners WHERE campaign IS NOT NULL GROUP BY campaign"""

DAILY_CONVERSION = """
SELECT called_at::DATE AS call_date, coalesce(contact, 'unknown') AS contact, count(*) AS reports,
       count(*) FILTER (y = 'yes') AS yes_count,
       count(*) FILTER (sent_at > called_at + INTERVAL 24 HOUR) AS late_reports, yes_count / reports AS conversion_rate
FROM (SELECT DISTINCT ON (contact_id, revision) * FROM contact_feed) GROUP BY 1, 2"""

BATCH_VERDICTS = f"""
WITH {PROSPECT_VALIDATION_ERRORS}
SELECT p.batch_id, count(DISTINCT p.prospect_id) AS total, count(f.feature) AS bad_cells,
       count(DISTINCT f.prospect_id) AS bad_rows, min(f.row_pos) + 2 AS first_bad_row, bad_cells = 0 AS accepted
FROM prospects p LEFT JOIN faults f ON p.prospect_id = f.prospect_id GROUP BY p.batch_id"""

SCORED_OR_QUARANTINED = f"""
WITH {BLENDED}, {PROSPECT_VALIDATION_ERRORS}
SELECT prospect_id, 0 AS bad_cells, call_prob, full_prob, q2_prob, combined_score,
       if(combined_score >= 0.4, 'yes', 'no') AS recommended
FROM blended ANTI JOIN faults USING (prospect_id) WHERE preset = 'top7'
UNION ALL BY NAME
SELECT prospect_id, count(*)::INT AS bad_cells FROM faults GROUP BY prospect_id"""
