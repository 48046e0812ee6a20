"""DuckDB SQL equivalents of the checks and audits, run over a dataset's tables."""

from quotemill.analytics.sql import DISBURSED_LOANS
from quotemill.feed import CHECK_IDS, RAW_FIELDS, STAGED_FIELDS
from quotemill.models import sql as model
from quotemill.plans import sql as plans

# Unpivot a table to one row per cell: the column name, the value as text, and the source row.
_CELLS = """(
FROM (SELECT COLUMNS(*)::text, whole_row FROM {} AS whole_row)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE whole_row))))"""

_MODEL_CELLS = " UNION ALL ".join(
    f"SELECT '{name}' AS model_name, column_name, cell FROM {_CELLS.format(query)}"
    for name, query in plans.INITIAL_BUILDS.items()
)
_MODEL_COLUMNS = " UNION ALL ".join(
    f"SELECT '{name}' AS model_name, column_name FROM (DESCRIBE FROM {query})"
    for name, query in plans.INITIAL_BUILDS.items()
)
CHECK_SUITE = f"""
WITH cells AS (SELECT *, count(*) AS n FROM ({_MODEL_CELLS}) GROUP BY ALL),
per_column AS (
    SELECT model_name, column_name, ifnull(sum(n) FILTER (cell IS NULL), 0) AS null_rows,
        count(cell) FILTER (n > 1) AS repeated
    FROM ({_MODEL_COLUMNS}) LEFT JOIN cells USING (model_name, column_name) GROUP BY ALL)
SELECT rule.*,
    (CASE check_kind WHEN 'not_null' THEN null_rows WHEN 'unique' THEN repeated END)::bigint
        AS failures,
    CASE WHEN failures IS NULL THEN 'ERROR' WHEN failures = 0 THEN 'PASS' ELSE 'FAIL' END AS outcome
FROM check_rules AS rule LEFT JOIN per_column
    ON per_column.model_name = rule.model_name AND column_name = lower(field_name)"""

_STAGING_CELLS_WITH_RULES = f"""check_rules JOIN {_CELLS.format("stored_quotes")}
    ON model_name = 'stg_loans' AND column_name = lower(field_name)"""

CHECK_UNIQUE_FAILURES = f"""
SELECT rule_id, cell AS failing_value, count(*) AS occurrences,
    count(DISTINCT ({", ".join(f"whole_row.{name}" for name in STAGED_FIELDS)})) AS versions
FROM {_STAGING_CELLS_WITH_RULES}
WHERE check_kind = 'unique' AND cell IS NOT NULL AND column_name IN (
    SELECT column_name FROM (DESCRIBE stored_quotes) WHERE column_type = 'VARCHAR')
GROUP BY ALL HAVING count(*) > 1"""

CHECK_NOT_NULL_FAILURES = f"""
SELECT rule_id, unnest(whole_row) FROM {_STAGING_CELLS_WITH_RULES}
WHERE check_kind = 'not_null' AND cell IS NULL"""

LOAD_AUDIT = f"""
WITH seen AS (
    SELECT *, load_timestamp > min(load_timestamp) OVER (PARTITION BY quote_ref) AS old_quote,
        load_timestamp > min(load_timestamp) OVER (PARTITION BY {", ".join(RAW_FIELDS)}) AS old_row
    FROM raw_quotes),
judged AS (
    SELECT *, bool_and(old_row) OVER (PARTITION BY load_timestamp, quote_ref) AS resent FROM seen)
SELECT load_timestamp, count(*) AS total_rows,
    count(*) FILTER (coalesce({", ".join(RAW_FIELDS)}) IS NULL) AS empty_rows,
    count(*) FILTER (quote_ref IS NULL) - empty_rows AS keyless_rows,
    count(DISTINCT quote_ref) FILTER (NOT old_quote) AS new_quotes,
    count(DISTINCT quote_ref) FILTER (resent) AS resent_quotes,
    count(DISTINCT quote_ref) FILTER (old_quote AND NOT resent) AS changed_quotes,
    count(quote_ref) - count(DISTINCT quote_ref) AS surplus_rows
FROM judged GROUP BY load_timestamp"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{name}' AS field_name, count(*) - count(cell) AS null_rows,
        count(cell) - count(given) AS marker_rows, count(given) AS value_rows,
        count(DISTINCT given) AS distinct_values, min(length(given))::int AS min_length,
        max(length(given))::int AS max_length, first(given ORDER BY n DESC, given) AS top_value,
        nullif(max(n), 0) AS top_rows
    FROM (
        SELECT {name} AS cell, nullif({name}, 'Null') AS given,
            count(given) OVER (PARTITION BY given) AS n
        FROM raw_quotes)""" for name in RAW_FIELDS
)

_WATERMARK = "(SELECT max(event_timestamp) FROM stored_quotes)"
WATERMARK_LOSSES = f"""
SELECT quote_ref, event_timestamp,
    CASE WHEN event_timestamp IS NULL THEN 'no_time' WHEN event_timestamp = {_WATERMARK} THEN 'tie'
        ELSE 'late' END AS reason,
    quote_ref IN (SELECT quote_ref FROM stored_quotes) AS known_quote,
    count(*) AS lost_rows, min(load_timestamp) AS first_load
FROM {plans.STAGE_QUOTES} AS staged ANTI JOIN stored_quotes AS held
    ON {" AND ".join(f"staged.{name} IS NOT DISTINCT FROM held.{name}" for name in STAGED_FIELDS)}
WHERE (event_timestamp > {_WATERMARK}) IS NOT TRUE
GROUP BY quote_ref, event_timestamp"""

INCREMENT_DRIFT = " UNION ALL ".join(
    f"""(
    WITH kept AS {incremental_sql}, rebuilt AS {rebuild_template.format(staging=plans.STAGE_QUOTES_INCREMENT)},
    differing AS (
        SELECT DISTINCT {key} AS key_value
        FROM ((FROM kept EXCEPT ALL FROM rebuilt) UNION ALL (FROM rebuilt EXCEPT ALL FROM kept))),
    counted AS (
        SELECT key_value,
            (SELECT count(*) FROM kept WHERE {key} IS NOT DISTINCT FROM key_value) AS ours,
            (SELECT count(*) FROM rebuilt WHERE {key} IS NOT DISTINCT FROM key_value) AS theirs
        FROM differing)
    SELECT '{name}' AS model_name, key_value,
        CASE WHEN ours = 0 THEN 'missing' WHEN theirs = 0 THEN 'stale' ELSE 'different' END
            AS finding,
        ours AS incremental_rows, theirs AS rebuilt_rows
    FROM counted)"""
    for name, key, incremental_sql, rebuild_template in (
        ("fact_quote", "quote_ref", plans.FACT_QUOTE_INCREMENT, model.QUOTES),
        (
            "dim_applications",
            "quote_ref",
            plans.DIM_APPLICATIONS_INCREMENT,
            model.APPLICATIONS,
        ),
        ("dim_customer", "customer_ref", plans.DIM_CUSTOMER_INCREMENT, model.CUSTOMERS),
    )
)

UNEXPECTED_VALUES = f"""
WITH accepted (field_name, code) AS (
    SELECT 'brand', unnest(['Amber', 'Cobalt'])
    UNION ALL SELECT 'loan_type', unnest(['New', 'TopUp', 'Repeat'])
    UNION ALL SELECT 'status', unnest(['Null', 'Fail', 'Refer', 'Pass', 'Disbursed', 'Cancelled'])),
found AS (
    SELECT column_name AS field_name, cell AS found_value, count(*) AS row_count,
        min(whole_row.load_timestamp) AS first_load, max(whole_row.load_timestamp) AS last_load
    FROM {_CELLS.format("stored_quotes")}
    WHERE column_name IN (SELECT field_name FROM accepted) AND cell IS NOT NULL GROUP BY ALL)
SELECT found.*, code AS suggestion
FROM found LEFT JOIN accepted
    ON accepted.field_name = found.field_name AND lower(code) = lower(replace(found_value, ' ', ''))
WHERE code IS DISTINCT FROM found_value"""

PREVIOUS_LOAN_INTEGRITY = """
WITH top_ups AS (
    SELECT DISTINCT quote_ref, customer_ref, previous_loan_ref, event_timestamp FROM stored_quotes
    WHERE previous_loan_ref IS NOT NULL OR loan_type = 'TopUp')
SELECT t.*, CASE
    WHEN t.previous_loan_ref IS NULL THEN 'no_reference'
    WHEN count(s.loan_ref) = 0 THEN 'unknown_loan'
    WHEN count(*) FILTER (s.status = 'Disbursed') = 0 THEN 'not_disbursed'
    WHEN count(*) FILTER (s.status = 'Disbursed' AND s.customer_ref = t.customer_ref) = 0
        THEN 'other_customer'
    WHEN t.event_timestamp <= min(s.event_timestamp)
        FILTER (s.status = 'Disbursed' AND s.customer_ref = t.customer_ref) THEN 'not_earlier'
    END AS problem
FROM top_ups AS t LEFT JOIN stored_quotes AS s ON s.loan_ref = t.previous_loan_ref
GROUP BY t.quote_ref, t.customer_ref, t.previous_loan_ref, t.event_timestamp
HAVING problem IS NOT NULL"""

SHARED_REFERENCE_CONFLICTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS field_name, {name}::text AS ref_value, count(DISTINCT {owner}) AS owners,
        min({owner}) AS least_owner, max({owner}) AS greatest_owner
    FROM stored_quotes WHERE {name} IS NOT NULL GROUP BY {name} HAVING owners > 1"""
    for name, owner in (
        ("application_ref", "customer_ref"),
        ("loan_ref", "application_ref"),
        *((name, "quote_ref") for name in CHECK_IDS),
    )
)

LOAN_TYPE_AUDIT = f"""
SELECT loan_ref, customer_ref, loan_type, started_at,
    rank() OVER (PARTITION BY customer_ref ORDER BY started_at) - 1 AS earlier_loans
FROM {DISBURSED_LOANS} WHERE customer_ref IS NOT NULL
QUALIFY (loan_type = 'New' AND earlier_loans > 0)
    OR (loan_type IN ('TopUp', 'Repeat') AND earlier_loans = 0)"""

CHECK_ID_GAPS = " UNION ALL ".join(
    f"""SELECT '{name}' AS field_name, lower + 1 AS gap_start, higher - 1 AS gap_end, seen_before,
        seen_after
    FROM (
        SELECT lag({name}) OVER w AS lower, {name} AS higher,
            lag(max(event_timestamp)) OVER w AS seen_before, min(event_timestamp) AS seen_after
        FROM stored_quotes GROUP BY {name} WINDOW w AS (ORDER BY {name}))
    WHERE higher::hugeint - lower > 1"""
    for name in CHECK_IDS
)

DAILY_VOLUME_ANOMALIES = """
WITH volumes AS (
    SELECT brand, event_timestamp::date AS event_day, count(DISTINCT quote_ref) AS n
    FROM stored_quotes WHERE brand IN ('Amber', 'Cobalt') GROUP BY ALL),
calendar AS (
    SELECT brand,
        unnest(generate_series(min(event_day), max(event_day), INTERVAL 1 DAY))::date AS event_day
    FROM volumes GROUP BY brand)
SELECT brand, event_day, ifnull(n, 0) AS quotes,
    if(count(*) OVER w = 8, median(quotes) OVER w, NULL) AS usual_quotes,
    CASE WHEN usual_quotes IS NULL THEN NULL WHEN quotes > 2 * usual_quotes THEN 'high'
        WHEN quotes < usual_quotes / 2 THEN 'low' ELSE 'normal' END AS finding
FROM calendar LEFT JOIN volumes USING (brand, event_day)
WINDOW w AS (
    PARTITION BY brand, dayofweek(event_day) ORDER BY event_day
    ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)"""

CHECK_RELATIONSHIPS = f"""
WITH fact_quote AS {plans.FACT_QUOTE_INCREMENT},
    dim_applications AS {plans.DIM_APPLICATIONS_INCREMENT},
    dim_customer AS {plans.DIM_CUSTOMER_INCREMENT}
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS model_name, '{key}' AS field_name, '{related}' AS related_model,
        (SELECT count(DISTINCT {key}) FROM {name}) AS checked_keys,
        count(DISTINCT {key}) AS orphaned_keys, count({key}) AS orphaned_rows,
        min({key}) AS example, if(orphaned_keys = 0, 'PASS', 'FAIL') AS outcome
    FROM {name} ANTI JOIN {related} USING ({key})"""
    for name, key, related in (
        ("dim_applications", "quote_ref", "fact_quote"),
        ("fact_quote", "customer_ref", "dim_customer"),
        ("dim_customer", "customer_ref", "fact_quote"),
    )
)

LOAD_FRESHNESS = f"""
WITH timed AS (
    SELECT load_timestamp, load_timestamp::date AS load_day, quote_ref,
        if(quote_ref IS NOT NULL, {model.EVENT_TIME}, NULL) AS happened
    FROM raw_quotes),
calendar AS (
    SELECT unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY))::date AS load_day
    FROM timed),
days AS (
    SELECT load_day, count(DISTINCT load_timestamp) AS loads, count(quote_ref) AS keyed_rows,
        count(*) FILTER (happened > load_timestamp) AS future_rows,
        max(happened) FILTER (happened <= load_timestamp) AS newest_event
    FROM calendar LEFT JOIN timed USING (load_day) GROUP BY load_day)
SELECT *, CASE WHEN loads = 0 THEN 'missing'
    WHEN newest_event > (
        SELECT ifnull(max(newest_event), '-infinity') FROM days AS earlier
        WHERE earlier.load_day < days.load_day) THEN 'fresh'
    ELSE 'stale' END AS finding
FROM days"""
