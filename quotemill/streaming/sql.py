"""Batch DuckDB queries that compute each streaming job's expected final output for a dataset."""

from quotemill.feed import RAW_FIELDS
from quotemill.models.sql import CUSTOMERS
from quotemill.plans.sql import STAGE_QUOTES

STREAM_STAGE_QUOTES = f"SELECT DISTINCT * EXCLUDE (load_timestamp) FROM {STAGE_QUOTES}"

STREAM_DIM_CUSTOMER = f"""
FROM {CUSTOMERS.format(staging=f"(FROM stored_quotes UNION ALL FROM {STAGE_QUOTES})")}
WHERE customer_ref IS NOT NULL"""

STREAM_UNIQUE_CHECK = f"""
SELECT quote_ref, count(*) AS occurrences,
    count(DISTINCT ({", ".join(RAW_FIELDS)})) > 1 AS conflicting,
    min(load_timestamp) AS first_load, max(load_timestamp) AS last_load
FROM raw_quotes WHERE quote_ref IS NOT NULL GROUP BY quote_ref HAVING count(*) > 1"""

STREAM_HOURLY_VOLUMES = """
WITH events AS (
    SELECT DISTINCT quote_ref, event_timestamp, brand, application_ref, loan_ref, status,
        loan_value, status = 'Disbursed' AND loan_ref IS NOT NULL AS paid
    FROM stored_quotes WHERE event_timestamp IS NOT NULL)
SELECT date_trunc('hour', event_timestamp) AS hour_start, brand, count(*) AS quote_events,
    count(application_ref) AS application_events, count(*) FILTER (paid) AS disbursals,
    ifnull(sum(loan_value) FILTER (paid), 0)::bigint AS disbursed_value
FROM events GROUP BY ALL"""

STREAM_PASS_TO_DISBURSAL = """
SELECT DISTINCT application_ref, pass.quote_ref AS pass_quote_ref,
    pass.event_timestamp AS passed_at, payout.quote_ref AS payout_quote_ref,
    payout.event_timestamp AS paid_at
FROM stored_quotes AS pass JOIN stored_quotes AS payout USING (application_ref)
WHERE pass.status = 'Pass' AND payout.status = 'Disbursed'
    AND paid_at BETWEEN passed_at AND passed_at + INTERVAL 168 HOUR"""

STREAM_STALLED_APPLICATIONS = """
FROM (
    SELECT DISTINCT ON (application_ref) application_ref, customer_ref, quote_ref, status,
        event_timestamp AS waiting_since
    FROM stored_quotes WHERE application_ref IS NOT NULL
    ORDER BY event_timestamp DESC, quote_ref DESC, load_timestamp DESC, status DESC,
        customer_ref DESC)
WHERE status IN ('Pass', 'Refer')
    AND waiting_since + INTERVAL 336 HOUR < (SELECT max(event_timestamp) FROM stored_quotes)"""

STREAM_QUOTE_SESSIONS = """
WITH pauses AS (
    SELECT *, event_timestamp > INTERVAL 30 MINUTE
        + lag(event_timestamp) OVER (PARTITION BY customer_ref ORDER BY event_timestamp) AS paused
    FROM stored_quotes WHERE customer_ref IS NOT NULL AND event_timestamp IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY customer_ref ORDER BY event_timestamp)
        AS session_no
    FROM pauses)
SELECT customer_ref, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
    count(DISTINCT quote_ref) AS quotes, count(DISTINCT brand) AS brands,
    count(application_ref) > 0 AS applied
FROM numbered GROUP BY customer_ref, session_no"""
