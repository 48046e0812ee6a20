"""Reference DuckDB SQL queries that define each report's expected output for a dataset."""

from quotemill.feed import CHECK_COLUMNS
from quotemill.models.sql import APPLICATION_STATES
from quotemill.plans.sql import DIM_APPLICATIONS, DIM_CUSTOMER, FACT_QUOTE

DISBURSED_LOANS = """(
SELECT loan_ref, min(event_timestamp) AS started_at, min(customer_ref) AS customer_ref,
    min(brand) AS brand, min(loan_type) AS loan_type, min(loan_value) AS loan_value,
    min(loan_term) AS loan_term, date_trunc('month', started_at)::date AS start_month
FROM stored_quotes
WHERE status = 'Disbursed' AND loan_ref IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY loan_ref)"""

_DECISION_FILTER = "application_ref IS NOT NULL AND status IN ('Pass', 'Refer', 'Fail')"
_LATEST_DETAILS_ORDER = """event_timestamp DESC, quote_ref DESC, load_timestamp DESC, income DESC,
    mortgage DESC, bills DESC, postcode DESC, phone_number DESC"""

QUOTE_FUNNEL = """
SELECT date_trunc('month', event_timestamp)::date AS event_month, brand, loan_type,
    count(DISTINCT quote_ref) AS quotes, count(DISTINCT customer_ref) AS customers,
    count(DISTINCT application_ref) AS applications,
    count(DISTINCT application_ref) FILTER (status = 'Pass') AS passed,
    count(DISTINCT application_ref)
        FILTER (status = 'Disbursed' AND loan_ref IS NOT NULL) AS disbursed,
    applications / quotes AS application_rate, disbursed / nullif(applications, 0) AS disbursal_rate
FROM stored_quotes GROUP BY event_month, brand, loan_type"""

APPLICATION_OUTCOMES = """
FROM (
    SELECT DISTINCT ON (application_ref) application_ref, customer_ref, brand,
        status AS final_status
    FROM stored_quotes
    ORDER BY event_timestamp DESC, quote_ref DESC, load_timestamp DESC, status DESC,
        customer_ref DESC, brand DESC)
JOIN (
    SELECT application_ref, min(event_timestamp) AS opened_at,
        max(event_timestamp) AS last_event_at,
        min(event_timestamp) FILTER (status = 'Pass') AS first_pass_at,
        min(event_timestamp) FILTER (status = 'Disbursed') AS first_disbursed_at,
        count(DISTINCT quote_ref) AS quotes,
        count(DISTINCT quote_ref) FILTER (status = 'Refer') AS referrals,
        count(DISTINCT loan_ref) AS loans
    FROM stored_quotes GROUP BY application_ref) USING (application_ref)"""

STATUS_TRANSITIONS = """
WITH entries AS (
    SELECT DISTINCT application_ref, event_timestamp, quote_ref, status FROM stored_quotes),
steps AS (
    SELECT lag(status) OVER w AS from_status, status AS to_status,
        epoch_us(event_timestamp) - lag(epoch_us(event_timestamp)) OVER w AS micros
    FROM entries WHERE COLUMNS(*) IS NOT NULL
    WINDOW w AS (PARTITION BY application_ref ORDER BY event_timestamp, quote_ref, status))
SELECT from_status, to_status, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share,
    avg(micros) / 6e7 AS mean_minutes
FROM steps WHERE from_status IS NOT NULL GROUP BY from_status, to_status"""

TIME_TO_DISBURSAL = """
WITH waits AS (
    SELECT min(brand) FILTER (status = 'Disbursed') AS brand,
        min(event_timestamp) FILTER (status = 'Disbursed') AS paid_at,
        (epoch_us(paid_at) - epoch_us(min(event_timestamp))) / 3.6e9 AS hours
    FROM stored_quotes WHERE application_ref IS NOT NULL AND event_timestamp IS NOT NULL
    GROUP BY application_ref)
SELECT brand, date_trunc('month', paid_at)::date AS paid_month, count(*) AS applications,
    quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours,
    max(hours) AS max_hours
FROM waits WHERE paid_at IS NOT NULL GROUP BY ALL"""

DECISIONS_BY_CHECK_RESULT = f"""
SELECT brand, income_check, mortgage_check, bills_check, count(*) AS decisions,
    count(*) FILTER (status = 'Pass') AS passed, count(*) FILTER (status = 'Refer') AS referred,
    count(*) FILTER (status = 'Fail') AS failed, passed / decisions AS pass_rate,
    decisions / sum(decisions) OVER (PARTITION BY brand) AS brand_share
FROM (
    SELECT DISTINCT quote_ref, brand, income_check, mortgage_check, bills_check, status
    FROM stored_quotes WHERE {_DECISION_FILTER})
GROUP BY brand, income_check, mortgage_check, bills_check"""

AFFORDABILITY_BANDS = f"""
WITH decisions AS (
    SELECT DISTINCT quote_ref, status, loan_value, income, loan_value::double / income AS ratio
    FROM stored_quotes WHERE {_DECISION_FILTER} AND loan_value > 0 AND income > 0)
SELECT band, count(*) AS decisions, min(ratio) AS min_ratio, max(ratio) AS max_ratio,
    avg((status = 'Pass')::int) AS pass_rate
FROM (
    SELECT *, (1 + 10 * (rank() OVER (ORDER BY ratio) - 1) // count(*) OVER ())::int AS band
    FROM decisions)
GROUP BY band"""

INCOME_RESTATEMENTS = """
SELECT *, lag(quote_ref) OVER w AS earlier_quote_ref, lag(status) OVER w AS earlier_status,
    lag(income) OVER w AS earlier_income
FROM (
    SELECT DISTINCT application_ref, event_timestamp, quote_ref, status, income FROM stored_quotes)
WHERE COLUMNS(*) IS NOT NULL
WINDOW w AS (PARTITION BY application_ref ORDER BY event_timestamp, quote_ref, status, income)
QUALIFY earlier_quote_ref != quote_ref AND earlier_status IN ('Fail', 'Refer')
    AND earlier_income < income"""

APPLICATION_SOURCE_QUOTE = """
WITH opened AS (
    SELECT application_ref, customer_ref, brand, min(event_timestamp) AS opened_at
    FROM stored_quotes GROUP BY ALL),
plain AS (
    SELECT DISTINCT ON (customer_ref, brand, event_timestamp) * FROM stored_quotes
    WHERE application_ref IS NULL ORDER BY quote_ref DESC, loan_value DESC)
SELECT o.*, p.quote_ref AS source_quote_ref, p.event_timestamp AS quoted_at,
    p.loan_value AS quoted_value
FROM (FROM opened WHERE COLUMNS(*) IS NOT NULL) AS o
ASOF LEFT JOIN plain AS p
    ON o.customer_ref = p.customer_ref AND o.brand = p.brand AND o.opened_at >= p.event_timestamp"""

CUSTOMER_BRAND_SUMMARY = """
SELECT customer_ref, brand, count(DISTINCT quote_ref) AS quotes,
    count(DISTINCT application_ref) AS applications,
    count(DISTINCT loan_ref) FILTER (status = 'Disbursed') AS disbursed_loans,
    first(application_ref ORDER BY event_timestamp, quote_ref, application_ref)
        FILTER (application_ref IS NOT NULL) AS first_application_ref,
    first(loan_ref ORDER BY event_timestamp, quote_ref, loan_ref)
        FILTER (loan_ref IS NOT NULL) AS first_loan_ref
FROM stored_quotes WHERE customer_ref IS NOT NULL AND brand IS NOT NULL GROUP BY ALL"""

CUSTOMER_HISTORY = f"""
WITH stated AS (
    SELECT DISTINCT ON (customer_ref, event_timestamp) *,
        to_json((income, mortgage, bills, postcode, phone_number))::text AS details
    FROM stored_quotes WHERE customer_ref IS NOT NULL AND event_timestamp IS NOT NULL
    ORDER BY {_LATEST_DETAILS_ORDER}),
changes AS (
    FROM stated QUALIFY details IS DISTINCT FROM
        lag(details) OVER (PARTITION BY customer_ref ORDER BY event_timestamp))
SELECT customer_ref, row_number() OVER w AS version_no, income, mortgage, bills, postcode,
    phone_number, event_timestamp AS valid_from, lead(event_timestamp) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY customer_ref ORDER BY event_timestamp)"""

CUSTOMERS_AS_OF = f"""
WITH known AS (
    FROM stored_quotes
    JOIN (SELECT unnest(['2023-01-01', '2024-01-01', '2025-01-01'])::date AS report_date)
        ON load_timestamp < report_date)
FROM (
    SELECT DISTINCT ON (report_date, customer_ref) report_date, customer_ref, income, mortgage,
        bills, postcode, phone_number
    FROM known ORDER BY {_LATEST_DETAILS_ORDER})
JOIN (
    SELECT report_date, customer_ref, count(DISTINCT application_ref) AS applications,
        count(DISTINCT loan_ref) FILTER (status = 'Disbursed') AS disbursed_loans
    FROM known GROUP BY ALL) USING (report_date, customer_ref)"""

QUOTE_VELOCITY = """
SELECT *, count(*) OVER (w RANGE 86_399_999_999 PRECEDING) AS quotes_1d,
    count(*) OVER (w RANGE 2_591_999_999_999 PRECEDING) AS quotes_30d,
    max(event_timestamp) OVER (w RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_at
FROM (SELECT DISTINCT customer_ref, quote_ref, event_timestamp FROM stored_quotes)
WHERE COLUMNS(*) IS NOT NULL
WINDOW w AS (PARTITION BY customer_ref ORDER BY epoch_us(event_timestamp))"""

LENDING_ROLLUP = f"""
SELECT CASE grouping(brand, loan_type, start_month) WHEN 0 THEN 'month' WHEN 1 THEN 'type'
        WHEN 3 THEN 'brand' ELSE 'total' END AS grain,
    brand, loan_type, start_month, count(*) AS loans, count(DISTINCT customer_ref) AS borrowers,
    sum(loan_value)::bigint AS total_value, avg(loan_term) AS mean_term
FROM {DISBURSED_LOANS} GROUP BY ROLLUP (brand, loan_type, start_month) HAVING count(*) > 0"""

RUNNING_LOANS_BY_MONTH = f"""
WITH loans AS {DISBURSED_LOANS},
months AS (
    SELECT unnest(generate_series(min(start_month), max(start_month), INTERVAL 1 MONTH))::date
        AS book_month
    FROM loans),
running AS (
    SELECT *, date_diff('month', start_month, book_month) + 1 AS month_no
    FROM loans JOIN months ON book_month >= start_month)
SELECT brand, book_month, count(*) AS running_loans,
    sum(ifnull(loan_value, 0))::bigint AS running_value,
    count(*) FILTER (month_no = 1) AS starting_loans,
    count(*) FILTER (month_no = loan_term) AS ending_loans
FROM running WHERE month_no <= loan_term GROUP BY ALL"""

CONCURRENT_LOANS = f"""
WITH loans AS (FROM {DISBURSED_LOANS} WHERE customer_ref IS NOT NULL)
SELECT loan.loan_ref, loan.customer_ref, loan.started_at, count(other.loan_ref) AS open_loans,
    sum(ifnull(other.loan_value, 0))::bigint AS open_value
FROM loans AS loan LEFT JOIN loans AS other
    ON other.customer_ref = loan.customer_ref AND other.started_at < loan.started_at
    AND date_diff('month', other.start_month, loan.start_month) < other.loan_term
GROUP BY ALL"""

BRAND_SWITCHING = f"""
WITH moves AS (
    SELECT customer_ref, lag(brand) OVER w AS from_brand, brand AS to_brand,
        epoch_us(started_at) - lag(epoch_us(started_at)) OVER w AS micros
    FROM {DISBURSED_LOANS} WHERE customer_ref IS NOT NULL AND brand IS NOT NULL
    WINDOW w AS (PARTITION BY customer_ref ORDER BY started_at, loan_ref))
SELECT from_brand, to_brand, count(*) AS moves, count(DISTINCT customer_ref) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY from_brand) AS share,
    avg(micros) / 8.64e10 AS mean_days
FROM moves WHERE from_brand IS NOT NULL GROUP BY from_brand, to_brand"""

REPEAT_BORROWING_COHORTS = f"""
WITH borrowers AS (
    SELECT list(start_month ORDER BY started_at, loan_ref) AS months
    FROM {DISBURSED_LOANS} WHERE customer_ref IS NOT NULL GROUP BY customer_ref),
counts AS (
    SELECT months[1] AS cohort_month, date_diff('month', months[1], months[2])::int AS months_after,
        count(*) AS customers
    FROM borrowers GROUP BY ALL)
SELECT *, (sum(customers) OVER w)::bigint AS cohort_size,
    if(months_after IS NULL, NULL, sum(customers) OVER (w ORDER BY months_after) / cohort_size)
        AS returned_share
FROM counts WINDOW w AS (PARTITION BY cohort_month)"""

TOP_BORROWERS_BY_AREA = f"""
WITH borrowers AS (
    SELECT if(regexp_matches(postcode, '^[A-Za-z][A-Za-z]?[0-9]'),
            upper(regexp_extract(postcode, '^[A-Za-z]+')), 'unknown') AS area,
        customer_ref, count(*) AS loans, sum(ifnull(loan_value, 0))::bigint AS borrowed
    FROM {DISBURSED_LOANS} JOIN {DIM_CUSTOMER} USING (customer_ref) GROUP BY ALL)
SELECT area, (row_number() OVER (w ORDER BY borrowed DESC, customer_ref))::int AS place,
    customer_ref, loans, borrowed, (sum(borrowed) OVER w)::bigint AS area_borrowed
FROM borrowers WINDOW w AS (PARTITION BY area) QUALIFY place <= 10"""

_NORMALIZED_PHONE = "regexp_replace(phone_number, '[^0-9]', '', 'g') AS phone"
_VALID_PHONE_FILTER = "length(phone) >= 7 AND trim(phone, '0') != ''"

DUPLICATE_CUSTOMER_PAIRS = f"""
WITH people AS (
    SELECT customer_ref, {_NORMALIZED_PHONE},
        translate(postcode, 'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code
    FROM {DIM_CUSTOMER} WHERE {_VALID_PHONE_FILTER} AND code != '')
SELECT a.customer_ref AS customer_a, b.customer_ref AS customer_b, a.code AS postcode,
    CASE WHEN length(a.phone) = length(b.phone) THEN hamming(a.phone, b.phone)::int END
        AS digits_differing
FROM people AS a JOIN people AS b ON a.code = b.code AND a.customer_ref < b.customer_ref
WHERE digits_differing <= 1"""

LINKED_CUSTOMER_GROUPS = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_ref, {_NORMALIZED_PHONE} FROM stored_quotes
    WHERE customer_ref IS NOT NULL AND {_VALID_PHONE_FILTER}),
reached AS (
    SELECT customer_ref, customer_ref AS other FROM stored_quotes WHERE customer_ref IS NOT NULL
    UNION
    SELECT reached.customer_ref, b.customer_ref
    FROM reached JOIN uses AS a ON a.customer_ref = other JOIN uses AS b USING (phone))
SELECT customer_ref, min(other) AS group_ref, count(DISTINCT other) AS group_size
FROM reached GROUP BY customer_ref"""

LOAN_SERIES_ROOTS = """(
WITH RECURSIVE loans AS (
    SELECT loan_ref, min(previous_loan_ref) AS parent_ref FROM stored_quotes
    WHERE loan_ref IS NOT NULL GROUP BY loan_ref),
walks AS (
    SELECT loan_ref, [loan_ref] AS path FROM loans
    UNION ALL
    SELECT walks.loan_ref, list_append(path, parent_ref)
    FROM walks JOIN loans ON loans.loan_ref = path[-1]
    WHERE NOT list_contains(path, parent_ref)),
ends AS (
    SELECT walk.loan_ref, path, CASE WHEN reached.loan_ref IS NULL THEN 'dangling'
        WHEN reached.parent_ref IS NULL THEN 'complete' ELSE 'cycle' END AS outcome
    FROM (SELECT loan_ref, arg_max(path, len(path)) AS path FROM walks GROUP BY loan_ref) AS walk
    LEFT JOIN loans AS reached ON reached.loan_ref = path[-1])
SELECT loan_ref, parent_ref, if(outcome = 'cycle', NULL, path[-1]) AS first_loan_ref,
    if(outcome = 'cycle', NULL, len(path) - 1)::int AS depth, outcome
FROM loans JOIN ends USING (loan_ref))"""

APPLICATION_AGG_TRUE_SERIES = f"""
SELECT quote_ref, application_ref, customer_ref, brand, loan_type, status, previous_loan_ref,
    if(root.loan_ref IS NULL, coalesce(previous_loan_ref, state.loan_ref), first_loan_ref)
        AS first_loan_ref_in_series,
    {", ".join(CHECK_COLUMNS)}, event_timestamp, state.loan_ref
FROM {APPLICATION_STATES.format(applications=DIM_APPLICATIONS, quotes=FACT_QUOTE)} AS state
LEFT JOIN {LOAN_SERIES_ROOTS} AS root
    ON root.loan_ref = coalesce(previous_loan_ref, state.loan_ref)"""

LOAN_SERIES_SUMMARY = f"""
WITH roots AS {LOAN_SERIES_ROOTS},
loans AS (
    SELECT loan_ref, list(customer_ref) AS customers, min(event_timestamp) AS first_at,
        max(event_timestamp) AS last_at, min(loan_value) FILTER (status = 'Disbursed') AS paid
    FROM stored_quotes GROUP BY loan_ref)
SELECT first_loan_ref, count(*) AS loans, max(depth) AS max_depth,
    count(*) FILTER (loan_ref NOT IN (SELECT parent_ref FROM roots WHERE parent_ref IS NOT NULL))
        AS open_ends,
    list_unique(flatten(list(customers)))::bigint AS customers,
    min(first_at) AS first_event_at, max(last_at) AS last_event_at,
    sum(ifnull(paid, 0))::bigint AS disbursed_value
FROM roots JOIN loans USING (loan_ref) WHERE first_loan_ref IS NOT NULL GROUP BY first_loan_ref"""
