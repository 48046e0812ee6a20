"""DuckDB SQL equivalents of the warehouse jobs, written against a dataset's tables."""

from quotemill.feed import RAW_FIELDS, STAGED_FIELDS
from quotemill.models import sql as model

STAGE_QUOTES = model.STAGED.format(raw="raw_quotes")
FACT_QUOTE = model.QUOTES.format(staging="stored_quotes")
DIM_APPLICATIONS = model.APPLICATIONS.format(staging="stored_quotes")
DIM_CUSTOMER = model.CUSTOMERS.format(staging="stored_quotes")
APPLICATION_AGG = model.APPLICATION_REPORT.format(
    applications=DIM_APPLICATIONS, quotes=FACT_QUOTE
)
CUSTOMER_DETAIL = model.CUSTOMER_REPORT.format(
    customers=DIM_CUSTOMER, applications=DIM_APPLICATIONS, quotes=FACT_QUOTE
)

INITIAL_BUILDS = {
    "stg_loans": "stored_quotes",
    "fact_quote": FACT_QUOTE,
    "dim_applications": DIM_APPLICATIONS,
    "dim_customer": DIM_CUSTOMER,
    "application_agg": APPLICATION_AGG,
    "customer_detail": CUSTOMER_DETAIL,
}

STAGE_QUOTES_INCREMENT = model.NEXT_STAGING.format(
    stored="stored_quotes", raw="raw_quotes"
)
FACT_QUOTE_INCREMENT = model.NEXT_QUOTES.format(
    stored=FACT_QUOTE, staging=STAGE_QUOTES_INCREMENT
)
DIM_APPLICATIONS_INCREMENT = model.NEXT_APPLICATIONS.format(
    stored=DIM_APPLICATIONS, staging=STAGE_QUOTES_INCREMENT
)
DIM_CUSTOMER_INCREMENT = model.NEXT_CUSTOMERS.format(
    stored=DIM_CUSTOMER, staging=STAGE_QUOTES_INCREMENT
)

FULL_REFRESH = f"WITH staged AS {STAGE_QUOTES} FROM " + model.CUSTOMER_REPORT.format(
    customers=model.CUSTOMERS.format(staging="staged"),
    applications=model.APPLICATIONS.format(staging="staged"),
    quotes=model.QUOTES.format(staging="staged"),
)

_AFTER_SELECTED_RUNS = INITIAL_BUILDS | {
    "stg_loans": STAGE_QUOTES_INCREMENT,
    "dim_customer": DIM_CUSTOMER_INCREMENT,
    "customer_detail": model.CUSTOMER_REPORT.format(
        customers=DIM_CUSTOMER_INCREMENT,
        applications=DIM_APPLICATIONS,
        quotes=FACT_QUOTE,
    ),
}
RUN_SELECTED_MODEL = " UNION ALL ".join(
    f"""SELECT '{name}' AS model_name, '{layer}' AS layer,
        (SELECT count(*) FROM {INITIAL_BUILDS[name]}) AS rows_before,
        count(*) AS rows_after, count(DISTINCT {key}) AS keys_after
    FROM {_AFTER_SELECTED_RUNS[name]}"""
    for name, layer, key in (
        ("stg_loans", "staging", "quote_ref"),
        ("fact_quote", "structured", "quote_ref"),
        ("dim_applications", "structured", "quote_ref"),
        ("dim_customer", "structured", "customer_ref"),
        ("application_agg", "presentation", "quote_ref"),
        ("customer_detail", "presentation", "customer_ref"),
    )
)

_NEXT_CUSTOMER_DETAIL = model.CUSTOMER_REPORT.format(
    customers=DIM_CUSTOMER_INCREMENT,
    applications=DIM_APPLICATIONS_INCREMENT,
    quotes=FACT_QUOTE_INCREMENT,
)
CUSTOMER_DETAIL_CHANGES = f"""
WITH earlier AS (FROM {CUSTOMER_DETAIL} WHERE customer_ref IS NOT NULL)
SELECT *, if(customer_ref IN (SELECT customer_ref FROM earlier), 'update', 'insert') AS change_kind
FROM (FROM {_NEXT_CUSTOMER_DETAIL} EXCEPT FROM earlier)
WHERE customer_ref IS NOT NULL"""

RELOAD_EMPTIED_TABLES = " UNION ALL ".join(
    f"""SELECT '{name}' AS model_name, {floor_on} AS floor_on, count(*) AS row_count
    FROM {source_sql} WHERE {comparison} TIMESTAMP '1900-01-01' AND {floor_on or name == "dim_customer"}"""
    for name, source_sql, comparison in (
        ("stg_loans", STAGE_QUOTES, "event_timestamp >"),
        ("fact_quote", FACT_QUOTE, "load_timestamp >"),
        ("dim_applications", DIM_APPLICATIONS, "load_timestamp >"),
        ("dim_customer", DIM_CUSTOMER, "load_timestamp >="),
    )
    for floor_on in (False, True)
)

STAGE_STRICT_LOADS = f"""
SELECT load_timestamp, count(quote_ref) AS keyed_rows,
    count(quote_ref) FILTER ({model.HAS_PARSE_ERROR}) AS bad_rows,
    if(bad_rows > 0, 'refused', 'staged') AS outcome, if(bad_rows > 0, 0, keyed_rows) AS staged_rows
FROM raw_quotes GROUP BY load_timestamp"""

STAGE_REJECTED_VALUES = model.REJECTED_VALUES.format(raw="raw_quotes")

_LATEST_LOAD_FILTER = (
    "QUALIFY load_timestamp = max(load_timestamp) OVER (PARTITION BY quote_ref)"
)

UPSERT_QUOTES = model.UPSERT_TEMPLATE.format(
    stored="stored_quotes",
    key="quote_ref",
    batch=f"FROM {STAGE_QUOTES} {_LATEST_LOAD_FILTER}",
)

STAGE_BACKFILL = model.UPSERT_TEMPLATE.format(
    stored="stored_quotes",
    key="quote_ref",
    batch=f"""
    WITH staged AS {STAGE_QUOTES}
    FROM staged AS candidate
    WHERE event_timestamp > (SELECT max(event_timestamp) FROM stored_quotes)
        AND event_timestamp > (
            SELECT ifnull(max(event_timestamp), '-infinity') FROM staged
            WHERE load_timestamp < candidate.load_timestamp)
    {_LATEST_LOAD_FILTER}""",
)

_LATEST_ROW_PER_QUOTE = f"""SELECT DISTINCT ON (quote_ref) * FROM {{}}
    ORDER BY load_timestamp DESC, event_timestamp DESC, {" DESC, ".join(STAGED_FIELDS)} DESC"""
_CHANGED_FIELDS = ", ".join(
    f"if(incoming.{name} IS DISTINCT FROM standing.{name}, '{name}', NULL)"
    for name in STAGED_FIELDS
)
MERGE_LATE_CORRECTIONS = f"""
SELECT incoming.*, if(standing.quote_ref IS NULL, 'insert', 'update') AS change_kind,
    if(change_kind = 'update', concat_ws(',', {_CHANGED_FIELDS}), NULL) AS changed_fields
FROM ({_LATEST_ROW_PER_QUOTE.format(STAGE_QUOTES)}) AS incoming
LEFT JOIN ({_LATEST_ROW_PER_QUOTE.format("stored_quotes")}) AS standing
    ON incoming.quote_ref = standing.quote_ref
WHERE changed_fields IS DISTINCT FROM ''"""

RAW_COMPACTION = f"""
SELECT {", ".join(RAW_FIELDS)}, min(load_timestamp) AS first_load, max(load_timestamp) AS last_load,
    count(*) AS copies, count(DISTINCT load_timestamp) AS loads
FROM raw_quotes GROUP BY ALL"""
