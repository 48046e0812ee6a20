"""DuckDB SQL templates of the models, used by the tests as a reference implementation."""

from quotemill.feed import (
    BRANDS,
    CHECK_COLUMNS,
    CHECK_IDS,
    CHECK_RESULTS,
    LOAN_TYPES,
    RAW_FIELDS,
)

_INTEGER_COLUMNS = ("income", "mortgage", "bills", "loan_value", "loan_term")
_NULL_SENTINEL_REFS = ("application_ref", "loan_ref", "previous_loan_ref")
_PARSE_INTEGER = (
    "CASE WHEN regexp_full_match({0}, ' *[+-]?[0-9]+ *') THEN try_cast({0} AS {1}) END"
)
_PARSE_BOOLEAN = """CASE WHEN lower(trim({0}, ' ')) IN ('true', 't', 'yes', 'y', '1') THEN true
    WHEN lower(trim({0}, ' ')) IN ('false', 'f', 'no', 'n', '0') THEN false END"""
_PARSED_TIME = "try_strptime(event_time, '%d/%m/%Y %H:%M')"
EVENT_TIME = f"""CASE WHEN strftime({_PARSED_TIME}, '%d/%m/%Y %H:%M') = event_time
    AND year({_PARSED_TIME}) > 0 THEN {_PARSED_TIME} END"""

# Maps each typed field to its parse expression and expected type label.
_PARSE_EXPRESSIONS = {
    **{
        name: (_PARSE_INTEGER.format(name, "int"), "integer")
        for name in _INTEGER_COLUMNS
    },
    **{name: (_PARSE_INTEGER.format(name, "bigint"), "integer") for name in CHECK_IDS},
    **{name: (_PARSE_BOOLEAN.format(name), "boolean") for name in CHECK_RESULTS},
    "event_time": (EVENT_TIME, "timestamp"),
}
_PARSE_FAILURE_CONDITIONS = {
    name: f"({name} IS NOT NULL AND {parse_expr} IS NULL"
    + (f" AND {name} != 'Null')" if name in CHECK_COLUMNS else ")")
    for name, (parse_expr, _) in _PARSE_EXPRESSIONS.items()
}
_COLUMN_EXPRESSIONS = {
    **{name: name for name in RAW_FIELDS},
    **{ref: f"nullif({ref}, 'Null')" for ref in _NULL_SENTINEL_REFS},
    **{name: parse_expr for name, (parse_expr, _) in _PARSE_EXPRESSIONS.items()},
}

HAS_PARSE_ERROR = " OR ".join(_PARSE_FAILURE_CONDITIONS.values())

STAGED = f"""(
SELECT * RENAME (event_time AS event_timestamp) FROM (
    SELECT {", ".join(f"{expr} AS {name}" for name, expr in _COLUMN_EXPRESSIONS.items())}, load_timestamp
    FROM (FROM {{raw}} WHERE quote_ref IS NOT NULL AND NOT ({HAS_PARSE_ERROR}))))"""

REJECTED_VALUES = " UNION ALL ".join(
    f"""SELECT quote_ref, load_timestamp, '{name}' AS field_name, {name} AS raw_value,
        '{expected}' AS expected FROM {{raw}} WHERE quote_ref IS NOT NULL AND {_PARSE_FAILURE_CONDITIONS[name]}"""
    for name, (_, expected) in _PARSE_EXPRESSIONS.items()
)

QUOTES = """(
SELECT quote_ref, customer_ref, loan_type, brand, loan_value, loan_term, event_timestamp,
    load_timestamp
FROM {staging})"""

APPLICATIONS = f"""(
SELECT quote_ref, application_ref, loan_ref, previous_loan_ref, {", ".join(CHECK_COLUMNS)}, status,
    event_timestamp, load_timestamp
FROM {{staging}} WHERE application_ref IS NOT NULL)"""

CUSTOMERS = """(
SELECT DISTINCT ON (customer_ref) customer_ref, income, mortgage, bills, postcode, phone_number,
    event_timestamp, load_timestamp
FROM {staging}
ORDER BY event_timestamp DESC, quote_ref DESC, load_timestamp DESC, income DESC, mortgage DESC,
    bills DESC, postcode DESC, phone_number DESC)"""

APPLICATION_STATES = f"""(
SELECT state.*, quote.customer_ref, quote.brand, quote.loan_type
FROM (
    SELECT DISTINCT ON (application_ref, loan_ref) * FROM {{applications}}
    ORDER BY event_timestamp DESC, quote_ref DESC, load_timestamp DESC, previous_loan_ref DESC,
        {", ".join(f"{name} DESC" for name in CHECK_COLUMNS)}, status DESC) AS state
JOIN {{quotes}} AS quote USING (quote_ref))"""

APPLICATION_REPORT = f"""(
WITH states AS {APPLICATION_STATES},
openings AS (
    SELECT DISTINCT ON (application_ref) application_ref,
        previous_loan_ref AS first_loan_ref_in_series
    FROM states ORDER BY event_timestamp, quote_ref, previous_loan_ref)
SELECT quote_ref, application_ref, customer_ref, brand, loan_type, status, previous_loan_ref,
    first_loan_ref_in_series, {", ".join(CHECK_COLUMNS)}, event_timestamp
FROM states JOIN openings USING (application_ref))"""

_BRAND_METRICS = (
    [
        metric
        for brand in BRANDS
        for metric in (
            *(
                f"""nullif(count(loan_ref) FILTER (brand = '{brand}' AND loan_type = '{loan_type}'
                AND status = 'Disbursed'), 0) AS {brand.lower()}_total_{loan_type.lower()}_loans"""
                for loan_type in LOAN_TYPES
            ),
            *(
                f"""first({ref} ORDER BY applied.event_timestamp, quote_ref, {ref})
                FILTER (brand = '{brand}' AND {ref} IS NOT NULL) AS {brand.lower()}_first_{ref}"""
                for ref in ("application_ref", "loan_ref")
            ),
        )
    ]
    + [f"""nullif(count(DISTINCT application_ref) FILTER (brand = '{brand}'), 0)
        AS {brand.lower()}_total_applications""" for brand in BRANDS]
)

CUSTOMER_REPORT = f"""(
SELECT * EXCLUDE (event_timestamp, load_timestamp)
FROM {{customers}} LEFT JOIN (
    SELECT customer_ref, {", ".join(_BRAND_METRICS)}
    FROM {{applications}} AS applied JOIN {{quotes}} USING (quote_ref)
    GROUP BY customer_ref) USING (customer_ref))"""

UPSERT_TEMPLATE = """(
WITH batch AS ({batch})
SELECT * FROM {stored} ANTI JOIN batch USING ({key}) UNION ALL SELECT * FROM batch)"""

# Each incremental model after the next run, given its ``stored`` rows and its upstream table.
NEXT_STAGING = UPSERT_TEMPLATE.format(
    stored="{stored}",
    key="quote_ref",
    batch=f"FROM {STAGED} WHERE event_timestamp > (SELECT max(event_timestamp) FROM {{stored}})",
)
NEXT_QUOTES, NEXT_APPLICATIONS = (
    UPSERT_TEMPLATE.format(
        stored="{stored}",
        key="quote_ref",
        batch=f"FROM {query} WHERE load_timestamp > (SELECT max(load_timestamp) FROM {{stored}})",
    )
    for query in (QUOTES, APPLICATIONS)
)
NEXT_CUSTOMERS = UPSERT_TEMPLATE.format(
    stored="{stored}",
    key="customer_ref",
    batch=f"""FROM {CUSTOMERS}
    WHERE load_timestamp >= ifnull((SELECT max(load_timestamp) FROM {{stored}}), '1900-01-01')""",
)
