"""Field definitions, derived schemas and accepted values for the quote feed.

The feed has one record per quote event. Some quotes become applications, some applications
become loans, and a top-up references the loan that it extends.
"""

from typing import NamedTuple


class Field(NamedTuple):
    """A feed field's raw column name, file header and staging data type."""

    name: str
    header: str
    type: str = "string"
    uses_null_marker: bool = False

    @property
    def staged_name(self) -> str:
        return "event_timestamp" if self.name == "event_time" else self.name


# The data contract with the senders: the null marker and the fields, in file order.
NULL_MARKER = "Null"
FIELDS = (
    Field("quote_ref", "QuoteRef"),
    Field("customer_ref", "CustomerRef"),
    Field("application_ref", "Application Ref", uses_null_marker=True),
    Field("loan_ref", "Loan Ref", uses_null_marker=True),
    Field("loan_type", "type"),
    Field("previous_loan_ref", "previous loan ref", uses_null_marker=True),
    Field("income", "income", "int"),
    Field("mortgage", "mortgage", "int"),
    Field("bills", "bills", "int"),
    Field("postcode", "postcode"),
    Field("phone_number", "phone number"),
    Field("brand", "Brand"),
    Field("loan_value", "Value", "int"),
    Field("loan_term", "Term", "int"),
    Field("income_check_id", "Income_Check_id", "bigint", uses_null_marker=True),
    Field("income_check", "Income_Check", "boolean", uses_null_marker=True),
    Field("mortgage_check_id", "Mortgage_check_id", "bigint", uses_null_marker=True),
    Field("mortgage_check", "Mortgage_check", "boolean", uses_null_marker=True),
    Field("bills_check_id", "Bills_Check_id", "bigint", uses_null_marker=True),
    Field("bills_check", "Bills_Check", "boolean", uses_null_marker=True),
    Field("status", "Status"),
    Field("event_time", "Time", "timestamp_ntz"),
)

RAW_FIELDS = tuple(field.name for field in FIELDS)
RAW_COLUMNS = (*RAW_FIELDS, "load_timestamp")
STAGED_FIELDS = tuple(field.staged_name for field in FIELDS)
STAGED_COLUMNS = (*STAGED_FIELDS, "load_timestamp")

RECORD_SCHEMA = ", ".join(f"{name} string" for name in RAW_FIELDS)
RAW_SCHEMA = f"{RECORD_SCHEMA}, load_timestamp timestamp_ntz"
STAGED_SCHEMA = ", ".join(
    [
        *(f"{field.staged_name} {field.type}" for field in FIELDS),
        "load_timestamp timestamp_ntz",
    ]
)

CUSTOMER_DETAILS = ("income", "mortgage", "bills", "postcode", "phone_number")
CHECK_RESULTS = ("income_check", "mortgage_check", "bills_check")
CHECK_IDS = tuple(f"{check}_id" for check in CHECK_RESULTS)
CHECK_COLUMNS = tuple(
    column for pair in zip(CHECK_IDS, CHECK_RESULTS) for column in pair
)

# Accepted values of the categorical fields. Quotes without an application have status NULL_MARKER.
BRANDS = ("Amber", "Cobalt")
LOAN_TYPES = NEW, TOP_UP, REPEAT = "New", "TopUp", "Repeat"
DECISIONS = PASS, REFER, FAIL = "Pass", "Refer", "Fail"
DISBURSED, CANCELLED = "Disbursed", "Cancelled"
STATUSES = (NULL_MARKER, *DECISIONS, DISBURSED, CANCELLED)
