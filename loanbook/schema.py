"""Column types, widths, keys and table layouts of the loan book, declared once.

A snapshot row has 33 source columns. Every other table of the warehouse is a
projection of those columns, so the layouts below are lists of names that are
looked up in ``SNAPSHOT_TYPES``.
"""

from __future__ import annotations

from pyspark.sql import types as T

DEC_AMOUNT = T.DecimalType(12, 2)
DEC_RATE = T.DecimalType(7, 6)

# The 33 snapshot columns in stored order, with their warehouse types.
SNAPSHOT_FIELDS: list[tuple[str, T.DataType]] = [
    ("end_of_period", T.DateType()),
    ("loan_number", T.StringType()),
    ("region", T.StringType()),
    ("country_code", T.StringType()),
    ("country", T.StringType()),
    ("borrower", T.StringType()),
    ("guarantor_country_code", T.StringType()),
    ("guarantor", T.StringType()),
    ("loan_type", T.StringType()),
    ("loan_status", T.StringType()),
    ("interest_rate", DEC_RATE),
    ("currency_of_commitment", T.StringType()),
    ("project_id", T.StringType()),
    ("project_name", T.StringType()),
    ("original_principal_amount", DEC_AMOUNT),
    ("cancelled_amount", DEC_AMOUNT),
    ("undisbursed_amount", DEC_AMOUNT),
    ("disbursed_amount", DEC_AMOUNT),
    ("repaid_to_bank", DEC_AMOUNT),
    ("due_to_bank", DEC_AMOUNT),
    ("exchange_adjustment", DEC_AMOUNT),
    ("borrowers_obligation", DEC_AMOUNT),
    ("sold_third_party", DEC_AMOUNT),
    ("repaid_third_party", DEC_AMOUNT),
    ("due_third_party", DEC_AMOUNT),
    ("loans_held", DEC_AMOUNT),
    ("first_repayment_date", T.DateType()),
    ("last_repayment_date", T.DateType()),
    ("agreement_signing_date", T.DateType()),
    ("board_approval_date", T.DateType()),
    ("effective_date_most_recent", T.DateType()),
    ("closed_date_most_recent", T.DateType()),
    ("last_disbursement_date", T.DateType()),
]

SNAPSHOT_COLUMNS: list[str] = [name for name, _ in SNAPSHOT_FIELDS]
SNAPSHOT_TYPES: dict[str, T.DataType] = dict(SNAPSHOT_FIELDS)
SNAPSHOT_KEY: list[str] = ["end_of_period", "loan_number"]

DATE_COLUMNS = [c for c, t in SNAPSHOT_FIELDS if isinstance(t, T.DateType)]
AMOUNT_COLUMNS = [c for c, t in SNAPSHOT_FIELDS if t == DEC_AMOUNT]
TEXT_COLUMNS = [c for c, t in SNAPSHOT_FIELDS if isinstance(t, T.StringType)]
CODE_COLUMNS = ["country_code", "guarantor_country_code"]

# Warehouse column widths in characters; every other text column is 50 wide.
TEXT_WIDTHS: dict[str, int] = {
    "country_code": 2,
    "guarantor_country_code": 2,
    "loan_type": 5,
    "loan_number": 10,
    "project_id": 10,
    "borrower": 100,
    "project_name": 100,
}
DEFAULT_TEXT_WIDTH = 50


def text_width(column: str) -> int:
    return TEXT_WIDTHS.get(column, DEFAULT_TEXT_WIDTH)


def struct_of(columns: list[str], extra: list[tuple[str, T.DataType]] = ()) -> T.StructType:
    fields = [T.StructField(c, SNAPSHOT_TYPES[c], True) for c in columns]
    fields += [T.StructField(n, t, True) for n, t in extra]
    return T.StructType(fields)


SNAPSHOT_SCHEMA = struct_of(SNAPSHOT_COLUMNS)
HISTORY_SCHEMA = struct_of(SNAPSHOT_COLUMNS, [("batch_id", T.LongType())])

BATCH_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("end_of_period", T.DateType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("started_at", T.TimestampNTZType(), True),
    T.StructField("finished_at", T.TimestampNTZType(), True),
])

EXTRACT_FILE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("source", T.StringType(), True),
    T.StructField("header", T.StringType(), True),
    T.StructField("landed_at", T.TimestampNTZType(), True),
])

EXTRACT_LINE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

# The six warehouse tables: the four snapshot-keyed fact tables and two dimensions.
LOANS_COLUMNS = SNAPSHOT_KEY + [
    "borrower", "country_code", "guarantor_country_code", "project_id", "loan_type", "loan_status",
]
MONEY_COLUMNS = SNAPSHOT_KEY + [
    "currency_of_commitment", "interest_rate", "original_principal_amount", "cancelled_amount",
    "undisbursed_amount", "disbursed_amount", "repaid_to_bank", "due_to_bank",
    "exchange_adjustment", "borrowers_obligation", "loans_held",
]
DATES_COLUMNS = SNAPSHOT_KEY + [
    "board_approval_date", "agreement_signing_date", "first_repayment_date", "last_repayment_date",
    "effective_date_most_recent", "closed_date_most_recent", "last_disbursement_date",
]
THIRDPARTY_COLUMNS = SNAPSHOT_KEY + ["sold_third_party", "repaid_third_party", "due_third_party"]

FACT_TABLES: dict[str, list[str]] = {
    "money": MONEY_COLUMNS,
    "dates": DATES_COLUMNS,
    "thirdparty": THIRDPARTY_COLUMNS,
    "loans": LOANS_COLUMNS,
}

PROJECTS_SCHEMA = T.StructType([
    T.StructField("project_id", T.StringType(), True),
    T.StructField("project_name", T.StringType(), True),
])
COUNTRIES_SCHEMA = T.StructType([
    T.StructField("country_code", T.StringType(), True),
    T.StructField("country", T.StringType(), True),
    T.StructField("region", T.StringType(), True),
    T.StructField("is_guarantor", T.BooleanType(), True),
])

# NOT NULL rules of the warehouse beyond the snapshot key.
REQUIRED_COLUMNS = ["country_code", "project_id", "disbursed_amount", "board_approval_date"]

# Loan statuses that mean the loan is finished; every other status is ongoing.
FINISHED_STATUSES = ["Fully Repaid", "Fully Cancelled", "Fully Transferred", "Terminated"]

# Missing-value tokens that cleaning turns into NULL (empty fields are NULL already).
NULL_TOKENS = ["NULL", "N/A", "NaN", "null", "n/a", "None"]

# Header spellings of the API dialect that differ from the canonical column names.
HEADER_ALIASES = {
    "effective_date_most_recent_": "effective_date_most_recent",
    "closed_date_most_recent_": "closed_date_most_recent",
    "borrower_s_obligation": "borrowers_obligation",
}
