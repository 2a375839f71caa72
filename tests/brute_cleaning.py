"""A plain-Python cleaner of extract records, written independently of the Spark
one, used as the brute-force expectation in tests."""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from loanbook import schema as S

TOKENS = {"NULL", "N/A", "NaN", "null", "n/a", "None"}
ALIASES = {"effective_date_most_recent_": "effective_date_most_recent",
           "closed_date_most_recent_": "closed_date_most_recent",
           "borrower_s_obligation": "borrowers_obligation"}


def canonical(name: str) -> str:
    n = name.lower().replace(" ", "_").replace("(", "").replace(")", "").replace("'", "").replace("3", "thi")
    return ALIASES.get(n, n)


def parse_date(value: str, dialect: str):
    if dialect == "csv":
        m = re.fullmatch(r"(\d{2})/(\d{2})/(\d{4}) 12:00:00 AM", value)
        if not m:
            return None
        month, day, year = m.groups()
    else:
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T00:00:00\.000", value)
        if not m:
            return None
        year, month, day = m.groups()
    try:
        return dt.date(int(year), int(month), int(day))
    except ValueError:
        return None


def parse_decimal(value: str, scale: int, precision: int):
    try:
        d = Decimal(value.strip())
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    q = d.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    if abs(q) >= Decimal(10) ** (precision - scale):
        return None
    return q


def clean_record(header: str, dialect: str, line: str):
    """(values dict, None) for a valid record, or (None, rule) for a rejected one."""
    dialect = dialect.strip().lower()
    if line.strip() == "":
        return None, "blank"
    names = [canonical(h) for h in next(csv.reader([header]))]
    fields = next(csv.reader([line]))
    if len(fields) != len(names):
        return None, "fields"
    raw = {n: (f if f != "" else None) for n, f in zip(names, fields)}
    text = {}
    for c in S.SNAPSHOT_COLUMNS:
        v = raw.get(c)
        if c not in S.CODE_COLUMNS and v in TOKENS:
            v = None
        text[c] = v
    for code, name in (("country_code", "country"), ("guarantor_country_code", "guarantor")):
        if text[name] == "Namibia":
            text[code] = "NA"
    out = {}
    for c, t in S.SNAPSHOT_FIELDS:
        v = text[c]
        if v is None:
            out[c] = None
            continue
        if c in S.DATE_COLUMNS:
            out[c] = parse_date(v, dialect)
            if out[c] is None:
                return None, "date"
        elif c == "interest_rate":
            pct = parse_decimal(v, 12, 38)
            rate = None if pct is None else parse_decimal(str(pct / 100), 6, 7)
            if rate is None:
                return None, "rate"
            out[c] = rate
        elif c in S.AMOUNT_COLUMNS:
            out[c] = parse_decimal(v, 2, 12)
            if out[c] is None:
                return None, "amount"
        else:
            if len(v) > S.text_width(c):
                return None, "width"
            out[c] = v
    return out, None
