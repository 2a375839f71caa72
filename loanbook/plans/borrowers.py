"""What each borrower owes, whatever way its name is written.

One borrower appears as "Ministry of Finance", "MINISTRY OF FINANCE, Peru" and "Ministry of
Finance acting through the National Roads Office". Within its country these are the same name
once case, accents, punctuation, the country and the acting clause are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanbook.operators import current as C
from loanbook.operators.filters import PortfolioFilters, apply_filters
from loanbook.operators.ordering import sort_by_measure
from loanbook.sources.tables import open_book

ACCENTED = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
PLAIN = "aaaaaaceeeeiiiinoooooouuuuyy"

#: Who acts for the borrower is not part of its name.
ACTING_CLAUSE = r" (acting|represented) (by|through) .*$"


def plain_words(name: "Column | str") -> Column:
    """Lower-case words without accents and punctuation, one space between them."""
    letters = F.translate(F.lower(name), ACCENTED, PLAIN)
    return F.trim(F.regexp_replace(letters, r"[^\p{L}\p{N}]+", " "))


def borrower_key(borrower: "Column | str", country_names: "Column | str") -> Column:
    """What is the same in all spellings of a borrower's name. ``country_names`` is an array of
    the plain names of its country. A name that is nothing but its country stays."""
    name = F.regexp_replace(plain_words(borrower), ACTING_CLAUSE, "")

    def without(key: Column, country: Column) -> Column:
        ends = F.endswith(key, F.concat(F.lit(" "), country))
        return F.when(ends, F.substr(key, F.lit(1), F.length(key) - F.length(country) - 1)).otherwise(key)

    return F.regexp_replace(F.aggregate(country_names, name, without), r" of( the)?$", "")


def exposure_by_borrower(spark: SparkSession, source, as_of=None, filters: PortfolioFilters | None = None) -> DataFrame:
    """country_code, borrower, spellings, loans, total_disbursed, total_due per borrower of the
    latest snapshot; most owed first. A borrower is labelled with the spelling that most of its
    loans have, ties to the shortest and then the smallest. Loans without a borrower are one row
    per country, with a NULL name.

    Rows are summed per spelling before names are compared, so that step sees few rows."""
    rows, _ = C.latest_rows(open_book(spark, source), as_of)
    per_spelling = apply_filters(rows, filters).groupBy("country_code", "country", "borrower").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("disbursed_amount").alias("disbursed"), F.sum("borrowers_obligation").alias("due"))
    # A country has one or two names, the longest first.
    names = F.array_sort(F.collect_set(plain_words("country")).over(Window.partitionBy("country_code")),
                         lambda a, b: F.length(b) - F.length(a))
    keyed = per_spelling.withColumn("names", names).withColumn("key", borrower_key("borrower", "names"))
    merged = keyed.groupBy("country_code", "key", "borrower").agg(
        *(F.sum(c).alias(c) for c in ("loans", "disbursed", "due")))
    out = merged.groupBy("country_code", "key").agg(
        F.min_by("borrower", F.struct(-F.col("loans"), F.length("borrower"), "borrower")).alias("borrower"),
        F.count("borrower").alias("spellings"), F.sum("loans").alias("loans"),
        F.sum("disbursed").cast("decimal(22,2)").alias("total_disbursed"), F.sum("due").cast("decimal(22,2)").alias("total_due"))
    return sort_by_measure(out.drop("key"), "total_due", ["country_code", "borrower"])
