"""Parsing and validation of property codes such as ``FR-41703-01``, which start with a country code."""

from collections.abc import Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

CODE_COLUMN = "accommodation_code"


def extract_country(code: Column | str = CODE_COLUMN) -> Column:
    """Return the text before the first ``-``, or the whole code if it has none, preserving case and whitespace."""
    return F.substring_index(code, "-", 1)


def is_in_countries(code: Column, countries: Collection[str]) -> Column:
    """Check whether the code belongs to one of the given countries.

    The prefix predicates are logically redundant, but unlike ``extract_country`` they are pushed down to Parquet scans.
    """
    has_prefix = reduce(
        or_, (code.startswith(country) for country in countries), F.lit(False)
    )
    return has_prefix & extract_country(code).isin(list(countries))


def is_valid_code(code: Column) -> Column:
    """Check whether the code is exactly two uppercase letters, five digits and two digits, separated by ``-``."""
    return code.rlike(r"\A[A-Z]{2}-[0-9]{5}-[0-9]{2}\z")
