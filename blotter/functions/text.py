"""Parse and normalize the flags, numbers and labels that the export stores as strings."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE_NUMBER = r"\A[+-]?[0-9]++\z"
DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null, leaving other values unchanged."""
    return F.nullif(text, F.lit(""))


def parse_flag(text: Column | str) -> Column:
    """Parse ``true`` or ``false`` case-insensitively. A cast would also accept ``Y``, ``1`` or padded values."""
    lowercase = F.lower(text)
    return F.when(lowercase == "false", False).when(lowercase == "true", True)


def parse_whole_number(text: Column) -> Column:
    """Parse digits with an optional sign as a 64-bit integer, returning null for invalid input."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("long"))


def clean_label(label: Column) -> Column:
    """Normalize a label to uppercase NFKC with whitespace trimmed and collapsed, returning null if empty.

    Spark has no built-in Unicode normalization, so non-ASCII text goes through a pandas UDF. Apply this to
    distinct labels rather than to every row.
    """

    @F.pandas_udf("string")
    def normalize(labels: pd.Series) -> pd.Series:
        return labels.str.normalize("NFKC")

    non_ascii_label = F.when(F.octet_length(label) != F.length(label), label)
    uppercase = F.upper(F.coalesce(normalize(non_ascii_label), label))
    return empty_to_null(
        F.trim(F.regexp_replace(uppercase, r"\p{IsWhite_Space}+", " "))
    )
