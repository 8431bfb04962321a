"""Text normalization for matching names that differ only in case, surrounding whitespace or Unicode form."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    pandas_udf,
    when,
)

WHITESPACE_CHARS = " \t\r\n"


def normalize_text(text: Column) -> Column:
    """Trim the text, normalize it to Unicode NFC, and apply locale-independent lowercasing.

    Spark has no built-in Unicode normalization, so non-ASCII text is handled by a pandas UDF.
    """

    @pandas_udf("string")
    def normalize_and_lower(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda value: unicodedata.normalize("NFC", value).lower(),
            na_action="ignore",
        )

    trimmed = btrim(text, lit(WHITESPACE_CHARS))
    non_ascii_text = when(octet_length(text) != length(text), trimmed)
    return coalesce(normalize_and_lower(non_ascii_text), lower(trimmed))
