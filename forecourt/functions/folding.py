"""Normalize names and addresses for case- and accent-insensitive matching."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf, regexp_replace, trim, upper


def fold(text: Column | str) -> Column:
    """Strip accents, convert to uppercase, and collapse and trim whitespace.

    Spark has no built-in Unicode normalization, so that step runs in a pandas UDF on Arrow batches.
    Apply this to distinct values rather than to every row.
    """

    @pandas_udf("string")
    def decompose(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFD")

    unaccented = upper(regexp_replace(decompose(text), r"\p{M}+", ""))
    return trim(regexp_replace(unaccented, r"[ \t\n\r\u00a0]+", " "))
