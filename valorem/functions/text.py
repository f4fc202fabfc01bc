"""Text normalization for comparing names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Any run of white space, including Unicode separators.
WHITESPACE = r"[\s\p{Z}]+"


@pandas_udf(StringType())
def nfc(names: pd.Series) -> pd.Series:
    """Unicode NFC composition; Spark SQL has no built-in for it."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def normalized_name(name: Column) -> Column:
    """NFC, outer white space removed, inner runs collapsed to one space, lower case."""
    collapsed = F.regexp_replace(nfc(name), WHITESPACE, " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.lower(trimmed)
