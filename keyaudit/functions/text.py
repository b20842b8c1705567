"""Text normalization for comparing codes that were typed differently.

Spark has no Unicode normalization function, so this one step runs in Python as a
vectorized (Arrow-batched) pandas UDF: NFKC form, outer white space removed, then full
case folding. Everything around it stays in the JVM.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's code with the UDF, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _normalize(value: str | None) -> str | None:
    if value is None:
        return None
    return unicodedata.normalize("NFKC", value).strip().casefold()


@F.pandas_udf(StringType())
def normalize_code(values: pd.Series) -> pd.Series:
    """NFKC, then strip leading and trailing white space, then full case folding."""
    return values.map(_normalize, na_action="ignore")


def normalized(column: str | Column) -> Column:
    return normalize_code(F.col(column) if isinstance(column, str) else column)
