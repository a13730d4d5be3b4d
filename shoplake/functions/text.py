"""Text normalisation for event-type spellings.

This module is shipped to Python workers by value, so the vectorised UDF
works whether or not the package is installed on the executors.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T


def canonical_event_type(text: str | None) -> str | None:
    """NFKC, format characters (such as zero-width spaces) removed, outer white
    space trimmed, lower case, '-' replaced by '_'."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFKC", text)
    folded = "".join(ch for ch in folded if unicodedata.category(ch) != "Cf")
    return folded.strip().lower().replace("-", "_")


def _canonical_series(values: pd.Series) -> pd.Series:
    return values.map(canonical_event_type, na_action="ignore")


cloudpickle.register_pickle_by_value(sys.modules[__name__])

canonical_event_type_udf = F.pandas_udf(_canonical_series, T.StringType())
