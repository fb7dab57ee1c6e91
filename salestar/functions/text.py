"""Text helpers: customer codes, store labels and accent folding."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salestar.config import UNKNOWN
from salestar.functions.shipping import by_value

by_value(__name__)


def customer_id(code: Column) -> Column:
    """Text before the first '.', the whole code if it has none, 'unknown' if NULL.

    Codes read from spreadsheets as floats carry a '.0' suffix, so '123.0' and
    '123' name the same customer.  Spaces and case are kept.
    """
    return F.coalesce(F.substring_index(code, ".", 1), F.lit(UNKNOWN))


def store_label(store: Column, province: Column) -> Column:
    """store + ' - ' + province, NULL when either part is NULL."""
    return F.concat(store, F.lit(" - "), province)


def _strip_marks(value: str) -> str:
    decomposed = unicodedata.normalize("NFD", value)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def fold_lower(values: pd.Series) -> pd.Series:
    """Canonical decomposition, combining marks removed, then lower-cased."""
    return values.map(lambda v: None if v is None else _strip_marks(v).lower())


@F.pandas_udf(T.StringType())
def fold_casefold(values: pd.Series) -> pd.Series:
    """Canonical decomposition, combining marks removed, then case-folded."""
    return values.map(lambda v: None if v is None else _strip_marks(v).casefold())
