"""Header folding: spreadsheet header text to a snake-case column name."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NOT_ALNUM = re.compile(r"[^a-z0-9]+")


def fold_header(name: str | None) -> str | None:
    """'Fecha Emisión' -> 'fecha_emision', 'CUFE/CUDE' -> 'cufe_cude', 'Total ' -> 'total'.

    NFKD decomposition, non-ASCII characters dropped, lowercase, every run of
    characters outside a-z and 0-9 replaced by one '_', then '_' trimmed.
    """
    if name is None:
        return None
    ascii_text = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode("ascii")
    return _NOT_ALNUM.sub("_", ascii_text.lower()).strip("_")


@F.pandas_udf(T.StringType())
def _fold_header_batch(names: pd.Series) -> pd.Series:
    return names.map(fold_header, na_action="ignore")


def normalized_header(name: Column) -> Column:
    """Column version of :func:`fold_header`, evaluated in Arrow batches.

    Spark has no Unicode normalisation function, so this is the one Python
    expression of the package; callers apply it to distinct header names only.
    """
    return _fold_header_batch(name)
