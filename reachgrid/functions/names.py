"""Contact name normalisation.

Spark has no Unicode case folding or NFC normalisation, so this is a small
Arrow-batched helper; callers apply it to distinct names only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def normalize_text(name: str | None) -> str | None:
    """Trim, collapse inner white space, fold case fully (no locale rules), then NFC."""
    if name is None:
        return None
    collapsed = " ".join(name.split())
    return unicodedata.normalize("NFC", collapsed.casefold())


@pandas_udf(StringType())
def _normalize_batch(names: pd.Series) -> pd.Series:
    return names.map(normalize_text, na_action="ignore")


def normalize_name(name: Column) -> Column:
    """Normalised spelling of a contact name column."""
    return _normalize_batch(name)
