"""Row-level filters and audits used while cleaning sources.

All are narrow transformations (a filter or a projection), so they pipeline
into the surrounding stage. SQL comparisons give NULL where a scripting
comparison gives true or false; each audit states how NULL is treated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def audit_domain(df: DataFrame, col: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` is not one of ``allowed`` (NULL included)."""
    return df.filter(~F.coalesce(F.col(col).isin(*allowed), F.lit(False)))


def keep_flag_value(df: DataFrame, col: str, value: str) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly, with ``col`` dropped."""
    return df.filter(F.col(col) == F.lit(value)).drop(col)


def drop_implausible_matches(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is false or NULL (rows with unknown values are kept)."""
    return df.filter(~F.coalesce(predicate, F.lit(False)))
