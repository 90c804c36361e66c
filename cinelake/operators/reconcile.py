"""Joining two sources of the same entities and choosing between their values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_sources(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str],
    shared: Sequence[str],
    suffixes: tuple[str, str] = ("_wiki", "_kaggle"),
) -> DataFrame:
    """Inner equi-join on ``on``; ``shared`` column names get a suffix per side.

    NULL keys never match. Duplicate keys on either side fan out. The planner
    chooses the strategy; with adaptive execution a side whose measured size is
    under the broadcast threshold is broadcast at run time, else both sides are
    shuffled on the key.
    """
    lren = {c: c + suffixes[0] for c in shared}
    rren = {c: c + suffixes[1] for c in shared}
    return left.withColumnsRenamed(lren).join(right.withColumnsRenamed(rren), on=on, how="inner")


def fill_from_fallback(primary: Column, fallback: Column, sentinel=0) -> Column:
    """The fallback where primary equals the sentinel (even a NULL fallback); else primary.

    A NULL primary stays NULL: this is not ``coalesce``.
    """
    return F.when(primary == F.lit(sentinel), fallback).otherwise(primary)


def differs(left: Column, right: Column) -> Column:
    """True when the values differ; a NULL on either side counts as a difference."""
    return F.coalesce(left != right, F.lit(True))
