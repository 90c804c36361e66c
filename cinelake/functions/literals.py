"""Literal texts of lists of dicts, such as ``[{'id': 18, 'name': "Drama"}]``, as built-in expressions.

All repetitions in the patterns are possessive. A text is then read in one pass without
backtracking or recursion, so long texts neither take long nor overflow the stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"\s*+"
_STRING = r"""(?:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
_VALUE = rf"(?:{_STRING}|-?[0-9]++(?:\.[0-9]++)?+|None|True|False)"


def _list_of(item: str, opening: str, closing: str) -> str:
    return rf"{opening}{_SPACE}(?:{item}{_SPACE}(?:,{_SPACE}{item}{_SPACE})*+)?+{closing}"


_PAIR = rf"{_STRING}{_SPACE}:{_SPACE}{_VALUE}"
_DICT = _list_of(_PAIR, r"\{", r"\}")
_FLAGS = "(?sU)"

DICT_LIST_PATTERN = rf"{_FLAGS}\A{_SPACE}{_list_of(_DICT, r'\[', r'\]')}{_SPACE}\z"
_DICT_PATTERN = _FLAGS + _DICT
_PAIR_PATTERN = rf"{_FLAGS}({_STRING}){_SPACE}:{_SPACE}({_VALUE})"


def is_dict_list(text: Column) -> Column:
    """Whether a text is a list of dicts with string keys; their values are strings, numbers, ``None``, ``True`` or ``False``."""
    return text.rlike(DICT_LIST_PATTERN)


def _plain(token: Column) -> Column:
    """A value without its quotes and the backslashes before quotes and backslashes; ``None`` is NULL."""
    quoted = token.rlike("^['\"]")
    inner = F.regexp_replace(F.substring(token, F.lit(2), F.length(token) - 2), r"""\\(['"\\])""", "$1")
    return F.when(quoted, inner).when(token != "None", token)


def dict_list_items(text: Column) -> Column:
    """The dicts of a text that :func:`is_dict_list` accepts, in order, as ``array<array<struct<key, value>>>``."""

    def pairs(item: Column) -> Column:
        keys = F.regexp_extract_all(item, F.lit(_PAIR_PATTERN), F.lit(1))
        values = F.regexp_extract_all(item, F.lit(_PAIR_PATTERN), F.lit(2))
        return F.zip_with(keys, values, lambda k, v: F.struct(_plain(k).alias("key"), _plain(v).alias("value")))

    return F.transform(F.regexp_extract_all(text, F.lit(_DICT_PATTERN), F.lit(0)), pairs)


def last_value(pairs: Column, key: str) -> Column:
    """The value of the last pair with this key, NULL without one."""
    return F.try_element_at(F.filter(pairs, lambda p: p["key"] == key), F.lit(-1))["value"]
