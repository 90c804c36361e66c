"""Typing free text: ids, money, dates and durations as built-in Spark expressions.

The text parsers are SQL expression templates (``*_sql``) over a text
expression, usually a column name, wrapped as Columns with ``F.expr``: one call
builds the whole expression, and each intermediate value is bound once with a
one-element ``transform`` so no regular expression runs twice. Nothing leaves
the JVM. Java regular expressions differ from other dialects in two ways that
matter here, so every pattern carries flags:

- ``(?U)`` makes ``\\s`` match Unicode spaces such as U+00A0 (no-break space).
- ``(?d)`` makes ``.`` stop only at ``\\n``, as in most scripting dialects.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelake.functions.variants import sql_string

# Seven-digit film id inside a link; longer digit runs are cut to seven.
IMDB_ID_PATTERN = r"tt\d{7}"

# Everything from a dollar sign through the last dash (hyphen, em dash, en dash)
# that is not followed by a lower-case letter; leaves a range's upper bound.
MONEY_RANGE_PATTERN = r"(?dU)\$.*[-—–](?![a-z])"
# Citation markers such as "[12]" and the spaces after them.
CITATION_PATTERN = r"(?U)\[\d+\]\s*"
# "$12.5 million", "$1 billon": a number scaled by a word.
MONEY_SCALED_PATTERN = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
# "$1,234,567" or "$1.234": digit groups, unless a scale word follows.
MONEY_GROUPED_PATTERN = r"\$\s*\d{1,3}(?:[,.]\d{3})+(?!\s[mb]illion)"

MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
_MONTH = "(?:" + "|".join(MONTH_NAMES) + ")"
# The four release-date forms, in priority order.
DATE_MONTH_DAY_YEAR_PATTERN = _MONTH + r"\s[123]\d,\s\d{4}"
DATE_NUMERIC_PATTERN = r"\d{4}.[01]\d.[123]\d"
DATE_MONTH_YEAR_PATTERN = _MONTH + r"\s\d{4}"
DATE_YEAR_PATTERN = r"\d{4}"
DATE_FORMS = [
    ("month_day_year", DATE_MONTH_DAY_YEAR_PATTERN),
    ("numeric", DATE_NUMERIC_PATTERN),
    ("month_year", DATE_MONTH_YEAR_PATTERN),
    ("year", DATE_YEAR_PATTERN),
]
# Years a date may hold; outside them the value is treated as unparsable.
MIN_YEAR, MAX_YEAR = 1678, 2261

# "1 hour 32 minutes", "1h 48m" (groups 1, 2) or "102 min" (group 3).
DURATION_PATTERN = r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m"


def _flags(pattern: str, flags: str) -> str:
    return f"(?{flags}){pattern}"


def _lit(s: str) -> str:
    return sql_string(s)


def _bind(value_sql: str, var: str, body_sql: str) -> str:
    """``body`` with ``var`` bound to ``value`` evaluated once (a one-element ``transform``)."""
    return f"transform(array({value_sql}), {var} -> {body_sql})[0]"


def extract_imdb_id(text: Column) -> Column:
    """First ``tt`` plus seven digits in the text, else NULL (never an empty string)."""
    return F.regexp_substr(text, F.lit(IMDB_ID_PATTERN))


def collapse_money_range_sql(text: str) -> str:
    """Replace ``$`` through the last qualifying dash with ``$``, keeping a range's upper bound."""
    return f"regexp_replace({text}, {_lit(MONEY_RANGE_PATTERN)}, {_lit(r'\$')})"


def strip_citations_sql(text: str) -> str:
    """Remove ``[digits]`` citation markers and the white space after them."""
    return f"regexp_replace({text}, {_lit(CITATION_PATTERN)}, '')"


def money_amount_sql(text: str) -> str:
    """Leftmost scaled or grouped dollar amount, ignoring case; scaled wins at one position."""
    return f"regexp_substr({text}, {_lit(_flags(f'({MONEY_SCALED_PATTERN}|{MONEY_GROUPED_PATTERN})', 'iU'))})"


def money_value_sql(amount: str) -> str:
    """Dollars in an amount: a scaled number times 1e6 or 1e9; grouped digits without commas.

    Grouped text that is then not a number (``1.234.567``) is NULL.
    """
    body = (
        f"CASE WHEN a IS NULL THEN CAST(NULL AS DOUBLE) "
        f"WHEN a RLIKE {_lit(_flags(MONEY_SCALED_PATTERN + '$', 'iU'))} THEN "
        f"try_cast(regexp_extract(a, {_lit(r'(?U)\$\s*(\d+\.?\d*)')}, 1) AS DOUBLE) * "
        f"CASE WHEN lower(a) RLIKE 'billi?on$' THEN 1e9 ELSE 1e6 END "
        f"ELSE try_cast(regexp_replace(a, {_lit(r'(?U)[$,\s]')}, '') AS DOUBLE) END"
    )
    return _bind(amount, "a", body)


def parse_money_sql(text: str, strip_citation_marks: bool = False) -> str:
    t = collapse_money_range_sql(text)
    if strip_citation_marks:
        t = strip_citations_sql(t)
    return money_value_sql(money_amount_sql(t))


def parse_money(text: str, strip_citation_marks: bool = False) -> Column:
    """Dollar amount in free money text, as DOUBLE, or NULL when none is found.

    ``text`` is a SQL expression, usually a column name. Steps: collapse ranges
    to their upper bound, optionally strip citation markers (budgets carry
    them), then read the leftmost amount.
    """
    return F.expr(parse_money_sql(text, strip_citation_marks))


def release_date_match_sql(text: str) -> str:
    pattern = "(?dU)(" + "|".join(p for _, p in DATE_FORMS) + ")"
    return f"regexp_substr({text}, {_lit(pattern)})"


def release_date_match(text: str) -> Column:
    """Leftmost match of the four date forms (case-sensitive); lower form wins at one position."""
    return F.expr(release_date_match_sql(text))


def date_of_match_sql(match: str) -> str:
    """Date of a matched date text; a missing month or day is 1; NULL if invalid or out of range."""
    months = "array(" + ", ".join(_lit(n) for n in MONTH_NAMES) + ")"
    numeric = _lit(r"(?dU)^\d{4}.[01]\d.[123]\d$")
    name = f"regexp_extract(x, {_lit('^(' + _MONTH + ')')}, 1)"
    parts = (
        "named_struct("
        f"'y', try_cast(CASE WHEN x RLIKE {_lit(r'^\d{4}')} THEN substring(x, 1, 4) "
        f"ELSE regexp_extract(x, {_lit(r'(\d{4})$')}, 1) END AS INT), "
        f"'mo', CASE WHEN x RLIKE {numeric} THEN try_cast(substring(x, 6, 2) AS INT) "
        f"WHEN {name} != '' THEN array_position({months}, {name}) ELSE 1 END, "
        f"'d', CASE WHEN x RLIKE {numeric} THEN try_cast(substring(x, 9, 2) AS INT) "
        f"WHEN x RLIKE {_lit(r'(?U)\s[123]\d,')} "
        f"THEN try_cast(regexp_extract(x, {_lit(r'(?U)\s([123]\d),')}, 1) AS INT) ELSE 1 END)"
    )
    body = (
        f"CASE WHEN p.y BETWEEN {MIN_YEAR} AND {MAX_YEAR} "
        "THEN try_to_date(format_string('%04d-%02d-%02d', p.y, p.mo, p.d), 'yyyy-MM-dd') END"
    )
    return _bind(_bind(match, "x", parts), "p", body)


def parse_release_date(text: str) -> Column:
    """Release text (a SQL expression) to DATE using the four ordered forms; NULL when none is valid."""
    return F.expr(date_of_match_sql(release_date_match_sql(text)))


def parse_minutes_sql(text: str) -> str:
    pattern = _lit(_flags(DURATION_PATTERN, "U"))
    groups = ", ".join(
        f"'g{i}', coalesce(try_cast(regexp_extract(t, {pattern}, {i}) AS DOUBLE), 0D)" for i in (1, 2, 3)
    )
    body = f"CASE WHEN t IS NULL THEN CAST(NULL AS DOUBLE) ELSE {_bind(f'named_struct({groups})', 'g', 'CASE WHEN g.g3 != 0 THEN g.g3 ELSE g.g1 * 60 + g.g2 END')} END"
    return _bind(text, "t", body)


def parse_minutes(text: str) -> Column:
    """Running-time text (a SQL expression) to minutes: group 3 when non-zero, else 60 × hours + minutes.

    Text without a match gives 0; NULL text stays NULL.
    """
    return F.expr(parse_minutes_sql(text))


def has_duration(text: Column) -> Column:
    """True when the text holds a case-sensitive match of the duration pattern."""
    return text.rlike(_flags(DURATION_PATTERN, "U"))


def flag_is_true(col: Column) -> Column:
    """True only for the exact text ``True``; anything else, NULL included, is false."""
    return col.eqNullSafe(F.lit("True"))


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds as a TIMESTAMP instant (independent of the session time zone)."""
    return F.timestamp_seconds(seconds)


def epoch_to_utc_date(seconds: Column) -> Column:
    """The UTC calendar day of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).try_cast("int"))


INTEGER_TEXT_PATTERN = r"^[+-]?\d+\z"
DECIMAL_TEXT_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def is_integer_text(col: Column) -> Column:
    """Optional sign followed by ASCII digits only."""
    return col.rlike(INTEGER_TEXT_PATTERN)


def is_decimal_text(col: Column) -> Column:
    """A plain decimal number, optionally signed and with an exponent."""
    return col.rlike(DECIMAL_TEXT_PATTERN)
