"""Secrets in texts: passwords, tokens and keys, by regular expressions behind a trigram index.

From each expression follows which three-letter strings a text must hold to match. An
inverted index lists the texts of each such string; a rule reads only those texts that
all its lists have in common. Rules without necessary strings read every text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.expressions import row_key
from cinelake.llm.tables import saved


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # Runs of 32 or more at once, as most runs of such letters are parts of words.
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
#: A private key from its first line to its last. If that one is missing, all lines that only a key can have.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{16,}+)++(?:(?:\s|\\[nr])++[A-Za-z0-9+/]++={0,2}+(?![^\r\n]))?+)?+)"
)
#: Private keys, and prefixes that services give their tokens.
MORE_RULES = (
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("code_host", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + MORE_RULES
#: Alternatives that a rule's query may have; a pattern with more reads every text.
MAX_ALTERNATIVES = 64

SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams, in lower case: a match holds all strings of at least one set.

    An empty set means that a text can match without any known trigram.
    """
    Found = set[tuple[frozenset[str], str]]  # trigrams so far, and the letters right before the next one

    def broken(found: Found) -> Found:
        return {(grams, "") for grams, _ in found}

    def follow(parsed, found: Found) -> Found:
        for kind, value in parsed:
            name = str(kind)
            if name == "LITERAL":
                letter = chr(value).lower()
                found = {(grams | ({tail[-2:] + letter} if len(tail) > 1 else set()), tail[-2:] + letter) for grams, tail in found}
            elif name == "SUBPATTERN":
                found = follow(value[3], found)
            elif name == "BRANCH":
                found = set().union(*(follow(branch, found) for branch in value[1]))
            elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
                least, most, inner = value
                once = follow(inner, found)
                found = (once if most == 1 else broken(once)) | (found if least == 0 else set())
            elif name not in ("AT", "ASSERT", "ASSERT_NOT"):
                found = broken(found)
            if len(found) > MAX_ALTERNATIVES:
                found = {(frozenset.intersection(*(grams for grams, _ in found)), "")}
        return found

    sets = {grams for grams, _ in follow(re._parser.parse(pattern), {(frozenset(), "")})}
    return sorted((s for s in sets if not any(other < s for other in sets)), key=sorted)


def trigram_index(texts: DataFrame, grams: Sequence[str]) -> DataFrame:
    """Postings ``gram, key``: which rows of ``texts`` (``key, text``) hold which of ``grams``, in any case."""
    lower = texts.select("key", F.lower("text").alias("lower"))
    held = F.array_compact(F.array(*(F.when(F.contains("lower", F.lit(gram)), F.lit(gram)) for gram in grams)))
    return lower.select(F.explode(held).alias("gram"), "key")


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``key, kinds``: the rules whose query a row's postings fulfil; rows without any are left out."""
    held = index.groupBy("key").agg(F.collect_set("gram").alias("grams"))
    fulfilled = [
        F.when(F.exists(F.array(*(F.array(*map(F.lit, sorted(s))) for s in sets)), lambda s: F.size(F.array_except(s, F.col("grams"))) == 0), F.lit(kind))
        for kind, sets in queries.items()
    ]
    return held.select("key", F.array_compact(F.array(*fulfilled)).alias("kinds")).where("size(kinds) > 0")


def matches(text: Column, rule: SecretRule, rank: int) -> Column:
    """Spans of a rule's matches, leftmost first and without overlaps; then short ones are dropped.

    Where a match starts follows from the lengths of what stands between the matches.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("judged"),
    )

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        spans = F.when(part["judged"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), step, lambda state: state["spans"])


def with_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES, id: str = "doc_id", text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with a new column ``into``: all spans, by start and then in the rules' order.

    Each is a struct of ``start`` and ``end`` (code points, end exclusive), ``kind`` and the
    rule's ``rank``. A null or empty text has none. Repeated rows are found alike.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: sets for kind, sets in queries.items() if all(sets)}
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"), row_key(F.col(id), F.col(text)).alias("key"))
    if indexed:
        grams = sorted(set().union(*(s for sets in indexed.values() for s in sets)))
        rows = rows.join(saved(candidates(trigram_index(rows.select("key", "text"), grams), indexed), "secret-candidates"), "key", "left")
    text, none = F.coalesce("text", F.lit("")), F.array().cast(SPANS)
    spans = [
        F.when(F.array_contains("kinds", rule.kind), matches(text, rule, rank)).otherwise(none) if rule.kind in indexed else matches(text, rule, rank)
        for rank, rule in enumerate(rules)
    ]
    return rows.select("row.*", F.array_sort(F.concat(*spans)).alias(into))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with ``mark`` in place of every span; spans that overlap or touch become one mark."""

    def step(state: Column, span: Column) -> Column:
        apart = span["start"] > state["at"]
        new = F.concat(state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark))
        first = (state["at"] == 0) & (state["out"] == "")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(apart, new).when(first, F.lit(mark)).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
