"""Language of a text, and of each stretch of a text that mixes languages.

A word's script narrows the candidate languages; letter n-grams score the word in
each of them; the best path through these scores (Viterbi), which pays a penalty for
every change of language, labels all words of the text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.text_arrays import IS_SPACE, LOWER, PAD, padded, slices, word_bounds

#: Buckets that letter n-grams are hashed into.
BUCKETS = 1 << 15
#: Log-likelihood that a change of language costs.
SWITCH_PENALTY = 25.0
#: Labelled documents of each language that the model is fitted on, at most about.
TRAINING_DOCUMENTS = 5_000
#: Numbers that documents draw from; those with small ones are in the sample.
DRAWS = 1 << 40
#: Share of a language's letters that a script needs to count as one of its scripts.
SCRIPT_SHARE = 0.02
UNDETERMINED = "und"

#: Scripts by the first code point of each range; letters before the first are Latin.
SCRIPT_RANGES = [
    (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"), (0x0600, "Arabic"),
    (0x0900, "Devanagari"), (0x0980, "Other Indic"), (0x0E00, "Thai"), (0x0E80, "Other Asian"), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "Other"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Symbols"), (0x2C00, "Other"),
    (0x3000, "Symbols"), (0x3040, "Kana"), (0x3400, "Han"), (0xA000, "Other"), (0xAC00, "Hangul"), (0xD800, "Other"), (0xF900, "Han"), (0xFB00, "Other"),
]
SCRIPTS = sorted({"Latin", *(name for _, name in SCRIPT_RANGES)})

RESULT = "lang string, score double, spans array<struct<start: int, end: int, lang: string>>"


def script_table() -> np.ndarray:
    """Script number by the first two UTF-8 bytes of a character above U+007F; -1 for other pairs."""
    starts = np.array([0, *(a for a, _ in SCRIPT_RANGES)])
    numbers = np.array([SCRIPTS.index(name) for name in ["Latin", *(name for _, name in SCRIPT_RANGES)]], np.int16)
    first, second = np.meshgrid(np.arange(256), np.arange(256), indexing="ij")
    point = np.where(first < 0xE0, (first & 0x1F) << 6 | second & 0x3F, (first & 0x0F) << 12 | (second & 0x3F) << 6)
    table = numbers[np.searchsorted(starts, point, "right") - 1]
    return np.where((first >= 0xC3) & (first < 0xF0) & (table != SCRIPTS.index("Symbols")), table, -1).astype(np.int16)


SCRIPT_OF = script_table()
LATIN = SCRIPTS.index("Latin")
IS_ASCII_LETTER = np.zeros(256, bool)
IS_ASCII_LETTER[ord("a") : ord("z") + 1] = True


def grams(data: np.ndarray) -> np.ndarray:
    """Bucket of the four bytes that end at each byte."""
    x = data.astype(np.uint32)
    h = x * np.uint32(0x9E3779B1)
    for back, factor in ((1, 0x85EBCA77), (2, 0xC2B2AE3D), (3, 0x27D4EB2F)):
        h[back:] += x[:-back] * np.uint32(factor)
    return ((h ^ (h >> np.uint32(13))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - 15)


def scripts(data: np.ndarray) -> np.ndarray:
    """Script number of the character that starts at each byte; -1 for other bytes."""
    out = np.where(IS_ASCII_LETTER[data], np.int16(LATIN), np.int16(-1))
    wide = np.flatnonzero(data >= 0xC3)
    out[wide] = SCRIPT_OF[data[wide], data[np.minimum(wide + 1, len(data) - 1)]]
    return out


@dataclass(frozen=True)
class LanguageModel:
    """``scores[l, b]``: log-probability of n-gram bucket b in language l; ``uses[l, s]``: whether l uses script s."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray


def fit_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", sample: int = TRAINING_DOCUMENTS, id: str = "doc_id") -> LanguageModel:
    """Count letter n-grams and scripts by language over about ``sample`` of each language's labelled documents.

    A language with fewer documents is learned from all of them, however rare it is. Of the others,
    a hash of id (if ``docs`` has that column) and text draws the documents, so copies of a text are
    drawn one by one.
    Rows without a label are left out; null texts count as empty. Without any labelled
    row the model knows no language and finds every text undetermined.
    """
    labelled = docs.where(F.col(lang).isNotNull())
    totals = {row["lang"]: row["count"] for row in labelled.groupBy(F.col(lang).alias("lang")).count().collect()}
    if common := {name: int(DRAWS * sample / total) for name, total in totals.items() if total > sample}:
        limits = F.create_map(*(F.lit(x) for pair in common.items() for x in pair))
        draw = F.pmod(F.xxhash64(*(name for name in (id, text) if name in docs.columns)), F.lit(DRAWS))
        labelled = labelled.where(draw < F.coalesce(F.try_element_at(limits, F.col(lang)), F.lit(DRAWS)))
    labelled = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def count(batches):
        for batch in batches:
            langs, texts = batch.column(0), batch.column(1)
            for name in langs.unique().to_pylist():
                totals = np.zeros(BUCKETS + len(SCRIPTS), np.int64)
                for part in slices(texts.filter(pc.equal(langs, name)), 4 << 20):
                    data = LOWER[padded(part)[0]]
                    totals[:BUCKETS] += np.bincount(grams(data)[~IS_SPACE[data]], minlength=BUCKETS)
                    found = scripts(data)
                    totals[BUCKETS:] += np.bincount(found[found >= 0], minlength=len(SCRIPTS))
                feature = np.flatnonzero(totals)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(feature), pa.string()), pa.array(feature, pa.int32()), pa.array(totals[feature])], names=["lang", "feature", "n"]
                )

    counts = labelled.mapInArrow(count, "lang string, feature int, n bigint").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), BUCKETS + len(SCRIPTS)))
    table[np.searchsorted(languages, counts["lang"]) if languages else [], counts["feature"]] = counts["n"]
    letters, by_script = table[:, :BUCKETS] + 0.5, table[:, BUCKETS:]
    return LanguageModel(
        languages,
        np.log(letters / letters.sum(axis=1, keepdims=True)).astype(np.float32),
        by_script >= SCRIPT_SHARE * np.maximum(by_script.sum(axis=1, keepdims=True), 1),
    )


def best_path(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Language number of each word: the path of highest score less ``penalty`` for each change, text by text.

    ``scores`` has a row for each word; text i has words ``first[i]`` to ``first[i + 1]``.
    All texts advance together, one word a step.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    at, lengths = first[:-1][order], lengths[order]
    running = len(at) - np.searchsorted(lengths[::-1], np.arange(lengths[0] if len(lengths) else 0), "right")
    came_from = np.empty(scores.shape, np.int16)
    same = np.arange(scores.shape[1], dtype=np.int16)
    best = np.zeros((len(at), scores.shape[1]), np.float64)
    for step, n in enumerate(running):
        now = best[:n]
        leader = now.argmax(axis=1)
        switched = now[np.arange(n), leader][:, None] - penalty
        rows = at[:n] + step
        came_from[rows] = np.where(now >= switched, same, leader[:, None])
        np.maximum(now, switched, out=now)
        now += scores[rows]
    path = np.empty(len(scores), np.int16)
    state = best.argmax(axis=1).astype(np.int16)
    for step in range(len(running) - 1, -1, -1):
        rows = at[: running[step]] + step
        path[rows] = state[: running[step]]
        state[: running[step]] = came_from[rows, path[rows]]
    return path


def label_texts(column: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    """A struct of :data:`RESULT` for each text."""
    n, k = len(column), len(model.languages)
    has_letter = np.asarray(pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False)) & (k > 0)
    scores, sizes, bounds, counts = [np.empty((0, k), np.float32)], [np.empty(0)], [np.empty((0, 2), np.int64)], [np.zeros(1, np.int64)]
    for part in slices(column, 4 << 20):
        data, offsets = padded(part)
        data = LOWER[data]
        starts, ends, first = word_bounds(data, offsets)
        counts.append(np.diff(first))
        if k and len(starts):
            gram, script = grams(data), scripts(data)
            now = np.stack([np.add.reduceat(table[gram], starts) for table in model.scores], axis=1)
            lettered, fits = np.zeros(len(starts), bool), np.zeros(now.shape, bool)
            for s in np.unique(script[script >= 0]):
                found = np.logical_or.reduceat(script == s, starts)
                lettered |= found
                fits |= found[:, None] & model.uses[:, s]
            now[~lettered] = 0
            now[fits.any(axis=1)[:, None] & ~fits] -= 10 * penalty
            points = np.cumsum((data & 0xC0) != 0x80)
            before = np.repeat(points[offsets[:-1]] + PAD, counts[-1])
            scores.append(now)
            sizes.append((ends - starts) * np.where(lettered, 1, 1e-6))
            bounds.append(np.stack([points[starts] - before, points[ends - 1] - before + 1], axis=1))
    first = np.cumsum(np.concatenate(counts)) if k else np.zeros(n + 1, np.int64)
    size, bound = np.concatenate(sizes), np.concatenate(bounds)
    path = best_path(np.concatenate(scores), first, penalty) if len(size) else np.empty(0, np.int16)
    text_of = np.repeat(np.arange(n), np.diff(first))
    share = np.bincount(text_of * k + path, size, n * k).reshape(n, k) if k else np.zeros((n, 1))
    names = np.array([*model.languages, UNDETERMINED], object)
    changes = (np.diff(text_of, prepend=-1) != 0) | (np.diff(path, prepend=np.int16(0)) != 0)
    opens = np.flatnonzero(changes & has_letter[text_of])
    closes = np.append(np.flatnonzero(changes), len(path))
    closes = closes[np.searchsorted(closes, opens, "right")] - 1 if len(opens) else opens
    spans = pa.StructArray.from_arrays(
        [pa.array(bound[opens, 0], pa.int32()), pa.array(bound[closes, 1], pa.int32()), pa.array(names[path[opens]], pa.string())], names=["start", "end", "lang"]
    )
    return pa.StructArray.from_arrays(
        [
            pa.array(names[np.where(has_letter, share.argmax(axis=1), k)], pa.string()),
            pa.array(np.where(has_letter, share.max(axis=1) / np.maximum(share.sum(axis=1), 1e-9), 0.0)),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(text_of[opens], np.arange(n + 1)), pa.int32()), spans),
        ],
        names=["lang", "score", "spans"],
    )


def language_of(text: Column, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Column:
    """Struct ``lang, score, spans`` of a text column.

    ``lang`` is the language of most of the text, ``score`` its share of the text's
    letters (0 to 1), ``spans`` the stretches of one language in code points, end
    exclusive. A text that is null, empty or without letters is ``und`` with score 0 and
    no spans.
    """

    @F.arrow_udf(RESULT)
    def label(column: pa.Array) -> pa.Array:
        return label_texts(column, model, penalty)

    return label(text)
