"""Training documents that hold passages of benchmark texts, found even when some words were replaced.

Spaced seeds: fixed masks pick some of the words in a short stretch and ignore the
others, so a replaced word leaves the hashes of many stretches as they are. Stretches
with equal hashes lay a document's words beside the benchmark's, and a count of equal
words in that alignment decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.expressions import let, row_key, unused, words_of
from cinelake.llm.tables import saved

#: Of the words at a place, each mask reads those marked 1.
MASKS = ("1101011", "11100101", "1010010011")
#: Benchmark texts of fewer words don't hold all masks; runs of equal words find them.
SHORT_WORDS = max(map(len, MASKS))
#: A passage is a stretch of so many words, of which at least so many are equal.
PASSAGE_WORDS, EQUAL_WORDS = 16, 12
#: Seeds of the benchmark are broadcast up to this number (16 bytes each); beyond it, the join shuffles.
BROADCAST_SEEDS = 2_000_000


def run_of(size: int) -> int:
    """Words in a row that are certainly equal where a text of ``size`` words occurs with as many replaced as a passage may have."""
    return size // (size - -(-EQUAL_WORDS * size // PASSAGE_WORDS) + 1)


def seeds_of(words: Column, masks: Sequence[str] = MASKS) -> Column:
    """An array with, for every word, the hashes of the masks laid from there on (null past the end)."""

    def at(hashes: Column) -> Column:
        def masked(i: Column, mask: str) -> Column:
            picked = [F.get(hashes, i + k) for k, bit in enumerate(mask) if bit == "1"]
            return F.when(i + len(mask) <= F.size(hashes), F.xxhash64(F.lit(mask), *picked))

        return F.transform(hashes, lambda _, i: F.array(*(masked(i, mask) for mask in masks)))

    return let(F.transform(words, lambda word: F.xxhash64(word)), at)


def _placed_seeds(texts: DataFrame, *keys: str, masks: Sequence[str] = MASKS) -> DataFrame:
    """``keys, place, seed``: a row for every seed of every text."""
    seeds = texts.select(*keys, F.posexplode(F.flatten(seeds_of(words_of(F.col("text")), masks))).alias("n", "seed"))
    return seeds.where("seed is not null").select(*keys, F.expr(f"cast(n div {len(masks)} as int)").alias("place"), "seed")


def best_passage(document: Column, item: Column, shift: Column) -> Column:
    """Struct ``equal, start, length`` of the stretch with most equal words when ``item`` starts at word ``shift`` of ``document``."""
    first, last = F.greatest(F.lit(0), -shift), F.least(F.size(item), F.size(document) - shift)
    same = F.transform(F.sequence(first, last - 1), lambda i: F.when(F.get(item, i) == F.get(document, i + shift), 1).otherwise(0))

    def best(same: Column) -> Column:
        length = F.least(F.lit(PASSAGE_WORDS), F.size(same))
        counts = F.transform(
            F.sequence(F.lit(0), F.size(same) - length),
            lambda i: F.struct(F.aggregate(F.slice(same, i + 1, length), F.lit(0), lambda a, b: a + b).alias("equal"), (-(i + first + shift)).alias("back")),
        )
        most = F.array_max(counts)
        return F.struct(most["equal"].alias("equal"), (-most["back"]).alias("start"), length.alias("length"))

    return F.when(last > first, let(same, best))


def contaminated(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id, item_id, start, n_words, n_equal``: a row for each document and benchmark text that share a passage.

    They share one if, in some alignment, :data:`EQUAL_WORDS` of :data:`PASSAGE_WORDS` words
    in a row are equal, ignoring case; ``start`` is the passage's first word in the document.
    Where a document or benchmark text ends inside the passage, the words up to there must hold as many
    equal ones. A benchmark text of fewer words may also occur whole, with as large a share of equal words;
    an empty or null one is in no document. Documents without a passage don't appear. Repeated rows give
    one row. Other columns are ignored.
    """
    docs = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text")).where("text is not null").withColumn("key", row_key("doc_id", "text"))
    items = benchmark.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    items = items.withColumn("item", row_key("item_id", "text"))
    size = F.size(words_of(F.col("text")))
    wanted, masks = _placed_seeds(items.where(size >= SHORT_WORDS), "item"), list(MASKS)
    for n in sorted(row.n for row in items.select(size.alias("n")).where(f"n between 1 and {SHORT_WORDS - 1}").distinct().collect()):
        run = "1" * run_of(n)
        wanted = wanted.union(_placed_seeds(items.where(size == n), "item", masks=[run]))
        masks += [run] * (run not in masks)
    wanted = saved(wanted.withColumnRenamed("place", "item_place").distinct(), "benchmark-seeds")
    if wanted.count() <= BROADCAST_SEEDS:
        wanted = F.broadcast(wanted)
    hits = _placed_seeds(docs, "key", masks=masks).join(wanted, "seed").select("key", "item", (F.col("place") - F.col("item_place")).alias("shift"))
    hits = saved(hits.distinct(), "seed-hits")

    found = docs.join(hits, "key").join(items.select("item", "item_id", words_of(F.col("text")).alias("words")), "item")
    found = found.select("doc_id", "item_id", F.size("words").alias("size"), best_passage(words_of(F.col("text")), F.col("words"), F.col("shift")).alias("passage"))
    found = found.where(f"passage.equal >= {EQUAL_WORDS} or passage.length >= size and passage.equal * {PASSAGE_WORDS} >= {EQUAL_WORDS} * passage.length")
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("passage.equal", (-F.col("passage.start")).alias("back"), "passage.length")).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.back")).alias("start"), F.col("best.length").alias("n_words"), F.col("best.equal").alias("n_equal"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that share no passage with ``benchmark``."""
    found = saved(contaminated(docs, benchmark).select("doc_id").distinct(), "contaminated")
    name = unused(docs, "found")
    return docs.join(found.withColumnRenamed("doc_id", name), F.col("doc_id").eqNullSafe(F.col(name)), "left_anti")
