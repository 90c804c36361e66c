"""The best documents for each of many short texts, by how much rare vocabulary they share.

Every task holds its documents as a grid of terms by documents whose cells say how much a term adds to a
document's score. A quadtree over the grid keeps only cells that aren't empty, in Z-order, and for each
larger square the greatest value inside. The terms of an item descend it together: the sum of their squares'
values bounds the score of every document in a range, the best ranges are opened first, and
those that can't reach the item's best documents so far are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.tables import saved
from cinelake.llm.text_arrays import LOWER, padded, slices
from cinelake.operators.rows import with_dense_numbers

TOP = 50
#: Items that search all documents at a time; their terms go to every task.
BLOCK_ITEMS = 500
#: Documents of one grid.
GRID_DOCUMENTS = 1 << 11
SLICE_BYTES = 4 << 20
#: Ranges of so many documents (as a power of two) are opened in order of their bounds, a few first and then more.
RANGE_BITS, FIRST_RANGES = 3, 4

#: Bytes of letters, digits and all characters beyond ASCII.
IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts with A to Z in lower case, and where each text's begin (one more at the end)."""
    data, offsets = padded(texts)
    inside = IN_TERM[data]
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0)))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    letters, bounds = LOWER[data[inside]], np.append(0, np.cumsum(sizes))
    terms = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)])
    return terms, np.searchsorted(starts, offsets)


def spread_bits(x: np.ndarray) -> np.ndarray:
    """Put a 0 before every bit of numbers under 2**32."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


def z_order(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return (spread_bits(rows) << np.uint64(1)) | spread_bits(columns)


class Treap:
    """Greatest values of the squares of a grid, for squares of 1, 2, 4 and more cells a side that aren't empty."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        cells = z_order(rows, columns)
        order = np.argsort(cells)
        self.levels = [(cells[order], values[order])]
        while len(self.levels[-1][0]) and self.levels[-1][0][-1]:
            cells, values = self.levels[-1]
            above = cells >> np.uint64(2)
            starts = np.flatnonzero(np.diff(above, prepend=~above[0]))
            self.levels.append((above[starts], np.maximum.reduceat(values, starts)))

    def values(self, level: int, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Value of the square of each row and column, counted in squares of that level; 0 where it is empty."""
        cells, values = self.levels[level]
        wanted = z_order(rows, columns)
        at = np.minimum(np.searchsorted(cells, wanted), len(cells) - 1)
        return np.where(cells[at] == wanted, values[at], 0)


@dataclass
class Best:
    """The best documents of every item so far, best first; ties go to the smaller id."""

    items: int
    item: np.ndarray
    doc: np.ndarray
    score: np.ndarray

    @classmethod
    def none(cls, items: int) -> Best:
        return cls(items, *np.zeros((3, 0), np.int64))

    def add(self, item: np.ndarray, doc: np.ndarray, score: np.ndarray) -> None:
        item, doc, score = np.append(self.item, item), np.append(self.doc, doc), np.append(self.score, score)
        order = np.lexsort((doc, -score, item))
        item = item[order]
        kept = np.arange(len(item)) - np.searchsorted(item, item) < TOP
        self.item, self.doc, self.score = item[kept], doc[order][kept], score[order][kept]

    def needed(self) -> np.ndarray:
        """The score that a document needs to be among the best of each item."""
        last = np.searchsorted(self.item, np.arange(self.items), "right") - 1
        full = np.bincount(self.item, minlength=self.items) == TOP
        return np.where(full, self.score[last] if len(self.score) else 1, 1)


@dataclass
class Ranges:
    """Ranges of documents that items may find something in, with the terms that occur there."""

    key: np.ndarray  # number of the item and of the range
    bound: np.ndarray
    path_range: np.ndarray  # index into the above for each term
    path_row: np.ndarray

    def only(self, kept: np.ndarray) -> Ranges:
        paths = kept[self.path_range]
        return Ranges(self.key[kept], self.bound[kept], (np.cumsum(kept) - 1)[self.path_range[paths]], self.path_row[paths])


def halved(treap: Treap, level: int, ranges: Ranges, bits: int, needed: np.ndarray) -> Ranges:
    """Both halves of every range, at the level below ``level``, that can still reach the needed score."""
    halves = (ranges.key[ranges.path_range] << 1)[:, None] + np.arange(2)
    rows = np.repeat(ranges.path_row, 2)
    halves = halves.reshape(-1)
    column_bits = bits - level + 1
    values = treap.values(level - 1, rows >> (level - 1), halves & ((1 << column_bits) - 1))
    there = values > 0
    key, path_range = np.unique(halves[there], return_inverse=True)
    bound = np.zeros(len(key), np.int64)
    np.add.at(bound, path_range, values[there])
    return Ranges(key, bound, path_range, rows[there]).only(bound >= needed[key >> column_bits])


def search_grid(treap: Treap, doc_ids: np.ndarray, item_rows: np.ndarray, row_items: np.ndarray, best: Best) -> None:
    """Add the documents of one grid to the best ones. ``item_rows`` are the terms of all items, ``row_items`` their items."""
    bits = len(treap.levels) - 1
    key, path_range = np.unique(row_items, return_inverse=True)
    ranges = Ranges(key, np.full(len(key), np.iinfo(np.int64).max), path_range, item_rows)
    level = bits
    while level > min(RANGE_BITS, bits):
        ranges = halved(treap, level, ranges, bits, best.needed())
        level -= 1
    item = ranges.key >> (bits - level)
    order = np.lexsort((-ranges.bound, item))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order)) - np.searchsorted(item[order], item[order])
    start, end = 0, FIRST_RANGES
    while start <= place.max(initial=-1):
        opened = ranges.only((place >= start) & (place < end) & (ranges.bound >= best.needed()[item]))
        for below in range(level, 0, -1):
            opened = halved(treap, below, opened, bits, best.needed())
        if level == 0:
            opened.bound = np.zeros(len(opened.key), np.int64)
            np.add.at(opened.bound, opened.path_range, treap.values(0, opened.path_row, opened.key[opened.path_range] & ((1 << bits) - 1)))
            opened = opened.only(opened.bound > 0)
        best.add(opened.key >> bits, doc_ids[opened.key & ((1 << bits) - 1)], opened.bound)
        start, end = end, end * 4


def _search_block(docs: DataFrame, items: list) -> DataFrame:
    """``number, doc_id, score`` of the best documents of each task for one block of items."""
    words, at = terms_of(pa.array([row["text"] for row in items], pa.string()))
    vocabulary = pc.unique(words)
    item_of = np.repeat(np.arange(len(items)), np.diff(at))
    pairs = np.unique(item_of * max(len(vocabulary), 1) + np.asarray(pc.index_in(words, value_set=vocabulary)).astype(np.int64))
    numbers = np.array([row["number"] for row in items], np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1), SLICE_BYTES):
                terms, first = terms_of(texts)
                row = np.asarray(pc.fill_null(pc.index_in(terms, value_set=vocabulary), -1)).astype(np.int64)
                doc = np.repeat(np.arange(len(texts)), np.diff(first))
                cells, times = np.unique((doc * (len(vocabulary) + 1) + row)[row >= 0], return_counts=True)
                ends = np.searchsorted(cells, np.arange(len(texts) + 1) * (len(vocabulary) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(done, len(texts)),
                        pa.array(np.diff(first), pa.int64()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(cells % (len(vocabulary) + 1), pa.int32())),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(times, pa.int64())),
                    ],
                    names=["doc_id", "n", "terms", "times"],
                )
                done += len(texts)

    grid = saved(docs.mapInArrow(count, "doc_id bigint, n bigint, terms array<int>, times array<bigint>"), "terms")
    n_docs, n_terms = grid.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, df in grid.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        frequency[term] = df
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in frequency], np.int64)
    # Terms of like weight are neighbours in the grid, so that large squares bound them well.
    place = np.empty(len(vocabulary), np.int64)
    place[np.argsort(-weight, kind="stable")] = np.arange(len(vocabulary))
    item_rows, row_items = place[pairs % max(len(vocabulary), 1)], pairs // max(len(vocabulary), 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best.none(len(items))
        for part in (batch.slice(start, GRID_DOCUMENTS) for batch in batches for start in range(0, len(batch), GRID_DOCUMENTS)):
            row, column = np.asarray(pc.list_flatten(part["terms"])), np.asarray(pc.list_parent_indices(part["terms"]))
            times = np.asarray(pc.list_flatten(part["times"]))
            length = 50 + 50 * np.asarray(part["n"]) * n_docs // max(n_terms, 1)
            value = weight[row] * (1_000_000_000 * times // (1000 * times + 20 * length[column]))
            found = value > 0
            if found.any():
                search_grid(Treap(place[row[found]], column[found], value[found]), np.asarray(part["doc_id"]), item_rows, row_items, best)
        yield pa.RecordBatch.from_arrays([pa.array(numbers[best.item]), pa.array(best.doc), pa.array(best.score)], names=["number", "doc_id", "score"])

    return grid.select("doc_id", "n", "terms", "times").mapInArrow(search, "number bigint, doc_id bigint, score bigint")


def search_documents(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the :data:`TOP` best documents of every item that share a term with it, best first.

    Terms are stretches of letters and digits, A to Z in lower case. A term counts more the fewer documents
    hold it, the more often the document does, and the shorter the document is; all but the terms' weights is
    integer arithmetic. Equal scores are in order of ``doc_id``, which must be a whole number. Null texts have no
    terms. Items that repeat an id are searched each on its own, and so are ranked apart. Items
    search in blocks of :data:`BLOCK_ITEMS`, each against all documents.
    """
    docs = docs.select(F.col(id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    numbered = with_dense_numbers(items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")), "number")
    blocks = range(0, numbered.count(), BLOCK_ITEMS)
    schema = "number bigint, doc_id bigint, score bigint"
    found = items.sparkSession.createDataFrame([], schema)
    for start in blocks:
        found = found.union(_search_block(docs, numbered.where(F.col("number").between(start, start + BLOCK_ITEMS - 1)).collect()))
    order = Window.partitionBy("number").orderBy(F.col("score").desc(), "doc_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP)
    return best.join(numbered.select("number", "item_id"), "number").select("item_id", "rank", "doc_id", "score")
