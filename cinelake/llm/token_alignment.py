"""How two tokenizers cut the same text: groups of tokens that cover the same bytes, and which tokens overlap.

All texts of a slice are one flat column of tokens on each side. Running sums of the tokens' sizes give the byte where
each ends, and a hash join on these ends brings the two sides together: ends that both have close a
group, and every other end is covered by one token of the other side. How often two tokens meet is counted by
Arrow in each slice and added up by Spark.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.packing import WordTokenizer
from cinelake.llm.tables import saved
from cinelake.llm.text_arrays import slices, utf8_bytes

SLICE_BYTES = 1 << 20
#: Places in a link's number for the second tokenizer's id.
ID_BITS = 32


@functools.lru_cache(1)
def tokenizers(a_file: str, b_file: str) -> tuple[WordTokenizer, PieceTokenizer]:
    """Both tokenizers, loaded once for all tasks of a Python process."""
    return WordTokenizer(a_file), PieceTokenizer(b_file)


def as_lists(values: np.ndarray | pa.Array, at: np.ndarray) -> pa.ListArray:
    """Consecutive pieces of a flat array as lists, given where each begins (one more at the end)."""
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))


def binaries(data: np.ndarray, bounds: np.ndarray) -> pa.LargeBinaryArray:
    """Consecutive pieces of an array of bytes, without copying them."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])


class PieceTokenizer:
    """Token ids of texts by a model of pieces in which white space begins a piece and never follows other characters.

    Merging therefore never crosses the start of a run of spaces, and of each slice only distinct stretches from one
    run to the next are encoded. The model adds a space before each text; the texts given here already have it.
    """

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.space = [self.model.piece_to_id("▁")]
        ids = range(self.model.get_piece_size())
        pieces = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids, map(self.model.id_to_piece, ids))]
        self.pieces = pa.array(pieces, pa.large_binary())
        self.sizes = np.array([len(p) for p in pieces])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, where each text's begin (one more at the end), and whether its pieces spell the text."""
        data, offsets = utf8_bytes(texts)
        space = data == 0x20
        cut = np.append(space & ~np.concatenate([[False], space[:-1]]), True)
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        parts = binaries(data, bounds).dictionary_encode()
        # The model gives a lone space, which is an empty text with the space it adds, no piece.
        found = [ids or self.space for ids in self.model.encode([part[1:].decode() for part in parts.dictionary.to_pylist()], num_threads=1)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ends = np.cumsum(sizes)
        known = np.fromiter((id for ids in found for id in ids), np.int32, ends[-1] if len(ends) else 0)
        # The bytes of consecutive pieces are one buffer already; only the bounds between stretches differ.
        letters, bounds_of_pieces = utf8_bytes(self.pieces.take(pa.array(known)))
        spelled = binaries(letters, bounds_of_pieces[np.append(0, ends)])
        wrong = ~np.asarray(pc.equal(spelled, parts.dictionary), bool)
        number = np.asarray(parts.indices)
        counts, starts = sizes[number], (ends - sizes)[number]
        after = np.append(0, np.cumsum(counts))
        ids = known[np.arange(after[-1]) + np.repeat(starts - after[:-1], counts)]
        of_text = np.searchsorted(bounds, offsets)
        return ids, after[of_text], np.diff(np.append(0, np.cumsum(wrong[number]))[of_text]) == 0


def token_ends(ids: pa.ListArray, sizes: np.ndarray) -> pa.Table:
    """``end, id, text``: the byte after each token, counted through all texts, its id and the number of its text."""
    flat = pc.list_flatten(ids)
    return pa.table({"end": pc.cumulative_sum(pa.array(sizes).take(flat)), "id": flat, "text": pc.list_parent_indices(ids)})


def aligned(a_ids: pa.ListArray, b_ids: pa.ListArray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Links of texts that both tokenizers spell alike, and the number of tokens up to the end of each group.

    A link is a stretch of bytes that one token of each side covers; there is one for each byte at which any
    token ends. The table has its ``text`` and the ids ``a`` and ``b``.
    """
    a, b = token_ends(a_ids, a_sizes), token_ends(b_ids, b_sizes)
    both = a.join(b, "end", join_type="full outer", right_suffix="_b", use_threads=False).sort_by("end").combine_chunks()
    shared = np.flatnonzero(np.asarray(pc.and_(both["id"].is_valid(), both["id_b"].is_valid())))
    a_until = np.cumsum(np.asarray(both["id"].is_valid()))[shared]
    b_until = np.cumsum(np.asarray(both["id_b"].is_valid()))[shared]
    links = pa.table({"text": pc.coalesce(both["text"], both["text_b"]), "a": pc.fill_null_backward(both["id"]), "b": pc.fill_null_backward(both["id_b"])})
    return links, a_until, b_until


ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, groups array<struct<a: array<int>, b: array<int>>>, links array<bigint>, times array<bigint>"


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str, id: str = "doc_id", text: str = "text", summarize: Callable[[pa.ListArray], pa.Array] | None = None) -> DataFrame:
    """``row, doc_id`` and :data:`ALIGNED` for every row of ``docs``, as a written table.

    ``a_file`` holds the ranks of a byte-level vocabulary, ``b_file`` a model of pieces. Texts are encoded with a space
    before them and without special tokens. ``n_a`` and ``n_b`` count the tokens; each of the ``n_groups`` ``groups`` has the ids ``a`` and ``b`` that cover the same bytes.
    ``links`` are the distinct pairs of overlapping tokens, as one number each (``a`` in the upper half), and ``times``
    how often each occurs.
    Null and empty texts, and those that the pieces don't spell, have no tokens and empty lists. ``row`` tells rows of one id apart.
    ``summarize`` turns the groups of some documents into a text for each, kept as ``summary``, so that nobody has to read
    the groups back for it.
    """
    extra = ", summary string" if summarize else ""

    def align(batches):
        first, second = tokenizers(a_file, b_file)
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1), SLICE_BYTES):
                texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
                usable = pc.greater(pc.binary_length(texts), 0)
                spaced = pc.if_else(usable, pc.binary_join_element_wise(pa.scalar(b" ", pa.large_binary()), texts, pa.scalar(b"", pa.large_binary())), pa.scalar(b"", pa.large_binary()))
                b_ids, b_at, right = second(spaced)
                if not right.all():
                    spaced = pc.if_else(pa.array(right), spaced, pa.scalar(b"", pa.large_binary()))
                    b_ids, b_at, _ = second(spaced)
                a_ids, a_at = first(spaced)
                a_lists, b_lists = as_lists(a_ids.astype(np.int32), a_at), as_lists(b_ids, b_at)
                links, a_until, b_until = aligned(a_lists, b_lists, first.sizes, second.sizes)
                number = pc.add(pc.shift_left(links["a"].cast(pa.int64()), ID_BITS), links["b"].cast(pa.int64()))
                counts = pa.table({"text": links["text"], "link": number}).group_by(["text", "link"], use_threads=False).aggregate([([], "count_all")]).sort_by("text").combine_chunks()
                of_text = np.searchsorted(np.asarray(counts["text"]), np.arange(len(texts) + 1))
                of_groups = np.searchsorted(a_until, a_at, "right")
                of_groups[0] = 0
                sides = [as_lists(ids.flatten(), np.append(0, until)) for ids, until in ((a_lists, a_until), (b_lists, b_until))]
                groups = as_lists(pa.StructArray.from_arrays(sides, ["a", "b"]), of_groups)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(done, len(texts)),
                        pa.array(np.diff(a_at), pa.int64()),
                        pa.array(np.diff(b_at), pa.int64()),
                        pa.array(np.diff(of_groups), pa.int64()),
                        groups,
                        as_lists(np.asarray(counts["link"]), of_text),
                        as_lists(np.asarray(counts["count_all"]), of_text),
                        *([summarize(groups)] if summarize else []),
                    ],
                    names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links", "times", *(["summary"] if summarize else [])],
                )
                done += len(texts)
            # Processes outlive their tasks, and would keep this memory while the executor does other work.
            pa.default_memory_pool().release_unused()

    rows = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text")).mapInArrow(align, f"doc_id {docs.schema[id].dataType.simpleString()}, {ALIGNED}{extra}")
    return saved(rows.withColumn("row", F.monotonically_increasing_id()), "aligned")


def _count_links(batches):
    """How many documents of each batch hold each link."""
    for batch in batches:
        counts = pa.table({"link": batch.column(0).flatten()}).group_by("link", use_threads=False).aggregate([([], "count_all")]).combine_chunks()
        yield from counts.rename_columns(["link", "docs"]).to_batches()


def link_counts(rows: DataFrame) -> DataFrame:
    """``link, a, b, docs, best`` for every pair of tokens that overlap in some document of :func:`align_tokenizers`.

    ``docs`` is the number of documents that hold it, ``best`` whether no other pair of the same ``a`` is in more.
    """
    counts = rows.select("links").mapInArrow(_count_links, "link bigint, docs bigint").groupBy("link").agg(F.sum("docs").alias("docs"))
    counts = counts.select("link", F.shiftright("link", ID_BITS).alias("a"), F.col("link").bitwiseAND((1 << ID_BITS) - 1).alias("b"), "docs")
    # An id of the first tokenizer has at most as many pairs as the second has ids.
    return saved(counts.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a"))), "link_counts")


def link_sums(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """``row, n_links, n_best, count_sum`` of every document with links.

    They are its links, those of them that are ``best``, and the sum of their ``docs``. Spark sends
    ``counts`` to all tasks if the written table is small, and deals both sides by link otherwise.
    """
    links = rows.select("row", F.inline(F.arrays_zip("links", "times"))).join(counts.select(F.col("link").alias("links"), "docs", "best"), "links")
    return links.groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("docs")).alias("count_sum")
    )


def group_texts(groups: pa.ListArray) -> pa.Array:
    """All groups of each document as one text, such as ``5,17|8;3|9,2``: ids of both sides, in order."""
    sides = [pc.binary_join(ids.cast(pa.list_(pa.string())), ",") for ids in groups.flatten().flatten()]
    at = np.append(0, np.cumsum(np.asarray(pc.list_value_length(groups))))
    return pc.binary_join(as_lists(pc.binary_join_element_wise(*sides, "|"), at), ";")


def group_digests(groups: pa.ListArray) -> pa.Array:
    """SHA-256 of each document's :func:`group_texts`, empty where there are no groups."""
    return pa.array([hashlib.sha256(text.encode()).hexdigest() if text else "" for text in group_texts(groups).to_pylist()], pa.string())
