"""Documents packed into sequences of a fixed number of tokens, as few as can be.

Every task packs its share of the documents best-fit decreasing and computes a lower
bound from dual feasible functions. Where the number of sequences meets the bound, the
packing is proven to be the best; the other tasks put the documents of their emptier
sequences together, deal them out anew and pack again.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.tables import saved
from cinelake.llm.text_arrays import IS_SPACE, slices, utf8_bytes

SEQUENCE_TOKENS = 2048
#: Documents that one task packs, about.
TASK_PIECES = 200_000
#: After so many rounds a packing stands without proof.
MAX_ROUNDS = 4
#: Sequences with no larger share of free places stay as they are while others are packed again.
FULL_ENOUGH = 0.01
SLICE_BYTES = 4 << 20

#: How the vocabulary's tokenizer splits texts before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes that certainly begin a character other than white space.
STARTS_WORD = ~IS_SPACE
STARTS_WORD[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3]] = False

#: Strings that the vocabulary reads as one token wherever a text has them.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

PIECES = "piece int, start bigint, length bigint, ids array<int>"


class WordTokenizer:
    """Token ids of whole texts by a byte-level BPE vocabulary; of each slice of texts it encodes distinct words only.

    Such a vocabulary never joins a word to the space before the next one, so a text's ids
    are those of its words, each with its leading space. ``path`` is a file of ranks (a
    token in base 64 and its id per line). Texts that hold a string of ``special`` are cut there first; without
    any, such strings are plain text.
    """

    def __init__(self, path: str, special: dict[str, int] | None = None):
        self.special = special or {}
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(id) for token, id in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.cutting = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=self.special) if special else None
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]

    def _encode_joined(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each has; every word must begin with a space."""
        data, offsets = utf8_bytes(words)
        cuts = np.append(offsets[:-1:2000], offsets[-1])
        ids = np.concatenate([self.encoding.encode_to_numpy(data[a:b].tobytes().decode()) for a, b in zip(cuts, cuts[1:])])
        return ids, np.diff(np.searchsorted(np.cumsum(self.sizes[ids]), offsets[1:]) + 1, prepend=0)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's begin (one more at the end). Null is empty."""
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        special = np.zeros(len(texts), bool)
        for token in self.special:
            special |= np.asarray(pc.match_substring(texts, token), bool)
        if not special.any():
            return self._plain(texts)
        ids, at = self._plain(pc.if_else(pa.array(special), pa.scalar(b"", texts.type), texts))
        cut = [self.cutting.encode_to_numpy(text.decode(), allowed_special="all") for text in texts.filter(pa.array(special)).to_pylist()]
        sizes = np.diff(at)
        sizes[special] = [len(x) for x in cut]
        return np.insert(ids, np.repeat(at[:-1][special], sizes[special]), np.concatenate(cut)), np.append(0, np.cumsum(sizes))

    def _plain(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = utf8_bytes(texts)
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        cut = np.zeros(len(data) + 1, bool)
        cut[: len(data) - 1] = (data[:-1] == 0x20) & STARTS_WORD[data[1:]]
        cut[offsets[1:][np.diff(offsets) > 0] - 1] = False
        joins = cut.copy()
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])
        joins = joins[bounds[:-1]]
        # Words with a leading space are encoded once; the first word of a text, if it has none, each time.
        common = words.filter(pa.array(joins)).dictionary_encode()
        known, counts = self._encode_joined(common.dictionary) if len(common) else (np.empty(0, np.uint32), np.empty(0, np.int64))
        first = [self.encoding.encode_to_numpy(word.decode()) for word in words.filter(pa.array(~joins)).to_pylist()]
        ids = np.concatenate([known, *first])
        counts = np.concatenate([counts, [len(x) for x in first]]).astype(np.int64)
        number = np.empty(len(words), np.int64)
        number[joins] = common.indices
        number[~joins] = np.arange(len(counts) - len(first), len(counts))
        starts, counts = (np.cumsum(counts) - counts)[number], counts[number]
        after = np.concatenate([[0], np.cumsum(counts)])
        return ids[np.arange(after[-1]) + np.repeat(starts - after[:-1], counts)], after[np.searchsorted(bounds, offsets)]


def token_pieces(docs: DataFrame, tokenizer_file: str, id: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS, end_id: int = 0, apart: str | None = None) -> DataFrame:
    """``doc_id`` and :data:`PIECES` of every document, ``end_id`` added as its last token, and the column ``apart`` if one is named.

    Only a document of more than ``capacity`` tokens is cut; all its pieces but the first are full.
    """

    def cut(batches):
        tokenize = WordTokenizer(tokenizer_file, SPECIAL_TOKENS)
        for batch in batches:
            done = 0
            for texts in slices(batch.column(1), SLICE_BYTES):
                ids, at = tokenize(texts)
                rows = []
                for k, size in enumerate((np.diff(at) + 1).tolist()):
                    first = (size - 1) % capacity + 1
                    bounds = [0, *range(first, size + 1, capacity)]
                    rows += [(done + k, piece, a, b - a) for piece, (a, b) in enumerate(zip(bounds, bounds[1:]))]
                row, piece, start, length = zip(*rows)
                # Pieces follow one another as the texts do, so all their ids are one array.
                ended = np.insert(ids.astype(np.int32), at[1:], end_id)
                own = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *length]), pa.int32()), pa.array(ended))
                kept = [batch.column(c).take(pa.array(row)) for c in range(2, batch.num_columns)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), own, *kept],
                    names=["doc_id", "piece", "start", "length", "ids", *batch.schema.names[2:]],
                )
                done += len(texts)

    kept = [apart] if apart else []
    schema = ", ".join([f"doc_id {docs.schema[id].dataType.simpleString()}", PIECES, *(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)])
    return docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"), *kept).mapInArrow(cut, schema)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of every length, and how much of each bin stays free."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free: list[int] = []
    by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0  # bit r is set if a bin has r free places
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        if fits := some >> length:
            room = length + (fits & -fits).bit_length() - 1
            chosen = by_free[room].pop()
            if not by_free[room]:
                some ^= 1 << room
        else:
            room, chosen = capacity, len(free)
            free.append(capacity)
        bins[item], offsets[item], free[chosen] = chosen, capacity - room, room - length
        if room > length:
            by_free[room - length].append(chosen)
            some |= 1 << (room - length)
    return bins, offsets, np.array(free, np.int64)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can undercut.

    A dual feasible function maps lengths so that whatever fits into a bin still does; the
    mapped lengths' sum, in bins, is then a bound. Two families are tried: one rounds
    lengths over a threshold up and drops those under it, one rounds to multiples of capacity / k.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    most = -(-int((counts * size).sum()) // capacity)
    for low in range(1, capacity // 2 + 1):
        total = capacity * int(counts[capacity - low + 1 :].sum()) + int((counts * size)[low : capacity - low + 1].sum())
        most = max(most, -(-total // capacity))
    for k in range(1, 101):
        whole = (k + 1) * size % capacity == 0
        mapped = np.where(whole, k * size, (k + 1) * size // capacity * capacity)
        most = max(most, -(-int((counts * mapped).sum()) // (k * capacity)))
    return most


def pack_apart(lengths: np.ndarray, kinds: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """As :func:`best_fit_decreasing` with lengths of different kinds in different bins, and the sum of their :func:`fewest_bins`."""
    bins, offsets, free, fewest = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), np.empty(0, np.int64), 0
    for kind in np.unique(kinds):
        own = np.flatnonzero(kinds == kind)
        some, offsets[own], left = best_fit_decreasing(lengths[own], capacity)
        bins[own], free, fewest = some + len(free), np.append(free, left), fewest + fewest_bins(lengths[own], capacity)
    return bins, offsets, free, fewest


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, task_pieces: int = TASK_PIECES, apart: str | None = None) -> DataFrame:
    """``pieces`` with ``sequence_id``, ``offset`` and ``fewest``; no sequence holds more than ``capacity`` tokens and none has gaps.

    With ``apart``, the name of a column, a sequence only holds pieces that agree in it.
    Pieces whose ``sequence_id`` agrees but for its last 32 bits were packed together, and no packing of those
    takes fewer sequences than ``fewest``.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    length_at = pieces.columns.index("length")
    packed, turn, open_pieces, n = [], 0, pieces, pieces.count()
    while n:
        tasks = -(-n // task_pieces)
        last = tasks == 1 or turn == MAX_ROUNDS - 1

        def pack_task(batches, turn=turn, last=last):
            table = pa.Table.from_batches(list(batches))
            if not len(table):
                return
            lengths = table.column(length_at).to_numpy().astype(np.int64)
            kinds = table.column(apart).combine_chunks().dictionary_encode("encode").indices.to_numpy() if apart else np.zeros(len(lengths), np.int8)
            bins, offsets, free, fewest = pack_apart(lengths, kinds, capacity)
            proven = last or len(free) == fewest
            sequence = (turn << 56) + (TaskContext.get().partitionId() << 32) + bins
            for name, column in (("sequence_id", sequence), ("offset", offsets), ("fewest", np.full(len(bins), fewest)), ("settled", proven | (free[bins] <= capacity * FULL_ENOUGH))):
                table = table.append_column(name, pa.array(column))
            yield from table.to_batches(max_chunksize=50_000)

        now = saved(open_pieces.repartition(tasks).mapInArrow(pack_task, f"{schema}, sequence_id bigint, offset bigint, fewest bigint, settled boolean"), "packed")
        packed.append(now.where("settled").drop("settled"))
        open_pieces = now.where("not settled").select(*pieces.columns)
        n = 0 if last else open_pieces.count()
        turn += 1
    out = packed[0] if packed else pieces.withColumns({name: F.lit(0).cast("bigint") for name in ("sequence_id", "offset", "fewest")})
    for more in packed[1:]:
        out = out.union(more)
    return out


def pack_documents(docs: DataFrame, tokenizer_file: str, id: str = "doc_id", text: str = "text", capacity: int = SEQUENCE_TOKENS, apart: str | None = None) -> DataFrame:
    """``doc_id, piece, start, length, ids, sequence_id, offset, fewest`` for every piece of every document.

    ``ids`` are the piece's tokens, ``start`` counts the document's tokens before the piece, ``offset`` those before it in
    its sequence; ``fewest`` is the bound of :func:`pack`. A null or empty text is a piece of its end token alone. Repeated rows are
    packed as often as they occur. With ``apart``, the name of a column such as the language, documents that differ in it
    share no sequence, and the column is returned too. Other columns are ignored.
    """
    pieces = saved(token_pieces(docs, tokenizer_file, id, text, capacity, apart=apart).withColumn("row", F.monotonically_increasing_id()), "pieces")
    # Only lengths are packed; the tokens move once, to their places.
    kept = [apart] if apart else []
    places = pack(pieces.select("row", "length", *kept), capacity, apart=apart).drop("length", *kept)
    return pieces.join(places.hint("shuffle_hash"), "row").drop("row")
