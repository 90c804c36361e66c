"""Sets of word shingles, each shingle as a 64-bit number."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from cinelake.llm.text_arrays import IS_SPACE, LOWER, padded, word_bounds


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: An odd factor for each place of a word in its shingle.
FACTORS = mix(np.arange(1001, 1033, dtype=np.uint64)) | np.uint64(1)


def hashed_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word; each distinct one is hashed once."""
    letters, bounds = data[~IS_SPACE[data]], np.append(0, np.cumsum(ends - starts))
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(letters)]).dictionary_encode()
    known = np.fromiter(map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64, len(words.dictionary))
    return known[np.asarray(words.indices)]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of ``width`` words of all texts, and where each text's begin (one more at the end).

    Only A to Z are lower-cased. A text of fewer words is one shingle, one without words has none.
    """
    data, offsets = padded(texts)
    data = LOWER[data]
    starts, ends, first = word_bounds(data, offsets)
    words = np.diff(first)
    counts = np.where(words, np.maximum(words - width + 1, 1), 0)
    at = np.append(0, np.cumsum(counts))
    position = np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], counts)
    end = np.repeat(first[1:], counts)
    hashes, shingles = np.append(hashed_words(data, starts, ends), np.zeros(width, np.uint64)), np.zeros(at[-1], np.uint64)
    for k in range(width):
        shingles += np.where(position + k < end, hashes[position + k] * FACTORS[k], np.uint64(0))
    shingles = mix(shingles)
    for a, b in zip(at[:-1], at[1:]):
        shingles[a:b].sort()
    new = np.ones(len(shingles), bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[at[:-1][counts > 0]] = True
    return shingles[new], np.append(0, np.cumsum(new))[at]


def set_digests(shingles: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit numbers for each set, both equal for equal sets; different sets share both by no realistic chance."""
    out = []
    for seed in (7, 11):
        totals = np.append(np.uint64(0), np.cumsum(mix(shingles + np.uint64(seed) * FACTORS[0])))
        out.append(mix(totals[at[1:]] - totals[at[:-1]] + np.diff(at).astype(np.uint64)).view(np.int64))
    return out[0], out[1]
