"""Rolling hashes over words and bytes, and the windows that can repeat at all.

Two equal windows hold the same lowest-hashed gram (their anchor) at the same place. So a
window can only repeat if its anchor does, and counting anchors, about one per
``(window - gram) / 2`` positions, rules most of a corpus out before any window is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.llm.common import steps, utf8

#: Odd multiplier of the polynomial hashes, modulo 2^64.
BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_INDEX_BITS = 28
#: A random 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def rolling(values: np.ndarray, length: int, base: int = BASE) -> np.ndarray:
    """Rabin-Karp hash of every run of ``length`` values, modulo 2^64: the hash of a run of
    a + b values is hash(a) * base^b + hash(b), so log2(length) passes are enough."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    out, done, part, size = None, 0, values, 1
    while True:
        if length & size:
            if out is None:
                out = part
            else:
                n = len(values) - done - size + 1
                out = out[:n] * np.uint64(pow(base, size, 1 << 64)) + part[done : done + n]
            done += size
        if done == length:
            return out
        part = part[: len(part) - size] * np.uint64(pow(base, size, 1 << 64)) + part[size:]
        size *= 2


def words(at: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each document.
    Documents follow one another in ``data``, cut at ``at``; words never cross documents."""
    n = len(data)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(at), np.int64)
    inside = ~_IS_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[at] = True
    starts = np.flatnonzero(inside & (edge[:n] | np.concatenate(([True], ~inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | np.concatenate((~inside[1:], [True])))) + 1
    return starts, ends, np.searchsorted(starts, at)


def word_hashes(starts: np.ndarray, ends: np.ndarray, data: np.ndarray) -> np.ndarray:
    """64-bit polynomial hash of every word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    longest = int((ends - starts).max())
    powers = np.full(longest, BASE, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    letters = BYTE_VALUES[data[np.repeat(starts, lengths) + place]] * powers[place]
    mixed = np.add.reduceat(letters, first)
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def anchor_runs(
    values: np.ndarray, at: np.ndarray, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of consecutive windows that share an anchor: the anchor's hash, the run's
    document, its first window and its number of windows.

    ``at`` holds each document's first value and the end; no window crosses documents.
    """
    n = len(values) - window + 1
    none = np.zeros(0, np.int64)
    if n <= 0:
        return none.astype(np.uint64), none, none, none
    hashes = rolling(values, gram)
    low = (hashes & np.uint64(_MASK ^ ((1 << _INDEX_BITS) - 1))) | np.arange(len(hashes), dtype=np.uint64)
    span, size = window - gram + 1, 1
    while size * 2 <= span:
        low = np.minimum(low[:-size], low[size:])
        size *= 2
    low = np.minimum(low[:n], low[span - size : span - size + n])
    lengths = np.diff(at)
    doc = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    valid = np.flatnonzero(doc[:n] == doc[window - 1 :])
    if not len(valid):
        return none.astype(np.uint64), none, none, none
    anchor = (low[valid] & np.uint64((1 << _INDEX_BITS) - 1)).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(anchor[1:] != anchor[:-1]) + 1))
    counts = np.diff(np.append(first, len(valid)))
    return hashes[anchor[first]], doc[valid[first]].astype(np.int64), valid[first], counts


Symbols = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def byte_symbols(at: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte as a symbol, and each document's first symbol."""
    return BYTE_VALUES[data], at


def word_symbols(at: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every word as a symbol, and each document's first symbol."""
    starts, ends, first = words(at, data)
    return word_hashes(starts, ends, data), first


def repeated_anchors(texts: DataFrame, symbols: Symbols, window: int, gram: int, across: bool) -> DataFrame:
    """``doc_id`` and ``anchors``: the anchors of its windows that occur more than once.
    With ``across`` an anchor must occur in two documents. Documents without any are left out."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            values, at = symbols(*utf8(batch.column("text")))
            hashes, doc, _, _ = anchor_runs(values, at, window, gram)
            if across:  # once for each document is enough
                order = np.lexsort((hashes, doc))
                hashes, doc = hashes[order], doc[order]
                new = np.ones(len(doc), bool)
                new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
                hashes, doc = hashes[new], doc[new]
            ids = batch.column("doc_id").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(ids[doc])], names=["anchor", "doc_id"]
            )

    same = Window.partitionBy("anchor")
    repeats = F.min("doc_id").over(same) != F.max("doc_id").over(same) if across else F.count("*").over(same) > 1
    found = texts.mapInArrow(find, "anchor long, doc_id long").withColumn("repeats", repeats).where("repeats")
    return found.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
