"""Substring deduplication by words: drop what an earlier passage already says.

Every window of ``window`` consecutive words gets a Rabin-Karp hash. Spark brings equal hashes
together and numbers their places; every window after the first is a repeat, and overlapping repeats
merge into maximal intervals that are removed. Windows are judged on the input, not on what
is left. Windows whose anchor (see ``windows``) occurs once cannot repeat and are not shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.llm.common import Scratch, steps, utf8, whole_texts
from airtally.llm.windows import anchor_runs, repeated_anchors, rolling, word_symbols
from airtally.settings import table_path

#: Second multiplier: two hashes of one window, 96 bits together, keep chance hits out at any size.
_CHECK_BASE = 0xD6E8FEB86659FD93


def window_hashes(candidates: DataFrame, window: int, gram: int) -> DataFrame:
    """``hash``, ``check``, ``doc_id`` and ``start`` (in words) of every window of
    ``candidates`` (doc_id, text, anchors) that has one of the anchors.

    ``repeats`` tells that the same window starts earlier within the batch, so that a window found
    in many documents leaves few places whose order is still open.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            batch = batch.sort_by("doc_id")
            values, at = word_symbols(*utf8(batch.column("text")))
            anchors, doc, first, counts = anchor_runs(values, at, window, gram)
            wanted = np.unique(batch.column("anchors").flatten().to_numpy()).view(np.uint64)
            hit = np.isin(anchors, wanted)
            doc, first, counts = doc[hit], first[hit], counts[hit]
            place = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            doc = np.repeat(doc, counts)
            hashes = rolling(values, window)[place]
            checks = (rolling(values, window, _CHECK_BASE)[place] >> np.uint64(33)).astype(np.int32)
            ids, starts = batch.column("doc_id").to_numpy()[doc], (place - at[doc]).astype(np.int32)
            order = np.argsort(hashes, kind="stable")  # equal windows stay in the order of their places
            before, after = order[:-1], order[1:]
            repeats = np.zeros(len(hashes), bool)
            repeats[after] = (hashes[before] == hashes[after]) & (checks[before] == checks[after]) & (
                (ids[before] != ids[after]) | (starts[before] != starts[after])
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(checks), pa.array(ids), pa.array(starts), pa.array(repeats)],
                names=["hash", "check", "doc_id", "start", "repeats"],
            )

    return candidates.mapInArrow(find, "hash long, check int, doc_id long, start int, repeats boolean")


def cut_words(texts: DataFrame, window: int) -> DataFrame:
    """Remove the words that the windows at ``starts`` cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            rows = []
            for text, starts in zip(batch.column("text").to_pylist(), batch.column("starts"), strict=True):
                found = text.encode().split()
                kept = found
                if starts.is_valid:
                    change = np.zeros(len(found) + 1, np.int64)
                    places = starts.values.to_numpy()
                    np.add.at(change, places, 1)
                    np.add.at(change, places + window, -1)
                    kept = list(compress(found, np.cumsum(change[:-1]) == 0))
                left = b" ".join(kept)
                rows.append((len(found), len(found) - len(kept), hashlib.sha256(left).hexdigest(), left.decode()))
            n_words, n_removed, digest, left = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(digest), pa.array(left, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )

    return texts.mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )


def remove_repeated_words(docs: DataFrame, window: int = 20, gram: int = 8) -> DataFrame:
    """Every document without the word windows that start earlier in the corpus.

    Words are runs of characters other than ASCII white space. "Earlier" is a smaller
    ``doc_id``, or the same document and an earlier start. ``kept_text`` joins the remaining
    words by one space, ``kept_sha256`` is its digest. Documents shorter than a window keep
    everything; a null text has no words; rows that share a ``doc_id`` count as one document;
    rows without one take no part. Other columns of ``docs`` are not read.
    """
    if not 0 < gram <= window:
        raise ValueError("gram must be between 1 and window")
    scratch = Scratch(docs.sparkSession, "repeated-words")
    texts = whole_texts(docs)
    anchors = scratch.store(repeated_anchors(texts, word_symbols, window, gram, across=False), "anchors")
    # Known repeats need no place among the others of their window, and are spread by document.
    windows = window_hashes(texts.join(anchors, "doc_id"), window, gram).withColumn(
        "spread", F.when(F.col("repeats"), F.col("doc_id"))
    )
    same = Window.partitionBy("hash", "check", "spread").orderBy("doc_id", "start")
    later = windows.withColumn("place", F.rank().over(same)).where("repeats or place > 1")
    starts = scratch.store(later.groupBy("doc_id").agg(F.collect_set("start").alias("starts")), "starts")
    scratch.drop("anchors")
    return cut_words(texts.join(starts, "doc_id", "left"), window)


def repeated_word_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words kept of every stored document once passages of 20 or more repeated words are cut."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return remove_repeated_words(docs).drop("kept_text")
