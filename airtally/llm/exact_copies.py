"""Exact deduplication with an extendible-hash index on shared files.

Each task first folds the copies within a batch, so a text that fills a third of the corpus
reaches the index once per batch. What is left is stored as pages in the shared folder. The
index directory starts with one bucket and doubles while a bucket holds too many pages; each
bucket covers a range of hash keys, and each owner task gets neighbouring buckets. Owners walk
their pages in key order, chain the texts whose keys collide, and compare bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.common import WHITE_SPACE, Scratch, partitions, whole_texts
from airtally.settings import table_path

#: The directory stops doubling at 2^16 entries; a bucket that is still too full stays whole.
MAX_DEPTH = 16


def fold_batches(entries: DataFrame) -> DataFrame:
    """Mark the copies within each batch: ``local_id`` is the smallest ``doc_id`` with the same
    text, and only that row, with ``copies``, keeps its text."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("doc_id").to_numpy(), batch.column("key").to_numpy()
            local, copies, own = ids.copy(), np.ones(len(ids), np.int64), np.ones(len(ids), bool)
            order = np.lexsort((ids, keys))
            same = np.flatnonzero(keys[order][1:] == keys[order][:-1])
            texts = batch.column("text")
            chain: list[tuple[str, int]] = []
            for k in same.tolist():
                i, j = int(order[k]), int(order[k + 1])
                if not chain or keys[chain[0][1]] != keys[j]:
                    chain = [(texts[i].as_py(), i)]
                text = texts[j].as_py()
                first = next((at for known, at in chain if known == text), None)
                if first is None:
                    chain.append((text, j))
                else:
                    local[j], own[j] = ids[first], False
                    copies[first] += 1
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), batch.column("text_sha256"), pa.array(local),
                 pa.array(copies), pa.compute.if_else(pa.array(own), texts, None)],
                names=["doc_id", "key", "text_sha256", "local_id", "copies", "text"],
            )

    return entries.mapInArrow(
        fold, "doc_id long, key long, text_sha256 string, local_id long, copies long, text string"
    )


def grow_directory(counts: np.ndarray, capacity: int) -> list[tuple[int, int, int]]:
    """Buckets (first slot, end slot, pages) over 2^d slots of the key space.

    Starts with one bucket; a bucket over ``capacity`` splits at its next key bit, and the
    directory doubles when a bucket is already as deep as it, until single slots remain.
    """
    depth = int(len(counts)).bit_length() - 1
    before = np.concatenate(([0], np.cumsum(counts)))
    buckets, local_depth = [(0, len(counts))], 0
    while local_depth < depth and any(before[b] - before[a] > capacity for a, b in buckets):
        local_depth += 1
        buckets = [
            half
            for a, b in buckets
            for half in (
                [(a, (a + b) // 2), ((a + b) // 2, b)]
                if before[b] - before[a] > capacity else [(a, b)]
            )
        ]
    return [(a, b, int(before[b] - before[a])) for a, b in buckets]


def assign_owners(buckets: list[tuple[int, int, int]], owners: int) -> np.ndarray:
    """Owner of every slot: neighbouring buckets share one, and owners get alike many pages."""
    total = max(1, sum(n for _, _, n in buckets))
    out, done = np.zeros(buckets[-1][1], np.int32), 0
    for a, b, n in buckets:
        out[a:b] = min(owners - 1, (done + n // 2) * owners // total)
        done += n
    return out


def chain_pages(pages: DataFrame) -> DataFrame:
    """For pages ordered by key and ``local_id``: the first document with the same text."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, known = None, []
        for batch in batches:
            ids, texts, keep = batch.column("local_id").to_pylist(), batch.column("text"), []
            for i, k in enumerate(batch.column("key").to_pylist()):
                if k != key:
                    key, known = k, []
                text = texts[i].as_buffer()
                first = next((doc for other, doc in known if other == text), None)
                if first is None:
                    first = ids[i]
                    known.append((pa.py_buffer(text.to_pybytes()), first))
                keep.append(first)
            yield pa.RecordBatch.from_arrays(
                [batch.column("local_id"), batch.column("text_sha256"), batch.column("copies"),
                 pa.array(keep, pa.int64())],
                names=["local_id", "text_sha256", "copies", "keep_id"],
            )

    return pages.select("local_id", "text_sha256", "copies", "key", "text").mapInArrow(
        chain, "local_id long, text_sha256 string, copies long, keep_id long"
    )


def exact_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal once each run of white space is one space.

    One row per document: ``keep_id`` is the smallest ``doc_id`` of its group and ``kept``
    tells whether the row is that one; ``group_size`` counts the group's rows. A null text
    counts as empty. Rows that repeat a ``doc_id`` and text are counted and stay or go
    together; rows without a ``doc_id`` take no part. Other columns are not read.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "exact-copies")
    text = F.regexp_replace("text", WHITE_SPACE, " ")
    entries = whole_texts(docs).select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256")
    )
    pages = scratch.store(fold_batches(entries), "pages")
    texts = pages.where("text is not null")
    slot = F.shiftrightunsigned("key", 64 - MAX_DEPTH).cast("int")
    counted = texts.groupBy(slot.alias("slot")).count().toPandas()
    counts = np.zeros(1 << MAX_DEPTH, np.int64)
    counts[counted["slot"].to_numpy(np.int64)] = counted["count"].to_numpy()
    owners = partitions(spark)
    buckets = grow_directory(counts, max(1, int(counts.sum()) // (8 * owners)))
    owner = assign_owners(buckets, owners)
    directory = spark.createDataFrame(
        pd.DataFrame({"slot": np.arange(len(owner), dtype=np.int32), "owner": owner}), "slot int, owner int"
    )
    owned = texts.withColumn("slot", slot).join(F.broadcast(directory), "slot")
    owned = owned.repartitionById(owners, "owner").sortWithinPartitions("key", "local_id")
    # A repeated row can lead several batches with one local_id and text; they are one entry.
    chained = chain_pages(owned).groupBy("local_id", "text_sha256").agg(
        F.min("keep_id").alias("keep_id"), F.sum("copies").alias("copies")
    )
    chained = scratch.store(chained, "chained")
    sizes = chained.groupBy("keep_id", "text_sha256").agg(F.sum("copies").alias("group_size"))
    groups = chained.drop("copies").join(sizes, ["keep_id", "text_sha256"])
    return pages.select("doc_id", "text_sha256", "local_id").join(groups, ["local_id", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns as they were."""
    keep = exact_groups(docs).where("kept").select(F.col("doc_id").alias("__keep")).distinct()
    kept = docs.join(keep, docs["doc_id"] == F.col("__keep"), "left_semi")
    return kept.dropDuplicates(["doc_id"])


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored documents are exact copies, and which one of each group stays."""
    return exact_groups(spark.read.parquet(table_path(data_dir, "documents")))
