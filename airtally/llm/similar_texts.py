"""Similarity join of texts by Jaccard similarity of their word n-grams, with chosen paths.

A text is a set of hashed n-grams. In every run, a hash function picks a few n-grams of each set,
fewer per n-gram the larger the set; sets that share a pick meet in a bucket. Buckets that are
too large (a common phrase) are split again by the picks of the next hash function, so a set
follows its chosen paths down until few sets are left, which are compared exactly. Similar sets
share most n-grams and so some path; runs repeat until a pair at the threshold is found with the
target recall. Texts with equal sets travel as one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.common import Scratch, steps, utf8, whole_texts
from airtally.llm.windows import rolling, word_symbols
from airtally.operators.graph import connected_components
from airtally.settings import table_path

#: N-grams that a run picks from each set, on average.
PICKS = 1.5
#: A bucket above this size is split by the next picks, at most this often.
BUCKET_SETS = 500
DEPTH = 3
#: Sets that one comparison holds on each side.
BLOCK_SETS = 500
_TOKEN_BITS = 44
_TOKEN_MASK = np.uint64((1 << _TOKEN_BITS) - 1)


def runs_for(threshold: float, recall: float, depth: int = DEPTH) -> int:
    """Runs after which two sets at the threshold have met with probability ``recall``, even if
    they only meet ``depth`` picks down. Of equally large sets at similarity s, a share of
    2s / (1 + s) is common, and they share no pick with probability exp(-picks * share)."""
    meet = (1 - math.exp(-PICKS * 2 * threshold / (1 + threshold))) ** depth
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def token_sets(at: np.ndarray, data: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed n-grams of each document, one after the other, and where each begins.
    A text of fewer than ``size`` words has one n-gram: all its words."""
    values, first = word_symbols(at, data)
    lengths = np.diff(first)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    begin = np.cumsum(counts) - counts
    place = np.arange(int(counts.sum())) + np.repeat(first[:-1] - begin, counts)
    padded = np.concatenate((values, np.zeros(size, np.uint64)))
    hashes = rolling(padded, size)[place] if len(place) else np.zeros(0, np.uint64)
    for doc in np.flatnonzero((lengths > 0) & (lengths < size)).tolist():
        own = np.zeros(size, np.uint64)
        own[: lengths[doc]] = values[first[doc] : first[doc + 1]]
        hashes[begin[doc]] = rolling(own, size)[0]
    doc = np.repeat(np.arange(len(lengths), dtype=np.uint64), counts)
    both = np.sort(doc << np.uint64(_TOKEN_BITS) | hashes >> np.uint64(64 - _TOKEN_BITS))
    if len(both):
        both = both[np.append(True, both[1:] != both[:-1])]
    return both & _TOKEN_MASK, np.searchsorted(both >> np.uint64(_TOKEN_BITS), np.arange(len(lengths) + 1, dtype=np.uint64))


def set_picks(texts: DataFrame, size: int, runs: int) -> DataFrame:
    """``doc_id``, set size ``n``, fingerprints ``a`` and ``b`` of the set, and its ``picks``."""
    factors = np.random.default_rng(5).integers(1, 1 << 63, runs + 2, dtype=np.uint64) | np.uint64(1)
    kind = pa.list_(pa.struct([("run", pa.int32()), ("token", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            tokens, at = token_sets(*utf8(batch.column("text")), size)
            n = np.diff(at)
            doc = np.repeat(np.arange(len(n)), n)
            marks = []
            for factor in factors[-2:]:
                mixed = (tokens + np.uint64(1)) * factor
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((mixed ^ mixed >> np.uint64(31)) * factor)))
                marks.append((sums[at[1:]] - sums[at[:-1]]).view(np.int64))
            limit = np.minimum(PICKS / np.maximum(n, 1), 1.0) * (2.0**32)
            limit = limit[doc]
            run, chosen = [], []
            for i, factor in enumerate(factors[:runs]):
                mixed = tokens * factor
                hit = np.flatnonzero((((mixed ^ mixed >> np.uint64(29)) * factor) >> np.uint64(32)) < limit)
                run.append(np.full(len(hit), i, np.int32))
                chosen.append(hit)
            run, chosen = np.concatenate(run), np.concatenate(chosen)
            order = np.argsort(chosen, kind="stable")
            run, chosen = run[order], chosen[order]
            pick = pa.StructArray.from_arrays(
                [pa.array(run), pa.array(tokens[chosen].view(np.int64))], fields=list(kind.value_type)
            )
            ends = np.searchsorted(doc[chosen], np.arange(len(n) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), *map(pa.array, marks), pa.ListArray.from_arrays(pa.array(ends), pick)],
                names=["doc_id", "n", "a", "b", "picks"],
            )

    return texts.mapInArrow(find, "doc_id long, n long, a long, b long, picks array<struct<run:int,token:long>>")


def follow_paths(sets: DataFrame, runs: int, scratch: Scratch) -> DataFrame:
    """``path``, ``doc_id`` and ``parts`` of all sets that end in a bucket with others. A bucket
    that more picks do not part is compared whole, in ``parts`` of bounded size. Every run has
    hash functions of its own at each level (``run``, ``run + runs``, ...), so runs are independent."""
    at = sets.select("doc_id", F.explode("picks").alias("p")).where(F.col("p.run") < runs).select(
        "doc_id", "p.run", F.xxhash64("p.run", "p.token").alias("path")
    )
    leaves = None
    for level in range(1, DEPTH + 1):
        sizes = at.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        at = scratch.store(at.join(sizes, "path"), f"paths-{level}")
        large = at.where(F.col("size") > BUCKET_SETS)
        small = at.where(F.col("size") <= BUCKET_SETS)
        if level == DEPTH or large.isEmpty():
            done, at = at, None
        else:
            following = F.expr(f"transform(filter(picks, p -> p.run = run + {level * runs}), p -> p.token)")
            large = large.join(sets.select("doc_id", "picks"), "doc_id").withColumn("next", following).drop("picks")
            large = scratch.store(large, f"large-{level}")
            # If most sets of a bucket go the same way again, they are alike and more picks
            # would not part them.
            ways = large.groupBy("path", "size", F.array_min("next").alias("way")).count()
            alike = ways.where("way is not null and count > size / 3").select("path").distinct()
            done = small.unionByName(large.join(alike, "path", "left_semi").drop("next"))
            at = large.join(alike, "path", "left_anti").select("doc_id", "run", "path", F.explode("next").alias("token")).select(
                "doc_id", "run", F.xxhash64("path", "token").alias("path")
            ).distinct()
        leaves = done if leaves is None else leaves.unionByName(done)
        if at is None:
            break
    return leaves.groupBy("path", "doc_id").agg(F.ceil(F.max("size") / BLOCK_SETS).cast("int").alias("parts"))


def blocks(leaves: DataFrame) -> DataFrame:
    """Rows of each bucket with the blocks (``i`` <= ``j``) that compare them: a bucket of one
    part has one block, a larger one has a block for every two parts."""
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    return leaves.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "path", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"), "part", "doc_id"
    )


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Consecutive rows with equal ``path``, ``i`` and ``j``; groups may span batches."""
    waiting: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in ("path", "i", "j")])
        cuts = (np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()
        first = 0
        for end in [*cuts, batch.num_rows]:
            key = tuple(keys[:, first].tolist())
            if key != last and waiting:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(first, end - first))
            last, first = key, end
    if waiting:
        yield pa.Table.from_batches(waiting)


def _fresh(group: pa.Table) -> np.ndarray:
    """Which pairs of a block meet here first: they share no bucket with a smaller ``path``. In a
    block of two parts only pairs across the parts count."""
    path, i, j = (group.column(c)[0].as_py() for c in ("path", "i", "j"))
    n = group.num_rows
    fresh = ~np.eye(n, dtype=bool)
    part = group.column("part").to_numpy()
    if i != j:
        fresh &= part[:, None] != part[None, :]
    paths = group.column("paths").combine_chunks()
    row = np.repeat(np.arange(n), np.diff(paths.offsets.to_numpy()))
    values = paths.flatten().to_numpy()
    row, values = row[values < path], values[values < path]
    if len(values):
        _, column, counts = np.unique(values, return_inverse=True, return_counts=True)
        shared = counts[column] > 1
        if shared.any():
            row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
            met = np.zeros((n, int(column.max()) + 1), np.float32)
            met[row, column] = 1
            fresh &= (met @ met.T) == 0
    return fresh


def wanted_sets(placed: DataFrame) -> DataFrame:
    """Rows of ``placed`` (blocks with each document's ``paths``) that meet another set first there."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            if group.num_rows > 1 and (wanted := _fresh(group).any(axis=1)).any():
                yield from group.filter(pa.array(wanted)).combine_chunks().to_batches()

    ordered = placed.repartition("path", "i", "j").sortWithinPartitions("path", "i", "j")
    return ordered.mapInArrow(find, placed.schema)


def with_sets(texts: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``wanted`` with the ``tokens`` of each document's set."""
    places = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("path", "i", "j", "part")).alias("places"),
                                          F.first("paths").alias("paths"), F.first("copies").alias("copies"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            tokens, at = token_sets(*utf8(batch.column("text")), size)
            low = tokens.astype(np.uint32)
            sets = pa.array([low[a:b].tobytes() for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "places", "paths", "copies")), sets],
                names=["doc_id", "places", "paths", "copies", "tokens"],
            )

    kinds = "doc_id long, places array<struct<path:long,i:int,j:int,part:int>>, paths array<long>, copies long, tokens binary"
    found = texts.join(places, "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "places", "paths", "copies")
    return found.mapInArrow(find, kinds).select("doc_id", "paths", "copies", "tokens", F.explode("places").alias("p")).select(
        "p.*", "doc_id", "paths", "copies", "tokens"
    )


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every two sets."""
    n = len(sets)
    tokens = np.concatenate(sets)
    row = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = counts[column] > 1
    row, column = row[shared], column[shared]
    out = np.zeros((n, n), np.float32)
    if not len(column):
        return out
    column = np.unique(column, return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for first in range(0, int(column[-1]) + 1, 4096):
        a, b = np.searchsorted(column, (first, first + 4096))
        held = np.zeros((n, min(4096, int(column[-1]) + 1 - first)), np.float32)
        held[row[a:b], column[a:b] - first] = 1
        out += held @ held.T
    return out


def compare_sets(rows: DataFrame, threshold: float) -> DataFrame:
    """For each document and block with similar partners: their number with copies (``links``)
    and ``hub``, the smallest document that links lead to within the block."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            if group.num_rows < 2:
                continue
            sets = [np.frombuffer(t.as_buffer(), np.uint32) for t in group.column("tokens").combine_chunks()]
            n = np.array([len(s) for s in sets], np.float32)
            common = _intersections(sets)
            # Whole numbers: rounding must not decide at the threshold.
            linked = _fresh(group) & (common >= threshold * (n[:, None] + n[None, :] - common) - 1e-3)
            ids, copies = group.column("doc_id").to_numpy(), group.column("copies").to_numpy()
            hub = ids.copy()
            while True:
                lower = np.minimum(hub, np.where(linked, hub[None, :], np.iinfo(np.int64).max).min(axis=1))
                if (lower == hub).all():
                    break
                hub = lower
            some = linked.any(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[some]), pa.array((linked * copies[None, :]).sum(axis=1)[some]), pa.array(hub[some])],
                names=["doc_id", "links", "hub"],
            )

    ordered = rows.repartition("path", "i", "j").sortWithinPartitions("path", "i", "j")
    return ordered.mapInArrow(find, "doc_id long, links long, hub long")


def similar_groups(docs: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.99) -> DataFrame:
    """Group documents that links of similar texts connect.

    One row per ``doc_id``: ``class_id``, the smallest ``doc_id`` of its group, and ``n_links``,
    the number of documents whose sets of ``size``-word n-grams have a Jaccard similarity of at
    least ``threshold`` with its own. Words are compared as they are; texts of fewer words have
    one n-gram, and those without any word (or null) are alone. Rows that repeat a ``doc_id``
    count as one document, rows without one take no part. Other columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "similar-texts")
    texts, runs = whole_texts(docs), runs_for(threshold, recall)
    all_sets = scratch.store(set_picks(texts, size, runs * DEPTH), "sets")
    same = ["n", "a", "b"]
    classes = all_sets.where("n > 0").groupBy(*same).agg(
        F.min("doc_id").alias("first"), F.count_distinct("doc_id").alias("copies")
    )
    members = scratch.store(all_sets.drop("picks").distinct().join(classes, same, "left").select(
        "doc_id", F.coalesce("first", "doc_id").alias("first"), F.coalesce("copies", F.lit(1)).alias("copies")
    ), "members")
    firsts = members.where(F.col("doc_id") == F.col("first")).select("doc_id", "copies")
    sets = all_sets.select("doc_id", "picks").join(firsts, "doc_id").dropDuplicates(["doc_id"])
    leaves = scratch.store(follow_paths(sets, runs, scratch), "leaves")
    paths = leaves.groupBy("doc_id").agg(F.collect_set("path").alias("paths")).join(firsts, "doc_id")
    wanted = scratch.store(wanted_sets(blocks(leaves).join(paths, "doc_id")), "wanted")
    links = scratch.store(compare_sets(with_sets(texts, wanted, size), threshold), "links")
    groups = connected_components(links.select("hub", F.col("doc_id").alias("name")))
    counts = links.groupBy("doc_id").agg(F.sum("links").alias("links"))
    of_first = groups.select(F.col("name").alias("first"), F.col("label").alias("class_id")).join(
        counts.withColumnRenamed("doc_id", "first"), "first", "left"
    )
    return members.join(of_first, "first", "left").select(
        "doc_id", F.coalesce("class_id", "first").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )


def keep_one_of_similar(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar ones, all columns as they were."""
    groups = similar_groups(docs)
    keep = groups.where(F.col("doc_id") == F.col("class_id")).select(F.col("doc_id").alias("__keep"))
    return docs.join(keep, docs["doc_id"] == F.col("__keep"), "left_semi")


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group and number of links of every stored document, at a similarity of 0.8 or more."""
    return similar_groups(spark.read.parquet(table_path(data_dir, "documents")))
