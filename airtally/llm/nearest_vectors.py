"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing.

A table hashes a vector by a few random projections, each cut into cells of equal width. A query
visits its own bucket and those next to it, in the order in which they are likely to hold a
near vector: by the squared distance to the cell borders that must be crossed. All tables'
finds are merged and ranked by their exact inner product. Vectors get one more coordinate that
gives them all the same length; then the largest inner product is the smallest distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.llm.common import Scratch
from airtally.settings import table_path

TABLES = 6
PROJECTIONS = 6
WIDTH = 2.0
#: Buckets that a query visits in each table.
PROBES = 40
#: Vectors that one task compares at once, about; larger buckets are split.
CELL_VECTORS = 8_000


def probe_order(inside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` most promising moves to other buckets, one row each (-1, 0 or 1 for every
    projection), for a query that lies at ``inside`` (0 to 1) of its cell in each projection."""
    costs = sorted(
        (cost, i, move) for i, x in enumerate(inside.tolist()) for cost, move in ((x * x, -1), ((1 - x) ** 2, 1))
    )
    moves = np.zeros((count, len(inside)), np.int64)
    waiting, found = [(costs[0][0], (0,))], 1  # the first row stays at home
    while waiting and found < count:
        cost, chosen = heapq.heappop(waiting)
        used = [costs[j][1] for j in chosen]
        if len(set(used)) == len(used):
            for j in chosen:
                moves[found, costs[j][1]] = costs[j][2]
            found += 1
        last = chosen[-1]
        if last + 1 < len(costs):
            more = cost + costs[last + 1][0]
            heapq.heappush(waiting, (more, (*chosen, last + 1)))
            heapq.heappush(waiting, (more - costs[last][0], (*chosen[:-1], last + 1)))
    return moves[:found]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``vector`` (doubles) and ``norm``, without vectors that are null or zero or
    hold a null or non-finite component."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vector = F.col("embedding").cast("array<double>")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    return vectors.where(F.col("vec_id").isNotNull() & F.forall("embedding", finite)).select(
        F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    ).withColumn("norm", norm).where("norm > 0")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _hashed(rows: DataFrame, longest: dict[int, float], probes: int, seed: int) -> DataFrame:
    """``slot`` (table and bucket) for each table, and for each of ``probes`` moves. Every
    dimension in ``longest`` (with its largest norm) has projections and buckets of its own."""

    def projections(dimension: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rng = np.random.default_rng(seed)
        directions = rng.normal(size=(TABLES, dimension + 1, PROJECTIONS))
        shifts = rng.uniform(0, 1, (TABLES, PROJECTIONS))
        return directions, shifts, rng.integers(1, 1 << 62, (TABLES, PROJECTIONS)) | 1

    def place(batch: pa.RecordBatch, dimension: int, drawn: tuple[np.ndarray, np.ndarray, np.ndarray]) -> pa.RecordBatch:
        directions, shifts, factors = drawn
        vectors = _matrix(batch.column("vector"))
        if probes > 1:  # queries: any length, no extra coordinate
            unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            extra = np.zeros(len(unit))
        else:
            unit = vectors / longest[dimension]
            extra = np.sqrt(np.maximum(0, 1 - (unit**2).sum(axis=1)))
        unit = np.column_stack((unit, extra))
        slots, source, home = [], [], []
        for table in range(TABLES):
            position = unit @ directions[table] / WIDTH + shifts[table]
            cell = np.floor(position).astype(np.int64)
            if probes > 1:
                moves = [probe_order(x, probes) for x in position - cell]
                rows = np.repeat(np.arange(len(cell)), [len(m) for m in moves])
                moves = np.concatenate(moves)
                cell = cell[rows] + moves
                home.append(~moves.any(axis=1))
            else:
                rows = np.arange(len(cell))
                home.append(np.ones(len(cell), bool))
            slots.append((cell * factors[table]).sum(axis=1) * TABLES + table)
            source.append(rows)
        source = np.concatenate(source)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(source), dimension, np.int32)), pa.array(np.concatenate(slots)),
             batch.column("vec_id").take(pa.array(source)), batch.column("vector").take(pa.array(source)),
             pa.array(np.concatenate(home))],
            names=["dimension", "slot", "vec_id", "vector", "home"],
        )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, drawn = 0, None
        for whole in batches:
            for first in range(0, whole.num_rows, 1000):
                batch = whole.slice(first, 1000)
                sizes = pc.list_value_length(batch.column("vector")).to_numpy()
                for dimension in np.unique(sizes).tolist():
                    if dimension != last:
                        last, drawn = dimension, projections(dimension)
                    yield place(batch.filter(pa.array(sizes == dimension)), dimension, drawn)

    return rows.select("vec_id", "vector").mapInArrow(
        find, "dimension int, slot long, vec_id long, vector array<double>, home boolean"
    )


def _best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest of each query; equal scores go to the smaller id."""
    found = found.drop_duplicates(["dimension", "query_id", "vec_id"]).sort_values(
        ["dimension", "query_id", "score", "vec_id"], ascending=[True, True, False, True]
    )
    return found[found.groupby(["dimension", "query_id"]).cumcount() < k]


def _near_enough(scores: np.ndarray, least: np.ndarray, k: int, slack: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of scores among the ``k`` best of their row and not below ``least``, but for rounding."""
    if scores.shape[1] > k:
        least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
    return np.nonzero((scores >= (least - slack)[:, None]) & (scores > -np.inf))


def _compared(stored: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of every query in each cell, but none that scores less than ``least``.

    Both sides hold cell, dimension, slot, part, vec_id and vector.
    """

    def compare(near: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out, buckets = [], dict(list(near.groupby(["dimension", "slot", "part"])))
        for key, asking in wanted.groupby(["dimension", "slot", "part"]):
            if (bucket := buckets.get(key)) is None:
                continue
            matrix, ids = np.stack(bucket["vector"]), bucket["vec_id"].to_numpy()
            longest = np.linalg.norm(matrix, axis=1).max()
            for first in range(0, len(asking), 256):
                block = asking.iloc[first : first + 256]
                own, query = np.stack(block["vector"]), block["vec_id"].to_numpy()
                scores = own @ matrix.T
                scores[query[:, None] == ids[None, :]] = -np.inf
                slack = 1e-12 * longest * np.linalg.norm(own, axis=1)
                row, column = _near_enough(scores, block["least"].to_numpy(), k, slack)
                # Summed in one order everywhere, so that equal vectors score the same.
                exact = (own[row] * matrix[column]).sum(axis=1)
                out.append(pd.DataFrame(
                    {"dimension": key[0], "query_id": query[row], "vec_id": ids[column], "score": exact}
                ))
        none = {name: [] for name in ("dimension", "query_id", "vec_id", "score")}
        return _best(pd.concat(out), k) if out else pd.DataFrame(none)

    columns = ["cell", "dimension", "slot", "part", "vec_id", "vector"]
    return stored.select(columns).groupBy("cell").cogroup(asked.select(*columns, "least").groupBy("cell")).applyInPandas(
        compare, "dimension int, query_id long, vec_id long, score double"
    )


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, probes: int = PROBES, seed: int = 11) -> DataFrame:
    """The ``k`` nearest vectors found for every row of ``vectors`` that ``is_query`` picks.

    ``vectors`` has ``vec_id`` and ``embedding``. Nearest is the largest inner product, computed
    in double precision; equal ones are ranked by ``vec_id``, and a row is never its own
    neighbour. Vectors that are null, zero, or hold a null or non-finite component take no part.
    Vectors of different dimensions have no inner product, so each dimension is searched among
    its own vectors. Rows that repeat a ``vec_id`` count once in each dimension.
    A bucket of any size is compared as a whole, in parts of ``CELL_VECTORS``. A query that finds
    fewer than ``k`` vectors is compared with all of them, so small tables return all candidates.
    """
    rows = usable_vectors(vectors)
    sizes = rows.groupBy(F.size("vector").alias("dimension")).agg(F.max("norm").alias("longest"), F.count("*").alias("n")).collect()
    longest, total = {r["dimension"]: r["longest"] for r in sizes}, sum(r["n"] for r in sizes)
    result = "query_id long, rank int, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], result)
    rows = rows.withColumn("dimension", F.size("vector")).dropDuplicates(["vec_id", "dimension"])
    # Of equal vectors only the smallest ids can be among the k nearest (one may be the query).
    copies = Window.partitionBy("vector").orderBy("vec_id")
    stored = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    queries = rows.join(vectors.where(is_query).select("vec_id").distinct(), "vec_id", "left_semi")
    hashed = _hashed(stored, longest, 1, seed)
    asked = _hashed(queries, longest, probes, seed)

    large = hashed.groupBy("slot").count().where(F.col("count") > CELL_VECTORS).select(
        "slot", F.ceil(F.col("count") / CELL_VECTORS).cast("int").alias("parts")
    )
    parts = F.coalesce("parts", F.lit(1))
    cells = 1 + total // CELL_VECTORS
    # The table is part of the cell, so a cell holds about CELL_VECTORS vectors of one table.
    cell = F.struct(F.pmod("slot", F.lit(TABLES)), F.pmod(F.xxhash64("slot", "part"), F.lit(cells)))
    hashed = hashed.join(large, "slot", "left").withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), parts).cast("int")
    ).withColumn("cell", cell)
    asked = asked.join(large, "slot", "left").withColumn(
        "part", F.explode(F.sequence(F.lit(0), parts - 1))
    ).withColumn("cell", cell)

    scratch, anything = Scratch(vectors.sparkSession, "nearest-vectors"), F.lit(float("-inf"))
    query = ["dimension", "query_id"]

    def merged(found: DataFrame) -> DataFrame:
        order = Window.partitionBy(*query).orderBy(F.desc("score"), "vec_id")
        return found.groupBy(*query, "vec_id").agg(F.max("score").alias("score")).withColumn(
            "rank", F.row_number().over(order)
        ).where(F.col("rank") <= k)

    # What a query finds in its own buckets tells other buckets what is not worth returning.
    own = scratch.store(_compared(hashed, asked.where("home").withColumn("least", anything), k), "own")
    asking = F.col("query_id").alias("vec_id")
    least = merged(own).where(F.col("rank") == k).select("dimension", asking, F.col("score").alias("least"))
    others = asked.where("not home").join(least, ["dimension", "vec_id"], "left").withColumn(
        "least", F.coalesce("least", anything)
    )
    found = scratch.store(merged(own.unionByName(_compared(hashed, others, k))), "found")

    # Queries that found too few are compared with all vectors of their dimension.
    full = found.where(F.col("rank") == k).select("dimension", asking)
    few = queries.select("dimension", "vec_id", "vector").join(full, ["dimension", "vec_id"], "left_anti")
    few = scratch.store(few, "few")
    if not few.isEmpty():
        whole = F.struct(F.lit(0), F.col("part"))
        every = stored.withColumn("slot", F.lit(0)).withColumn(
            "part", F.pmod(F.xxhash64("vec_id"), F.lit(cells)).cast("int")
        ).withColumn("cell", whole)
        few = few.withColumn("slot", F.lit(0)).withColumn("least", anything).withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(cells - 1)))
        ).withColumn("cell", whole)
        found = merged(found.drop("rank").unionByName(_compared(every, few, k)))
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest stored embeddings of every twentieth one."""
    return nearest(spark.read.parquet(table_path(data_dir, "embeddings")), F.col("vec_id") % 20 == 0)
