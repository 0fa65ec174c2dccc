"""Mixing sources to target weights, with budgets that flow down a tree.

Documents hang in a tree of domains, languages and sources. The token budget flows from the root
down: siblings share their parent's budget by weight, and what one of them cannot use (its
documents repeated ``max_epochs`` times are too few) goes to its siblings; only when a whole
branch is short do the branches beside it get more. Each source then gives whole passes over its
documents and a prefix of one more pass, every pass in its own seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtally.llm.common import WHITE_SPACE, Scratch
from airtally.settings import table_path

#: Parts of a source's seeded order; running totals are kept within parts and across them.
_PARTS_BITS = 12
#: Characters from which a text counts as long-form.
LONG_FORM = 8_000


def text_form(text: Column) -> Column:
    """``long-form`` or ``short-form``, a domain that every corpus has."""
    return F.when(F.length(text) >= LONG_FORM, "long-form").otherwise("short-form")


def share_budget(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Add ``budget`` to sibling ``nodes`` (weight, capacity, parent_budget): in proportion to
    their weights, but never above capacity. Full siblings leave the rest to the others: with
    siblings ordered by capacity per weight, each place shows the level that the budget would
    reach if all before it were full, and the highest such level is the right one."""
    siblings = Window.partitionBy(*parent)
    order = siblings.orderBy(F.col("capacity") / F.col("weight"), "node")
    left = F.col("parent_budget") - F.sum("capacity").over(order) + F.col("capacity")
    weights = F.sum("weight").over(siblings) - F.sum("weight").over(order) + F.col("weight")
    return nodes.withColumn("level", left / F.greatest(weights, F.lit(1e-12))).withColumn(
        "budget", F.least(F.col("capacity"), F.col("weight") * F.max("level").over(siblings))
    ).drop("level")


def plan_budgets(
    leaves: DataFrame, levels: Sequence[str], total: float, weights: Mapping[tuple[str, ...], float], smoothing: float,
) -> DataFrame:
    """``budget`` of every leaf (``levels``, available, capacity) from the ``total`` of the tree."""
    above = None
    for depth in range(1, len(levels) + 1):
        keys, parent = list(levels[:depth]), list(levels[: depth - 1])
        named = F.lit(None).cast("double")
        for path, value in weights.items():
            if len(path) == depth:
                here = [F.col(key) == part for key, part in zip(keys, path, strict=True)]
                named = F.when(reduce(and_, here), F.lit(float(value))).otherwise(named)
        nodes = leaves.groupBy(*keys).agg(F.sum("available").alias("available"), F.sum("capacity").alias("capacity"))
        nodes = nodes.withColumns({"named": named, "own": F.pow("available", F.lit(smoothing)), "node": F.concat_ws("\x1f", *keys)})
        siblings = Window.partitionBy(*parent)
        # Named weights are shares of the parent; the other nodes divide what is left by their size.
        left = F.greatest(F.lit(0.0), 1 - F.coalesce(F.sum("named").over(siblings), F.lit(0.0)))
        free = F.sum(F.when(F.col("named").isNull(), F.col("own"))).over(siblings)
        nodes = nodes.withColumn("weight", F.greatest(F.lit(1e-9), F.coalesce("named", F.col("own") / free * left)))
        nodes = nodes.withColumn("parent_budget", F.lit(float(total))) if above is None else nodes.join(above, parent)
        above = share_budget(nodes, parent).select(*keys, F.col("budget").alias("parent_budget"))
    return above.withColumnRenamed("parent_budget", "budget")


def mix(
    docs: DataFrame, budget_share: float = 1.0, max_epochs: int = 4, weights: Mapping[tuple[str, ...], float] | None = None,
    smoothing: float = 0.5, seed: int = 3,
) -> DataFrame:
    """How often each document is used so that the corpus meets its target weights.

    The tree's levels are the text's form (``domain``), ``lang`` and ``source``. ``weights`` maps
    paths, such as ``("long-form", "en")``, to their share of the parent; nodes that it does not
    name divide the rest by their tokens to the power ``smoothing``. The budget is
    ``budget_share`` of all tokens (words). One row per document: its leaf, ``tokens`` and
    ``epochs``, the number of times it is used (0: left out).

    A null text counts as empty, an empty one as one token. A null ``lang`` or ``source`` is a group
    of its own, named ``(none)``. Rows that repeat a ``doc_id`` are used alike; rows without one
    take no part.
    """
    scratch, levels = Scratch(docs.sparkSession, "mixing"), ["domain", "lang", "source"]
    text = F.coalesce("text", F.lit(""))
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c)
    items = scratch.store(docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), text_form(text).alias("domain"), name("lang"), name("source"),
        F.size(F.split(F.trim(text), WHITE_SPACE)).cast("long").alias("tokens"),
        F.shiftright(F.xxhash64(F.col("doc_id").cast("long"), F.lit(seed)), 64 - _PARTS_BITS).alias("part"),
    ), "items")
    leaves = items.groupBy(*levels).agg(F.sum("tokens").cast("double").alias("available"))
    leaves = scratch.store(leaves.withColumn("capacity", F.col("available") * max_epochs), "leaves")
    total = budget_share * (leaves.agg(F.sum("available")).first()[0] or 0.0)
    budgets = plan_budgets(leaves, levels, total, weights or {}, smoothing).join(leaves, levels)
    passes = F.floor(F.col("budget") / F.col("available") + 1e-9)
    budgets = budgets.select(
        *levels, passes.cast("int").alias("passes"), (F.col("budget") - passes * F.col("available")).alias("rest")
    )
    # A source may hold a third of all documents, so they only meet by source and part. Each pass
    # orders the parts, and the documents within them, anew.
    order = lambda key: F.xxhash64(key, "passes", F.lit(seed))
    sums = items.groupBy(*levels, "part").agg(F.sum("tokens").alias("sum")).join(budgets, levels)
    earlier = Window.partitionBy(*levels).orderBy(order("part"), "part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("sum").over(earlier), F.lit(0))).drop("sum")
    within = Window.partitionBy(*levels, "part").orderBy(order("doc_id"), "doc_id")
    placed = items.join(sums, [*levels, "part"]).withColumn("running", F.sum("tokens").over(within))
    return placed.select(
        "doc_id", *levels, "tokens",
        (F.col("passes") + (F.col("before") + F.col("running") <= F.col("rest") + 1e-6).cast("int")).alias("epochs"),
    )


def keep_mixed(docs: DataFrame, budget_share: float = 0.8) -> DataFrame:
    """``docs`` thinned to ``budget_share`` of their tokens at the target weights; none repeats."""
    used = mix(docs, budget_share, max_epochs=1).where("epochs > 0").select(F.col("doc_id").alias("__used")).distinct()
    return docs.join(used, docs["doc_id"] == F.col("__used"), "left_semi")


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each stored document is used in a corpus with balanced sources."""
    return mix(spark.read.parquet(table_path(data_dir, "documents")))
