"""Graph jobs over plays: PageRank of song transitions and groups of co-credited artists.

Both iterate DataFrame joins and aggregates until convergence. Each iteration's
result is checkpointed to the session's checkpoint folder. An iteration refers to the
previous result more than once, so without the cut its plan would double in size each
round; with it plans stay small and a lost executor recomputes one iteration at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airtally.functions.names import credited_names
from airtally.functions.timeparts import time_bucket
from airtally.operators.sequence import previous_values
from airtally.settings import ensure_checkpoint_dir

SONG = ["artist", "title"]


def song_transitions(plays: DataFrame, bucket_seconds: int = 3_600) -> DataFrame:
    """Weighted edges song -> next different song on the same radio, by time order."""
    rows = plays.where(
        F.col("timestamp").isNotNull() & F.col("radio").isNotNull()
        & F.col("artist").isNotNull() & F.col("title").isNotNull()
    ).select("radio", "timestamp", *SONG)
    with_prev = previous_values(
        rows, ["radio"], ["timestamp", *SONG], SONG, time_bucket("timestamp", bucket_seconds)
    )
    moves = with_prev.where(
        F.col("prev_artist").isNotNull()
        & ~((F.col("prev_artist") == F.col("artist")) & (F.col("prev_title") == F.col("title")))
    )
    return moves.groupBy(
        F.col("prev_artist").alias("src_artist"), F.col("prev_title").alias("src_title"),
        F.col("artist").alias("dst_artist"), F.col("title").alias("dst_title"),
    ).agg(F.count(F.lit(1)).alias("w"))


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_iterations: int = 500,
) -> DataFrame:
    """PageRank over weighted edges ``src_* -> dst_*`` of nodes keyed by (artist, title).

    Rank mass of nodes without out-edges is spread evenly over all nodes, so ranks sum
    to 1. Stops when no rank changes by more than ``tolerance``;
    an error says so if ``max_iterations`` do not get there.

    Edge shares, nodes and every iteration's ranks are hash-partitioned alike by the
    song and checkpointed with that partitioning, so joining ranks to edges needs no
    shuffle; an iteration shuffles only the contributions grouped by target song.
    """
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Edges are computed once; each song's out-weight is summed where its edges lie.
    share = edges.select(
        F.col("src_artist").alias("artist"), F.col("src_title").alias("title"), "dst_artist", "dst_title", "w"
    ).repartition(parts, *SONG).withColumn("p", F.col("w") / F.sum("w").over(Window.partitionBy(*SONG))).drop("w").checkpoint()
    sources = share.select(*SONG).distinct().withColumn("src", F.lit(False))
    nodes = nodes.select(*SONG).distinct().join(sources, on=SONG, how="left").select(
        *SONG, F.col("src").isNull().alias("dangling")
    ).repartition(parts, *SONG).checkpoint()
    stats = nodes.agg(F.count(F.lit(1)), F.count(F.when(F.col("dangling"), 1))).first()
    n = stats[0]
    if n == 0:
        return nodes.select(*SONG, F.lit(None).cast("double").alias("rank"))
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    dangling = stats[1] / n
    for _ in range(max_iterations):
        flow = share.join(ranks.select(*SONG, "rank"), on=SONG).groupBy(
            F.col("dst_artist").alias("artist"), F.col("dst_title").alias("title")
        ).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        new = ranks.join(flow, on=SONG, how="left").select(
            *SONG, "dangling",
            F.col("rank").alias("old"),
            (F.lit((1.0 - damping) / n)
             + F.lit(damping) * (F.coalesce("inflow", F.lit(0.0)) + F.lit(dangling / n))).alias("rank"),
        ).checkpoint()
        change, dangling = new.agg(
            F.max(F.abs(F.col("rank") - F.col("old"))),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = new.drop("old")
        if change is None or change <= tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {change} after {max_iterations} iterations")
    return ranks.select(*SONG, "rank")


def song_transition_rank(plays: DataFrame) -> DataFrame:
    """PageRank of songs over the graph of which song follows which on a radio."""
    nodes = plays.where(
        F.col("timestamp").isNotNull() & F.col("radio").isNotNull()
        & F.col("artist").isNotNull() & F.col("title").isNotNull()
    ).select(*SONG)
    return pagerank(nodes, song_transitions(plays))


def credit_links(plays: DataFrame) -> DataFrame:
    """Undirected links between names credited on one row.

    Each name of a row links to the row's smallest name: the same connectivity as
    linking every pair, with one link per name instead of a link per pair.
    """
    main = F.trim(F.col("artist"))
    with_main = F.when(
        main.isNotNull() & (F.length(main) > 0), F.array(main)
    ).otherwise(F.array().cast("array<string>"))
    names = F.array_distinct(
        F.concat(F.coalesce(credited_names("allArtists"), F.array().cast("array<string>")), with_main)
    )
    rows = plays.where(F.col("artist").isNotNull() | F.col("allArtists").isNotNull()).select(
        names.alias("names")
    ).where(F.size("names") > 0).distinct()
    hub = rows.select(F.array_min("names").alias("hub"), F.explode("names").alias("name"))
    return hub.distinct()


def connected_components(links: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Smallest name of each name's connected component.

    Alternating large-star and small-star steps (Kiveris et al., "Connected Components
    in MapReduce and Beyond", 2014) over edges kept as (hi, lo) with hi > lo. Each step
    is one aggregate and one join; the rounds needed grow with the logarithm of the
    component size, not with its diameter. Done when every edge points at a root,
    i.e. the edges form stars around each component's smallest name.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    nodes = links.select(F.col("hub").alias("name")).unionByName(links.select("name")).distinct().checkpoint()
    edges = links.where(F.col("hub") != F.col("name")).select(
        F.greatest("hub", "name").alias("hi"), F.least("hub", "name").alias("lo")
    ).distinct().checkpoint()
    for _ in range(max_rounds):
        # Large star: every node's higher neighbours attach to its smallest neighbour.
        lowest = edges.groupBy(F.col("hi").alias("lo")).agg(F.min("lo").alias("m"))
        large = edges.join(lowest, on="lo", how="left").select(
            "hi", F.coalesce("m", "lo").alias("lo")
        ).distinct()
        # Small star: a node and its lower neighbours attach to the smallest of those.
        smallest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        moved = large.join(smallest, on="hi").where(F.col("lo") != F.col("m")).select(
            F.col("lo").alias("hi"), F.col("m").alias("lo")
        )
        edges = moved.unionByName(smallest.select("hi", F.col("m").alias("lo"))).distinct().checkpoint()
        roots_only = edges.join(edges.select(F.col("hi").alias("lo")), on="lo", how="left_semi").limit(1).count() == 0
        if roots_only:
            break
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    labels = edges.groupBy(F.col("hi").alias("name")).agg(F.min("lo").alias("label"))
    return nodes.join(labels, on="name", how="left").select(
        "name", F.coalesce("label", "name").alias("label")
    )


def co_credit_artist_groups(plays: DataFrame) -> DataFrame:
    """Artists grouped by shared credits: component id (its smallest name) and size."""
    labels = connected_components(credit_links(plays))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, on="label").select(
        F.col("name").alias("artist"), F.col("label").alias("group_id"), "group_size"
    )
