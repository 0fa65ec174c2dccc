"""Physical plans: filters reach the scan, scans read only needed columns, limits run
before shuffles and Python runs only where intended."""

from __future__ import annotations

import os

from airtally.operators import counts, graph, rekey, repair
from airtally.plans import batch
from airtally.sources import read_plays, read_topic


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_artist_filter_is_pushed_and_columns_pruned(spark, sf001):
    text = plan(counts.airplay_report(read_plays(spark, f"{sf001}/plays.parquet"), "Juno Marrow"))
    assert "EqualTo(artist,Juno Marrow)" in text
    assert "ReadSchema: struct<title:string,artist:string,radio:string>" in text
    assert text.count("HashAggregate") >= 2  # partial aggregation before the shuffle


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    text = plan(batch.top_titles_per_radio(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2


def test_native_paths_have_no_python(spark, sf001):
    for job in (batch.latest_count_per_key, batch.changelog_deltas, batch.count_plays_by_key,
                batch.current_serving_counts, batch.back_to_back_repeats):
        text = plan(job(spark, sf001))
        assert "Python" not in text, job.__name__


def test_name_folding_runs_after_aggregation(spark, sf001):
    text = plan(batch.normalized_artist_counts(spark, sf001))
    assert "ArrowEvalPython" in text
    python_at = text.index("ArrowEvalPython")
    assert "HashAggregate" in text[python_at:]  # the aggregate feeding it sits below


def test_decoded_messages_are_not_taken_for_small(spark, sf001):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, os.path.getsize(f"{sf001}/changelog_messages.parquet") // 8)
    try:
        decoded = batch.drop_malformed_messages(spark, sf001)
        text = plan(decoded.join(decoded.select("partition", "offset", "count"), ["partition", "offset"]))
    finally:
        spark.conf.set(limit, before)
    assert "Broadcast" not in text


def test_highest_counts_so_far_are_not_broadcast(spark, sf001):
    for job in (batch.count_regressions, batch.changelog_deltas):
        assert "Broadcast" not in plan(job(spark, sf001)), job.__name__


def test_rekeyed_messages_are_not_broadcast(spark, sf001):
    moved = rekey.rekeyed_messages(read_topic(spark, f"{sf001}/changelog_messages.parquet"), 8)
    assert "Broadcast" not in plan(moved)


def test_simulcasts_read_plays_once(spark, sf001):
    assert plan(batch.simulcast_radios(spark, sf001)).count("FileScan parquet") == 1


def test_previous_plays_need_no_join(spark, sf001):
    assert "Join" not in plan(batch.back_to_back_repeats(spark, sf001))
    assert "Join" not in plan(graph.song_transitions(read_plays(spark, f"{sf001}/plays.parquet")))


def test_weekly_chart_looks_for_repeats_once(spark, sf001):
    assert plan(batch.weekly_song_chart(spark, sf001)).count("Exchange hashpartitioning(timestamp") == 1


def test_command_line_writes_a_result(spark, tiny, tmp_path):
    import os
    import pathlib
    import subprocess
    import sys

    root = pathlib.Path(__file__).resolve().parents[1]
    out = tmp_path / "offsets"
    env = {**os.environ, "PYTHONPATH": f"{root}{os.pathsep}{os.environ.get('PYTHONPATH', '')}"}
    done = subprocess.run(
        [sys.executable, "-m", "airtally", "max_offsets_per_partition", tiny, "--out", str(out)],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert spark.read.parquet(str(out)).count() == batch.max_offsets_per_partition(spark, tiny).count()


def test_repair_joins_counts_instead_of_plays(spark, tiny):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with more songs than fit in a broadcast
    try:
        repaired = repair.repair_plays(read_plays(spark, f"{tiny}/plays.parquet"))
        lines = repaired._jdf.queryExecution().optimizedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joined = [after for line, after in zip(lines, lines[1:]) if "Join LeftSemi" in line]
    assert joined and all("Aggregate" in line for line in joined)
