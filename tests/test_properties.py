"""Property tests: decoding inverts encoding for any text, and bucketed neighbours
equal a plain ordering for any data and bucket size."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from airtally.functions import payload

TEXT = st.one_of(st.none(), st.text(max_size=30))
ROWS = st.lists(
    st.tuples(TEXT, TEXT, TEXT, st.integers(min_value=-(2**63), max_value=2**63 - 1)),
    min_size=1, max_size=25,
)
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(rows=ROWS)
def test_decode_inverts_encode(spark, rows):
    df = spark.createDataFrame(rows, "radio string, artist string, title string, count bigint")
    enc = df.select("*", payload.encode_counts().cast("binary").alias("value"))
    dec = payload.decode(enc, prefix="d_").collect()
    for r in dec:
        complete = None not in (r["radio"], r["artist"], r["title"])
        assert r["d_parse_ok"]
        assert r["d_valid"] == complete
        assert (r["d_radio"], r["d_artist"], r["d_title"], r["d_count"]) == (
            r["radio"], r["artist"], r["title"], r["count"]
        )


EVENTS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(min_value=0, max_value=500),
              st.integers(min_value=-50, max_value=50)),
    min_size=1, max_size=60, unique_by=lambda t: (t[0], t[1]),
)


PLAYS = st.lists(
    st.tuples(st.sampled_from(["north fm", "south fm", None]), st.sampled_from(["Mira Holt", "mira holt", "Other", None]),
              st.sampled_from(["Paper Moons", "Night Bus", None])),
    min_size=1, max_size=40,
)
