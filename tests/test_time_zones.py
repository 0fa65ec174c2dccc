"""Results do not depend on the session time zone: days and hours are UTC."""

from __future__ import annotations

import pytest

from airtally.plans import batch
from tests.frames import spark_rows

JOBS = [batch.plays_per_radio_day, batch.hour_of_day_profile, batch.validate_plays,
        batch.serving_counts_as_of, batch.late_play_report]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_result_in_any_session_zone(spark, odd, job):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kathmandu"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(spark_rows(job(spark, odd)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
