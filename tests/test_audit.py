"""The producer's saved counts against its plays."""

from airtally.operators.audit import count_differences, saved_counts
from airtally.schemas import DEFAULT_ARTIST, PLAY_COLUMNS
from airtally.sources import read_plays
from airtally.streaming.producer import start_producer


def test_saved_state_differs_only_after_faulty_deliveries(spark, odd, tmp_path):
    plays = read_plays(spark, f"{odd}/plays.parquet")
    incoming, checkpoint = str(tmp_path / "in"), str(tmp_path / "cp")
    plays.write.parquet(incoming)

    def differences():
        start_producer(spark, incoming, checkpoint, DEFAULT_ARTIST, topic_folder=str(tmp_path / "topic")).awaitTermination()
        return [tuple(r) for r in count_differences(saved_counts(spark, checkpoint), plays, DEFAULT_ARTIST).collect()]

    assert differences() == []
    again = plays.where(f"artist = '{DEFAULT_ARTIST}' and radio is null").select(*PLAY_COLUMNS).limit(1)
    play = again.first()
    again.write.mode("append").parquet(incoming)  # the producer goes on after the audit
    (radio, artist, title, saved, counted), = differences()
    assert (radio, artist, title, saved - counted) == (None, DEFAULT_ARTIST, play["title"], 1)
