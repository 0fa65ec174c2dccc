"""Plain pandas versions of the queries, for checking results on small tables."""

from __future__ import annotations

import json
import unicodedata

import pandas as pd
import pyarrow.parquet as pq

KEY = ["radio", "artist", "title"]
PLAY_COLUMNS = ["timestamp", "title", "artist", "radio", "humanDate", "hour", "minute",
                "allArtists", "year", "month", "day"]


def load(data_dir: str, table: str) -> pd.DataFrame:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pandas()


def valid_messages(data_dir: str) -> pd.DataFrame:
    from tests.test_payload import classify

    msgs = load(data_dir, "changelog_messages")
    rows = []
    for r in msgs.itertuples(index=False):
        reason, fields = classify(None if r.value is None else bytes(r.value))
        if reason is None:
            rows.append({"topic": r.topic, "partition": r.partition, "offset": r.offset,
                         "timestamp": r.timestamp, **fields})
    return pd.DataFrame(rows)


def fold(name: str) -> str:
    return unicodedata.normalize("NFC", name.strip()).lower()


def frame_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    from tests.frames import rows_of

    return rows_of(df[columns].astype(object).where(df[columns].notna(), None).to_dict("records"), columns)


def dumps(o) -> str:
    return json.dumps(o, ensure_ascii=False, separators=(",", ":"))
