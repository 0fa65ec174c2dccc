"""Substring deduplication by bytes, with suffix arrays.

A byte goes if a string of ``window`` bytes around it also starts in a document with a smaller
``doc_id``. Windows are grouped by their anchor (see ``windows``): runs of windows that share a
repeated anchor travel with their bytes, and each shard of runs gets a suffix array
(Larsson-Sadakane) and common prefixes (Kasai), which show the windows that are equal. An
anchor whose runs fill more than one shard is merged across shards by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.common import Scratch, binary, steps, utf8, whole_texts
from airtally.llm.suffix_arrays import common_prefixes, suffix_array
from airtally.llm.windows import anchor_runs, byte_symbols, repeated_anchors
from airtally.settings import table_path

#: Bytes of runs in one suffix array.
SHARD_BYTES = 1 << 20

_RUN = "anchor long, doc_id long, start int, length int, context binary"
_SPAN = ["doc_id", "start", "end"]


def shared_runs(candidates: DataFrame, window: int, gram: int) -> DataFrame:
    """Runs of windows around the anchors of ``candidates`` (doc_id, text, anchors) with their
    bytes. A run that repeats within one batch travels once, for the smallest ``doc_id``; for
    later documents ``context`` is null: their whole run is known to be a repeat."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            at, data = utf8(batch.column("text"))
            values, _ = byte_symbols(at, data)
            anchors, doc, first, counts = anchor_runs(values, at, window, gram)
            wanted = np.unique(batch.column("anchors").flatten().to_numpy()).view(np.uint64)
            hit = np.isin(anchors, wanted)
            anchors, doc, first, counts = anchors[hit], doc[hit], first[hit], counts[hit]
            ids = batch.column("doc_id").to_numpy()[doc]
            lengths = counts + window - 1
            raw = data.tobytes()
            contexts = [raw[a:b] for a, b in zip(first.tolist(), (first + lengths).tolist(), strict=True)]
            lowest: dict[bytes, int] = {}
            for context, i in zip(contexts, ids.tolist(), strict=True):
                if i < lowest.get(context, i + 1):
                    lowest[context] = i
            kept = [c if lowest[c] == i else None for c, i in zip(contexts, ids.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors.view(np.int64)), pa.array(ids), pa.array((first - at[doc]).astype(np.int32)),
                 pa.array(lengths.astype(np.int32)), pa.array(kept, pa.binary())],
                names=["anchor", "doc_id", "start", "length", "context"],
            )

    return candidates.mapInArrow(find, _RUN)


class _Shards:
    """Finds repeated windows in runs that arrive by anchor, then ``doc_id``."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.anchor: int | None = None  # the last shard's last anchor, which may go on
        self.known: dict[bytes, tuple[int, list]] = {}  # its runs: first document, repeated spans
        self.strings = np.zeros(0, f"V{window}")  # its distinct windows, sorted, and their documents
        self.docs = np.zeros(0, np.int64)

    def spans(self, anchors: list, ids: list, starts: list, contexts: list) -> list[tuple[int, int, int]]:
        """Repeated spans (doc_id, start, end) of one shard's runs."""
        by_anchor: dict[int, dict[bytes, tuple[int, list]]] = {}
        if self.anchor is not None and anchors[0] == self.anchor:
            by_anchor[self.anchor] = self.known
        else:
            self.strings, self.docs = self.strings[:0], self.docs[:0]
        old = set(self.known) if by_anchor else set()
        new: list[tuple[int, bytes]] = []
        for anchor, i, context in zip(anchors, ids, contexts, strict=True):
            seen = by_anchor.setdefault(anchor, {})
            if context not in seen:
                seen[context] = (i, [])
                new.append((anchor, context))
        last = anchors[-1]
        # A run that is its anchor's only one has nothing to be compared with, but a later
        # shard may go on with the last anchor.
        compared = [(a, c) for a, c in new if len(by_anchor[a]) > 1 or a == last]
        if compared:
            self._compare(compared, by_anchor, anchors[0] if old else None, last)
        self.anchor, self.known = last, by_anchor[last]
        out = []
        for anchor, i, start, context in zip(anchors, ids, starts, contexts, strict=True):
            first, repeated = by_anchor[anchor][context]
            if i > first:
                out.append((i, start, start + len(context)))
            else:
                out += [(i, start + a, start + b) for a, b in repeated]
        return out

    def _compare(self, runs: list, by_anchor: dict, carried: int | None, last: int) -> None:
        w = self.window
        text = np.frombuffer(b"".join(c for _, c in runs), np.uint8)
        sizes = np.array([len(c) for _, c in runs])
        begin = np.cumsum(sizes) - sizes
        docs = np.array([by_anchor[a][c][0] for a, c in runs])
        run = np.repeat(np.arange(len(runs)), sizes)
        inside = np.arange(len(text)) - begin[run] <= sizes[run] - w
        order = suffix_array(text)
        group = np.cumsum(common_prefixes(text, order) < w) - 1
        order, group = order[inside[order]], group[inside[order]]
        owner = docs[run[order]]
        edges = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        lowest = np.minimum.reduceat(owner, edges)
        sizes_of = np.diff(np.append(edges, len(group)))
        repeats = np.repeat(lowest, sizes_of) < owner
        # Merge with the shards before: one binary search for each distinct window.
        mine = np.array([a in (carried, last) for a, _ in runs])
        heads = order[edges]
        chosen = mine[run[heads]]
        strings = np.lib.stride_tricks.sliding_window_view(text, w)[heads[chosen]]
        strings = np.ascontiguousarray(strings).view(f"V{w}").ravel()
        if len(self.strings) and len(strings):
            place = _search(self.strings, strings)
            found = place < len(self.strings)
            found[found] = self.strings[place[found]] == strings[found]
            earlier = np.full(len(edges), np.iinfo(np.int64).max)
            at = np.flatnonzero(chosen)
            earlier[at[found]] = self.docs[place[found]]
            repeats |= np.repeat(earlier, sizes_of) < owner
        marked = np.zeros(len(text) + 1, np.int64)
        np.add.at(marked, order[repeats], 1)
        for k in np.unique(run[order[repeats]]).tolist():
            a, c = runs[k]
            hits = np.flatnonzero(marked[begin[k] : begin[k] + sizes[k]])
            cuts = np.flatnonzero(np.diff(hits) > 1)
            firsts, ends = np.append(hits[0], hits[cuts + 1]), np.append(hits[cuts], hits[-1]) + w
            by_anchor[a][c][1].extend(zip(firsts.tolist(), ends.tolist(), strict=True))
        keep = np.array([runs[r][0] == last for r in run[heads[chosen]].tolist()], bool)
        strings, low = strings[keep], lowest[chosen][keep]
        if carried == last:  # the same anchor fills this shard too
            strings, low = np.concatenate((self.strings, strings)), np.concatenate((self.docs, low))
            by = np.array(sorted(range(len(strings)), key=lambda i: (strings[i].tobytes(), low[i])), np.int64)
            strings, low = strings[by], low[by]
            new = np.ones(len(strings), bool)
            new[1:] = strings[1:] != strings[:-1]
            strings, low = strings[new], low[new]
        self.strings, self.docs = strings, low


def _search(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Binary search of every wanted string among the ordered ones, byte order."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(ordered))
    width = ordered.dtype.itemsize
    a, b = (x.view(np.uint8).reshape(-1, width) for x in (ordered, wanted))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        differ = a[middle] != b[open_]
        at = differ.argmax(axis=1)
        rows = np.arange(len(open_))
        less = a[middle, at] < b[open_, at]
        less &= differ[rows, at]
        low[open_[less]] = middle[less] + 1
        high[open_[~less]] = middle[~less]
    return low


def repeated_spans(runs: DataFrame, window: int) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of the runs' repeated bytes; shards follow anchors."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, rows, size = _Shards(window), [], 0

        def flush() -> pa.RecordBatch:
            found = shards.spans(*(list(c) for c in zip(*rows, strict=True)))
            columns = zip(*found, strict=True) if found else ([], [], [])
            kinds = (pa.int64(), pa.int32(), pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names=_SPAN
            )

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc_id", "start", "context")), strict=True):
                rows.append(row)
                size += len(row[3])
                if size >= SHARD_BYTES:
                    yield flush()
                    rows, size = [], 0
        if rows:
            yield flush()

    ordered = runs.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
    return ordered.select("anchor", "doc_id", "start", "context").mapInArrow(
        find, "doc_id long, start int, end int"
    )


def cut_bytes(texts: DataFrame) -> DataFrame:
    """Remove the bytes of ``spans`` (structs of start and end) from each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            at, data = utf8(batch.column("text"))
            kept_all, n_spans, n_removed, digest = [], [], [], []
            for k, spans in enumerate(batch.column("spans")):
                text = data[at[k] : at[k + 1]]
                runs = 0
                if spans.is_valid:
                    change = np.zeros(len(text) + 1, np.int64)
                    np.add.at(change, spans.values.field("start").to_numpy(), 1)
                    np.add.at(change, spans.values.field("end").to_numpy(), -1)
                    gone = np.cumsum(change[:-1]) > 0
                    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    text = text[~gone]
                kept_all.append(text)
                n_spans.append(runs)
                n_removed.append(int(at[k + 1] - at[k]) - len(text))
                digest.append(hashlib.sha256(text).hexdigest())
            ends = np.concatenate(([0], np.cumsum([len(t) for t in kept_all])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(at)), pa.array(n_removed, pa.int64()),
                 pa.array(n_spans, pa.int64()), pa.array(digest), binary(np.concatenate(kept_all), ends)],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    return texts.mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def remove_repeated_bytes(docs: DataFrame, window: int = 50, gram: int = 24) -> DataFrame:
    """Every document without the bytes that an earlier document has in a longer string.

    Texts count as UTF-8. A byte is removed if it lies in a string of ``window`` bytes that
    also starts in a document with a smaller ``doc_id``; strings are judged on the input and
    never cross documents, and repeats within one document stay. ``kept`` holds the remaining
    bytes, which may end within a character. A null text is empty; rows that share a ``doc_id``
    count as one document; rows without one take no part. Other columns are not read.
    """
    if not 0 < gram <= window:
        raise ValueError("gram must be between 1 and window")
    scratch = Scratch(docs.sparkSession, "repeated-bytes")
    texts = whole_texts(docs)
    anchors = scratch.store(repeated_anchors(texts, byte_symbols, window, gram, across=True), "anchors")
    runs = scratch.store(shared_runs(texts.join(anchors, "doc_id"), window, gram), "runs")
    found = repeated_spans(runs.where("context is not null"), window).unionByName(
        runs.where("context is null").select("doc_id", "start", (F.col("start") + F.col("length")).alias("end"))
    )
    spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    spans = scratch.store(spans, "spans")
    scratch.drop("runs")
    scratch.drop("anchors")
    return cut_bytes(texts.join(spans, "doc_id", "left"))


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes kept of every stored document once strings of 50 or more repeated bytes are cut."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return remove_repeated_bytes(docs).drop("kept")
