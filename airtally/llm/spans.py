"""Columns that sum up the spans found in a text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int>>"


def ordered(spans: Column, kinds: Sequence[str]) -> Column:
    """Spans by start, then by the order of ``kinds``, then by end."""
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.lit(list(kinds)), s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind"),
    ))
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"], s["start"], s["end"]))


def written(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def summary(spans: Column, base: Sequence[str], kinds: Sequence[str]) -> dict[str, Column]:
    """Number of spans of each base kind, digest of the base spans, and all spans written out."""
    in_order = ordered(spans, kinds)
    own = F.filter(in_order, lambda s: s["kind"].isin(*base))
    kind_of = F.transform(spans, lambda s: s["kind"])
    counts = {f"n_{kind}": (F.size(kind_of) - F.size(F.array_remove(kind_of, kind))).cast("long") for kind in base}
    return counts | {"base_sha256": F.sha2(written(own), 256), "spans": written(in_order)}
