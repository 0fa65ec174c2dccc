"""Finding secrets in texts.

Tokens of known form are found by pattern. Passwords have no form, so values that stand where
credentials stand ("login: ...") are rated by how many guesses they would take: the cheapest
way to compose the value from common words, dates, repeats, keyboard walks and single
characters, found by dynamic programming. Values that are hard to guess are secrets; ordinary
words are not.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.common import steps, whole_texts
from airtally.llm.spans import SPANS, summary
from airtally.settings import table_path

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "guess")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

#: What stands before a credential: the names in assignments, and more.
_CONTEXT_WORDS = (*_ASSIGN_WORDS, "passphrase", "passcode", "pwd", "login", "credential")
#: Values of 6 characters or more.
_CONTEXT = re.compile(
    rf"""(?:{"|".join(_CONTEXT_WORDS)})s?["']?\x20*(?:[:=]|\x20is\x20)\x20*["']?([^\s"'<>]{{6,}})""",
    re.ASCII | re.IGNORECASE,
)

#: Guesses from which a value counts as a secret.
LEAST_GUESSES = 1e8
#: Most frequent words of the corpus that guessing starts with.
DICTIONARY_WORDS = 10_000

#: Rows of a keyboard; a walk follows one of them in either direction.
_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_NEXT = {a + b for row in _ROWS for a, b in zip(row, row[1:], strict=False)} | {
    b + a for row in _ROWS for a, b in zip(row, row[1:], strict=False)
}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-./]?(?:0[1-9]|1[0-2])(?:[-./]?(?:0[1-9]|[12]\d|3[01]))?)?"
                   r"|(?:0[1-9]|[12]\d|3[01])[-./]?(?:0[1-9]|1[0-2])[-./]?(?:(?:19|20)\d\d|\d\d)")


#: In a longer repeat or keyboard walk, a part begins and ends this near to the run's own ends.
_RUN_CHARACTERS, _RUN_EDGE = 128, 24


def _run_ends(i: int, start: int, end: int) -> Iterable[int]:
    """Where a part that begins at ``i`` in the run from ``start`` to ``end`` may end. Only a word or
    date that reaches into a run shortens its part, so the middle of a long run needs no cuts."""
    if end - start <= _RUN_CHARACTERS:
        return range(i + 3, end + 1)
    return range(max(i + 3, end - _RUN_EDGE), end + 1) if i - start <= _RUN_EDGE or end - i <= _RUN_EDGE else ()


def guesses(value: str, ranks: Mapping[str, int]) -> float:
    """Logarithm (base 10) of the guesses that the cheapest segmentation of ``value`` takes.

    A word costs its rank in ``ranks`` (doubled if not lower case), a date its days, a repeat
    or keyboard walk its starts times its length, anything else ten guesses a character. A
    segmentation of k parts costs k! times the product of its parts, as their order is unknown.
    Time grows with the length of ``value``, and only the places that parts reach are held.
    """
    n, low = len(value), value.lower()
    longest = max(map(len, ranks), default=0)
    # Characters between parts form one brute-force part: extending it adds no part.
    most = min(n, 12)
    inf = math.inf
    nothing = [inf] * (most + 1)
    closed, brute = [0.0, *nothing[1:]], nothing
    waiting: dict[int, list[float]] = {}  # by end: the cheapest ways that close a part there
    same = walk = (0, 0)
    for i in range(n):
        parts: list[tuple[int, float]] = []  # end, cost
        for j in range(i + 3, min(n, i + longest) + 1):
            if (rank := ranks.get(low[i:j])) is not None:
                parts.append((j, math.log10(rank + 1) + (value[i:j] != low[i:j]) * math.log10(2)))
        if date := _DATE.match(value, i):
            parts.append((date.end(), math.log10(365 * 50)))
        if i >= same[1]:
            j = i + 1
            while j < n and value[j] == value[i]:
                j += 1
            same = (i, j)
        parts += [(k, math.log10(12 * (k - i))) for k in _run_ends(i, *same)]
        if i >= walk[1]:
            j = i + 1
            while j < n and low[j - 1 : j + 1] in _NEXT:
                j += 1
            walk = (i, j)
        parts += [(k, math.log10(47 * 2 * (k - i))) for k in _run_ends(i, *walk)]
        before = list(map(min, closed, brute))
        for j, cost in parts:
            ways = waiting.setdefault(j, nothing)
            waiting[j] = [inf, *(min(w, b + cost) for w, b in zip(ways[1:], before, strict=False))]
        brute = [min(b, c) + 1 for b, c in zip(brute, [inf, *closed], strict=False)]
        closed = waiting.pop(i + 1, nothing)
    return min(min(c, b) + math.log10(math.factorial(k)) for k, (c, b) in enumerate(zip(closed, brute, strict=True)))


def find_secrets(text: str, ranks: Mapping[str, int]) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of one text, in characters. Patterns match leftmost and do not
    overlap within a kind; a rated value is left out where a pattern already found something."""
    low, found = text.lower(), []
    if any(w in low for w in _ASSIGN_WORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if any(w in low for w in _CONTEXT_WORDS):
        known = list(found)
        for m in _CONTEXT.finditer(text):
            start, end = m.span(1)
            if all(b <= start or end <= a for _, a, b in known) and guesses(m[1], ranks) >= math.log10(LEAST_GUESSES):
                found.append(("guess", start, end))
    return found


def common_words(texts: DataFrame, size: int = DICTIONARY_WORDS) -> dict[str, int]:
    """Rank of the corpus's most frequent words of 3 to 20 letters, counted over all texts."""
    word = F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")
    counts = texts.select(word).where(F.length("word").between(3, 20)).groupBy("word").count()
    top = counts.orderBy(F.desc("count"), "word").limit(size).collect()
    return {row["word"]: rank for rank, row in enumerate(top, 1)}


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets`` (structs of kind, start and end in characters) of every document.

    A null text is empty and has none. Repeated rows are scanned each; rows without a
    ``doc_id`` take no part. Other columns are not read.
    """
    texts = whole_texts(docs)
    ranks = docs.sparkSession.sparkContext.broadcast(common_words(texts))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in steps(batches):
            found = [
                [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(text, ranks.value)]
                for text in batch.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], names=["doc_id", "secrets"])

    return texts.mapInArrow(scan, f"doc_id long, secrets {SPANS}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every stored document, counted by kind, with their places."""
    found = scan_secrets(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", *(c.alias(n) for n, c in summary(F.col("secrets"), BASE_KINDS, KINDS).items()))
