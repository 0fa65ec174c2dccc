"""Finding personal data by pattern and by bootstrapped context, in DataFrame operations only.

Email addresses, IP addresses, card and phone numbers have known forms. Other identifiers
(account, customer or ticket numbers) have none, but people write them in similar places. So the
known entities act as seeds: the words before them are lexical patterns, a graph links each
pattern to the identifiers seen behind it, and scores flow between both sides for a few rounds.
Identifiers behind patterns that mostly introduce personal data are personal data too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtally.llm.common import Scratch, whole_texts
from airtally.llm.spans import summary
from airtally.settings import table_path

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "identifier")

# Possessive quantifiers and look-behinds keep matching linear in long runs of one kind of
# character; they match the same strings as the plain forms.
_EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){13,}+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
#: Words of 5 characters or more with a digit.
_IDENTIFIER = (
    r"(?<![\p{L}\p{N}._/@+-])(?=[A-Za-z._/@+-]*+[0-9])[A-Za-z0-9._/@+-]{5,}+(?![\p{L}\p{N}._/@+-])"
)
_CONTEXT_CHARACTERS = 48
_PLACES = "array<struct<start:int,end:int,value:string,before:string>>"
#: Matches of a text are worked on in blocks of this size, as appending to one long array, or
#: comparing all matches with each other, takes time that grows with their square.
_BLOCK = 128

#: Rounds in which scores flow from identifiers to patterns and back.
ROUNDS = 3
#: Score from which an identifier counts as personal data.
LEAST_SCORE = 0.6
#: Distinct identifiers that a pattern must have been seen with.
LEAST_SUPPORT = 3


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """An array cut into arrays of ``_BLOCK`` items."""
    return _with(items, lambda all_items: F.transform(
        F.filter(F.sequence(F.lit(1), F.greatest(F.size(all_items), F.lit(1)), F.lit(_BLOCK)), lambda i: i <= F.size(all_items)),
        lambda i: F.slice(all_items, i, F.lit(_BLOCK)),
    ))


def places(text: Column, pattern: str) -> Column:
    """All leftmost matches of ``pattern`` that do not overlap: start, end (in characters),
    value and the text just before, in which earlier matches are written as #."""
    found = F.regexp_extract_all(text, F.lit(pattern), 0)
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    both = F.zip_with(found, between, lambda value, gap: F.struct(
        value.alias("value"), F.length(gap).alias("gap"), F.right(gap, F.lit(_CONTEXT_CHARACTERS)).alias("before")
    ))

    def add(done: Column, x: Column) -> Column:
        start = done["end"] + x["gap"]
        end = start + F.length(x["value"])
        # In a list the words between two entries are few, so the context goes on before them.
        before = F.right(F.concat(done["before"], x["before"]), F.lit(_CONTEXT_CHARACTERS))
        place = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), before.alias("before"))
        return F.struct(
            end.alias("end"), F.concat(before, F.lit("#")).alias("before"), F.concat(done["out"], F.array(place)).alias("out")
        )

    def add_block(done: Column, block: Column) -> Column:
        start = F.struct(done["end"].alias("end"), done["before"].alias("before"), F.array().cast(_PLACES).alias("out"))
        return _with(F.aggregate(block, start, add), lambda new: F.struct(
            new["end"].alias("end"), new["before"].alias("before"), F.concat(done["out"], F.array(new["out"])).alias("out")
        ))

    none = F.struct(F.lit(0).alias("end"), F.lit("").alias("before"), F.array().cast(f"array<{_PLACES}>").alias("out"))
    return F.aggregate(_blocks(both), none, add_block, lambda done: F.flatten(done["out"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit: counted from the right, every second
    digit is doubled and its digits added up; the sum must end in 0."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")
    ).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10 == 0


def known_entities(text: Column) -> Column:
    """Email addresses, IP addresses, card and phone numbers in ``text``, with their kind."""

    def kind(name: str, found: Column) -> Column:
        return F.transform(found, lambda p: F.struct(
            F.lit(name).alias("kind"), p["start"].alias("start"), p["end"].alias("end"),
            p["value"].alias("value"), p["before"].alias("before"),
        ))

    none = F.array().cast(_PLACES)
    digits = lambda p: F.length(_digits(p["value"]))
    emails = F.when(F.contains(text, F.lit("@")), places(text, _EMAIL)).otherwise(none)
    ips = F.filter(places(text, _IP), lambda p: p["value"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
    cards = F.filter(places(text, _CARD), lambda p: F.when(
        digits(p).between(14, 19), passes_luhn(_digits(p["value"]))
    ).otherwise(False))
    phones = F.when(F.contains(text, F.lit("+")), places(text, _PHONE)).otherwise(none)
    phones = F.filter(phones, lambda p: digits(p).between(10, 15))
    return F.concat(kind("email", emails), kind("ip", ips), kind("card", cards), kind("phone", phones))


def apart_from(places_found: Column, known: Column) -> Column:
    """Those of ``places_found`` that overlap none of ``known``."""
    in_order = F.array_sort(F.transform(known, lambda k: F.struct(k["start"].alias("start"), k["end"].alias("end"))))
    blocks = F.transform(_blocks(in_order), lambda block: F.struct(
        F.get(block, F.lit(0))["start"].alias("start"), F.array_max(block["end"]).alias("end"), block.alias("places")
    ))
    apart = lambda p, k: (p["end"] <= k["start"]) | (k["end"] <= p["start"])
    return _with(blocks, lambda found: F.filter(places_found, lambda p: F.forall(
        found, lambda block: apart(p, block) | F.forall(block["places"], lambda k: apart(p, k))
    )))


def lexical_pattern(before: Column) -> Column:
    """The last two words before an entity in lower case, with # for digits; null without two."""
    words = F.split(F.trim(F.regexp_replace(F.lower(before), r"[\s:=\"'(]+", " ")), " ")
    last = F.array_join(F.slice(words, -2, 2), " ")
    return F.when(F.size(words) >= 2, F.regexp_replace(last, "[0-9]+", "#"))


def score_identifiers(edges: DataFrame, scratch: Scratch, rounds: int = ROUNDS) -> DataFrame:
    """``value`` and ``score`` of the identifiers in ``edges`` (pattern, value, seed, n).

    A pattern scores the mean of its values, drawn towards 0 when it has few; a value that is
    no seed scores the mean of its patterns, by occurrences.
    """
    scores = None
    for i in range(rounds):
        own = F.col("seed").cast("double")
        scored = edges.withColumn("score", own) if scores is None else edges.join(scores, "value", "left").withColumn(
            "score", F.greatest(own, F.coalesce("score", F.lit(0.0)))
        )
        patterns = scored.groupBy("pattern").agg(
            (F.sum("score") / (F.count("*") + 1)).alias("trust"), F.count("*").alias("support")
        ).where(F.col("support") >= LEAST_SUPPORT)
        scores = edges.where(~F.col("seed")).join(patterns, "pattern", "left").groupBy("value").agg(
            (F.sum(F.coalesce("trust", F.lit(0.0)) * F.col("n")) / F.sum("n")).alias("score")
        ).where("score > 0")
        scores = scratch.store(scores, f"scores-{i}")
    return scores


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``entities`` (structs of kind, start, end and value) of every document.

    Known forms match leftmost and do not overlap within a kind. ``identifier`` marks what only
    its context gives away; it never overlaps a known form. A null text is empty and has none.
    Repeated rows are searched each, but count as one document for the contexts found; rows
    without a ``doc_id`` take no part. Other columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    found = whole_texts(docs).select(
        "doc_id", known_entities(F.col("text")).alias("known"), places(F.col("text"), _IDENTIFIER).alias("other")
    )
    found = scratch.store(found.withColumn("other", apart_from(F.col("other"), F.col("known"))), "entities")
    seen = found.select("doc_id", F.explode(F.concat(
        F.transform("known", lambda k: F.struct(F.lit(True).alias("seed"), *(k[c].alias(c) for c in ("start", "end", "value", "before")))),
        F.transform("other", lambda k: F.struct(F.lit(False).alias("seed"), *(k[c].alias(c) for c in ("start", "end", "value", "before")))),
    )).alias("e")).select("doc_id", "e.*").withColumn("pattern", lexical_pattern(F.col("before")))
    edges = seen.where("pattern is not null").groupBy("pattern", "value", "seed").agg(F.count("*").alias("n"))
    scores = score_identifiers(scratch.store(edges, "edges"), scratch)
    new = seen.where(~F.col("seed")).join(scores.where(F.col("score") >= LEAST_SCORE), "value").groupBy("doc_id").agg(
        F.collect_set(F.struct(F.lit("identifier").alias("kind"), "start", "end", "value")).alias("new")
    )
    known = F.transform("known", lambda k: F.struct(*(k[c].alias(c) for c in ("kind", "start", "end", "value"))))
    return found.join(new, "doc_id", "left").select(
        "doc_id", F.when(F.col("new").isNull(), known).otherwise(F.concat(known, "new")).alias("entities")
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every stored document, counted by kind, with its places."""
    found = find_personal_data(spark.read.parquet(table_path(data_dir, "documents")))
    return found.select("doc_id", *(c.alias(n) for n, c in summary(F.col("entities"), BASE_KINDS, KINDS).items()))
