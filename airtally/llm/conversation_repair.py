"""Find the cheapest repair of damaged conversations and say how each one is to be edited.

A sound conversation may open with a system turn and then alternates between user and
assistant, ending with the assistant. Every turn is kept, given another role or deleted, and
empty turns may be inserted. A dynamic program walks the turns of a conversation in order and
keeps, for each place in that pattern, the cheapest edits so far as the last node of a linked
list. Lists share their beginnings. Nodes know their ancestors 1, 2, 4, ... steps back and a
rolling hash of their letters, so two lists of equal cost are compared at their first
difference, which a binary search finds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

#: Places in the pattern: nothing yet, after the system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: From any place the rest of the conversation costs at most this much more than from another.
LARGEST_DETOUR = 7

#: Letters between two moves of the edits that all candidates agree on out of the linked nodes.
SETTLE_EVERY = 1024

_BASE, _MODULUS = 1_000_003, (1 << 61) - 1
_WHITE = " \t\n\x0b\f\r"

AUDIT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


class Edit:
    """The last edit of a list of edits; ``ups[k]`` is the edit 2^k steps before it."""

    __slots__ = ("letter", "depth", "hash", "ups")

    def __init__(self, letter: str = "", parent: Edit | None = None) -> None:
        self.letter = letter
        if parent is None:
            self.depth, self.hash, self.ups = 0, 0, ()
            return
        self.depth = parent.depth + 1
        self.hash = (parent.hash * _BASE + ord(letter)) % _MODULUS
        ups, up, k = [parent], parent, 0
        while len(up.ups) > k:
            up = up.ups[k]
            ups.append(up)
            k += 1
        self.ups = tuple(ups)

    def before(self, depth: int) -> Edit:
        """The ancestor with ``depth`` letters."""
        node, steps, k = self, self.depth - depth, 0
        while steps:
            if steps & 1:
                node = node.ups[k]
            steps, k = steps >> 1, k + 1
        return node

    def letters(self, after: int = 0) -> str:
        """The letters of the list beyond the first ``after``."""
        out, node = [], self
        while node.depth > after:
            out.append(node.letter)
            node = node.ups[0]
        return "".join(reversed(out))


def common_prefix(a: Edit, b: Edit) -> int:
    """Number of letters that two lists share at their beginning."""
    depth = min(a.depth, b.depth)
    a, b = a.before(depth), b.before(depth)
    if a is b:
        return depth
    shared = depth
    if a.hash != b.hash:
        for k in reversed(range(len(a.ups))):
            if k < len(a.ups) and a.ups[k].hash != b.ups[k].hash:
                a, b = a.ups[k], b.ups[k]
        a, b = a.ups[0], b.ups[0]
        shared = a.depth
    # Equal hashes may collide: compare the letters back to where the lists are one.
    while a is not b and a.depth:
        if a.letter != b.letter:
            shared = a.depth - 1
        a, b = a.ups[0], b.ups[0]
    return shared


def precedes(a: Edit, b: Edit) -> bool:
    """Whether the letters of ``a`` come before those of ``b``."""
    shared = common_prefix(a, b)
    if shared == min(a.depth, b.depth):
        return a.depth < b.depth
    return a.before(shared + 1).letter < b.before(shared + 1).letter


class Repair:
    """The cheapest edits of one conversation, turn by turn.

    Each place that is still in play holds its cost, its last edit and a running SHA-256 of
    the repaired turns, so no text is kept.
    """

    def __init__(self) -> None:
        self.places = {START: (0, Edit(), None)}
        self.settled: list[str] = []
        self._insert()

    def _offer(self, options: dict, place: int, cost: int, letter: str, node: Edit, digest, turn) -> None:
        held = options.get(place)
        if held is not None and held[0] < cost:
            return
        edit = Edit(letter, node)
        if held is None or cost < held[0] or precedes(edit, held[1]):
            options[place] = (cost, edit, digest, turn)

    def _take(self, options: dict) -> None:
        best = min(option[0] for option in options.values())
        self.places = {}
        for place, (cost, edit, digest, turn) in options.items():
            if cost > best + LARGEST_DETOUR:
                continue
            if turn is not None:
                role, text = turn
                if digest is None:
                    digest = hashlib.sha256()
                else:
                    digest = digest.copy()
                    digest.update(b"\n")
                digest.update(role)
                digest.update(text)
            self.places[place] = (cost, edit, digest)

    def _insert(self) -> None:
        """Consider an inserted turn here. Two in a row never pay off."""
        options = {place: (*held, None) for place, held in self.places.items()}
        for place, (cost, node, digest) in self.places.items():
            if place == USER:
                self._offer(options, ASSISTANT, cost + INSERT_COST, INSERT, node, digest, (b"assistant:", b""))
            else:
                self._offer(options, USER, cost + INSERT_COST, INSERT, node, digest, (b"user:", b""))
        self._take(options)

    def add(self, role: str, text: bytes, keepable: bool, truncated: bool) -> None:
        """Take in the next turn; one that is not ``keepable`` must be deleted."""
        initial, extra, options = role[:1], TRUNCATED_COST * truncated, {}
        for place, (cost, node, digest) in self.places.items():
            self._offer(options, place, cost + DELETE_COST, DELETE, node, digest, None)
            if not keepable:
                continue
            if place == START and initial == "s":
                self._offer(options, SYSTEM, cost + extra, KEEP, node, digest, (f"{role}:".encode(), text))
            to, name = (ASSISTANT, "assistant") if place == USER else (USER, "user")
            if initial == name[0]:
                self._offer(options, to, cost + extra, KEEP, node, digest, (f"{role}:".encode(), text))
            else:
                self._offer(options, to, cost + REROLE_COST + extra, REROLE, node, digest, (f"{name}:".encode(), text))
        self._take(options)
        self._insert()
        if max(edit.depth for _, edit, _ in self.places.values()) >= SETTLE_EVERY:
            self._settle()

    def _settle(self) -> None:
        """Write out the letters that all places share, so that nodes do not pile up."""
        edits = [edit for _, edit, _ in self.places.values()]
        shared = min(common_prefix(edits[0], edit) for edit in edits)
        if 2 * shared < SETTLE_EVERY:
            return
        self.settled.append(edits[0].before(shared).letters())
        nodes = {"": Edit()}
        for place, (cost, edit, digest) in self.places.items():
            rest = edit.letters(shared)
            for n in range(1, len(rest) + 1):
                if rest[:n] not in nodes:
                    nodes[rest[:n]] = Edit(rest[n - 1], nodes[rest[: n - 1]])
            self.places[place] = (cost, nodes[rest], digest)

    def result(self) -> tuple[int, str, str]:
        """Cost, edits in order, and digest of the repaired conversation."""
        ends = [self.places[place] for place in (START, ASSISTANT) if place in self.places]
        best = ends[0]
        for end in ends[1:]:
            if end[0] < best[0] or (end[0] == best[0] and precedes(end[1], best[1])):
                best = end
        cost, edit, digest = best
        return cost, "".join(self.settled) + edit.letters(), (digest or hashlib.sha256()).hexdigest()


def turn_order(turn: str = "turn") -> list[Column]:
    """Order of the turns in a conversation: by number, unnumbered ones first, then by role and text."""
    return [F.col(turn).asc_nulls_first(), F.col("role").asc(), F.col("text").asc()]


def _turns(turns: DataFrame) -> DataFrame:
    """Turns without nulls in role and text, one conversation to a task."""
    return turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
    ).repartition("conv_id")


def _audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of sorted turns."""
    names = [field.split()[0] for field in AUDIT.split(", ")]
    types = [pa.string() if field.endswith("string") else pa.int64() for field in AUDIT.split(", ")]
    done: list[tuple] = []
    conversation, repair = None, None

    def close() -> None:
        if repair is not None:
            gaps = last - first + 1 - distinct if distinct else 0
            done.append((conversation, gaps, *faults, illegal, *repair.result()))

    def written() -> pa.RecordBatch:
        columns = zip(*done) if done else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    for batch in batches:
        rows = zip(*(batch.column(name).to_pylist() for name in ("conv_id", "turn", "role", "text", "repeated", "end")))
        for conv_id, turn, role, text, repeated, end in rows:
            if conv_id != conversation or repair is None:
                close()
                conversation, repair, before = conv_id, Repair(), None
                faults, illegal, first, last, distinct = [0, 0, 0], 0, None, None, 0
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            if before is not None and before + role[:1] not in ("su", "ua", "au"):
                illegal += 1
            before = role[:1]
            blank, truncated = end == "", end not in (".", "!", "?")
            if blank or repeated or truncated:
                faults[0 if blank else 1 if repeated else 2] += 1
            repair.add(role, text.encode(), not (blank or repeated), truncated)
        yield written()
        done.clear()
    close()
    yield written()


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``turns`` holds conv_id, turn, role and text; other columns are not read. A null role or
    text counts as one space, turns without a number come first, and turns of equal number
    stand by role, then text. Turns without a ``conv_id`` take no part.

    A turn is blank without a character that isn't white space, else duplicate if the
    conversation holds the same role and text earlier, else truncated unless it ends with
    ``.``, ``!`` or ``?``. ``illegal`` counts neighbours whose roles cannot follow each other
    and ``gaps`` the missing turn numbers. ``audit`` has a letter for each edit in order:
    K(eep), R(erole), D(elete) or I(nsert); among the cheapest the alphabetically first.
    ``repaired_sha256`` is the digest of the repaired turns, written ``role:text`` and joined
    by line feeds.

    Conversations of ``conversations`` (conv_id) without any turn are reported with zeros.
    Turns of one conversation are read one after another in one task, as a digest must be;
    the task keeps no text, whatever the length of the conversation.
    """
    # Repeats stand beside each other in the first order and are told by the turn before them.
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    ends = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    faulty = _turns(turns).select("*", (F.row_number().over(same) > 1).alias("repeated"), ends.alias("end"))
    audits = faulty.sortWithinPartitions("conv_id", *turn_order()).mapInArrow(_audit, AUDIT)
    if conversations is None:
        return audits
    every = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    empty = {name: F.lit(0).cast("long") for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    empty |= {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return every.join(audits, "conv_id", "left").select(
        "conv_id", *[F.coalesce(name, value).alias(name) for name, value in empty.items()]
    )


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of every conversation after the edits of :func:`audit_conversations`:
    conv_id, turn (from 0, without gaps), role and text."""
    in_order = Window.partitionBy("conv_id").orderBy(*turn_order())
    numbered = _turns(turns).select("conv_id", "role", "text", F.row_number().over(in_order).alias("number"))
    at = Window.partitionBy("conv_id").orderBy("at")
    edits = audits.select("conv_id", F.posexplode(F.split("audit", "")).alias("at", "edit")).where("edit != ''").select(
        "conv_id", "edit", "at", F.count_if(F.col("edit") != INSERT).over(at).alias("number"),
        (F.count_if(F.col("edit") != DELETE).over(at) - 1).alias("place"),
    ).where(F.col("edit") != DELETE)
    own = F.when(F.col("edit") != INSERT, F.col("number"))
    joined = edits.withColumn("number", own).join(numbered, ["conv_id", "number"], "left")
    opened = F.max((F.col("place") == 0) & (F.col("edit") == KEEP) & F.col("role").startswith("s")).over(
        Window.partitionBy("conv_id")
    )
    asks = (F.col("place") - F.coalesce(opened, F.lit(False)).cast("int")) % 2 == 0
    role = F.when(F.col("edit") == KEEP, F.col("role")).when(asks, F.lit("user")).otherwise(F.lit("assistant"))
    return joined.select(
        "conv_id", F.col("place").alias("turn"), role.alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
