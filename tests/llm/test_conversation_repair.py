"""Conversation repair against a search over all edits with whole strings. All turns are made up."""

import hashlib
import random

import pytest

from airtally.llm import conversation_repair
from airtally.llm.conversation_repair import Edit, Repair, audit_conversations, precedes, repaired_turns

WHITE = " \t\n\x0b\f\r"
NEXT = {"start": ("U", "user"), "S": ("U", "user"), "U": ("A", "assistant"), "A": ("U", "user")}


def faults(turns):
    """(blank, duplicate, truncated) of each (turn, role, text)."""
    seen, out = set(), []
    for _, role, text in turns:
        end = text.rstrip(WHITE)[-1:]
        out.append((end == "", (role, text) in seen, end not in (".", "!", "?")))
        seen.add((role, text))
    return out


def cheapest(turns):
    """Cost, edits and repaired turns: every place after every turn, up to three inserts in a row."""
    best = {"start": (0, "", ())}
    for step in [None, *zip(turns, faults(turns))]:
        options = {}

        def offer(place, cost, edits, kept):
            if place not in options or (cost, edits) < options[place][:2]:
                options[place] = (cost, edits, kept)

        for place, (cost, edits, kept) in best.items():
            if step is None:
                offer(place, cost, edits, kept)
                continue
            (_, role, text), (blank, duplicate, truncated) = step
            offer(place, cost + 4, edits + "D", kept)
            if blank or duplicate:
                continue
            cost += 3 * truncated
            to, name = NEXT[place]
            if place == "start" and role[:1] == "s":
                offer("S", cost, edits + "K", (*kept, (role, text)))
            if role[:1] == name[0]:
                offer(to, cost, edits + "K", (*kept, (role, text)))
            offer(to, cost + 3, edits + "R", (*kept, (name, text)))
        for _ in range(3):
            for place, (cost, edits, kept) in list(options.items()):
                to, name = NEXT[place]
                offer(to, cost + 3, edits + "I", (*kept, (name, "")))
        best = options
    return min(best[place] for place in ("start", "A") if place in best)


def digest(kept):
    return hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()


def random_turns(rng, most):
    roles = ["system", "user", "user", "assistant", "assistant", "tool", " "]
    return [
        (n, rng.choice(roles), rng.choice(["a.", "b", "c!", " \n", f"{n}.", f"{n}?"])) for n in range(rng.randrange(most))
    ]


@pytest.mark.parametrize("settle", [2, 5, 1024])
def test_edits_are_the_cheapest_and_first(monkeypatch, settle):
    monkeypatch.setattr(conversation_repair, "SETTLE_EVERY", settle)
    rng = random.Random(settle)
    for _ in range(1500):
        turns, repair = random_turns(rng, 14), Repair()
        for (_, role, text), (blank, duplicate, truncated) in zip(turns, faults(turns)):
            repair.add(role, text.encode(), not (blank or duplicate), truncated)
        cost, edits, kept = cheapest(turns)
        assert repair.result() == (cost, edits, digest(kept)), turns


def test_lists_compare_by_letters_even_when_hashes_collide(monkeypatch):
    rng = random.Random(3)
    for base in (conversation_repair._BASE, 0, 1):  # 0 and 1 make hashes collide
        monkeypatch.setattr(conversation_repair, "_BASE", base)
        for _ in range(300):
            texts = ["".join(rng.choice("KD") for _ in range(rng.randrange(12))) for _ in range(2)]
            nodes = []
            for text in texts:
                node = Edit()
                for letter in text:
                    node = Edit(letter, node)
                nodes.append(node)
            assert precedes(*nodes) == (texts[0] < texts[1]), (base, texts)


def test_audit_and_repaired_turns(spark):
    rng = random.Random(8)
    conversations = {n: random_turns(rng, 12) for n in range(60)}
    conversations[60] = [(n, ("user", "assistant")[n % 2], f"{n}.") for n in range(3000)]  # a long one
    conversations[61] = [(0, "user", "x" * 300_000 + "."), (1, "assistant", "Yes.")]  # a very long text
    rows = [(c, n, role, text, "extra") for c, turns in conversations.items() for n, role, text in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string")
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    audits = audit_conversations(turns, every)
    got = {row["conv_id"]: row for row in audits.collect()}
    assert set(got) == set(conversations)
    after = {c: [] for c in conversations}
    for row in repaired_turns(turns, audits).orderBy("conv_id", "turn").collect():
        assert row["turn"] == len(after[row["conv_id"]])
        after[row["conv_id"]].append((row["role"], row["text"]))
    for c, own in conversations.items():
        own = sorted(own)
        cost, edits, kept = cheapest(own) if len(own) < 100 else (0, "K" * len(own), tuple((r, t) for _, r, t in own))
        first = [f.index(True) if True in f else 3 for f in faults(own)]
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(own, own[1:]))
        assert tuple(got[c]) == (
            c, 0, first.count(0), first.count(1), first.count(2), illegal, cost, edits, digest(kept)
        )
        assert tuple(after[c]) == kept


def test_nulls_gaps_repeated_rows_and_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [
        (1, 5, "assistant", "Fine."), (1, 2, "user", "How is it?"), (1, 2, "user", "How is it?"),
        (2, None, None, None), (2, None, "user", "Hello."),
        (None, 1, "user", "Nobody's turn."),
    ]
    got = {row["conv_id"]: row for row in audit_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == {1, 2}
    assert (got[1]["gaps"], got[1]["duplicate"], got[1]["audit"], got[1]["cost"]) == (2, 1, "KDK", 4)
    assert (got[2]["gaps"], got[2]["blank"], got[2]["audit"], got[2]["cost"]) == (0, 1, "DKI", 7)
    empty = spark.createDataFrame([], schema)
    assert audit_conversations(empty).collect() == []
    alone = audit_conversations(empty, spark.createDataFrame([(7,)], "conv_id long")).first()
    assert tuple(alone) == (7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
