"""Conversation repair against every possible way to edit short conversations."""

import random
import re
from hashlib import sha256
from itertools import product

from pyspark.sql import functions as F

from topicpulse.llm import conversations, trails

SCHEMA = "conv_id long, turn long, role string, text string, audit string, digest int, segment string"


def faults_of(turns):
    seen, found = set(), []
    for role, text in turns:
        end = text.rstrip(conversations.WHITE)
        found.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(turns):
    """(cost, audit, repaired lines), tried out over all edits with up to two inserted turns at each place."""
    faults, best = faults_of(turns), None
    for choice in product("KRD", repeat=len(turns)):
        if any(c != "D" and f in ("blank", "duplicate") for c, f in zip(choice, faults)):
            continue
        for inserts in product(range(3), repeat=len(turns) + 1):
            audit, cost, shape, lines = "", 0, "", []
            for i in range(len(turns) + 1):
                for letter in "I" * inserts[i] + (choice[i] if i < len(turns) else ""):
                    audit += letter
                    cost += {"K": 0, "R": 3, "D": 4, "I": 3}[letter]
                    if letter == "D":
                        continue
                    role = turns[i][0] if letter == "K" else {"u": "assistant"}.get(shape[-1:], "user")
                    cost += 3 * (letter != "I" and faults[i] == "truncated")
                    shape += role[:1] or "?"
                    lines.append(f"{role}:" + ("" if letter == "I" else turns[i][1]))
            if re.fullmatch("(s?(ua)+)?", shape) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, "\n".join(lines)
    return best


def invented(seed, count, longest):
    """Chat turns made up for the test."""
    random.seed(seed)
    roles, texts = ["user", "assistant", "system", "user", "assistant", "tool", ""], ["Ja.", "No!", "well", "", " \n", "so? ", "漢."]
    return {i: [(random.choice(roles), random.choice(texts)) for _ in range(random.randint(1, longest))] for i in range(count)}


def repaired(spark, chats, segment=conversations.SEGMENT):
    rows = [(i, t, role, text, "x", 1, "y") for i, turns in chats.items() for t, (role, text) in enumerate(turns)]
    random.shuffle(rows)
    report, turns = conversations.repair(spark.createDataFrame(rows, SCHEMA).repartition(3), segment)
    digests = {r[0]: r[1] for r in conversations.digest_conversations(turns).collect()}
    return {r["conv_id"]: (r, digests.get(r["conv_id"], sha256(b"").hexdigest())) for r in report.collect()}


def test_cheapest_edits(spark):
    chats = invented(3, 60, 4)
    got, cut = repaired(spark, chats), repaired(spark, chats, segment=2)
    for i, turns in chats.items():
        cost, audit, text = cheapest(turns)
        report, digest = got[i]
        assert (report["cost"], report["audit"], digest) == (cost, audit, sha256(text.encode()).hexdigest()), turns
        faults = faults_of(turns)
        assert [report[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert report["illegal"] == sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert got[i] == cut[i]


def test_long_conversations_do_not_depend_on_segments(spark):
    chats = {i: [(r, f"{t} {k}") for k, (r, t) in enumerate(turns * 60)] for i, turns in invented(4, 6, 9).items()}
    assert repaired(spark, chats) == repaired(spark, chats, segment=7)


def test_odd_turns(spark):
    """Null turns, roles and texts, repeated turn numbers, a very long text, a lone blank turn, no turns."""
    long = "parola " * 300_000 + "."
    rows = [(1, None, "user", "Hm.", "x", 1, "y"), (1, 4, None, None, "x", 1, "y"), (1, 4, "assistant", long, "x", 1, "y"),
            (1, 9, "assistant", long, "x", 1, "y"), (2, None, None, None, "x", 1, "y")]
    report, turns = conversations.repair(spark.createDataFrame(rows, SCHEMA))
    got = {r["conv_id"]: r for r in report.collect()}
    assert (got[1]["gaps"], got[1]["blank"], got[1]["duplicate"], got[1]["audit"], got[1]["cost"]) == (4, 1, 1, "KDKD", 8)
    assert (got[2]["gaps"], got[2]["blank"], got[2]["audit"]) == (0, 1, "D")
    assert [(r["conv_id"], r["role"], r["text"]) for r in turns.orderBy("step").collect()] == [(1, "user", "Hm."), (1, "assistant", long)]
    report, turns = conversations.repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == turns.count() == conversations.digest_conversations(turns).count() == 0


def test_strings_compare_as_text(monkeypatch):
    """Also where different strings share a hash."""
    random.seed(1)
    for modulus in (trails.MODULUS, 3):
        monkeypatch.setattr(trails, "MODULUS", modulus)
        nodes = [trails.Trail()]
        for _ in range(300):
            nodes.append(trails.Trail(random.choice(nodes[-9:]), "".join(random.choices("DIKR", k=random.randint(1, 3)))))
        for _ in range(2000):
            a, b = random.choices(nodes, k=2)
            assert trails.precedes(a, b) == (a.text() < b.text())
