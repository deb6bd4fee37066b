import hashlib
import itertools
import random
import re

import pytest

from encore.llm import repair


def report(rows):
    """Try every edit string on rows of (turn, role, text) in order, with up to two insertions at each place."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    best = None
    for edits in itertools.product("DKR", repeat=len(rows)):
        if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(edits, faults)):
            continue
        price = sum({"D": 2, "K": 0, "R": 1}[e] + 5 * (e != "D" and f == "truncated") for e, f in zip(edits, faults))
        for extra in itertools.product(range(3), repeat=len(rows) + 1):
            cost = price + 5 * sum(extra)
            audit = "".join("I" * n + e for n, e in zip(extra, [*edits, ""]))
            if best and (cost, audit) >= best[:2]:
                continue
            kept = audit.replace("D", "")
            left = [r for r, e in zip(rows, edits) if e != "D"]
            lines, system = [], len(kept) % 2
            for i, e in enumerate(kept):
                role, text = (None, "") if e == "I" else left.pop(0)[1:]
                lines.append((role if e == "K" else ("user", "assistant")[(i - system) % 2], text))
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in lines)):
                best = (cost, audit, "\n".join(f"{r}:{t}" for r, t in lines))
    turns = [t for t, *_ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, best[0], best[1], hashlib.sha256(best[2].encode()).hexdigest()


@pytest.fixture(scope="module")
def turns(spark):
    """Made-up conversations of up to five rows with every kind of damage."""
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "é.\n"]
    rows = []
    for conversation in [None, *range(70)]:
        for _ in range(rng.choice([1, 2, 3, 4, 4, 5 if conversation and conversation < 8 else 4])):
            role = rng.choice(["user", "user", "assistant", "assistant", "system", "User", None, ""])
            rows.append((conversation, rng.choice([None, 0, 1, 2, 3, 5, 9]), role, rng.choice(texts[:3] if rng.random() < 0.7 else texts), 1))
    return rows, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id int").repartition(3)


def test_repairs_match_trying_all_edits(turns):
    rows, frame = turns
    got = {r[0]: tuple(r[1:]) for r in repair.conversation_repairs(frame).collect()}
    for conversation in {r[0] for r in rows}:
        assert got.pop(conversation) == report([r[1:4] for r in rows if r[0] == conversation])
    assert not got


def test_edited_turns_have_the_reported_digest(turns):
    _, frame = turns
    repairs = repair.conversation_repairs(frame)
    found = {}
    for r in sorted(repair.repaired_turns(frame, repairs).collect(), key=lambda r: r.turn):
        found.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for r in repairs.collect():
        assert hashlib.sha256("\n".join(found.get(r.conv_id, [])).encode()).hexdigest() == r.repaired_sha256


def test_long_conversations_spill_and_long_texts_pass(spark, monkeypatch):
    monkeypatch.setattr(repair, "HELD_BYTES", 100)
    rows = spark.range(30000).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat(id, '.') as text")
    long = spark.createDataFrame([(2, 0, "user", "x" * 5_000_000 + "?"), (2, 1, "user", "Y.")], rows.schema)
    got = {r.conv_id: r for r in repair.conversation_repairs(rows.union(long)).collect()}
    assert (got[1].cost, got[1].audit) == (0, "K" * 30000)
    assert (got[2].cost, got[2].audit) == (1, "KR")
    assert repair.conversation_repairs(rows.limit(0)).count() == 0
