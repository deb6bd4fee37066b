"""Repair the turn structure of damaged conversations at the lowest cost.

A sound conversation is empty, or has an optional system turn and then pairs of
a user and an assistant turn, told by the roles' initials. Edits reach it: K
keeps a turn, R gives it the role user or assistant (cost 1), D deletes it (2)
and I inserts a user or assistant turn without text (5). Blank turns and repeats
have to be deleted; a truncated turn that stays costs 5 more.

Conversations are dealt to tasks and sorted by turn, so a task reads them as a
stream. Between rows it holds, for each of the four states that the grammar can
be in, the cheapest way there: its cost, its place in the order of edit strings
and the running digest of the repaired text. How each state was reached takes
four bytes per turn and spills to a temporary file of the task, so neither long
conversations nor long texts fill its memory.

Null roles and texts count as one blank. Turns come in ascending order, nulls
first; rows of one turn are ordered by role and text. Rows without a
conversation id form one conversation. A table without rows gives none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
INSERTED = {"u": "user", "a": "assistant"}
EMPTY, SYSTEM, ASKED, ANSWERED = range(4)
NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): ASKED, (SYSTEM, "u"): ASKED, (ANSWERED, "u"): ASKED, (ASKED, "a"): ANSWERED}
SOUND, TRUNCATED, UNWANTED = range(3)
EDITS = ("D", "IK", "IR", "K", "R")
# Turns whose way back is held in memory; more go to a file.
HELD_BYTES = 4 << 20


def steps(initial: str, fault: int) -> list[tuple[int, int, int, int, str, str]]:
    """All ways over one turn: (state, next state, cost, number in EDITS, inserted initial, new initial).

    At most one turn is inserted before another: two in a row can be left out,
    unless they answer a lone system turn, which costs less to delete. A turn
    inserted before a deleted one can as well follow it.
    """
    found = [(state, state, 2, 0, "", "") for state in range(4)]
    for state in range(4) if fault != UNWANTED else ():
        for inserted in ("", "u", "a"):
            middle = NEXT.get((state, inserted)) if inserted else state
            for edit, new in (("K", initial), ("R", "u"), ("R", "a")):
                to = NEXT.get((middle, new))
                if to is not None:
                    cost = 5 * bool(inserted) + (edit == "R") + 5 * (fault == TRUNCATED)
                    found.append((state, to, cost, EDITS.index(("I" if inserted else "") + edit), inserted, new if edit == "R" else ""))
    return found


STEPS = {(initial, fault): steps(initial, fault) for initial in ("s", "u", "a", "") for fault in (SOUND, TRUNCATED, UNWANTED)}


class Conversation:
    """What a task remembers of the conversation it reads."""

    def __init__(self, conversation: str | None):
        self.id = conversation
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = 0
        self.first = self.last = self.row = self.initial = None
        # Per state that can be reached: cost, rank among the states' edit strings, digest of the repaired text.
        self.ways = {EMPTY: (0, 0, hashlib.sha256())}
        self.back = SpooledTemporaryFile(HELD_BYTES)

    def add(self, turn: int | None, role: str, text: str, digest: str, repeat: bool) -> None:
        repeat |= self.row == (turn, digest)
        if turn is not None and turn != self.last:
            self.turns += 1
            self.first, self.last = turn if self.first is None else self.first, turn
        initial, end = role[:1], text.rstrip(SPACES)[-1:]
        if self.row:
            self.illegal += self.initial + initial not in ("su", "ua", "au")
        self.row, self.initial, fault = (turn, digest), initial, UNWANTED
        if not end:
            self.blank += 1
        elif repeat:
            self.duplicate += 1
        elif end not in ".!?":
            self.truncated += 1
            fault = TRUNCATED
        else:
            fault = SOUND
        best = {}
        for state, to, cost, edit, inserted, new in STEPS[initial if initial in ("s", "u", "a") else "", fault]:
            if state in self.ways:
                total, rank, _ = self.ways[state]
                best[to] = min(best.get(to, (1 << 62,)), (total + cost, rank, edit, state, inserted, new))
        order = {to: i for i, to in enumerate(sorted(best, key=lambda to: best[to][1:3]))}
        ways, back = {}, bytearray(4)
        for to, (cost, _, edit, state, inserted, new) in best.items():
            text_digest, back[to] = self.ways[state][2], edit << 2 | state
            if edit:
                text_digest = text_digest.copy()
                lines = [f"{INSERTED[inserted]}:"] if inserted else []
                lines.append(f"{INSERTED.get(new, role)}:{text}")
                text_digest.update(("\n" * (state != EMPTY) + "\n".join(lines)).encode())
            ways[to] = (cost, order[to], text_digest)
        self.ways = ways
        self.back.write(back)

    def report(self) -> tuple:
        ends = {s: (cost + 5 * (s == ASKED), rank, s) for s, (cost, rank, _) in self.ways.items() if s != SYSTEM}
        cost, _, state = min(ends.values())
        digest, edits = self.ways[state][2], []
        if state == ASKED:
            digest.update(b"\nassistant:")
            edits.append("I")
        # The way back is read from its end, one piece at a time.
        at = self.back.tell()
        while at:
            size = min(at, 1 << 20)
            at -= size
            self.back.seek(at)
            piece = self.back.read(size)
            own = []
            for i in range(size - 4, -1, -4):
                step = piece[i + state]
                own.append(EDITS[step >> 2][::-1])
                state = step & 3
            edits.append("".join(own))
        self.back.close()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, "".join(edits)[::-1], digest.hexdigest()


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def read_turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The turns as (id, turn, role, text), with ids as text."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in (role_col, text_col))
    return turns.select(F.col(conv_col).cast("string").alias("id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))


def conversation_repairs(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and the digest of the text they give.

    ``gaps`` counts turn numbers that are missing between the first and the last.
    A turn counts once, as ``blank``, else ``duplicate`` if an earlier row has its
    role and text, else ``truncated`` if it doesn't end in a full stop, question
    or exclamation mark. ``illegal`` counts neighbours whose roles can't follow
    each other. Of equally cheap ``audit`` strings the first in ASCII order wins.
    """
    rows = read_turns(turns, conv_col, turn_col, role_col, text_col)
    rows = rows.withColumn("digest", F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")))
    # Which rows repeat an earlier turn is settled for all conversations at once, so no task has to remember their texts.
    repeated = rows.groupBy(F.col("id").alias("of"), F.col("digest").alias("seen")).agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("rows"))
    rows = rows.join(repeated.where("rows > 1"), F.col("id").eqNullSafe(F.col("of")) & (F.col("digest") == F.col("seen")), "left")
    rows = rows.select("id", "turn", "role", "text", "digest", F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("repeat"))

    def repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["id", *[c.split()[0] for c in REPORT.split(", ")]]
        now = None
        for frame in frames:
            done = []
            for conversation, turn, role, text, digest, repeat in zip(*(frame[c] for c in frame)):
                if now is None or conversation != now.id:
                    if now is not None:
                        done.append(now.report())
                    now = Conversation(conversation)
                now.add(None if turn is None else int(turn), role, text, digest, repeat)
            yield pd.DataFrame(done, columns=names)
        if now is not None:
            yield pd.DataFrame([now.report()], columns=names)

    # Turn numbers travel as text, because pandas would round those of columns with nulls.
    ordered = rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text").withColumn("turn", F.col("turn").cast("string"))
    found = ordered.mapInPandas(repair, f"id string, {REPORT}")
    return found.withColumn("id", F.col("id").cast(turns.schema[conv_col].dataType)).withColumnRenamed("id", conv_col)


def repaired_turns(turns: DataFrame, repairs: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The conversations after the edits in ``repairs``: (conv_col, turn_col, role_col, text_col), turns numbered from 0."""
    rows = read_turns(turns, conv_col, turn_col, role_col, text_col).withColumn("is_turn", F.lit(True))
    plans = repairs.select(F.col(conv_col).cast("string").alias("id"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(False).alias("is_turn"))

    def edit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, edits, at, n, system = None, "", 0, 0, False
        for frame in frames:
            out = []

            def put(role: str | None, text: str) -> None:
                nonlocal n
                out.append((now, n, role or ("assistant" if (n - system) % 2 else "user"), text))
                n += 1

            for conversation, _, role, text, is_turn in zip(*(frame[c] for c in frame)):
                if not is_turn:
                    now, edits, at, n = conversation, text, 0, 0
                    system = (len(text) - text.count("D")) % 2 == 1
                    continue
                while edits[at] == "I":
                    put(None, "")
                    at += 1
                if edits[at] != "D":
                    put(role if edits[at] == "K" else None, text)
                at += 1
                if at == len(edits) - 1 and edits[at] == "I":
                    put(None, "")
            yield pd.DataFrame(out, columns=["id", "turn", "role", "text"])

    ordered = plans.unionByName(rows).repartition("id").sortWithinPartitions("id", "is_turn", "turn", "role", "text").withColumn("turn", F.lit(""))
    found = ordered.mapInPandas(edit, "id string, turn long, role string, text string")
    return found.select(F.col("id").cast(turns.schema[conv_col].dataType).alias(conv_col), F.col("turn").alias(turn_col), F.col("role").alias(role_col), F.col("text").alias(text_col))
