"""Repair of the turn structure of conversations by iterative-deepening A*.

Chat training expects an optional system turn, then user and assistant turns in
alternation, ending with the assistant. Conversations that lost, repeated or emptied
turns are brought back to that form by the cheapest edits: K keeps a turn, R gives
it the role that is due, D deletes it, I inserts an empty turn with the role that is due.

The edits are found by depth-first search in ASCII order of their letters under a
bound on the cost, which rises to the least cost that exceeded it until a path is
accepted. So the first path found is the cheapest, and of equally cheap ones the least
in ASCII order. A table of failed states (turn, role before, budget left) keeps the
search from trying the same rest twice.

Long conversations are cut into segments of neighbouring turns. Each segment is searched
once for every role that may come before it and every role that it may end with, and
the segments' edits are chained. No task needs all turns of a conversation at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apura.llm.text import as_bytes
from apura.operators.ranking import rank_rows
from apura.sources.tables import cut_lineage

# Turns that are searched at once.
SEGMENT = 32
# The role that is due after each one; "" stands before the first turn.
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
# What can follow by keeping a turn.
KEPT = {"": "su", "s": "u", "u": "a", "a": "u"}
# Edits after the last turn that complete a conversation.
CLOSING = {"": "", "a": "", "u": "I", "s": "II"}
REROLE, INSERT, DELETE, TRUNCATED = 2, 2, 3, 1
# Faults of turns, as one letter each.
SOUND, BLANK, DUPLICATE, CUT_OFF = "-bdt"
BLACK = r"[^\x20\x09-\x0D]"
ENDING = r"[.!?][\x20\x09-\x0D]*\z"

Path = tuple[int, str]
# Role before, role at the end, cost and edits.
Passage = tuple[str, str, int, str]
PASSAGES = "array<struct<before:string,last:string,cost:int,edits:string>>"
# Place of a turn that stays (null if inserted), and its new role (null if it keeps its own).
PLAN = "struct<cost:long,edits:string,turns:array<struct<place:long,role:string>>>"


def least_costs(roles: str, faults: str) -> list[int]:
    """For each turn, a cost that it and those after it can't go below.

    Blank and repeated turns must be deleted, cut-off ones cost at least 1. Among the
    others every two neighbours that can't follow each other need an edit of 2 or
    more, and one edit settles at most two such places.
    """
    costs, base, clashes, after = [0], 0, 0, None
    for role, fault in zip(reversed(roles), reversed(faults), strict=True):
        if fault in (BLANK, DUPLICATE):
            base += DELETE
        else:
            base += TRUNCATED if fault == CUT_OFF else 0
            clashes += after is not None and after not in KEPT.get(role, "")
            after = role
        costs.append(base + REROLE * ((clashes + 1) // 2))
    return costs[::-1]


@lru_cache(maxsize=20_000)
def cheapest_edits(roles: str, faults: str, before: str, last: str) -> Path | None:
    """Cost and edits that lead from role ``before`` through all turns to role ``last``, without edits after the last turn.

    None where no edits do.
    """
    opens = any(r == "s" and f in (SOUND, CUT_OFF) for r, f in zip(roles, faults, strict=True))
    if before != last and (not roles or last == "" or last == "s" and (before or not opens)):
        return None
    least, size = least_costs(roles, faults), len(roles)
    failed: dict[tuple[int, str], int] = {}
    path: list[str] = []
    beyond = 0

    def search(turn: int, role: str, budget: int) -> bool:
        nonlocal beyond
        if least[turn] > budget:
            beyond = min(beyond, spent(budget) + least[turn])
            return False
        if turn == size:
            return role == last
        if failed.get((turn, role), -1) >= budget:
            return False
        own, fault = roles[turn], faults[turn]
        extra, stays = TRUNCATED * (fault == CUT_OFF), fault in (SOUND, CUT_OFF)
        due = DUE[role]
        steps = [("D", turn + 1, role, DELETE), ("I", turn, due, INSERT)]
        if stays:
            steps += [("K", turn + 1, own, extra)] * (own != "" and own in KEPT[role]) + [("R", turn + 1, due, REROLE + extra)]
        for letter, next_turn, next_role, cost in steps:
            path.append(letter)
            if search(next_turn, next_role, budget - cost):
                return True
            path.pop()
        failed[turn, role] = max(budget, failed.get((turn, role), -1))
        return False

    bound = least[0]
    spent = lambda budget: bound - budget
    # Deleting and inserting reaches whatever can be reached.
    most = (DELETE + TRUNCATED) * size + 3 * INSERT
    while bound <= most:
        beyond = most + 1
        if search(0, before, bound):
            return bound, "".join(path)
        bound = max(beyond, bound + 1)
    return None


def passages(roles: str, faults: str, opening: bool) -> list[Passage]:
    """The cheapest edits of a segment for every role before it ("" only if it opens the conversation or all before is deleted) and at its end."""
    found = [(before, last, cheapest_edits(roles, faults, before, last)) for before in ([""] if opening else DUE) for last in DUE]
    return [(before, last, *path) for before, last, path in found if path]


def chained(segments: Sequence[Sequence[Passage]]) -> Path:
    """Cost and edits of a whole conversation, given the passages of its segments in order."""
    best: dict[str, Path] = {"": (0, "")}
    for options in segments:
        ahead: dict[str, Path] = {}
        for before, last, cost, edits in options:
            if before in best:
                path = best[before][0] + cost, best[before][1] + edits
                ahead[last] = min(path, ahead.get(last, path))
        best = ahead
    return min((cost + INSERT * len(CLOSING[role]), edits + CLOSING[role]) for role, (cost, edits) in best.items())


def plan(segments: Sequence[Sequence[Passage]], roles: str) -> tuple[int, str, list[tuple[int | None, str | None]]]:
    """Cost, edits and the turns they leave, for a conversation whose turns have these role initials."""
    cost, edits = chained(segments)
    names, turns, place, role = {"u": "user", "a": "assistant"}, [], 0, ""
    for edit in edits:
        place += edit != "I"
        if edit != "D":
            role = roles[place - 1] if edit == "K" else DUE[role]
            turns.append((None if edit == "I" else place, None if edit == "K" else names[role]))
    return cost, edits, turns


def _text_key() -> Column:
    """16 bytes that stand for a turn's role and text."""
    return F.unhex(F.md5(F.concat(as_bytes(F.col("role")), F.lit(b"\0"), as_bytes(F.col("text")))))


def judged(turns: DataFrame) -> DataFrame:
    """Each turn's place in its conversation (from 1), role initial, text key and first fault, without its text."""
    text = F.coalesce("text", F.lit(""))
    fault = F.when(~text.rlike(BLACK), BLANK).when(~text.rlike(ENDING), CUT_OFF).otherwise(SOUND)
    initial = F.rpad(F.substring(F.coalesce("role", F.lit("")), 1, 1), 1, " ")
    small = turns.where("conv_id is not null").select("conv_id", "turn", initial.alias("initial"), _text_key().alias("key"), fault.alias("fault"))
    placed = rank_rows(small, ["conv_id"], [F.asc_nulls_first("turn"), F.asc("initial"), F.asc("key")], "place")
    repeated = placed.groupBy("conv_id", "key").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1").drop("times")
    again = (F.col("fault") != BLANK) & (F.col("place") > F.col("first"))
    return cut_lineage(placed.join(repeated, ["conv_id", "key"], "left").withColumn("fault", F.when(again, DUPLICATE).otherwise(F.col("fault"))).drop("first"), "judged")


def planned(faulted: DataFrame) -> DataFrame:
    """One row for each conversation: its faults in numbers, the cheapest edits and the turns that they leave."""
    each = F.array_sort(F.collect_list(F.struct("place", "initial", "fault")))
    segments = faulted.groupBy("conv_id", F.floor((F.col("place") - 1) / SEGMENT).alias("segment")).agg(each.alias("rows"))
    letters = lambda field: F.array_join(F.transform("rows", lambda r: r[field]), "")
    searched = F.udf(lambda roles, faults, segment: passages(roles, faults, segment == 0), PASSAGES, useArrow=True)
    searched = segments.select("conv_id", "segment", letters("initial").alias("roles"), letters("fault").alias("faults")).withColumn("passages", searched("roles", "faults", "segment"))
    whole = searched.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("segment", "roles", "faults", "passages"))).alias("parts"))
    joined = lambda field: F.array_join(F.transform("parts", lambda p: p[field]), "")
    whole = whole.select("conv_id", joined("roles").alias("roles"), joined("faults").alias("faults"), F.transform("parts", lambda p: p["passages"]).alias("passages"))
    chain = F.udf(lambda parts, roles: plan([[tuple(p) for p in part] for part in parts], roles), PLAN, useArrow=True)
    count = lambda fault: F.regexp_count("faults", F.lit(fault)).cast("long")
    # Lookahead finds neighbours that overlap.
    illegal = F.length("roles") - 1 - F.regexp_count("roles", F.lit("(?=su|ua|au)"))
    return whole.select(
        "conv_id",
        count(BLANK).alias("blank"),
        count(DUPLICATE).alias("duplicate"),
        count(CUT_OFF).alias("truncated"),
        illegal.cast("long").alias("illegal"),
        chain("passages", "roles").alias("plan"),
    ).select("*", "plan.*").drop("plan")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What is wrong with each conversation and its cheapest repair, and the repaired turns.

    ``turns`` has conv_id, turn, role and text. Turns are taken in order of ``turn``,
    missing ones first and equal ones by role. The first result has conv_id, gaps (turn
    numbers missing between the first and last), blank, duplicate, truncated, illegal
    (neighbours that can't follow each other), cost and audit (the edits' letters).
    The second has conv_id, place (from 1), role and text of every turn that the
    repair leaves; conversations may have none.

    Missing roles and texts count as empty ones; rows without conv_id are left out. A
    turn that repeats an earlier one in role and text is deleted. An empty table gives
    empty results.
    """
    faulted = judged(turns)
    plans = cut_lineage(planned(faulted), "plans")
    gaps = faulted.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    report = plans.join(gaps, "conv_id").select("conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", F.col("edits").alias("audit"))
    left = plans.select("conv_id", F.posexplode("turns").alias("at", "t")).select("conv_id", (F.col("at") + 1).cast("long").alias("place"), F.col("t.place").alias("was"), F.col("t.role").alias("new_role"))
    keys = faulted.select("conv_id", F.col("place").alias("was"), "key")
    # No two turns that stay are alike, so role and text name one of them.
    texts = turns.where("conv_id is not null").groupBy("conv_id", _text_key().alias("key")).agg(F.first("role").alias("role"), F.first("text").alias("text"))
    found = left.where("was is not null").join(keys, ["conv_id", "was"]).join(texts, ["conv_id", "key"])
    stay = found.select("conv_id", "place", F.coalesce("new_role", "role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    inserted = left.where("was is null").select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return report, stay.unionByName(inserted)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, in order of place.

    Turns are hashed as they stream by, so a long conversation is never held whole.
    """
    line = F.concat(as_bytes(F.col("role")), F.lit(b":"), as_bytes(F.col("text")))
    ordered = turns.select("conv_id", "place", line.alias("line")).repartition("conv_id").sortWithinPartitions("conv_id", "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for conversation, line in zip(batch.column("conv_id").to_pylist(), batch.column("line"), strict=True):
                if conversation != now:
                    if digest:
                        done.append((now, digest.hexdigest()))
                    now, digest = conversation, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.as_buffer())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((batch.column("conv_id").type, pa.string()))], names=["conv_id", "digest"])
        if digest:
            yield pa.RecordBatch.from_pydict({"conv_id": [now], "digest": [digest.hexdigest()]})

    return ordered.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, digest string")
