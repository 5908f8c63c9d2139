"""Repair conversations whose turns are missing, blank, repeated, cut off or out of order.

A sound conversation has an optional system turn and then pairs of user and assistant turns. The
repair is the cheapest list of edits that makes it so: keep a turn (0), give it the role user or
assistant (2), delete it (3) or insert an empty one (2). Blank and duplicate turns must go, and a
truncated turn that stays costs 1. Of equally cheap repairs the one whose edits' initials sort first wins.

Short spans of turns are searched by iterative-deepening A*, for every state in which a span can
begin and end. The cheapest repairs up to each state then grow span by span, so a conversation of
any length needs little more memory than its list of edits. Texts are joined to the edits at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.rows import bucketed_ordinal
from contrail.session import fresh_dir

SPAN = 16
# States by what came last: nothing, s(ystem), u(ser), a(ssistant); and the state after a turn of each role.
START, STATES, SOUND = "-", "-sua", "-a"
NEXT = {"-": {"s", "u"}, "s": {"u"}, "u": {"a"}, "a": {"u"}}
KEEP, REROLE, DELETE, INSERT, CUT = 0, 2, 3, 2, 1
NO_SPACE = r"[^\x20\x09-\x0D]"


@lru_cache(maxsize=200_000)
def cheapest_edits(turns: str, begin: str, end: str) -> tuple[int, str, str] | None:
    """Cost, edits and new roles that lead from one state to another over all turns of a span.

    Two characters describe a turn: its role's initial and ``d`` (must be deleted), ``t``
    (truncated) or ``-``. A depth-first search tries edits in the order of their initials within a
    cost bound that grows to the least cost beyond it, so the first path found is the answer.
    """
    roles, faults = turns[::2], turns[1::2]
    if begin != end and (end == START or end == "s" and (begin != START or not {"s-", "st"}.intersection(map("".join, zip(roles, faults))))):
        return None  # nothing leads back to the start, and only a system turn at the start to its state
    least = [0] * (len(roles) + 1)  # what the turns from here on cost whatever comes before them
    for i in range(len(roles) - 1, -1, -1):
        own = DELETE if faults[i] == "d" else min(DELETE, CUT * (faults[i] == "t") + REROLE * (roles[i] not in STATES[1:]))
        least[i] = least[i + 1] + own
    failed: dict[tuple[int, str], int] = {}  # the most that was left to spend when a state led nowhere
    beyond = []

    def search(i: int, state: str, left: int) -> tuple[str, str] | None:
        if i == len(roles) and state == end:
            return "", ""
        if least[i] > left:
            beyond.append(least[i] - left)
            return None
        if failed.get((i, state), -1) >= left:
            return None
        other = "a" if state == "u" else "u"
        steps = [("I", INSERT, i, other)]
        if i < len(roles):
            steps.insert(0, ("D", DELETE, i + 1, state))
            if faults[i] != "d":
                cut = CUT * (faults[i] == "t")
                if roles[i] in NEXT[state]:
                    steps.append(("K", KEEP + cut, i + 1, roles[i]))
                steps.append(("R", REROLE + cut, i + 1, other))
        for edit, cost, at, to in steps:
            if cost > left:
                beyond.append(cost - left)
            elif (rest := search(at, to, left - cost)) is not None:
                return edit + rest[0], ("-" if edit == "D" else to) + rest[1]
        failed[i, state] = left
        return None

    bound = least[0]
    while (path := search(0, begin, bound)) is None:
        bound += min(beyond)
        beyond.clear()
        failed.clear()
    return bound, *path


class _Repair:
    """The cheapest repairs of a conversation so far, one for each state in which they can end."""

    def __init__(self):
        self.settled: list[tuple[str, str]] = []  # edits and roles that all of them begin with
        self.open = {START: (0, "", "")}
        self.last, self.illegal = "", 0

    def add(self, turns: str) -> None:
        found: dict[str, tuple[int, str, str]] = {}
        for begin, (cost, edits, roles) in self.open.items():
            for end in STATES:
                if step := cheapest_edits(turns, begin, end):
                    path = (cost + step[0], edits + step[1], roles + step[2])
                    found[end] = min(found.get(end, path), path)
        shared = len(commonprefix([edits for _, edits, _ in found.values()]))
        _, edits, roles = next(iter(found.values()))
        self.settled.append((edits[:shared], roles[:shared]))
        self.open = {end: (cost, edits[shared:], roles[shared:]) for end, (cost, edits, roles) in found.items()}
        row = self.last + turns[::2]
        self.illegal += sum(b not in NEXT[a] if a in STATES else True for a, b in zip(row, row[1:]))
        self.last = row[-1]

    def result(self) -> tuple[int, int, str, str]:
        cost, edits, roles = min(self.open[s] for s in SOUND if s in self.open)
        return (self.illegal, cost, "".join(e for e, _ in self.settled) + edits, "".join(r for _, r in self.settled) + roles)


def _repairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each conversation, from its spans in order."""
    columns = ["conv_id", "illegal", "cost", "audit", "roles"]
    current, repair = None, None
    for batch in batches:
        done = []
        for conv_id, turns in zip(batch["conv_id"].tolist(), batch["turns"]):
            if conv_id != current:
                if repair:
                    done.append((current, *repair.result()))
                current, repair = conv_id, _Repair()
            repair.add(turns)
        yield pd.DataFrame(done, columns=columns)
    if repair:
        yield pd.DataFrame([(current, *repair.result())], columns=columns)


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each turn that a repair keeps, changes or inserts; ``ordinal`` is its old place."""
    for batch in batches:
        for conv_id, audit, roles in zip(batch["conv_id"], batch["audit"], batch["roles"]):
            edit = np.frombuffer(audit.encode(), dtype="S1")
            old = np.cumsum(edit != b"I") - 1
            for first in range(0, len(edit), 10_000):
                part = slice(first, first + 10_000)
                rows = pd.DataFrame({"conv_id": conv_id, "position": np.arange(len(edit))[part], "edit": list(audit[part]),
                                     "to": list(roles[part]), "ordinal": old[part]})
                yield rows[rows["edit"] != "D"]


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report on each conversation and the turns of all repaired ones.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns
    are taken by ``turn``, nulls first, and equal ones in a fixed order; null roles and texts count
    as empty, and rows without a ``conv_id`` are left out. A turn's first fault counts: blank,
    duplicate (its role and text came before) or truncated (it does not end in a full stop,
    exclamation or question mark).

    Report: ``conv_id``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbours whose roles do not follow each other), ``cost`` and ``audit``, the
    initials of the edits. Repaired turns: ``conv_id``, ``position``, ``edit``, ``role``, ``text``;
    a conversation of which nothing is left has none.
    """
    spark = turns.sparkSession
    folder = fresh_dir(spark, "conversations")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    turns = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.withColumn("key", F.unhex(F.md5(F.concat("role", F.lit("\0"), "text"))))
    initial = F.substring("role", 1, 1)
    fault = F.when(~F.col("text").rlike(NO_SPACE), "blank") \
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    light = turns.select("conv_id", "turn", "key", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
                         fault.alias("fault"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "key").orderBy(F.col("turn").asc_nulls_first()))
    light = light.withColumn("copy", copy).withColumn(
        "fault", F.when((F.col("copy") > 1) & ~F.col("fault").eqNullSafe(F.lit("blank")), "duplicate").otherwise(F.col("fault")))
    # Buckets along the order of turns, so that a very long conversation is numbered by many tasks.
    block = F.coalesce(F.floor(F.col("turn") / 1024), F.lit(-(1 << 62)))
    unnumbered = F.when(F.col("turn").isNull(), F.hex(F.substring("key", 1, 1))).otherwise("")
    numbered = stored(bucketed_ordinal(light, ["conv_id"], ["turn", "key", "copy"], [block, unnumbered]), "numbered")

    faults = [F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")]
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    counts = numbered.groupBy("conv_id").agg(gaps.alias("gaps"), *faults)
    code = F.concat("initial", F.when(F.col("fault").isin("blank", "duplicate"), "d").when(F.col("fault") == "truncated", "t").otherwise("-"))
    spans = numbered.groupBy("conv_id", F.floor(F.col("ordinal") / SPAN).alias("span")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("ordinal", code.alias("code")))), lambda t: t["code"]), "").alias("turns"))
    repairs = stored(spans.repartition("conv_id").sortWithinPartitions("conv_id", "span").select("conv_id", "turns")
                     .mapInPandas(_repairs, "conv_id long, illegal long, cost long, audit string, roles string"), "repairs")
    report = counts.join(repairs, "conv_id").select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    edits = repairs.select("conv_id", "audit", "roles").mapInPandas(
        _edits, "conv_id long, position long, edit string, to string, ordinal long")
    new_role = F.when(F.col("to") == "u", "user").otherwise("assistant")
    inserted = edits.where("edit = 'I'").select("conv_id", "position", "edit", new_role.alias("role"), F.lit("").alias("text"))
    texts = turns.select("conv_id", "key", "role", "text").dropDuplicates(["conv_id", "key"])
    kept = edits.where("edit != 'I'").join(numbered.select("conv_id", "ordinal", "key"), ["conv_id", "ordinal"]).join(texts, ["conv_id", "key"]) \
        .select("conv_id", "position", "edit", F.when(F.col("edit") == "K", F.col("role")).otherwise(new_role).alias("role"), "text")
    return report, kept.union(inserted)


def transcript_digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of its ``role:text`` lines by ``position``.

    A digest reads its input from start to end, so one task reads a conversation, as a stream.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv_id, role, text in zip(batch["conv_id"].tolist(), batch["role"], batch["text"]):
                line = f"{role}:{text}".encode()
                if conv_id == current:
                    state.update(b"\n" + line)
                    continue
                if state:
                    done.append((current, state.hexdigest()))
                current, state = conv_id, hashlib.sha256(line)
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if state:
            yield pd.DataFrame([(current, state.hexdigest())], columns=["conv_id", "sha256"])

    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.select("conv_id", "role", "text").mapInPandas(digest, "conv_id long, sha256 string")
