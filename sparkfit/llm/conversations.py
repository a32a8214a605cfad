"""Repair the turns of conversations so that their roles follow a grammar, at the lowest cost.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn:

    talk  = pairs | system pairs | nothing
    pairs = user assistant | pairs user assistant

A bottom-up parser reads the turns with all stacks that the edits so far allow.
The grammar is left-recursive, so every finished pair is reduced at once and a
stack's future depends on its top alone: stacks with equal tops are merged, and
the one of least (cost, edits) stays. Each turn is kept (K, cost 0), gets another
role (R, 2) or is deleted (D, 3); an empty turn can be inserted anywhere (I, 2).
A truncated turn that is not deleted costs 1 more.

Turns that must be deleted are blank (no character other than space and tab to
carriage return) or duplicates (an earlier turn of the conversation has the same
role and text). A truncated turn does not end in ``.``, ``!`` or ``?``.

Only the roles' initials count. Turns are read by number, those without one
first; turns with equal numbers by role, then text. A null or empty role fits
nowhere, a null text is blank, a null conversation id is an id like any other. An
empty table gives empty results. Other columns of the turns are left out.

Long conversations are cut into segments that are parsed side by side, from
every possible stack top, and put together afterwards.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.operators.joins import join_with_nulls
from sparkfit.operators.positions import number_rows
from sparkfit.session import checkpointed

SPACES = r"\x20\x09-\x0D"
# The stack top after shifting a role; "pairs" comes from shifting an assistant turn and reducing.
SHIFTS = {
    ("start", "s"): "system",
    ("start", "u"): "user",
    ("system", "u"): "user",
    ("pairs", "u"): "user",
    ("user", "a"): "pairs",
}
TOPS = ("start", "system", "user", "pairs")
ENDS = ("start", "pairs")
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
FOLLOWING = ("su", "ua", "au")
ROLES = {"u": "user", "a": "assistant"}
FAULTS = {"blank": "b", "duplicate": "d", "truncated": "t"}
SEGMENT_TURNS = 20_000

PATHS = pa.list_(pa.struct([("begin", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))
PATHS_TYPE = "array<struct<begin: string, end: string, cost: long, audit: string>>"
PARTS = pa.list_(pa.struct([("first", pa.int64()), ("roles", pa.string()), ("top", pa.string()), ("audit", pa.string())]))
PARTS_TYPE = "array<struct<first: long, roles: string, top: string, audit: string>>"

Paths = dict[str, tuple[int, str]]


def better(paths: Paths, top: str | None, cost: int, audit: str) -> bool:
    """Merge a stack into those with the same top; tells whether it is the one that stays."""
    if top is None or (top in paths and paths[top] <= (cost, audit)):
        return False
    paths[top] = cost, audit
    return True


def with_inserts(paths: Paths) -> Paths:
    """Add the stacks that inserted turns lead to."""
    waiting = list(paths)
    while waiting:
        top = waiting.pop()
        cost, audit = paths[top]
        waiting += [
            after
            for role in "ua"
            if better(paths, after := SHIFTS.get((top, role)), cost + INSERT, audit + "I")
        ]
    return paths


@lru_cache(maxsize=10_000)
def parse(roles: str, faults: str, begin: str = "start") -> Paths:
    """For every stack top at the end, the least cost and edits that lead there from ``begin``.

    ``roles`` has the initial of every turn, ``faults`` a letter: b for blank, d
    for duplicate, t for truncated, or a hyphen.
    """
    paths, settled = with_inserts({begin: (0, "")}), []
    for number, (role, fault) in enumerate(zip(roles, faults), 1):
        reached: Paths = {}
        extra = TRUNCATED if fault == "t" else 0
        for top, (cost, audit) in paths.items():
            better(reached, top, cost + DELETE, audit + "D")
            if fault not in "bd":
                better(reached, SHIFTS.get((top, role)), cost + KEEP + extra, audit + "K")
                for other in "ua":
                    better(reached, SHIFTS.get((top, other)), cost + REROLE + extra, audit + "R")
        paths = with_inserts(reached)
        if number % 100 == 0:
            # What all stacks have in common is decided.
            common = os.path.commonprefix([audit for _, audit in paths.values()])
            settled.append(common)
            paths = {top: (cost, audit[len(common) :]) for top, (cost, audit) in paths.items()}
    return {top: (cost, "".join([*settled, audit])) for top, (cost, audit) in paths.items()}


def illegal_pairs(roles: str) -> int:
    return sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))


def read_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse every segment; one that may continue a conversation is parsed from every stack top."""
    for batch in batches:
        paths = [
            [
                {"begin": begin, "end": end, "cost": cost, "audit": audit}
                for begin in (TOPS if first % SEGMENT_TURNS == 0 else TOPS[:1])
                for end, (cost, audit) in parse(roles, faults, begin).items()
            ]
            for first, roles, faults in zip(*(batch.column(name).to_pylist() for name in ("first", "roles", "faults")))
        ]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(paths, PATHS)], [*batch.schema.names, "paths"])


def join_segments(segments: list[dict]) -> tuple[int, list[dict]]:
    """The least cost of a conversation, and per segment the stack top before it and its edits."""
    best = {"start": (0, "", ())}
    for segment in segments:
        reached: dict = {}
        for path in segment["paths"]:
            if path["begin"] in best:
                cost, audit, parts = best[path["begin"]]
                found = cost + path["cost"], audit + path["audit"], (*parts, (path["begin"], path["audit"]))
                if path["end"] not in reached or found[:2] < reached[path["end"]][:2]:
                    reached[path["end"]] = found
        best = reached
    cost, _, parts = min((best[top] for top in ENDS if top in best), key=lambda found: found[:2])
    return cost, [
        {"first": segment["first"], "roles": segment["roles"], "top": top, "audit": audit}
        for segment, (top, audit) in zip(segments, parts)
    ]


def choose_edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segments = batch.column("segments").to_pylist()
        chosen = [join_segments(of_one) for of_one in segments]
        roles = ["".join(segment["roles"] for segment in of_one) for of_one in segments]
        illegal = [sum(a + b not in FOLLOWING for a, b in zip(r, r[1:])) for r in roles]
        audits = ["".join(part["audit"] for part in parts) for _, parts in chosen]
        added = [
            pa.array(illegal, pa.int64()),
            pa.array([cost for cost, _ in chosen], pa.int64()),
            pa.array(audits, pa.string()),
            pa.array([parts for _, parts in chosen], PARTS),
        ]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, *added], [*batch.schema.names, "illegal", "cost", "audit", "parts"]
        )


def apply_edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per turn of the repaired segments: the position of its text and its new role, where it has them."""
    for batch in batches:
        for number, segment in enumerate(batch.select(["first", "roles", "top", "audit"]).to_pylist()):
            top, at, rows = segment["top"], 0, []
            for edit in segment["audit"]:
                if edit != "D":
                    role = segment["roles"][at] if edit == "K" else "a" if top == "user" else "u"
                    top = SHIFTS[top, role]
                    rows.append((None if edit == "I" else segment["first"] + at, None if edit == "K" else ROLES[role], edit))
                at += edit != "I"
            if rows:
                pos, new_roles, edits = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("conv").take(pa.array([number] * len(rows))),
                        pa.array([segment["first"]] * len(rows), pa.int64()),
                        pa.array(range(len(rows)), pa.int64()),
                        pa.array(pos, pa.int64()),
                        pa.array(new_roles, pa.string()),
                        pa.array(edits, pa.string()),
                    ],
                    names=["conv", "segment", "place", "pos", "new_role", "edit"],
                )


class Repaired(NamedTuple):
    """What a repair gives.

    ``conversations`` has a row per conversation: how many turns are ``blank``,
    ``duplicate`` or ``truncated`` (by their first fault in this order), ``gaps``
    (numbers without a turn between the least and the greatest), ``illegal``
    (neighbouring turns whose roles do not follow each other), the ``cost`` of
    the repair, and ``audit``, its edits as one letter each.

    ``turns`` has the repaired turns with ``role``, ``text`` and ``edit``; their
    order in a conversation is that of ``segment``, then ``place``.
    """

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> Repaired:
    """Repair every conversation; both results name the conversation as ``conv_col``."""
    names = {conv_col: "conv", turn_col: "turn", role_col: "role", text_col: "text"}
    given = turns.select(*[F.col(f"`{column}`").alias(name) for column, name in names.items()])
    conv_type = given.schema["conv"].dataType.simpleString()
    numbered = number_rows(given, "conv", "turn", "role", "text")

    first_uses = numbered.groupBy("conv", "role", F.sha2("text", 256)).agg(F.min("pos").alias("pos"))
    text, initial = F.coalesce("text", F.lit("")), F.substring("role", 1, 1)
    marked = numbered.join(first_uses.select("pos", F.lit(True).alias("is_first")), "pos", "left").select(
        "conv",
        "turn",
        "pos",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("role"),
        F.when(~text.rlike(f"[^{SPACES}]"), "b")
        .when(F.col("is_first").isNull(), "d")
        .when(~text.rlike(rf"[.!?][{SPACES}]*\z"), "t")
        .otherwise("-")
        .alias("fault"),
    )
    # Positions run on from one conversation to the next, so a segment holds no more than SEGMENT_TURNS turns.
    segments = (
        marked.groupBy("conv", F.floor(F.col("pos") / SEGMENT_TURNS))
        .agg(F.min("pos").alias("first"), F.array_sort(F.collect_list(F.struct("pos", "role", "fault"))).alias("turns"))
        .select("conv", "first", F.array_join("turns.role", "").alias("roles"), F.array_join("turns.fault", "").alias("faults"))
    )
    parsed = segments.mapInArrow(
        read_segments, f"conv {conv_type}, first long, roles string, faults string, paths {PATHS_TYPE}"
    )
    chosen = checkpointed(
        parsed.groupBy("conv")
        .agg(F.array_sort(F.collect_list(F.struct("first", "roles", "paths"))).alias("segments"))
        .mapInArrow(
            choose_edits,
            f"conv {conv_type}, segments array<struct<first: long, roles: string, paths: {PATHS_TYPE}>>, "
            f"illegal long, cost long, audit string, parts {PARTS_TYPE}",
        )
        .drop("segments")
    )
    counts = marked.groupBy("conv").agg(
        *[F.count_if(F.col("fault") == letter).alias(name) for name, letter in FAULTS.items()],
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
    )
    conversations = join_with_nulls(chosen, counts, ["conv"], "inner").select(
        F.col("conv").alias(conv_col), "gaps", *FAULTS, "illegal", "cost", "audit"
    )
    edited = chosen.select("conv", F.inline("parts")).mapInArrow(
        apply_edits, f"conv {conv_type}, segment long, place long, pos long, new_role string, edit string"
    )
    repaired = edited.join(numbered.select("pos", "role", "text"), "pos", "left").select(
        F.col("conv").alias(conv_col),
        "segment",
        "place",
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        "edit",
    )
    return Repaired(conversations, repaired)
