"""Repair of conversation structure: the cheapest edits that turn damaged turns into alternating user and assistant turns.

Dynamic programming walks over the turns of a conversation and keeps, for each place in the pattern of roles, the
cheapest audit: the string of edits so far. Audits share their prefixes as linked nodes. Equal costs are decided by
the audits' first difference, found through ancestors at distances of powers of two. Conversations are cut into blocks
of turns that are worked on apart and then joined, so that one of any length is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import global_row_number
from tillroll.workspace import materialize

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
ROLES = {"u": "user", "a": "assistant"}
#: Role that must follow each last role; a system turn can only come first.
FOLLOWS = {"": "u", "s": "u", "a": "u", "u": "a"}
LEGAL_PAIRS = {"su", "ua", "au"}
#: Faults by first letter: a blank turn, one said before, and one without an end mark.
BLANK, DUPLICATE, TRUNCATED, SOUND = "b", "d", "t", " "
BLOCK_TURNS = 10_000
BATCH_ROWS = 1_000

_BASE, _PRIME = 1_000_003, (1 << 61) - 1


class Audits:
    """Edit strings as nodes that link to the string without its last letter; equal strings are the same node.

    A node is found by the rolling hash of its string. As different strings can share a hash, the node's link and
    letter are compared too, and the next free hash is taken if they differ.
    """

    def __init__(self) -> None:
        self.letter, self.depth, self.hash = [""], [0], [0]
        self.ancestors: list[list[int]] = [[]]
        self.known: dict[int, int] = {}

    def extended(self, node: int, letter: str) -> int:
        key = (self.hash[node] * _BASE + ord(letter)) % _PRIME
        while (found := self.known.get(key)) is not None:
            if self.ancestors[found][0] == node and self.letter[found] == letter:
                return found
            key = (key + 1) % _PRIME
        above = [node]
        while len(self.ancestors[above[-1]]) >= len(above):
            above.append(self.ancestors[above[-1]][len(above) - 1])
        self.known[key] = len(self.letter)
        self.letter.append(letter)
        self.depth.append(self.depth[node] + 1)
        self.hash.append(key)
        self.ancestors.append(above)
        return len(self.letter) - 1

    def _cut(self, node: int, depth: int) -> int:
        while (surplus := self.depth[node] - depth) > 0:
            node = self.ancestors[node][surplus.bit_length() - 1]
        return node

    def before(self, one: int, other: int) -> bool:
        """Whether the first string sorts before the second: by the letter after their longest common prefix."""
        depth = min(self.depth[one], self.depth[other])
        a, b = self._cut(one, depth), self._cut(other, depth)
        if a == b:
            return self.depth[one] < self.depth[other]
        for k in reversed(range(len(self.ancestors[a]))):
            if k < len(self.ancestors[a]) and self.ancestors[a][k] != self.ancestors[b][k]:
                a, b = self.ancestors[a][k], self.ancestors[b][k]
        return self.letter[a] < self.letter[b]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.ancestors[node][0]
        return "".join(reversed(letters))


def after_keeping(last: str, initial: str) -> str | None:
    """The last role once a turn is kept, or None if it may not follow."""
    return initial if initial and (initial == FOLLOWS[last] or (initial, last) == ("s", "")) else None


def cheapest_audits(initials: str, faults: str, enter: str = "") -> dict[str, tuple[int, str]]:
    """Cost and edits of the cheapest way over some turns from the last role `enter` to each possible last role.

    Two audits of equal cost over the same turns are never one the prefix of the other, as it takes insertions to
    lengthen one. So the least audit of a conversation is made of the least audits of its parts. Of two insertions side
    by side one deletion more would always be cheaper, so a turn has at most one before it.
    """
    audits = Audits()

    def offer(ways: dict[str, tuple[int, int]], last: str, cost: int, node: int, letter: str) -> None:
        held = ways.get(last)
        if held is None or cost <= held[0]:
            made = audits.extended(node, letter)
            if held is None or cost < held[0] or audits.before(made, held[1]):
                ways[last] = cost, made

    ways = {enter: (0, 0)}
    for initial, fault in zip(initials, faults):
        ready, extra = dict(ways), TRUNCATED_COST * (fault == TRUNCATED)
        for last, (cost, node) in ways.items():
            offer(ready, FOLLOWS[last], cost + COSTS[INSERT], node, INSERT)
        ways = {}
        for last, (cost, node) in ready.items():
            offer(ways, last, cost + COSTS[DELETE], node, DELETE)
            if fault not in (BLANK, DUPLICATE):
                if kept := after_keeping(last, initial):
                    offer(ways, kept, cost + extra + COSTS[KEEP], node, KEEP)
                offer(ways, FOLLOWS[last], cost + extra + COSTS[REROLE], node, REROLE)
    return {last: (cost, audits.text(node)) for last, (cost, node) in ways.items()}


def joined(parts: Iterable[dict[str, dict[str, tuple[int, str]]]]) -> tuple[int, list[tuple[str, str]]]:
    """Cost of the cheapest repair of a conversation and, for each part in order, its entry role and edits."""
    ways: dict[str, tuple[int, list[tuple[str, str]]]] = {"": (0, [])}
    text = lambda way: (way[0], "".join(audit for _, audit in way[1]))
    for part in parts:
        onward: dict[str, list] = {}
        for enter, (cost, steps) in ways.items():
            for last, (more, audit) in part[enter].items():
                onward.setdefault(last, []).append((cost + more, [*steps, (enter, audit)]))
        ways = {last: found[0] if len(found) == 1 else min(found, key=text) for last, found in onward.items()}
    ends = [ways[last] for last in ("", "a") if last in ways]
    if "u" in ways:
        cost, steps = ways["u"]
        ends.append((cost + COSTS[INSERT], [*steps[:-1], (steps[-1][0], steps[-1][1] + INSERT)]))
    return min(ends, key=text)


def edited_roles(initials: str, audit: str, enter: str) -> Iterator[tuple[int, int, str | None]]:
    """(turn, 1 for the turn itself or 0 for one inserted before it, new role or None) of the turns that an audit leaves."""
    last, turn = enter, 0
    for edit in audit:
        if edit == KEEP:
            last = after_keeping(last, initials[turn])
            yield turn, 1, None
        elif edit != DELETE:
            last = FOLLOWS[last]
            yield turn, int(edit == REROLE), ROLES[last]
        turn += edit != INSERT


def _over_rows(work: Callable[[Iterator[tuple]], Iterator[tuple]], schema: T.StructType) -> Callable:
    """Apply a function from rows to rows to a partition's Arrow batches."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for row in work(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))):
            held.append(row)
            if len(held) == BATCH_ROWS:
                yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, r)) for r in held], arrow)
                held = []
        yield pa.RecordBatch.from_pylist([dict(zip(arrow.names, r)) for r in held], arrow)

    return run


def _schema(turns: DataFrame, fields: str) -> T.StructType:
    return T.StructType([T.StructField("conv_id", turns.schema["conv_id"].dataType), *T.StructType.fromDDL(fields)])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """The turns stored in the order of their conversations and numbered throughout as `row`, with their first fault."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    rows = global_row_number(rows, order, "row").withColumn("said", F.sha2(F.concat_ws("\n", "role", "text"), 256))
    first = rows.groupBy("conv_id", "said").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("is_first"))
    spoken = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (
        F.when(spoken == "", BLANK)
        .when(F.col("is_first").isNull(), DUPLICATE)
        .when(~spoken.isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
    )
    return materialize(rows.join(first, "row", "left").select("row", "conv_id", "turn", "role", "text", fault.alias("fault")))


def _plans(numbered: DataFrame, block_turns: int) -> DataFrame:
    """Per conversation: cost, audit, illegal pairs, and the edits of each of its blocks."""

    def blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, block in groupby(rows, lambda r: r[1] // block_turns):
            continued = True  # a block's first conversation can have begun in the block before
            for conv_id, turns in groupby(block, lambda r: r[0]):
                turns = list(turns)
                initials, faults = "".join(t[2] for t in turns), "".join(t[3] for t in turns)
                ways = [
                    {"enter": enter, "leave": leave, "cost": cost, "audit": audit}
                    for enter in (FOLLOWS if continued else ("",))
                    for leave, (cost, audit) in cheapest_audits(initials, faults, enter).items()
                ]
                yield conv_id, turns[0][1], initials, ways
                continued = False

    def conversations(parts: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(parts, lambda p: p[0]):
            own, ways = list(own), []
            for *_, found in own:
                ways.append({})
                for w in found:
                    ways[-1].setdefault(w["enter"], {})[w["leave"]] = w["cost"], w["audit"]
            cost, steps = joined(ways)
            roles = "".join(p[2] for p in own)
            illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:]))
            listed = [{"row": p[1], "initials": p[2], "enter": enter, "edits": edits} for p, (enter, edits) in zip(own, steps)]
            yield conv_id, illegal, cost, "".join(edits for _, edits in steps), listed

    # A turn without a role stands as a blank, so that initials and turns keep in step.
    initial = F.when(F.col("role") == "", " ").otherwise(F.substring("role", 1, 1))
    small = numbered.select("conv_id", "row", initial.alias("initial"), "fault")
    part = _schema(numbered, "row long, initials string, ways array<struct<enter: string, leave: string, cost: long, audit: string>>")
    plan = _schema(
        numbered,
        "illegal long, cost long, audit string, steps array<struct<row: long, initials: string, enter: string, edits: string>>",
    )
    parts = small.repartition(F.floor(F.col("row") / block_turns)).sortWithinPartitions("row").mapInArrow(_over_rows(blocks, part), part)
    return materialize(parts.repartition("conv_id").sortWithinPartitions("conv_id", "row").mapInArrow(_over_rows(conversations, plan), plan))


def _repaired(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    def edits(steps: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, row, initials, enter, audit in steps:
            for turn, own, role in edited_roles(initials, audit, enter):
                yield conv_id, row + turn, own, role

    schema = _schema(numbered, "row long, own int, new_role string")
    left = plans.select("conv_id", F.explode("steps").alias("s")).select("conv_id", "s.*").mapInArrow(_over_rows(edits, schema), schema)
    said = numbered.select("row", F.lit(1).alias("own"), "turn", "role", "text")
    role, text = F.coalesce("new_role", "role"), F.coalesce("text", F.lit(""))
    return left.join(said, ["row", "own"], "left").select("conv_id", "row", "own", "turn", role.alias("role"), text.alias("text"))


def repair(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations of `turns` (conv_id, turn, role, text): a report by conversation, and the repaired turns.

    Turns are taken by `turn`, missing ones first and equal ones by role and text. The first fault of each counts: blank
    (white space only), duplicate (role and text stood earlier in the conversation), truncated (does not end in `.`, `!`
    or `?`). Edits keep a turn (cost 0), make it the user's or the assistant's (1), delete it (2; blank and duplicate
    turns must go) or insert an empty turn (5); a truncated turn that stays costs 5 more. The result is empty, or one
    system turn at most and then pairs of a user's and an assistant's turn, told apart by the first letter of the role.

    The report has conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate, truncated,
    illegal (neighbouring roles out of order), cost and audit: the letters K, R, D and I of the cheapest edits, the
    least in ASCII order among equals. The repaired turns have conv_id, row and own (their order), turn (null for an
    inserted one), role and text.

    A null text counts as empty, a null role as none. Rows without conv_id form one conversation. Other columns are
    ignored. An empty table gives empty results.
    """
    numbered = numbered_turns(turns)
    plans = _plans(numbered, block_turns)
    count = lambda fault: F.count_if(F.col("fault") == fault)
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counted = numbered.groupBy("conv_id").agg(
        F.coalesce(missing, F.lit(0)).alias("gaps"), count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"), count(TRUNCATED).alias("truncated")
    )
    report = counted.join(plans.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")))
    return report.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"), _repaired(numbered, plans)


def conversation_hashes(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's `role:text` lines, read in order without holding a conversation in memory."""

    def hashed(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, turns in groupby(rows, lambda r: r[0]):
            digest = hashlib.sha256()
            for k, (_, role, text) in enumerate(turns):
                digest.update(f"{chr(10) if k else ''}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    schema = _schema(repaired, "repaired_sha256 string")
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "row", "own").select("conv_id", "role", "text")
    return ordered.mapInArrow(_over_rows(hashed, schema), schema)


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report of `repair` with the digest of the repaired turns, for every conv_id of `conversations`.

    A conversation without turns has zeros, an empty audit and the digest of an empty text.
    """
    report, repaired = repair(turns)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    parts = report.unionByName(conversation_hashes(repaired), True).unionByName(conversations.select("conv_id").distinct(), True)
    whole = parts.groupBy("conv_id").agg(*(F.max(c).alias(c) for c in [*counts, "audit", "repaired_sha256"]))
    empty = {c: F.lit(0).cast("long") for c in counts} | {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return whole.select("conv_id", *(F.coalesce(c, value).alias(c) for c, value in empty.items()))
