"""Repair the structure of chat conversations with the fewest edits.

A repaired conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant.  Blank and repeated turns are
deleted; others are kept, given another role or deleted, and missing turns are
inserted empty.  The audit of a conversation names its cheapest edits in order,
one letter each; of equally cheap audits the first in ASCII order is taken.

One pass over a conversation's turns, in order, keeps the best edits for each
place in the pattern.  Edits are linked nodes that share their beginnings, each
with links to the edits 1, 2, 4, ... before it and a hash of all edits up to it,
so two long audits are compared in a few steps.  Texts are hashed as they pass
and not kept, so a conversation of any length takes little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salestar.llm.package import ship

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
BLANK = " \t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")
LEGAL_PAIRS = {"su", "ua", "au"}

# Places in the pattern (s?(ua)+)?, and the place that a role's initial leads to from each.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
GIVEN_ROLES = ("user", "assistant")

HASH_BASE, HASH_PRIME = 1_000_003, (1 << 61) - 1
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


class Edit:
    """The last edit of an audit; up[k] is the edit 2^k places before it."""

    __slots__ = ("letter", "length", "hash", "up")

    def __init__(self, before: Edit | None = None, letter: str = ""):
        self.letter, self.length, self.hash, self.up = letter, 0, 0, []
        if before:
            self.length = before.length + 1
            self.hash = (before.hash * HASH_BASE + ord(letter)) % HASH_PRIME
            self.up.append(before)
            while len(self.up[-1].up) >= len(self.up):
                self.up.append(self.up[-1].up[len(self.up) - 1])

    def first(self, length: int) -> Edit:
        """The last of this audit's first `length` edits."""
        node = self
        while node.length > length:
            node = node.up[(node.length - length).bit_length() - 1]
        return node

    def text(self) -> str:
        letters, node = [], self
        while node.length:
            letters.append(node.letter)
            node = node.up[0]
        return "".join(reversed(letters))


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the audit ending in a precedes the one ending in b in ASCII order.

    Jumps back while the hashes differ, which leads to the first difference.
    Walking on to the shared node finds an earlier one, should two different
    beginnings have the same hash; normally that node is next.
    """
    length = min(a.length, b.length)
    x, y = a.first(length), b.first(length)
    if x.hash != y.hash:
        for k in reversed(range(len(x.up))):
            if k < len(x.up) and x.up[k].hash != y.up[k].hash:
                x, y = x.up[k], y.up[k]
    earlier = None
    while x is not y:
        if x.letter != y.letter:
            earlier = x.letter < y.letter
        x, y = x.up[0], y.up[0]
    return a.length < b.length if earlier is None else earlier


class Repair:
    """Faults and cheapest edits of one conversation, whose turns are added in order."""

    def __init__(self):
        self.counts = dict.fromkeys(COUNTS, 0)
        self.role, self.first_turn, self.last_turn, self.turns = None, None, None, 0
        # Per place in the pattern: cost, last edit and the hash of the repaired text so far.
        self.best = {START: (0, Edit(), hashlib.sha256())}

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        """The next turn; `seen` tells that an earlier one has the same role and text."""
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        if self.role is not None and self.role[:1] + role[:1] not in LEGAL_PAIRS:
            self.counts["illegal"] += 1
        self.role = role
        words = text.rstrip(BLANK)
        fault = "blank" if not words else "duplicate" if seen else None if words.endswith(SENTENCE_ENDS) else "truncated"
        if fault:
            self.counts[fault] += 1
        options: dict[int, tuple] = {}
        for place, (cost, edit, _) in self.best.items():
            self._offer(options, place, cost + COSTS[DELETE], edit, DELETE, place, None)
            if fault in (None, "truncated"):
                cost += TRUNCATED_COST if fault else 0
                self._offer(options, NEXT.get((place, role[:1])), cost, edit, KEEP, place, f"{role}:{text}")
                for given in GIVEN_ROLES:
                    self._offer(options, NEXT.get((place, given[0])), cost + COSTS[REROLE], edit, REROLE, place, f"{given}:{text}")
        self._take(options)

    def _offer(self, options: dict, to: int | None, cost: int, edit: Edit, letter: str, place: int, line: str | None) -> None:
        known = options.get(to)
        if to is not None and (
            known is None or cost < known[0] or cost == known[0] and comes_first(Edit(edit, letter), Edit(known[1], known[2]))
        ):
            options[to] = (cost, edit, letter, place, line)

    def _take(self, options: dict) -> None:
        """Go on with the best option for each place, and with inserted turns where they are no dearer."""
        self.best = {to: self._extend(self.best[option[3]][2], option) for to, option in options.items()}
        for to, given in ((USER, "user"), (ASSISTANT, "assistant")):
            held = self.best.get(to)
            inserts: dict[int, tuple] = {}
            for place, (cost, edit, _) in self.best.items():
                if NEXT.get((place, given[0])) == to:
                    self._offer(inserts, to, cost + COSTS[INSERT], edit, INSERT, place, f"{given}:")
            for option in inserts.values():
                if held is None or option[0] < held[0] or option[0] == held[0] and comes_first(Edit(option[1], INSERT), held[1]):
                    self.best[to] = self._extend(self.best[option[3]][2], option)

    @staticmethod
    def _extend(digest, option: tuple) -> tuple:
        cost, edit, letter, place, line = option
        if line is not None:
            digest = digest.copy()
            digest.update(("" if place == START else "\n").encode() + line.encode())
        return cost, Edit(edit, letter), digest

    def result(self) -> tuple[dict[str, int], str, str]:
        """Counts with the cost, the audit, and the SHA-256 of the repaired lines `role:text`."""
        cost, edit, digest = self.best[START]
        if other := self.best.get(ASSISTANT):
            if other[0] < cost or other[0] == cost and comes_first(other[1], edit):
                cost, edit, digest = other
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return self.counts | {"gaps": gaps, "cost": cost}, edit.text(), digest.hexdigest()


def _in_order(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """The columns id, turn, role and text; missing roles and texts are one space."""
    return turns.select(
        F.col(conv_id).alias("id"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role).cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit(" ")).alias("text"),
    )


ORDER = ("turn", "role", "text")


def audit_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, its cheapest edits and the hash of the repaired text.

    Turns are taken by number, NULL first, then by role and text.  gaps counts
    missing numbers.  A turn counts once, as blank, as a duplicate of an earlier
    turn or as truncated (it does not end a sentence); illegal counts neighbours
    whose roles do not follow each other.  audit has a letter per edit: Keep,
    Rerole, Delete or Insert.  NULL roles and texts count as a space, and a NULL
    conv_id is a conversation of its own.  No turns give no rows.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []

        def finished() -> pa.RecordBatch:
            results = [r.result() for _, r in done]
            columns = [pa.array([i for i, _ in done], kind), *(pa.array([c[n] for c, *_ in results], pa.int64()) for n in COUNTS)]
            columns += [pa.array([r[k] for r in results], pa.string()) for k in (1, 2)]
            return pa.RecordBatch.from_arrays(columns, names=["id", *COUNTS, "audit", "repaired_sha256"])

        for batch in batches:
            kind = batch.schema.field("id").type
            for conversation, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current[0] != conversation:
                    current = (conversation, Repair())
                    done.append(current)
                current[1].add(*row)
            if len(done) > 1:
                done, last = done[:-1], done[-1:]
                yield finished()
                done = last
        if done:
            yield finished()

    spark = turns.sparkSession
    ship(spark)
    rows = _in_order(turns, conv_id, turn, role, text).repartition("id")
    earlier = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("turn")) > 1
    rows = rows.withColumn("seen", earlier).sortWithinPartitions("id", *ORDER, "seen")
    counts = ", ".join(f"{n} long" for n in COUNTS)
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(repair, f"id {kind}, {counts}, audit string, repaired_sha256 string").withColumnRenamed("id", conv_id)


def repaired_turns(
    turns: DataFrame, audits: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 1), role and text.

    audits is the result of audit_conversations on the same turns.
    """
    ranked = _in_order(turns, conv_id, turn, role, text)
    ranked = ranked.select("id", "text", F.row_number().over(Window.partitionBy("id").orderBy(*ORDER)).alias("row")).withColumnRenamed("id", "of")
    so_far = Window.partitionBy("id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    edits = audits.select(F.col(conv_id).alias("id"), "audit", F.posexplode(F.split("audit", "")).alias("place", "letter"))
    written = F.length(F.replace("audit", F.lit(DELETE)))
    edits = edits.select(
        "id",
        "letter",
        F.sum((F.col("letter") != INSERT).cast("int")).over(so_far).alias("row_before"),
        F.sum((F.col("letter") != DELETE).cast("int")).over(so_far).cast("int").alias("turn"),
        (written % 2).alias("opens_with_system"),
    ).filter(F.col("letter").isin(KEEP, REROLE, INSERT))
    from_row = F.when(F.col("letter") != INSERT, F.col("row_before"))
    joined = edits.join(ranked, F.col("id").eqNullSafe(F.col("of")) & (from_row == F.col("row")), "left")
    place = F.col("turn") - F.col("opens_with_system")
    given = F.when(place == 0, "system").when(place % 2 == 1, "user").otherwise("assistant")
    return joined.select(F.col("id").alias(conv_id), "turn", given.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
