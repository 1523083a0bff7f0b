"""Audit and repair of the structure of conversations.

A conversation may begin with a system turn; then user and assistant take turns, and the assistant has the last word.
Turns that break this are kept, given another role or deleted, and missing ones are inserted, at the least cost.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.llm.turn_paths import (
    COSTS, DELETE, INSERT, KEEP, START, STATES, SYSTEM, TRUNCATED_COST, USER, cheapest_edits, next_role, turn_code,
)

BLANKS = " \t\n\x0b\f\r"
ALTERNATING = {"su", "ua", "au"}
WAITING = 10_000  # turns whose edits can still depend on later ones, before the settled part is looked for
REPAIRS = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


class Conversation:
    """Counts of one conversation's faults, and its repair so far.  Its turns come in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.blank = self.duplicate = self.truncated = self.illegal = self.cost = 0
        self.first_turn = self.last_turn = self.last_initial = None
        self.turns = 0
        self.waiting: list[tuple[str, str]] = []
        self.codes = ""
        self.limit = WAITING
        self.state, self.audit = START, []
        self.hash, self.written = hashlib.sha256(), False

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
            self.turns += 1
        initial = role[:1]
        self.illegal += self.last_initial is not None and self.last_initial + initial not in ALTERNATING
        self.last_initial = initial

        end = text.rstrip(BLANKS)[-1:]
        blank, duplicate = not end, bool(end) and repeated
        truncated = not blank and not duplicate and end not in ".!?"
        self.blank, self.duplicate, self.truncated = self.blank + blank, self.duplicate + duplicate, self.truncated + truncated
        self.waiting.append((role, text))
        self.codes += turn_code(role, unusable=blank or duplicate, truncated=truncated)
        if len(self.codes) >= self.limit:
            self.settle()

    def settle(self) -> None:
        """Apply the edits that are the same whatever follows, so that a long conversation isn't held in memory."""
        choices = [cheapest_edits(self.codes, self.state, frozenset({end})) for end in STATES]
        self.apply(os.path.commonprefix([c for c in choices if c is not None]))
        self.limit = 2 * len(self.codes) + WAITING

    def apply(self, letters: str) -> None:
        at = 0
        for letter in letters:
            role, text = ("", "") if letter == INSERT else self.waiting[at]
            self.cost += COSTS[letter]
            if letter != INSERT:
                self.cost += TRUNCATED_COST if letter != DELETE and self.codes[at].isupper() else 0
                at += 1
            if letter == DELETE:
                continue
            self.state = SYSTEM if letter == KEEP and role.startswith("s") else next_role(self.state)
            if letter != KEEP:
                role = "user" if self.state == USER else "assistant"
            self.hash.update(f"{'\n' if self.written else ''}{role}:{text}".encode())
            self.written = True
        self.audit.append(letters)
        self.waiting, self.codes = self.waiting[at:], self.codes[at:]

    def repaired(self) -> tuple:
        self.apply(cheapest_edits(self.codes, self.state))
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        counts = self.blank, self.duplicate, self.truncated, self.illegal, self.cost
        return self.conv_id, gaps, *counts, "".join(self.audit), self.hash.hexdigest()


def repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair the conversations of one partition, whose turns follow each other."""
    names = [f.split()[0] for f in REPAIRS.split(", ")]
    schema = pa.schema([(n, pa.string() if n in ("audit", "repaired_sha256") else pa.int64()) for n in names])
    current: Conversation | None = None
    for batch in batches:
        done = []
        for conv_id, turn, role, text, repeated, present in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if current is None or conv_id != current.conv_id:
                if current is not None:
                    done.append(current.repaired())
                current = Conversation(conv_id)
            if present:
                current.add(turn, role, text, repeated)
        if done:
            yield pa.record_batch(list(zip(*done, strict=True)), schema=schema)
    if current is not None:
        yield pa.record_batch([[value] for value in current.repaired()], schema=schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Audit and repair each conversation of ``turns`` (conv_id, turn, role, text).

    Turns are taken by number, those without one first; equal numbers by role, then text.  A null role or text is empty.
    A row with neither number, role nor text, as an outer join gives, stands for a conversation without turns.

    Returns for each conv_id: ``gaps``, numbers missing between the least and the greatest; ``blank``, ``duplicate`` (role
    and text seen before) and ``truncated`` turns (not ended by a full stop, exclamation or question mark), each turn
    counted once; ``illegal``, neighbours that do not alternate; ``cost`` and ``audit`` of the cheapest edits, a letter for
    each (K keeps, R gives another role, D deletes, I inserts); ``repaired_sha256`` of the lines ``role:text`` that result.
    """
    rows = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("turn").cast("string"), "role", "text").isNotNull().alias("present"),
    )
    alike = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.repartition("conv_id").withColumn("repeated", F.row_number().over(alike) > 1)
    rows = rows.sortWithinPartitions("conv_id", "turn", "role", "text", "repeated")
    return rows.select("conv_id", "turn", "role", "text", "repeated", "present").mapInArrow(repair_batches, REPAIRS)
