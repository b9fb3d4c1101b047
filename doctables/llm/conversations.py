"""Repair of damaged conversations: faults of their turns, and the cheapest edits to a legal order of roles."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doctables.llm.frames import numbered
from doctables.llm.turn_repair import NEXT, ROLE_OF, START, SYSTEM, cheapest_edits, kind_of

#: White space at the ends of a text.
SPACE = " \t\n\x0b\f\r"
FAULTS = ("blank", "duplicate", "truncated")


class _Conversation:
    """One conversation whose turns come twice in order: first what ails them, then their texts."""

    def __init__(self, key):
        self.key, self.kinds, self.counts = key, bytearray(), [0, 0, 0]
        self.illegal, self.last = 0, ""
        self.turns, self.low, self.high = 0, None, None
        self.digest, self.edits, self.at, self.state, self.lines = hashlib.sha256(), None, 0, START, 0

    def judge(self, turn: int | None, initial: str, fault: int) -> None:
        """Take a turn; ``fault`` is the place of its fault in ``FAULTS``, or 3."""
        if fault < 3:
            self.counts[fault] += 1
        self.kinds.append(0 if fault < 2 else kind_of(initial, fault == 2))
        self.illegal += bool(len(self.kinds) > 1 and self.last + initial not in ("su", "ua", "au"))
        self.last = initial
        if turn is not None and turn != self.high:  # turns come in order
            self.turns, self.high, self.low = self.turns + 1, turn, turn if self.low is None else self.low

    def solve(self) -> None:
        self.cost, self.edits = cheapest_edits(bytes(self.kinds))

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
        self.lines += 1

    def _insert(self) -> None:
        while self.at < len(self.edits) and self.edits[self.at] == "I":
            self.state = NEXT[self.state]
            self._write(ROLE_OF[self.state], "")
            self.at += 1

    def write(self, role: str, text: str) -> None:
        """Take the text of the next turn."""
        if self.edits is None:
            self.solve()
        self._insert()
        edit = self.edits[self.at]
        self.at += 1
        if edit == "R":
            self.state = NEXT[self.state]
            self._write(ROLE_OF[self.state], text)
        elif edit == "K":
            self.state = SYSTEM if role[:1] == "s" else NEXT[self.state]
            self._write(role, text)

    def row(self) -> tuple:
        self._insert()
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return (self.key, gaps, *self.counts, self.illegal, self.cost, self.edits, self.digest.hexdigest())


def repair_conversations(rows: DataFrame, *, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: what is wrong with its turns, and the cheapest repair.

    Turns go by number, those without one first, and equal numbers by role and
    text in an order that is the same each time.  A null role or text is
    empty; rows without a conversation are one.  Columns:

    * ``gaps``: missing turn numbers between the first and the last;
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault: no
      text, role and text of an earlier turn, no ``.``, ``!`` or ``?`` at the end;
    * ``illegal``: neighbouring turns other than system-user, user-assistant
      and assistant-user, by the initials of their roles;
    * ``cost`` and ``audit``: see :func:`~doctables.llm.turn_repair.cheapest_edits`;
    * ``repaired_sha256``: digest of the repaired turns, each as ``role:text``, one a line.

    The digest runs over a whole conversation, so one task reads it, as a
    sorted stream: it holds one byte for each turn, and never their texts.
    """
    frame, at = numbered(rows)
    filled = lambda name: F.coalesce(F.col(at[name]).cast("string"), F.lit(""))
    turns = frame.select(F.col(at[conversation]).alias("key"), F.col(at[turn]).cast("long").alias("turn"), filled(role).alias("role"), filled(text).alias("text"))
    turns = turns.repartition("key").withColumn("tie", F.xxhash64("role", "text"))
    earlier = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn")) > 1
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    turns = turns.withColumn("fault", F.when(end == "", 0).when(earlier, 1).when(~end.isin(".", "!", "?"), 2).otherwise(3))
    none = F.lit(None).cast("string")
    turns = turns.withColumn("pass", F.explode(F.array(
        F.struct(F.lit(0).alias("number"), F.left("role", F.lit(1)).alias("role"), none.alias("text")),
        F.struct(F.lit(1).alias("number"), F.col("role"), F.col("text")))))
    turns = turns.select("key", F.col("pass.number").alias("pass"), "turn", "tie", "fault", F.col("pass.role").alias("role"), F.col("pass.text").alias("text"))
    turns = turns.sortWithinPartitions("key", "pass", "turn", "tie")

    kind = turns.schema["key"].dataType.simpleString()
    names = ["gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256"]

    def repair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, key_type = None, None

        def batch_of(done: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*done))
            types = [key_type, *[pa.int64()] * 6, pa.string(), pa.string()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["key", *names])

        for batch in batches:
            key_type, done = batch.schema.field("key").type, []
            for key, second, number, fault, own_role, own_text in zip(*[batch.column(c).to_pylist() for c in ("key", "pass", "turn", "fault", "role", "text")]):
                if current is None or key != current.key:
                    if current:
                        done.append(current.row())
                    current = _Conversation(key)
                if second:
                    current.write(own_role, own_text)
                else:
                    current.judge(number, own_role, fault)
            if done:
                yield batch_of(done)
        if current:
            yield batch_of([current.row()])

    out = turns.mapInArrow(repair, f"key {kind}, {', '.join(f'{n} long' for n in names[:-2])}, audit string, repaired_sha256 string")
    return out.withColumnRenamed("key", conversation)
