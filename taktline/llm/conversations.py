"""Repair of conversations whose turns are missing, repeated, blank or cut off.

A sound conversation is empty, or an optional system message followed by pairs
of a user and an assistant message. A parser for that grammar reads a broken
one and tries every way to keep, rename, delete or insert messages; readings
that end in the same parser state go on as one, the cheapest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from taktline.llm.storage import stored

# Parser states of the grammar  all: nothing | pairs
#                               pairs: pairs user assistant | user assistant | system user assistant
# A complete right-hand side of ``pairs`` is taken off the stack at once.
_START, _PAIRS = 0, 3
_SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 4, (2, "a"): 5, (3, "u"): 6, (4, "a"): 7, (6, "a"): 8}
_REDUCE = {5: 2, 7: 3, 8: 3}
_ACCEPT = {_START, _PAIRS}

KEEP, RENAME, DELETE, INSERT = "K", "R", "D", "I"
_RENAME_COST, _DELETE_COST, _INSERT_COST, _CUT_OFF_COST = 1, 2, 5, 5
# From any state the parser gets to where any other one can go by inserting two
# messages or deleting one, so a reading behind by more than that never wins.
_BEHIND = 2 * _INSERT_COST

ROLES = {"u": "user", "a": "assistant"}
_LEGAL = {"su", "ua", "au"}
_BLANK = " \t\n\x0b\f\r"
_LETTERS = 4096


class Stack(NamedTuple):
    """A parser stack: its top state and the stack below, shared with others."""

    top: int
    below: Stack | None


class Edits(NamedTuple):
    """Edit initials so far: full blocks, the latest first, and the rest."""

    blocks: tuple | None
    rest: str

    def add(self, letters: str) -> Edits:
        rest = self.rest + letters
        return Edits((self.blocks, rest), "") if len(rest) >= _LETTERS else Edits(self.blocks, rest)

    def text(self) -> str:
        found, blocks = [self.rest], self.blocks
        while blocks:
            blocks, letters = blocks
            found.append(letters)
        return "".join(reversed(found))


class Reading(NamedTuple):
    """The cheapest way found to reach a parser state."""

    cost: int
    rank: int
    """Its place among the present readings in the order of their edits."""
    step: str
    """Edits since the last message was read."""
    stack: Stack
    edits: Edits


def _push(stack: Stack, initial: str) -> Stack | None:
    """The stack after a message, or None where the grammar allows none such."""
    state = _SHIFT.get((stack.top, initial))
    if state is None:
        return None
    stack = Stack(state, stack)
    if state in _REDUCE:
        for _ in range(_REDUCE[state]):
            stack = stack.below
        stack = Stack(_PAIRS, stack)
    return stack


class RoleParser:
    """Parses one conversation, message by message.

    Of the cheapest readings the one with the least edit initials counts. Every
    step ends in the one letter that is no insertion, so no reading's edits
    begin with all of another's, and the order of two readings never changes
    once they differ.
    """

    def __init__(self) -> None:
        self._tops = {_START: Reading(0, 0, "", Stack(_START, None), Edits(None, ""))}

    @staticmethod
    def _offer(tops: dict[int, Reading], reading: Reading) -> bool:
        held = tops.get(reading.stack.top)
        if held is not None and held[:3] <= reading[:3]:
            return False
        tops[reading.stack.top] = reading
        return True

    def _insert(self) -> dict[int, Reading]:
        """The present readings and those that insert messages here."""
        tops = dict(self._tops)
        new = list(tops.values())
        limit = min(r.cost for r in new) + _BEHIND
        while new:
            reading = new.pop()
            for initial in ROLES:
                stack = _push(reading.stack, initial)
                cost = reading.cost + _INSERT_COST
                if stack and cost <= limit:
                    more = Reading(cost, reading.rank, reading.step + INSERT, stack, reading.edits)
                    if self._offer(tops, more):
                        new.append(more)
        return tops

    def read(self, initial: str, unusable: bool, cut_off: bool) -> None:
        """Read a message; an ``unusable`` one can only be deleted."""
        tops: dict[int, Reading] = {}
        for cost, rank, step, stack, edits in self._insert().values():
            self._offer(tops, Reading(cost + _DELETE_COST, rank, step + DELETE, stack, edits))
            if unusable:
                continue
            cost += _CUT_OFF_COST * cut_off
            kept = _push(stack, initial)
            if kept:
                self._offer(tops, Reading(cost, rank, step + KEEP, kept, edits))
            for role in ROLES:
                renamed = _push(stack, role)
                if renamed:
                    self._offer(tops, Reading(cost + _RENAME_COST, rank, step + RENAME, renamed, edits))
        limit = min(r.cost for r in tops.values()) + _BEHIND
        ordered = sorted((r for r in tops.values() if r.cost <= limit), key=lambda r: (r.rank, r.step))
        self._tops, rank = {}, -1
        for i, r in enumerate(ordered):
            rank += i == 0 or ordered[i - 1][1:3] != r[1:3]
            self._tops[r.stack.top] = Reading(r.cost, rank, "", r.stack, r.edits.add(r.step))

    def result(self) -> tuple[int, str]:
        """The cost and the edit initials of the best reading."""
        best = min((r for top, r in self._insert().items() if top in _ACCEPT), key=lambda r: r[:3])
        return best.cost, best.edits.add(best.step).text()


def _messages(conversations: DataFrame) -> DataFrame:
    """Messages with what decides their fate. Nulls read as one space."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    last = F.right(F.rtrim(text, F.lit(_BLANK)), F.lit(1))
    return conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"), text.alias("text"),
        F.unhex(F.md5(text.cast("binary"))).alias("digest"),
        (last == "").alias("blank"), (~last.isin("", ".", "!", "?")).alias("cut_off"))


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Each conversation's rows together and in order, in one partition."""
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", *first, F.col("turn").asc_nulls_first(), "role", "digest")


def _repeats(messages: DataFrame) -> DataFrame:
    """Where the messages that a conversation holds more than once come first."""
    return (messages.filter(~F.col("blank")).groupBy("conv_id", "role", "digest")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("turn").alias("first_turn"),
                 F.max(F.col("turn").isNull()).alias("first_null"))
            .filter("copies > 1").drop("copies"))


def plan_repairs(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """How to repair each conversation of ``conversations`` (conv_id, turn,
    role, text) at the least cost, one row each:

    - gaps: turn numbers missing between the first and the last one
    - blank, duplicate, truncated: messages with that fault, each counted by
      its first one. A message is truncated if it does not end in ``.``, ``!`` or ``?``
    - illegal: neighbours whose roles do not follow each other
    - cost, audit: the cheapest edits and their initials in order. Keeping
      costs 0, renaming the role 1, deleting 2, inserting 5, and a truncated
      message that stays 5 more. Blank messages and duplicates are deleted

    Messages are taken by turn, those without one first, then by role and
    digest of their text. Roles are told by their initials. ``ids`` (conv_id)
    may name conversations that have no messages; they get zeros and an empty
    audit. A null conv_id is a conversation like others; an empty table gives
    no rows; further columns are ignored.

    No texts are moved, only their digests. A conversation is parsed as a
    stream: memory holds its few readings, whatever its length.
    """
    messages = _messages(conversations)
    seen = _repeats(messages).select(*(F.col(c).alias(f"_{c}") for c in ("conv_id", "role", "digest")),
                                     "first_turn", "first_null")
    later = F.when(F.col("turn").isNull(), False).otherwise(F.col("first_null") | (F.col("turn") > F.col("first_turn")))
    rows = (messages.drop("text")
            .join(seen, F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("role") == F.col("_role"))
                  & (F.col("digest") == F.col("_digest")), "left")
            .select("conv_id", "turn", "role", "digest", "blank", "cut_off", F.coalesce(later, F.lit(False)).alias("later")))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = StructType([conversations.schema["conv_id"]])
    for name in counts:
        schema = schema.add(name, "long")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_one, found, kind = None, [], None

        def table() -> pa.RecordBatch:
            columns = list(zip(*found, strict=True)) or [()] * 8
            found.clear()
            return pa.record_batch([pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:7]),
                                    pa.array(columns[7], pa.string())], names=["conv_id", *counts, "audit"])

        for batch in batches:
            kind = batch.column("conv_id").type
            for conv, *message in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if open_one is None or open_one.conv != conv:
                    if open_one is not None:
                        found.append(open_one.row())
                    open_one = _Conversation(conv)
                open_one.read(*message)
            yield table()
        if open_one is not None:
            found.append(open_one.row())
            yield table()

    plans = _in_order(rows).mapInArrow(parse, schema.add("audit", "string"))
    if ids is None:
        return plans
    named = ids.select(F.col("conv_id").alias("_id")).distinct()
    return named.join(plans, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"), *(F.coalesce(c, F.lit(0)).alias(c) for c in counts),
        F.coalesce("audit", F.lit("")).alias("audit"))


class _Conversation:
    """What is known of a conversation after some of its messages."""

    def __init__(self, conv: object):
        self.conv, self._parser = conv, RoleParser()
        self._low = self._high = None
        self._turns = self._blank = self._duplicate = self._truncated = self._illegal = 0
        self._before = None

    def read(self, turn: int | None, role: str, digest: bytes, blank: bool, cut_off: bool, later: bool) -> None:
        if turn is not None and turn != self._high:
            self._low = turn if self._low is None else self._low
            self._high, self._turns = turn, self._turns + 1
        duplicate = not blank and (later or (turn, role, digest) == self._before)
        if self._before and self._before[1][:1] + role[:1] not in _LEGAL:
            self._illegal += 1
        self._before = turn, role, digest
        cut_off = cut_off and not duplicate
        self._blank += blank
        self._duplicate += duplicate
        self._truncated += cut_off
        self._parser.read(role[:1], blank or duplicate, cut_off)

    def row(self) -> tuple:
        gaps = 0 if self._low is None else self._high - self._low + 1 - self._turns
        return self.conv, gaps, self._blank, self._duplicate, self._truncated, self._illegal, *self._parser.result()


def repaired(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The messages of ``conversations`` after the edits of ``plans``, as made by
    ``plan_repairs``: conv_id, place (from 0), role and text.

    Each partition holds whole conversations in order. Inserted messages have
    an empty text.
    """
    messages = _messages(conversations).select("conv_id", F.lit(True).alias("message"), "turn", "role", "digest", "text")
    audits = plans.select("conv_id", F.lit(False).alias("message"), F.lit(None).cast("long").alias("turn"),
                          F.lit("").alias("role"), F.lit(b"").alias("digest"), F.col("audit").alias("text"))
    # A conversation's edits sort before its messages.
    rows = _in_order(audits.unionByName(messages), "message").select("conv_id", "message", "role", "text")
    schema = StructType([conversations.schema["conv_id"]]).add("place", "long").add("role", "string")

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, system = "", 0, 0, False
        for batch in batches:
            kept, places, roles, texts = [], [], [], []

            def put(row: int | None, role: str) -> None:
                nonlocal place, system
                kept.append(current)
                places.append(place)
                roles.append(role)
                texts.append(row)
                system |= place == 0 and role[:1] == "s"
                place += 1

            def insert() -> None:
                nonlocal at
                while audit[at:at + 1] == INSERT:
                    put(None, ROLES["ua"[(place - system) % 2]])
                    at += 1

            content = batch.column("text")
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "message", "role"))
            for row, (current, message, role) in enumerate(zip(*columns, strict=True)):
                if not message:
                    audit, at, place, system = content[row].as_py(), 0, 0, False
                    insert()
                    continue
                action = audit[at]
                at += 1
                if action != DELETE:
                    put(row, role if action == KEEP else ROLES["ua"[(place - system) % 2]])
                insert()
            yield pa.record_batch([pa.array(kept, batch.column("conv_id").type), pa.array(places, pa.int64()),
                                   pa.array(roles, pa.string()),
                                   content.take(pa.array(texts, pa.int64())).fill_null("")],
                                  names=["conv_id", "place", "role", "text"])

    return rows.mapInArrow(edit, schema.add("text", "string"))


def transcript_digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by line breaks,
    for ``messages`` as ``repaired`` returns them. Texts are never put together."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, current, kind, found = None, None, None, []

        def table() -> pa.RecordBatch:
            ids, digests = list(zip(*found, strict=True)) or ((), ())
            found.clear()
            return pa.record_batch([pa.array(ids, kind), pa.array(digests, pa.string())], names=["conv_id", "sha256"])

        for batch in batches:
            kind = batch.column("conv_id").type
            for conv, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    if state:
                        found.append((current, state.hexdigest()))
                    state, current = hashlib.sha256(), conv
                state.update(f"{'\n' if place else ''}{role}:{text}".encode())
            yield table()
        if state:
            found.append((current, state.hexdigest()))
            yield table()

    return messages.mapInArrow(digest, StructType([messages.schema["conv_id"]]).add("sha256", "string"))


def repair_report(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The rows of ``plan_repairs`` with repaired_sha256, the digest of each
    repaired conversation; that of nothing where no message is left."""
    plans = stored(plan_repairs(conversations, ids))
    digests = transcript_digests(repaired(conversations, plans)).withColumnRenamed("conv_id", "_id")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return (plans.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left")
            .select(*plans.columns, F.coalesce("sha256", nothing).alias("repaired_sha256")))
