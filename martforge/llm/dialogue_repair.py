"""Repair of damaged conversations by the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an assistant's turn. Turns
may be kept, given the other role, deleted, or inserted without text; blank and repeated turns must go, and keeping a
truncated one costs extra. All ways to do so form a lattice of (turns read, last role), which is searched from both
ends at once with two heaps. When their sum exceeds the best crossing, all ways of equal cost are known, and the one
whose list of edits comes first in text order is taken.

A task streams its conversations turn by turn. Of a long one it holds a byte per turn; the texts wait in an unnamed
temporary file, as Spark's own sorting does.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VISIBLE, SPACES_AT_END = r"[^\x20\x09-\x0D]", r"[\x20\x09-\x0D]+\z"
REROLE, DELETE, TRUNCATED, INSERT = 1, 2, 5, 5
#: States: nothing yet, after the system turn, after a user's, after an assistant's.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
HELD_BYTES = 32 << 20
REPORT = {
    "conv_id": pa.int64(), **{c: pa.int64() for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")},
    "audit": pa.string(), "repaired_sha256": pa.string()}
TURNS = {"conv_id": pa.int64(), "position": pa.int64(), "edit": pa.string(), "role": pa.string(), "text": pa.string()}
#: Turns that must be deleted; others are told by their role's initial, in upper case if truncated.
BLANK, DUPLICATE = "-", "="


def _edits(turn: str, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits of a turn in a state: initial, turns read, next state, cost."""
    yield "I", 0, NEXT[state], INSERT
    if not turn:  # the end
        return
    yield "D", 1, state, DELETE
    if turn not in (BLANK, DUPLICATE):
        extra = TRUNCATED if turn.isupper() else 0
        yield "R", 1, NEXT[state], REROLE + extra
        if (state, turn.lower()) in KEPT:
            yield "K", 1, KEPT[state, turn.lower()], extra


_AHEAD = {turn: [sorted(_edits(turn, state)) for state in range(4)] for turn in ("", *"-=suaxSUAX")}
_BACK = {
    turn: [[(read, before, cost) for before in range(4) for _, read, after, cost in _AHEAD[turn][before] if after == state and read]
           for state in range(4)]
    for turn in _AHEAD}
_INSERTED = [[(0, before, INSERT) for before in range(4) if NEXT[before] == state] for state in range(4)]


@lru_cache(maxsize=50_000)
def _short(turns: str) -> tuple[int, str]:
    return _search(turns)


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits, the least in text order if several cost the same.

    turns: a character each: s, u or a for a role that begins so, x for others, in upper case if truncated; BLANK or
    DUPLICATE.
    """
    return _short(turns) if len(turns) < 64 else _search(turns)


def _search(turns: str) -> tuple[int, str]:
    n = len(turns)
    if not n:
        return 0, ""
    ends = (4 * n + EMPTY, 4 * n + ASSISTANT)
    ahead: dict[int, int] = {}  # cost from the start to a node, 4 * turns read + state
    back: dict[int, int] = {}  # cost from a node to the end
    from_start, from_end = [(0, EMPTY)], [(0, end) for end in ends]
    best = 1 << 60
    while from_start and from_end and from_start[0][0] + from_end[0][0] <= best:
        if from_start[0][0] <= from_end[0][0]:
            cost, node = heappop(from_start)
            if node in ahead:
                continue
            ahead[node] = cost
            i, state = divmod(node, 4)
            for _, read, after, more in _AHEAD[turns[i: i + 1]][state]:
                other = 4 * (i + read) + after
                if other in back:
                    best = min(best, cost + more + back[other])
                if other not in ahead:
                    heappush(from_start, (cost + more, other))
        else:
            cost, node = heappop(from_end)
            if node in back:
                continue
            back[node] = cost
            i, state = divmod(node, 4)
            for read, before, more in _INSERTED[state] + (_BACK[turns[i - 1]][state] if i else []):
                other = 4 * (i - read) + before
                if other in ahead:
                    best = min(best, cost + more + ahead[other])
                if other not in back:
                    heappush(from_end, (cost + more, other))
    # Nodes of the first half that lie on a way of that cost, found backwards from the crossings.
    crossed = [node for node, cost in ahead.items() if any(
        cost + more + back.get(4 * (node // 4 + read) + after, 1 << 60) == best
        for _, read, after, more in _AHEAD[turns[node // 4: node // 4 + 1]][node % 4])]
    useful = set(crossed)
    while crossed:
        node = crossed.pop()
        i, state = divmod(node, 4)
        for read, before, more in _INSERTED[state] + (_BACK[turns[i - 1]][state] if i else []):
            other = 4 * (i - read) + before
            if other not in useful and ahead.get(other, 1 << 60) + more == ahead[node]:
                useful.add(other)
                crossed.append(other)
    audit, node, cost = [], EMPTY, 0
    while node not in ends or cost < best:
        i, state = divmod(node, 4)
        for initial, read, after, more in _AHEAD[turns[i: i + 1]][state]:  # in text order
            other = 4 * (i + read) + after
            if cost + more + back.get(other, 1 << 60) == best or other in useful and ahead[other] == cost + more:
                audit.append(initial)
                node, cost = other, cost + more
                break
    return best, "".join(audit)


def edited(rows: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str, str]]:
    """The (edit, role, text) of every turn that stays, from (role, text) of all turns and their edits."""
    state = EMPTY
    for edit in audit:
        role, text = next(rows) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit == "K":
            state = KEPT[state, role[:1]]
        else:
            state = NEXT[state]
            role = ROLES[state]
        yield edit, role, text


class _Conversation:
    """One conversation as its turns arrive in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.illegal, self.last = conv_id, 0, None
        self.kinds = bytearray()
        self.first_turn = self.last_turn = None
        self.turns = 0  # different ones
        self.held: list[tuple[str, str]] = []
        self.size, self.file = 0, None

    def add(self, turn: int | None, role: str, text: str, kind: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.turns == 0 else self.first_turn
            self.last_turn = turn
            self.turns += 1
        initial = role[:1]
        if self.last is not None and self.last + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.last = initial
        self.kinds += kind.encode()
        self.held.append((role, text))
        self.size += len(text)
        if self.size > HELD_BYTES:
            self.file = self.file or tempfile.TemporaryFile()
            pickle.dump(self.held, self.file)
            self.held, self.size = [], 0

    def repair(self) -> tuple[int, str]:
        return cheapest_edits(self.kinds.decode())

    def report(self) -> tuple:
        """The values of REPORT."""
        cost, audit = self.repair()
        sha = hashlib.sha256()
        for i, (_, role, text) in enumerate(edited(self.rows(), audit)):
            sha.update(f"{chr(10) if i else ''}{role}:{text}".encode())
        kinds = self.kinds.decode()
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, kinds.count(BLANK), kinds.count(DUPLICATE), sum(map(kinds.count, "SUAX")), self.illegal, cost, audit, sha.hexdigest())

    def rows(self) -> Iterator[tuple[str, str]]:
        if self.file:
            end = self.file.tell()
            self.file.seek(0)
            while self.file.tell() < end:
                yield from pickle.load(self.file)
        yield from self.held


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[_Conversation]:
    """Whole conversations from batches sorted by conversation and turn."""
    held = None
    for batch in batches:
        for conv_id, *turn in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "kind"))):
            if held is None or held.conv_id != conv_id:
                if held is not None:
                    yield held
                held = _Conversation(conv_id)
            held.add(*turn)
    if held is not None:
        yield held


def _with_kinds(turns: DataFrame) -> DataFrame:
    """turns with nulls read as one space and the kind of each by its first fault, sorted within conversations."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    by_turn = F.col("turn").asc_nulls_first()
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(by_turn)) > 1
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    kind = (
        F.when(~F.col("text").rlike(VISIBLE), BLANK).when(F.col("earlier"), DUPLICATE)
        .when(~F.regexp_replace("text", SPACES_AT_END, "").rlike(r"[.!?]\z"), F.upper(initial)).otherwise(initial))
    return (
        turns.withColumn("earlier", earlier).withColumn("kind", kind)
        .repartition("conv_id").sortWithinPartitions("conv_id", by_turn, "role", "text", "earlier").drop("earlier"))


def _batches(rows: Iterator[tuple], columns: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1]) + len(row[-2]) + 100
        if size > HELD_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), columns.values())], names=list(columns))
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), columns.values())], names=list(columns))


def _schema(columns: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {'long' if kind == pa.int64() else 'string'}" for name, kind in columns.items())


def repaired_turns(turns: DataFrame) -> DataFrame:
    """turns: (conv_id, turn, role, text). The repaired conversations, a row per turn: conv_id, position, edit, role, text.

    Turns are taken by number, nulls first, then by role and text. Nulls read as one space; such a text is blank.
    Repeated rows are duplicates and go. Conversations and texts of any length are repaired whole; an empty table
    gives no rows.
    """
    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((own.conv_id, i, *row) for own in _conversations(batches) for i, row in enumerate(edited(own.rows(), own.repair()[1]))), TURNS)

    return _with_kinds(turns).mapInArrow(repair, _schema(TURNS))


def repair_report(turns: DataFrame) -> DataFrame:
    """A row per conversation of turns: conv_id, missing turn numbers (gaps), turns by first fault (blank, duplicate,
    truncated), neighbours in illegal order, and the cost, edits (audit) and SHA-256 of the repair, whose turns are
    hashed as `role:text` lines.

    Turns are read as by repaired_turns. Null turn numbers count as no gap.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((own.report() for own in _conversations(batches)), REPORT)

    return _with_kinds(turns).mapInArrow(report, _schema(REPORT))
