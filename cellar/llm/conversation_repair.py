"""Repair the turn structure of conversations by the cheapest edits.

A sound conversation is an optional system turn, then user and assistant turns in alternation, user
first and assistant last; it may also be empty. An edit keeps a turn (K), gives it the role of user or
assistant (R), deletes it (D) or inserts an empty turn (I). Blank and repeated turns must go. Among the
cheapest audits, which are the edits' letters in order, the first in ASCII order is taken.

A conversation is cut into blocks of bounded length, so that one long conversation is the work of many
tasks. A block is aligned to the alternating string of every feasible length (Wagner-Fischer), within a
band that the cost of keeping all usable turns allows (Ukkonen). One alignment stays for each role before
and after the block. Inserted turns belong to the turn that follows, so no block's audit continues
another's, and the first of the cheapest audits of a conversation is made of such audits of its blocks.

Defined results: turns are taken by ``turn``, nulls first, then by role and text. A null role or text is
one space, so a null text is blank. Rows without a ``conv_id`` form one conversation. An empty table gives
no conversations. Other columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.operators.ordering import number_in_order
from cellar.session import stored

BLOCK_TURNS = 64
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
_SPACE = " \t\n\x0b\f\r"
_NEVER = 1 << 60
_MOVES = pa.list_(pa.struct([("entry", pa.string()), ("exit", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))


class _Alignment:
    """Costs of turning a block's last turns into the last ``k`` roles of an alternation that ends in ``last``.

    ``faults`` has one letter per turn: ``b`` blank, ``d`` duplicate, ``t`` truncated, ``-`` none.
    """

    def __init__(self, initials: str, faults: str, last: str) -> None:
        self._initials = initials
        self._roles = ("a" if last == "u" else "u", last)  # by the parity of k
        self._extra = [None if f in "bd" else TRUNCATED if f == "t" else 0 for f in faults]
        kept = [(i, e) for i, e in zip(initials, self._extra) if e is not None]
        as_they_are = sum(e + REROLE * (i != self._roles[(len(kept) - n) % 2]) for n, (i, e) in enumerate(kept))
        bound = as_they_are + DELETE * (len(initials) - len(kept)) + 2 * INSERT  # two inserts reach any role before the block
        self._costs: list[dict[int, int]] = [{0: 0}]
        for i in range(len(initials) - 1, -1, -1):
            self._costs.append(self._row(i, len(initials) - i, bound))
        self._costs.reverse()

    def _row(self, i: int, left: int, bound: int) -> dict[int, int]:
        below, extra, here = self._costs[-1], self._extra[i], {}
        for k in range(max(0, left - bound // DELETE), left + bound // INSERT + 1):
            cost = below.get(k, _NEVER) + DELETE
            if k:
                cost = min(cost, here.get(k - 1, _NEVER) + INSERT)
                if extra is not None:
                    cost = min(cost, below.get(k - 1, _NEVER) + extra + REROLE * (self._initials[i] != self._roles[k % 2]))
            here[k] = cost
        return here

    def _audit(self, i: int, k: int) -> str:
        """The first audit in ASCII order of those that cost least from turn ``i`` on."""
        edits = []
        while i < len(self._initials):
            cost, below = self._costs[i][k], self._costs[i + 1]
            if below.get(k, _NEVER) + DELETE == cost:
                edits.append("D")
                i += 1
            elif self._costs[i].get(k - 1, _NEVER) + INSERT == cost:
                edits.append("I")
                k -= 1
            else:
                edits.append("K" if self._initials[i] == self._roles[k % 2] else "R")
                i, k = i + 1, k - 1
        return "".join(edits)

    def best(self, first: str, i: int = 0) -> tuple[int, str]:
        """Cost and audit of the turns from ``i`` on, over all lengths whose first role is ``first``."""
        fitting = {k: cost for k, cost in self._costs[i].items() if k and self._roles[k % 2] == first}
        least = min(fitting.values(), default=_NEVER)
        return (least, min(self._audit(i, k) for k, cost in fitting.items() if cost == least)) if least < _NEVER else (_NEVER, "")


def block_alignments(initials: str, faults: str) -> dict[tuple[str, str], tuple[int, str]]:
    """The cheapest ``(cost, audit)`` of a block for each last role before it and last role after it.

    ``s``, ``u`` and ``a`` are the roles' initials; an empty string means that no turn stands before.
    """
    count = len(initials)
    found = {(role, role): (DELETE * count, "D" * count) for role in ("", "s", "u", "a")}

    def offer(entry: str, exit: str, cost: int, audit: str) -> None:
        if cost < _NEVER:
            found[entry, exit] = min(found.get((entry, exit), (_NEVER, "")), (cost, audit))

    opening = [(i, TRUNCATED * (faults[i] == "t")) for i in range(count) if initials[i] == "s" and faults[i] not in "bd"]
    for i, extra in opening:
        offer("", "s", DELETE * (count - 1) + extra, "D" * i + "K" + "D" * (count - 1 - i))
    for last in "ua":
        alignment = _Alignment(initials, faults, last)
        offer("u", last, *alignment.best("a"))
        for entry in ("", "s", "a"):
            offer(entry, last, *alignment.best("u"))
        for i, extra in opening:
            cost, audit = alignment.best("u", i + 1)
            offer("", last, DELETE * i + extra + cost, "D" * i + "K" + audit)
    return found


def _aligned_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known: dict[tuple[str, str], list] = {}  # most conversations share their structure with others
        for block in zip(batch.column("initials").to_pylist(), batch.column("faults").to_pylist()):
            if block not in known:
                known[block] = [dict(entry=e, exit=x, cost=c, audit=a) for (e, x), (c, a) in block_alignments(*block).items()]
        moves = [known[block] for block in zip(batch.column("initials").to_pylist(), batch.column("faults").to_pylist())]
        yield batch.append_column("moves", pa.array(moves, _MOVES))


class _Conversation:
    """Blocks of one conversation, taken in order."""

    def __init__(self, conv_id, first: int) -> None:
        self.row = dict(conv_id=conv_id, first=first, gaps=0, blank=0, duplicate=0, truncated=0, illegal=0, cost=0, audit="")
        self._turns: list[int] = []  # lowest, highest, number of different ones
        self._last_role = ""
        self._settled: list[str] = []
        self._best = {"": (0, "")}

    def add(self, block: dict) -> None:
        for name in ("blank", "duplicate", "truncated"):
            self.row[name] += block["faults"].count(name[0])
        initials = self._last_role + block["initials"]
        self.row["illegal"] += sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
        self._last_role = initials[-1]
        if block["turns"]:
            low, high = block["low"], block["high"]
            if not self._turns:
                self._turns = [low, high, block["turns"]]
            else:
                self._turns = [self._turns[0], high, self._turns[2] + block["turns"] - (low == self._turns[1])]
        best: dict[str, tuple[int, str]] = {}
        for move in block["moves"]:
            if move["entry"] in self._best:
                cost, audit = self._best[move["entry"]]
                offered = (cost + move["cost"], audit + move["audit"])
                best[move["exit"]] = min(best.get(move["exit"], offered), offered)
        shared = len(commonprefix([audit for _, audit in best.values()]))
        self._settled.append(next(iter(best.values()))[1][:shared])
        self._best = {role: (cost, audit[shared:]) for role, (cost, audit) in best.items()}

    def finished(self) -> dict:
        missing = {"": 0, "a": 0, "u": 1, "s": 2}  # turns to insert at the end
        cost, audit = min((c + INSERT * missing[role], a + "I" * missing[role]) for role, (c, a) in self._best.items())
        if self._turns:
            self.row["gaps"] = self._turns[1] - self._turns[0] + 1 - self._turns[2]
        return self.row | dict(cost=cost, audit="".join([*self._settled, audit]))


def _joined_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, from its blocks in order."""
    current = None
    for batch in batches:
        counts = [pa.field(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
        schema = pa.schema([batch.schema.field("conv_id"), ("first", pa.int64()), *counts, ("audit", pa.string())])
        done = []
        for block in batch.to_pylist():
            if current is None or current.row["conv_id"] != block["conv_id"]:
                if current:
                    done.append(current.finished())
                current = _Conversation(block["conv_id"], block["first"])
            current.add(block)
        yield pa.RecordBatch.from_pylist(done, schema)
    if current:
        yield pa.RecordBatch.from_pylist([current.finished()], schema)


def _with_faults(turns: DataFrame) -> DataFrame:
    """Numbered turns without their texts; each turn's first fault counts."""
    visible = F.rtrim("text", F.lit(_SPACE))
    slim = turns.select("position", "conv_id", "turn", "role", F.sha2("text", 256).alias("digest"), F.right(visible, F.lit(1)).alias("end"))
    alike = ["conv_id", "role", "digest"]
    repeated = slim.groupBy(*alike).agg(F.min("position").alias("original"), F.count("*").alias("copies")).where("copies > 1")
    other = repeated.select("original", *[F.col(c).alias(f"{c}_") for c in alike])
    same = [F.col(c).eqNullSafe(F.col(f"{c}_")) for c in alike]
    fault = F.when(F.col("end") == "", "b").when(F.col("position") > F.col("original"), "d")
    fault = fault.when(~F.col("end").isin(".", "!", "?"), "t").otherwise("-")
    return slim.join(other, same, "left").select("position", "conv_id", "turn", "role", fault.alias("fault"))


def _blocks(turns: DataFrame) -> DataFrame:
    """Up to ``BLOCK_TURNS`` neighbouring turns of one conversation per row."""
    initial = F.when(F.col("role") == "", " ").otherwise(F.left("role", F.lit(1)))
    turn = F.struct("position", initial.alias("initial"), "fault")
    blocks = turns.groupBy("conv_id", F.floor(F.col("position") / BLOCK_TURNS).alias("block")).agg(
        F.min("position").alias("first"),
        F.array_sort(F.collect_list(turn)).alias("t"),
        F.min("turn").cast("long").alias("low"),
        F.max("turn").cast("long").alias("high"),
        F.size(F.collect_set("turn")).cast("long").alias("turns"),
    )
    return blocks.select("conv_id", "first", F.array_join("t.initial", "").alias("initials"), F.array_join("t.fault", "").alias("faults"), "low", "high", "turns")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every turn of the repaired conversations: its place, the turn it comes from, and its role if that is new."""
    for batch in batches:
        schema = pa.schema([batch.schema.field("conv_id"), ("place", pa.int64()), ("position", pa.int64()), ("new_role", pa.string())])
        rows: list[tuple] = []
        for conv_id, position, audit in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "first", "audit"))):
            has_system = (len(audit) - audit.count("D")) % 2
            place = 0
            for edit in audit:
                if edit != "D":
                    role = None if edit == "K" else ROLES["ua"[(place - has_system) % 2]]
                    rows.append((conv_id, place, None if edit == "I" else position, role))
                    place += 1
                position += edit != "I"
                if len(rows) == 50_000:
                    yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema)
                    rows = []
        if rows:
            yield pa.record_batch(list(map(pa.array, zip(*rows), schema.types)), schema)


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The report and the repaired turns of ``conversations`` (``conv_id, turn, role, text``).

    The report has one row per conversation: ``gaps`` in its turn numbers, its ``blank``, ``duplicate`` and
    ``truncated`` turns and ``illegal`` neighbours, and the ``cost`` and ``audit`` of its repair. The repaired
    turns are ``conv_id, place, role, text``, with places from 0.
    """
    given = conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    turns = stored(number_in_order(given, ["conv_id", "turn", "role", "text"]), "conversation-turns")
    id_type = given.schema["conv_id"].dataType.simpleString()
    blocks = _blocks(_with_faults(turns))
    moves = "moves array<struct<entry: string, exit: string, cost: bigint, audit: string>>"
    aligned = blocks.mapInArrow(_aligned_blocks, ", ".join(f"{n} {t}" for n, t in blocks.dtypes) + f", {moves}")
    in_order = aligned.repartition("conv_id").sortWithinPartitions("conv_id", "first")
    columns = "first bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
    report = stored(in_order.mapInArrow(_joined_blocks, f"conv_id {id_type}, {columns}"), "conversation-report")
    edits = report.mapInArrow(_edited, f"conv_id {id_type}, place bigint, position bigint, new_role string")
    repaired = edits.join(turns.select("position", "role", "text"), "position", "left").select(
        "conv_id", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return report.drop("first"), repaired
