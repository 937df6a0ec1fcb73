"""Repairs the turn structure of conversations at the least cost.

A sound conversation is empty, or has user and assistant in turn, user first and assistant last, after at most one
system turn.  Turns may be kept, given another role, deleted or inserted.  The repair is a parse: the grammar's symbols say
where a span of turns begins and ends in that order, so each rule joins two neighbouring spans that meet at the same
place, or reads one turn (Chomsky normal form).  For every span and symbol, a cell holds the least cost and the edits that reach
it; inserted turns join cells without using a turn.  Cells are worked out from single turns up to longer spans.  Since a
symbol can be split at any turn, one split per span suffices, and the work grows with the number of turns, not its cube.

A conversation may be so long that several tasks hold parts of it.  Each parses its part, and only the cells are joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from archspark.llm.groups import join_groups
from archspark.operators.common import with_global_order
from archspark.session import materialize

# Places in a conversation: nothing yet, after the system turn, after a user turn, after an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# Where each role leads from each place.
STEPS = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
LEGAL = ("su", "ua", "au")  # neighbouring roles of a sound conversation
PART = ["conv", "start", "first", "last", "illegal", "places", "costs", "audits"]
SHARED = 16  # spans of up to so many turns come up again and again, and are looked up

Cells = dict[tuple[int, int], tuple[int, str]]


def _join(left: Cells, right: Cells) -> Cells:
    """Cells of two neighbouring spans.  Of equally cheap edits, the least in ASCII order count.

    Among these none begins with another, so that the order holds whatever follows.
    """
    out: Cells = {}
    for (p, q), (cost, audit) in left.items():
        for (r, s), (more, rest) in right.items():
            if q == r:
                new = cost + more, audit + rest
                if (p, s) not in out or new < out[p, s]:
                    out[p, s] = new
    return out


def _inserted() -> Cells:
    """Cells without a turn: nothing, or inserted user and assistant turns."""
    cells: Cells = {(p, p): (0, "") for p in range(4)}
    one = {(p, q): (INSERT, "I") for role in "ua" for p, q in STEPS[role].items()}
    for _ in range(4):
        cells |= {k: v for k, v in _join(cells, one).items() if k not in cells or v < cells[k]}
    return cells


INSERTED = _inserted()


def _turn(mark: str) -> Cells:
    """Cells of one turn.  Its mark is ``-`` if it must go, else the initial of its role, upper-case if its text is cut off."""
    cells: Cells = {(p, p): (DELETE, "D") for p in range(4)}
    if mark != "-":
        extra = CUT_OFF if mark.isupper() else 0
        kept = {(p, q): (REROLE + extra, "R") for role in "ua" for p, q in STEPS[role].items()}
        kept |= {(p, q): (extra, "K") for p, q in STEPS.get(mark.lower(), {}).items()}
        cells |= {k: v for k, v in kept.items() if k not in cells or v < cells[k]}
    return _join(INSERTED, cells)


def parse(marks: str) -> Cells:
    """Cells of a row of turns, given by their marks."""
    spans = [_shared(marks[i:i + SHARED]) for i in range(0, len(marks), SHARED)]
    while len(spans) > 1:
        spans = [_join(*spans[i:i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0] if spans else {(p, p): (0, "") for p in range(4)}


@lru_cache(100_000)
def _shared(marks: str) -> Cells:
    half = len(marks) // 2
    return _join(_shared(marks[:half]), _shared(marks[half:])) if half else _turn(marks)


def cheapest(cells: Cells) -> tuple[int, str]:
    """Cost and edits that make a sound conversation of all turns."""
    whole = _join(cells, INSERTED)
    return min(whole[k] for k in ((NOTHING, NOTHING), (NOTHING, ASSISTANT)) if k in whole)


def _parts(kind: pa.DataType):
    """One row per run of turns of a conversation: marks parsed to cells, and what adds up over the runs."""
    types = [kind, pa.int64(), pa.string(), pa.string(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.string())]

    def summary(conv, start: int, marks: list[str], letters: list[str]) -> tuple:
        cells, letters = parse("".join(marks)), "".join(letters)
        legal = sum(map(letters.count, LEGAL))
        return (conv, start, letters[0], letters[-1], len(letters) - 1 - legal, [p * 4 + q for p, q in cells],
                [cost for cost, _ in cells.values()], [audit for _, audit in cells.values()])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, start, end, marks, letters = None, 0, None, [], []
        for batch in batches:
            done = []
            for conv, at, copies, mark, letter in zip(*(c.to_pylist() for c in batch.columns)):
                if at != end or conv != current:
                    if marks:
                        done.append(summary(current, start, marks, letters))
                    current, start, marks, letters = conv, at, [], []
                marks.append(mark + "-" * (copies - 1))
                letters.append(letter * copies)
                end = at + copies
            yield _rows_batch(done, types, PART)
        yield _rows_batch([summary(current, start, marks, letters)] if marks else [], types, PART)
    return run


def _rows_batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the cells of a conversation's parts and takes the cheapest edits."""
    for batch in batches:
        costs, audits, illegal = [], [], []
        for parts in batch.column(2).to_pylist():
            spans = [{divmod(p, 4): (c, a) for p, c, a in zip(x["places"], x["costs"], x["audits"])} for x in parts]
            while len(spans) > 1:
                spans = [_join(*spans[i:i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
            cost, audit = cheapest(spans[0])
            costs.append(cost)
            audits.append(audit)
            illegal.append(sum(x["illegal"] for x in parts)
                           + sum(x["last"] + y["first"] not in LEGAL for x, y in zip(parts, parts[1:])))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(illegal, pa.int64()), pa.array(costs, pa.int64()),
                                          pa.array(audits, pa.string())], names=["conv", "start", "illegal", "cost", "audit"])


def _steps(kind: pa.DataType):
    """One row per turn of a repaired conversation: its place, the edit, the turn it comes from and the role it is given."""
    types, names = [kind, pa.int64(), pa.string(), pa.int64(), pa.string()], ["conv", "place", "edit", "at", "new_role"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, start, audit, system in zip(*(c.to_pylist() for c in batch.columns)):
                at, place = start, 0
                for edit in audit:
                    if edit != "D":
                        role = None if edit == "K" else "assistant" if (place - system) % 2 else "user"
                        rows.append((conv, place, edit, None if edit == "I" else at, role))
                        place += 1
                    at += edit != "I"
                    if len(rows) >= 100_000:
                        yield _rows_batch(rows, types, names)
                        rows = []
            yield _rows_batch(rows, types, names)
    return run


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(report, repaired)`` of ``turns(conv_id, turn, role, text)``.

    Turns count in the order of ``turn``, nulls first, then role and the digest of the row.  A null role or text counts as a space.  A turn
    without a visible character is blank, one whose role and text came before in the conversation is a duplicate, and one that doesn't
    end in ``.``, ``!`` or ``?`` is truncated; only the first that applies counts.  Blank turns and duplicates must go, and
    a truncated turn that stays costs extra.  Rows without a ``conv_id`` and other columns are ignored.

    ``report`` has per conversation: ``gaps`` in the turn numbers, numbers of ``blank``, ``duplicate`` and ``truncated``
    turns, ``illegal`` neighbours, and ``cost`` and ``audit`` of the repair, one letter per edit: Keep, Rerole,
    Delete, Insert.  ``repaired`` has the turns after it: ``(conv_id, place, edit, role, text)``; inserted ones have an empty text.
    """
    kind = turns.schema["conv_id"].dataType
    arrow, kind = to_arrow_type(kind), kind.simpleString()
    said = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").alias("conv"), "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                                                      F.coalesce("text", F.lit(" ")).alias("text"))
    digest = lambda *c: F.unhex(F.sha2(F.to_json(F.struct(*c)), 256))
    said = said.withColumn("said", digest("conv", "role", "text")).withColumn("row", digest("conv", "turn", "role", "text"))
    # No text goes along from here on: rows are known by the digest of all they hold.
    visible = F.regexp_replace("text", r"[\x20\x09-\x0D]+$", "")
    lines = (said.select("conv", "turn", "said", "row", F.substring("role", 1, 1).alias("initial"), "role", (visible == "").alias("blank"),
                         (~visible.rlike(r"[.!?]\z")).alias("cut_off"))
             .groupBy("row").agg(*(F.first(c).alias(c) for c in ("conv", "turn", "said", "initial", "role", "blank", "cut_off")),
                                 F.count("*").alias("copies")))
    lines = materialize(lines)
    firsts = lines.groupBy("said").agg(F.min(F.struct("turn", "row")).alias("earliest"), F.count("*").alias("n"))
    repeated = firsts.filter("n > 1")
    later = join_groups(lines.join(repeated.select("said"), "said", "left_semi"), repeated, ["said"], "n").filter(
        F.struct("turn", "row") != F.col("earliest")).select("row", F.lit(True).alias("again"))
    lines = lines.join(later, "row", "left").withColumn("again", F.coalesce("again", F.lit(False)))
    role = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("x")
    mark = F.when(F.col("blank") | F.col("again"), "-").when(F.col("cut_off"), F.upper(role)).otherwise(role)
    placed = with_global_order(lines.withColumn("mark", mark).withColumn("letter", role),
                               [F.col("conv").asc(), F.col("turn").asc_nulls_first(), F.col("role").asc(), F.col("row").asc()],
                               before_of="copies", before="at")
    placed = materialize(placed)

    part = f"conv {kind}, start long, first string, last string, illegal long, places array<int>, costs array<long>, audits array<string>"
    parts = placed.select("conv", "at", "copies", "mark", "letter").mapInArrow(_parts(arrow), part)
    whole = materialize(parts.groupBy("conv").agg(F.min("start").alias("start"), F.sort_array(F.collect_list(F.struct(PART[1:]))).alias("parts"))
                        .mapInArrow(_whole, f"conv {kind}, start long, illegal long, cost long, audit string"))
    count = lambda c, n: F.coalesce(F.sum(F.when(c, n)), F.lit(0)).alias
    blank, again, copies = F.col("blank"), F.col("again"), F.col("copies")
    counts = placed.groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        count(blank, copies)("blank"), count(~blank, copies - F.when(again, 0).otherwise(1))("duplicate"),
        count(~blank & ~again & F.col("cut_off"), F.lit(1))("truncated"))
    report = counts.join(whole, "conv").select(F.col("conv").alias("conv_id"), "gaps", "blank", "duplicate", "truncated",
                                               "illegal", "cost", "audit")

    # Whether the first turn that stays is a system turn settles the roles of all others.
    staying = F.regexp_replace("audit", "^D+", "")
    opening = F.when(staying.startswith("K"), F.col("start") + F.length("audit") - F.length(staying))
    system = placed.filter("letter = 's'").select(F.col("at").alias("opening"), F.lit(1).alias("system"))
    steps = (whole.withColumn("opening", opening).join(system, "opening", "left")
             .select("conv", "start", "audit", F.coalesce("system", F.lit(0)).alias("system"))
             .mapInArrow(_steps(arrow), f"conv {kind}, place long, edit string, at long, new_role string"))
    texts = said.groupBy("row").agg(F.first("role").alias("role"), F.first("text").alias("text"))
    from_turn = steps.join(placed.select("at", "row"), "at", "left").join(texts, "row", "left")
    repaired = from_turn.select(F.col("conv").alias("conv_id"), "place", "edit", F.coalesce("new_role", "role").alias("role"),
                                F.coalesce("text", F.lit("")).alias("text"))
    return report, repaired


def _digests(kind: pa.DataType):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = digest = None
        names = ["conv_id", "sha256"]
        for batch in batches:
            done = []
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if digest is None or conv != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv, hashlib.sha256(f"{role}:{text}".encode())
                else:
                    digest.update(f"\n{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())], names=names)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()], pa.string())], names=names)
    return run


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation written as ``role:text`` lines.

    A digest takes its text in order, so one task reads each conversation, one batch of turns at a time.
    """
    kind = repaired.schema["conv_id"].dataType
    return (repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "role", "text")
            .mapInArrow(_digests(to_arrow_type(kind)), f"conv_id {kind.simpleString()}, sha256 string"))
