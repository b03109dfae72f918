"""Conversations brought into the order of turns that chat training needs.

A repaired conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn. Turns are kept, given another role, deleted, or
inserted without text, at the lowest total cost. Blank turns and repeats of an
earlier turn always go; a turn that was cut off before its end may stay at a price.

The cheapest edits follow from a dynamic program over four states: nothing yet, or
a last turn by the system, the user or the assistant. A turn is a min-plus matrix
over them that depends only on its role and fault. Equal turns in a row form a
run, which the cached powers of two of its matrix advance at once. Costs are then
known at every run, and a walk through the turns unrolls the choices.

A conversation may hold a large share of all rows. Turns are therefore laid out by
range, and each stretch of a conversation in one range is solved on its own: only
matrices and states, a few numbers each, pass between the stretches.

Defined results: turns are ordered by number, missing ones first, then by role and
text; a NULL role or text counts as one space; rows without a conversation id form
one conversation; a role counts by its first letter; of equally cheap edits those
whose letters come first in ASCII order are taken; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendline.llm.staging import staged

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
OK, TRUNCATED, BLANK, DUPLICATE = range(4)  # faults of a turn
NOTHING, SYSTEM, USER, ASSISTANT = range(4)  # states of a conversation, and roles of turns
REQUIRED = (USER, USER, ASSISTANT, USER)  # the role that a new or changed turn has after each state
NEVER = 1 << 40
FAULTS = 4
WORD = r"[^\x20\x09-\x0D]"


def moves(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn in a state: letter, cost, next state; in ASCII order."""
    role, fault = divmod(symbol, FAULTS)
    out = [(DELETE, DELETE_COST, state)]
    if fault in (OK, TRUNCATED):
        price = TRUNCATED_COST * (fault == TRUNCATED)
        if role and (role == REQUIRED[state] or (role, state) == (SYSTEM, NOTHING)):
            out.append((KEEP, price, role))
        out.append((REROLE, price + REROLE_COST, REQUIRED[state]))
    return out


def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Min-plus product of a matrix with a matrix or a vector."""
    return np.minimum((a[:, :, None] + b.reshape(len(b), -1)).min(axis=1), NEVER).reshape(b.shape)


def _insertions() -> np.ndarray:
    """Cheapest way from each state to each other by inserted turns alone."""
    step = np.full((4, 4), NEVER)
    np.fill_diagonal(step, 0)
    step[range(4), REQUIRED] = INSERT_COST
    return times(times(step, step), step)


INSERTIONS = _insertions()
AT_END = INSERTIONS[:, [NOTHING, ASSISTANT]].min(axis=1)  # cost of completing a conversation


@lru_cache(maxsize=4096)
def power(symbol: int, exponent: int) -> np.ndarray:
    """Costs of 2**exponent equal turns in a row, from state to state."""
    if exponent:
        half = power(symbol, exponent - 1)
        return times(half, half)
    turn = np.full((4, 4), NEVER)
    for state in range(4):
        for _, cost, after in moves(symbol, state):
            turn[state, after] = min(turn[state, after], cost)
    return times(INSERTIONS, turn)


def before_run(symbol: int, count: int, onward: np.ndarray) -> np.ndarray:
    """Cost from each state before a run to the end, given that after it."""
    for exponent in range(count.bit_length()):
        if count >> exponent & 1:
            onward = times(power(symbol, exponent), onward)
    return onward


Runs = tuple[tuple[int, int], ...]


def runs_of(symbols: Iterable[int]) -> Runs:
    return tuple((symbol, len(list(same))) for symbol, same in groupby(symbols))


@lru_cache(maxsize=65536)
def matrix(runs: Runs) -> np.ndarray:
    """Costs of a stretch of turns, from state to state."""
    columns = np.full((4, 4), NEVER)
    np.fill_diagonal(columns, 0)
    for symbol, count in reversed(runs):
        columns = before_run(symbol, count, columns)
    return columns


@lru_cache(maxsize=65536)
def unrolled(runs: Runs, onward: tuple[int, ...], state: int, last: bool) -> tuple[tuple[str, ...], tuple[str, ...], int]:
    """The cheapest edits of a stretch that begins in ``state``.

    For each turn: the letters of its edits, insertions before it included, and
    the role that each gives (0 to 3, as digits); then the state after the stretch.
    ``onward`` is the cost from each state after it; the ``last`` stretch also
    completes the conversation.
    """
    after = [np.array(onward)]
    for symbol, count in reversed(runs):
        after.append(before_run(symbol, count, after[-1]))
    after.pop()
    edits, roles = [], []
    for symbol, count in runs:
        costs = [after.pop()]  # after each turn of the run, from its end
        for _ in range(count - 1):
            costs.append(times(power(symbol, 0), costs[-1]))
        for rest in reversed(costs):
            left = int(times(power(symbol, 0), rest)[state])
            letters = given = ""
            while not letters or letters[-1] == INSERT:
                new = REQUIRED[state]
                inserted = (INSERT, INSERT_COST, new, int(times(power(symbol, 0), rest)[new]))
                options = [(a, cost, to, int(rest[to])) for a, cost, to in moves(symbol, state)]
                letter, cost, state, left = next(x for x in sorted([*options, inserted]) if x[1] + x[3] == left)
                letters += letter
                given += str(0 if letter == DELETE else state)
            edits.append(letters)
            roles.append(given)
    while last and AT_END[state]:
        state = REQUIRED[state]
        edits[-1] += INSERT
        roles[-1] += str(state)
    return tuple(edits), tuple(roles), state


def _letter(role: Column) -> Column:
    first = F.substring(role, 1, 1)
    return F.when(first == "s", SYSTEM).when(first == "u", USER).when(first == "a", ASSISTANT).otherwise(NOTHING)


def laid_out(turns: DataFrame) -> DataFrame:
    """Turns in their order: ``place`` ascends within a conversation, and ``part``
    names the range that a turn lies in."""
    keys = ["conv_id", "turn", "role", "text"]
    rows = turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
                                                                 for c in ("role", "text")])
    return staged(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.monotonically_increasing_id().alias("place"), F.spark_partition_id().alias("part")), "conversation-turns")


def with_faults(laid: DataFrame) -> DataFrame:
    """Each turn's place with its ``role`` (0 to 3) and first ``fault``."""
    text = F.col("text")
    light = laid.select("conv_id", "part", "place", _letter(F.col("role")).alias("role"), F.xxhash64("role", "text").alias("said"),
                        (~text.rlike(WORD)).alias("blank"), text.rlike(r"[.!?][\x20\x09-\x0D]*\z").alias("ended"))
    again = (light.groupBy("conv_id", "said").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
             .select(F.col("conv_id").alias("in_conv"), F.col("said").alias("again"), "first"))
    joined = light.join(again, F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("said") == F.col("again")), "left")
    fault = (F.when(F.col("blank"), BLANK).when(F.col("place") > F.col("first"), DUPLICATE)
             .when(~F.col("ended"), TRUNCATED).otherwise(OK))
    return joined.select("conv_id", "part", "place", "role", fault.alias("fault"))


def _each(function: Callable[[dict], dict], schema: pa.Schema):
    """A function of one stretch, as a function of Arrow batches of stretches."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([function(row) for row in batch.to_pylist()], schema)
    return run


_LONGS = pa.list_(pa.int64())
_STRETCH = [("conv_id", pa.int64()), ("part", pa.int32()), ("first", pa.int64()), ("symbols", pa.list_(pa.int32()))]
_COSTS = pa.schema([*_STRETCH, ("costs", _LONGS)])
_ONWARD = pa.schema([*_STRETCH, ("onward", _LONGS), ("last", pa.bool_())])
_ENDS = pa.schema([*_ONWARD, ("ends", pa.list_(pa.int32()))])
_STARTS = pa.schema([*_ONWARD, ("state", pa.int32())])
_EDITS = pa.schema([("first", pa.int64()), ("edits", pa.list_(pa.string())), ("roles", pa.list_(pa.string()))])
_DDL = {pa.int64(): "long", pa.int32(): "int", pa.bool_(): "boolean", _LONGS: "array<long>", pa.list_(pa.int32()): "array<int>",
        pa.list_(pa.string()): "array<string>"}


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {_DDL[f.type]}" for f in schema)


def _costs(row: dict) -> dict:
    return row | {"costs": matrix(runs_of(row["symbols"])).ravel().tolist()}


def _backward(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost from the end of each stretch onward; the stretches come last first."""
    conversation, onward = (), AT_END
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            last = (row["conv_id"],) != conversation
            if last:
                conversation, onward = (row["conv_id"],), AT_END
            out.append(row | {"onward": onward.tolist(), "last": last})
            onward = times(np.array(row["costs"]).reshape(4, 4), onward)
        yield pa.RecordBatch.from_pylist(out, _ONWARD)


def _ends(row: dict) -> dict:
    """The state in which a stretch ends, for each one that it may begin in."""
    runs, onward = runs_of(row["symbols"]), tuple(row["onward"])
    return row | {"ends": [unrolled(runs, onward, state, row["last"])[2] for state in range(4)]}


def _forward(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which each stretch does begin; the stretches come in order."""
    conversation, state = (), NOTHING
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if (row["conv_id"],) != conversation:
                conversation, state = (row["conv_id"],), NOTHING
            out.append(row | {"state": state})
            state = row["ends"][state]
        yield pa.RecordBatch.from_pylist(out, _STARTS)


def _choices(row: dict) -> dict:
    edits, roles, _ = unrolled(runs_of(row["symbols"]), tuple(row["onward"]), row["state"], row["last"])
    return {"first": row["first"], "edits": edits, "roles": roles}


def edits_of(faults: DataFrame) -> DataFrame:
    """``place`` of each turn with the letters of its ``edits`` and the ``roles`` they give."""
    parts = int(faults.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    symbol = F.struct("place", (F.col("role") * FAULTS + F.col("fault")).cast("int").alias("symbol"))
    stretches = (faults.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(symbol)).alias("turns"))
                 .select(F.col("conv_id").cast("long"), "part", F.col("turns")[0]["place"].alias("first"),
                         F.col("turns.symbol").alias("symbols")))
    onward = (stretches.mapInArrow(_each(_costs, _COSTS), _ddl(_COSTS))
              .repartition(parts, "conv_id").sortWithinPartitions("conv_id", F.desc("part")).mapInArrow(_backward, _ddl(_ONWARD)))
    starts = (onward.repartition(parts, "conv_id", "part").mapInArrow(_each(_ends, _ENDS), _ddl(_ENDS))
              .repartition(parts, "conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(_forward, _ddl(_STARTS)))
    return (starts.repartition(parts, "conv_id", "part").mapInArrow(_each(_choices, _EDITS), _ddl(_EDITS))
            .select("first", F.posexplode(F.arrays_zip("edits", "roles")).alias("nth", "turn"))
            .select((F.col("first") + F.col("nth")).alias("place"), "turn.edits", "turn.roles"))


def repaired_turns(laid: DataFrame, edits: DataFrame) -> DataFrame:
    """One row per edit, in the order of ``place`` and ``nth``: its letter, and the
    role and text of the turn that results (NULL for a deleted one)."""
    each = F.posexplode(F.sequence(F.lit(1), F.length("edits"))).alias("nth", "at")
    letter, given = F.substr("edits", "at", F.lit(1)), F.substr("roles", "at", F.lit(1))
    rows = laid.join(edits, "place").select("*", each).withColumn("edit", letter).withColumn("given", given)
    role = (F.when(F.col("edit") == KEEP, F.col("role")).when(F.col("edit") == DELETE, None)
            .when(F.col("given") == str(USER), "user").otherwise("assistant"))
    text = F.when(F.col("edit") == INSERT, "").when(F.col("edit") != DELETE, F.col("text"))
    return rows.select("conv_id", "part", "place", "nth", "turn", "edit", role.alias("role"), text.alias("text"))


def repair(turns: DataFrame) -> DataFrame:
    """The edits that repair the conversations of ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``), one row each, as ``repaired_turns`` describes them."""
    laid = laid_out(turns)
    return repaired_turns(laid, edits_of(with_faults(laid)))


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Audit and text digest of each conversation, whose stretches come in order."""
    current, audit, digest, empty = None, [], None, True

    def done() -> dict[str, list]:
        return {"conv_id": [current[0]], "audit": ["".join(audit)], "repaired_sha256": [digest.hexdigest()]}

    schema = pa.schema([("conv_id", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    for batch in batches:
        for row in batch.to_pylist():
            if current != (row["conv_id"],):
                if current:
                    yield pa.RecordBatch.from_pydict(done(), schema)
                current, audit, digest, empty = (row["conv_id"],), [], hashlib.sha256(), True
            audit.append(row["audit"])
            if row["lines"] is not None:
                digest.update((b"" if empty else b"\n") + row["lines"].encode())
                empty = False
    if current:
        yield pa.RecordBatch.from_pydict(done(), schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of ``conversations``, also of those without a turn:
    missing turn numbers, faults by kind, neighbours in a wrong order, and the
    cost, letters and resulting text (as a digest) of the cheapest repair."""
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = laid_out(turns)
    faults = staged(with_faults(laid), "conversation-faults")
    edits = staged(repaired_turns(laid, edits_of(faults)), "conversation-edits")

    numbers = laid.groupBy("conv_id").agg(F.coalesce(
        F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    # Neighbours lie at neighbouring places, or in neighbouring ranges.
    after = faults.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("place", "role"))).alias("turns"))
    roles = F.col("turns.role")
    legal = lambda a, b: ((a == SYSTEM) & (b == USER)) | ((a == USER) & (b == ASSISTANT)) | ((a == ASSISTANT) & (b == USER))
    pairs = F.zip_with(F.slice(roles, 1, F.size(roles) - 1), F.slice(roles, 2, F.size(roles)), lambda a, b: (~legal(a, b)).cast("long"))
    within = after.select("conv_id", "part", F.aggregate(pairs, F.lit(0).cast("long"), lambda n, x: n + x).alias("illegal"),
                          roles[0].alias("begins"), F.element_at(roles, -1).alias("ends"))
    order = F.sort_array(F.collect_list(F.struct("part", "begins", "ends")))  # one entry for each range
    between = lambda s: F.aggregate(F.zip_with(F.slice(s, 1, F.size(s) - 1), F.slice(s, 2, F.size(s)), lambda a, b: (
        ~legal(a["ends"], b["begins"])).cast("long")), F.lit(0).cast("long"), lambda n, x: n + x)
    wrong = (within.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), order.alias("ranges"))
             .select("conv_id", (F.col("illegal") + between(F.col("ranges"))).alias("illegal")))
    kinds = faults.groupBy("conv_id").agg(*[F.count_if(F.col("fault") == kind).alias(name) for name, kind in (
        ("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", TRUNCATED))])

    price = (F.when(F.col("edit") == REROLE, REROLE_COST).when(F.col("edit") == DELETE, DELETE_COST)
             .when(F.col("edit") == INSERT, INSERT_COST).otherwise(0))
    stays = edits.where(F.col("edit").isin(KEEP, REROLE)).select("place").join(faults.where(F.col("fault") == TRUNCATED), "place")
    costs = (edits.select("conv_id", price.alias("cost")).unionByName(stays.select("conv_id", F.lit(TRUNCATED_COST).alias("cost")))
             .groupBy("conv_id").agg(F.sum("cost").cast("long").alias("cost")))
    line = F.when(F.col("edit") != DELETE, F.concat("role", F.lit(":"), "text"))
    texts = (edits.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("place", "nth", "edit", line.alias("line")))).alias("e"))
             .select("conv_id", "part", F.array_join("e.edit", "").alias("audit"),
                     F.when(F.exists("e.line", lambda x: x.isNotNull()), F.array_join("e.line", "\n")).alias("lines"))
             .repartition(parts, "conv_id").sortWithinPartitions("conv_id", "part")
             .mapInArrow(_digests, "conv_id long, audit string, repaired_sha256 string"))
    found = conversations.select(F.col("conv_id").cast("long")).distinct()
    for part in (numbers, kinds, wrong, costs, texts):
        part = part.withColumnRenamed("conv_id", "of")
        found = found.join(part, F.col("conv_id").eqNullSafe(F.col("of")), "left").drop("of")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.select("conv_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in numbers],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
