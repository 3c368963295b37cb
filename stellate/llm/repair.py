"""Repair conversations whose turns are missing, repeated, cut off or said by the wrong role, with as few edits as possible.

A sound conversation is empty, or has an optional system turn and then user and assistant in turn.  Every turn is a
symbol, its role and its fault, and advances one of four states (nothing said, system, user, assistant).  What a symbol
costs from any state to any other is a small matrix, and matrices of neighbours combine by taking the least of sums
(min-plus).  Equal consecutive symbols are one run, and a run is advanced by the cached powers of two of its matrix, so
that its cost takes as many steps as its length has binary digits.  The choices are then unrolled from the first turn on.

Turns are numbered over the whole table and earlier equal turns are found by an aggregate, so a conversation of any length
is spread over tasks; what comes together for each conversation is one letter a turn, as much as its audit has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from stellate.llm.chat import row_batches, rows_of
from stellate.llm.workers import ship_package
from stellate.operators.identity import assign_dense_keys
from stellate.sources.storage import output_dir, write_table

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
#: Turns whose symbols are put together first.
BLOCK = 1 << 16
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a new user or assistant turn, and that turn's letter.
NEXT = {NOTHING: (USER, "u"), SYSTEM: (USER, "u"), USER: (ASSISTANT, "a"), ASSISTANT: (USER, "u")}
#: The state after a turn that is kept, by the letter of its role.
KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: What is still to pay at the end of a conversation, by state.
CLOSING = (0, 2 * INSERT, INSERT, 0)
FAR = 1 << 60
# Letters of the roles system, user, assistant and others in sound, truncated, and blank or repeated turns.
ROLES, CUT, DEAD = "suax", "SUAX", "0123"

Matrix = tuple[tuple[int, ...], ...]


def edits(state: int, symbol: str) -> Iterator[tuple[str, int, int, str]]:
    """(letter, cost, next state, role) for every way to deal with a turn, least letter first; the role is new or '-'."""
    yield "D", DELETE, state, ""
    if symbol not in DEAD:
        more = TRUNCATED if symbol in CUT else 0
        if (state, symbol.lower()) in KEPT:
            yield "K", more, KEPT[state, symbol.lower()], "-"
        yield "R", REROLE + more, *NEXT[state]


@lru_cache(maxsize=None)
def power(symbol: str, k: int) -> Matrix:
    """The least costs of 2^k turns of one symbol between every two states, new turns before each of them included."""
    if k:
        half = power(symbol, k - 1)
        return tuple(tuple(min(half[a][m] + half[m][b] for m in range(4)) for b in range(4)) for a in range(4))
    costs = [[FAR] * 4 for _ in range(4)]
    for start in range(4):
        state, spent = start, 0
        for _ in range(3):  # two new turns at most lead to any state that new turns lead to
            for _, cost, after, _ in edits(state, symbol):
                costs[start][after] = min(costs[start][after], spent + cost)
            state, spent = NEXT[state][0], spent + INSERT
    return tuple(map(tuple, costs))


def advance(symbol: str, length: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """What is to pay from each state before a run, given what is to pay after it."""
    for k in range(length.bit_length()):
        if length >> k & 1:
            after = tuple(min(c + rest for c, rest in zip(row, after)) for row in power(symbol, k))
    return after


def unroll(symbol: str, length: int, state: int, after: tuple[int, ...]) -> Iterator[tuple[str, str, int]]:
    """(letters, roles, next state) of the cheapest edits for each turn of a run, the least letter where several are."""
    if length > 1:
        half = length // 2
        for step in unroll(symbol, half, state, advance(symbol, length - half, after)):
            yield step
        yield from unroll(symbol, length - half, step[2], after)
        return
    letters, roles, due = "", "", advance(symbol, 1, after)
    while True:
        options = [e for e in edits(state, symbol) if e[1] + after[e[2]] == due[state]]
        behind, role = NEXT[state]
        if INSERT + due[behind] == due[state] and not (options and options[0][0] == "D"):
            letters, roles, state = letters + "I", roles + role, behind
            continue
        letter, _, state, role = options[0]
        yield letters + letter, roles + role, state
        return


def plan_repair(symbols: str) -> tuple[int, int, list[str], list[str]]:
    """(cost, illegal neighbours, letters, roles): the edits before and at each turn, and last those after all turns.

    Roles has the role of every turn that comes of it: u or a for a new one, a hyphen for the turn's own.
    """
    if not symbols:
        return 0, 0, [], []
    runs = [(symbol, sum(1 for _ in same)) for symbol, same in groupby(symbols)]
    due = [CLOSING]
    for symbol, length in reversed(runs):
        due.append(advance(symbol, length, due[-1]))
    role = str.maketrans(CUT + DEAD, ROLES * 2)
    sound = lambda a, b: (a + b).translate(role) in ("su", "ua", "au")
    illegal = sum((length - 1) * (not sound(symbol, symbol)) for symbol, length in runs) + sum(not sound(a[0], b[0]) for a, b in zip(runs, runs[1:]))
    state, letters, roles = NOTHING, [], []
    for (symbol, length), after in zip(runs, reversed(due[:-1])):
        for letter, new, state in unroll(symbol, length, state, after):
            letters.append(letter)
            roles.append(new)
    last = ""
    while CLOSING[state]:
        state, role = NEXT[state]
        last += role
    return due[-1][NOTHING], illegal, [*letters, "I" * len(last)], [*roles, last]


_REPAIR = StructType([StructField("cost", LongType()), StructField("illegal", LongType()),
                      StructField("letters", ArrayType(StringType())), StructField("roles", ArrayType(StringType()))])


@F.arrow_udf(_REPAIR)
def _plan(symbols: pa.Array) -> pa.Array:
    plans = [dict(zip(("cost", "illegal", "letters", "roles"), plan_repair(s))) for s in symbols.to_pylist()]
    kind = pa.list_(pa.string())
    return pa.array(plans, pa.struct([("cost", pa.int64()), ("illegal", pa.int64()), ("letters", kind), ("roles", kind)]))


def classify_turns(df: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, nth, fault) of every row, written.

    ``nth`` numbers the rows of the table by conversation and turn.  ``fault`` is blank for a text without a word,
    duplicate if an earlier turn of the conversation has the same role and text, truncated if the last character that
    isn't white space is no full stop, exclamation or question mark, and NULL otherwise.
    """
    spark = df.sparkSession
    empty = lambda c: F.coalesce(c, F.lit("")).alias(c)
    rows = df.select("conv_id", "turn", empty("role"), empty("text")).withColumn("said", F.sha2(F.concat("role", F.lit("\n"), "text"), 256))
    rows = write_table(assign_dense_keys(rows, ["conv_id", "turn", "role", "said"], "nth", start=0), output_dir(spark, "numbered_turns"))
    firsts = rows.groupBy(F.col("conv_id").alias("_conv"), F.col("said").alias("_said")).agg(F.min("nth").alias("_first"), F.max("nth").alias("_last"))
    again = firsts.where("_first < _last").drop("_last")
    marked = rows.join(again, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("said") == F.col("_said")), "left")
    fault = F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank").when(F.col("nth") > F.col("_first"), "duplicate").when(
        ~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    return write_table(marked.select("conv_id", "turn", "role", "text", "nth", fault.alias("fault")), output_dir(spark, "turn_faults"))


def repair_conversations(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and a report on every conversation, from rows of conv_id, turn, role and text.

    The turns are (conv_id, place, step, role, text), to be read in the order of ``place`` and ``step``.  The report has
    the conversation's ``gaps`` in the turn numbers, the number of turns with each fault, the ``illegal`` neighbours by
    the first letters of their roles, the ``cost`` of the edits and their ``audit``: one letter each for keeping,
    re-labelling or deleting a turn and for inserting an empty one.  Of equally cheap edits the first by letter are taken.

    Turns are ordered by number, NULL first, then by role and a digest of the text.  Null roles and texts count as empty, repeated rows as
    repeated turns; rows without a conversation id form one conversation; other columns are left out.
    """
    spark = df.sparkSession
    ship_package(spark)
    turns = classify_turns(df)
    letter = F.coalesce(F.get(F.array(*[F.lit(r) for r in ROLES]), F.instr(F.lit("sua"), F.substring("role", 1, 1)) - 1), F.lit("x"))
    initial = F.when(F.length("role") > 0, letter).otherwise(F.lit("x"))
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), F.translate(initial, ROLES, DEAD)).when(
        F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    joined = lambda order, of: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, of))), lambda x: x[of]), "")
    blocks = turns.select("conv_id", "nth", symbol.alias("symbol"), F.floor(F.col("nth") / BLOCK).alias("block")).groupBy("conv_id", "block").agg(
        F.min("nth").alias("first"), joined("nth", "symbol").alias("symbols"))
    whole = blocks.groupBy("conv_id").agg(F.min("first").alias("first"), joined("block", "symbols").alias("symbols"))
    plans = write_table(whole.withColumn("plan", _plan("symbols")).select("conv_id", "first", "plan.*"), output_dir(spark, "repair_plans"))

    numbers = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1, F.lit(0)).alias("span"), *[F.count_if(F.coalesce(F.col("fault") == f, F.lit(False))).alias(f) for f in ("blank", "duplicate", "truncated")])
    # Turn numbers are made distinct before they are counted, so that a long conversation is counted in parts.
    known = turns.where("turn is not null").select("conv_id", "turn").distinct().groupBy(F.col("conv_id").alias("_c")).agg(F.count(F.lit(1)).alias("known"))
    report = numbers.join(known, F.col("conv_id").eqNullSafe(F.col("_c")), "left").join(
        plans.select(F.col("conv_id").alias("_p"), "illegal", "cost", F.array_join("letters", "").alias("audit")), F.col("conv_id").eqNullSafe(F.col("_p"))).select(
        "conv_id", (F.col("span") - F.coalesce("known", F.lit(0))).cast("long").alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    # The edits meet the texts by the turn's number, which spreads a long conversation; the last ones belong to no turn
    # and get a number that none has.
    steps = plans.select("conv_id", "first", F.size("roles").alias("_n"), F.posexplode("roles").alias("_at", "made")).where("made != ''")
    steps = steps.select("conv_id", (F.col("first") + F.col("_at")).alias("place"), "_n", "_at", "made")
    steps = steps.select("conv_id", "place", F.when(F.col("_at") < F.col("_n") - 1, F.col("place")).otherwise(-1 - F.col("place")).alias("_nth"), "made")
    met = steps.join(turns.select(F.col("nth").alias("_nth"), F.col("role").alias("_role"), F.col("text").alias("_text")), "_nth", "left")
    each = met.select("conv_id", "place", "_role", "_text", F.col("made"), F.posexplode(F.split("made", "")).alias("step", "new")).where("new != ''")
    # The last role is the turn's own: no new turn stands before a deleted one, since deleting first comes first by letter.
    own = (F.col("step") == F.length("made") - 1) & F.col("_text").isNotNull()
    role = F.when(F.col("new") == "-", F.col("_role")).when(F.col("new") == "u", "user").otherwise("assistant")
    repaired = each.select("conv_id", "place", "step", role.alias("role"), F.when(own, F.col("_text")).otherwise("").alias("text"))
    return repaired, report


def digest_turns(repaired: DataFrame) -> DataFrame:
    """(conv_id, turns_sha256) of repaired turns: the digest of ``role:text``, joined by line feeds.

    A digest takes its bytes one after another, so a conversation is read by one task, as a stream.
    """
    ship_package(repaired.sparkSession)
    schema = pa.schema([("conv_id", pa.int64()), ("turns_sha256", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            for conv, turns in groupby(rows_of(batches), key=lambda r: r[0]):
                digest, join = hashlib.sha256(), ""
                for _, role, text in turns:
                    digest.update(f"{join}{role}:{text}".encode())
                    join = "\n"
                yield conv, digest.hexdigest()
        return row_batches(results(), schema)

    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").select(F.col("conv_id").cast("long"), "role", "text")
    return ordered.mapInArrow(read, "conv_id long, turns_sha256 string")
