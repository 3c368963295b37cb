"""Format conversations for training in windows of a token budget.

Prefix sums of the turns' tokens cut a conversation into spans of whole turns that fit the budget.  Every window
repeats the system turn and a limited stretch of the turns before it, so that its first answer has its context; what is
repeated is left out of the loss, and each assistant text is thus learned exactly once.

Control strings inside texts are escaped reversibly, so that no text can pose as a turn.  Conversations are dealt out
by id and sorted by turn, and each is read as a stream: a task holds one window at a time, however long it is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.workers import ship_package

#: Tokens (words and four for the marks of a turn) in a window, and how many of them repeated turns may take.
BUDGET = 1024
HISTORY = 256
_CONTROL = re.compile(r"(<|\[)(\\*)(\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"(<|\[)\\(\\*)(\||/?s>|/?INST\])")
_TURN = re.compile(r"<\|([^|<>]*)\|>\n(.*?)<\|\|>\n", re.S)


def escape(text: str) -> str:
    """A text with a backslash inside every control string, and inside everything that looks like an escaped one."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A marked turn, and where the escaped text begins and ends in it."""
    head, body = f"<|{quote(role)}|>\n", escape(text)
    return f"{head}{body}<||>\n", len(head), len(head) + len(body)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted window."""
    return [(unquote(role), unescape(body)) for role, body in _TURN.findall(text)]


def windows(turns: Iterator[tuple[str, str]], budget: int = BUDGET, history: int = HISTORY) -> Iterator[tuple[str, int, list]]:
    """(text, leading turns that are repeated, loss spans) for each window of a conversation."""
    system, recent, fresh, spent = None, [], [], 0
    cost = lambda turn: len(turn[1].split()) + 4

    def close() -> tuple[str, int, list]:
        before = [system] * bool(system and system not in fresh[:1]) + recent
        out, at, spans = [], 0, []
        for k, (role, text) in enumerate(before + fresh):
            marked, begin, end = format_turn(role, text)
            if k >= len(before) and role == "assistant":
                spans.append({"begin": at + begin, "end": at + end})
            out.append(marked)
            at += len(marked)
        return "".join(out), len(before), spans

    first = True
    for turn in turns:
        if fresh and spent + cost(turn) > budget:
            yield close()
            tail, room = [], history
            for old in reversed([t for t in recent + fresh if t is not system]):
                room -= cost(old)
                if room < 0:
                    break
                tail.insert(0, old)
            recent, fresh = tail, []
            spent = sum(map(cost, recent)) + (cost(system) if system else 0)
        if first and turn[0] == "system":
            system = turn
        first = False
        fresh.append(turn)
        spent += cost(turn)
    if fresh:
        yield close()


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns])


def row_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def format_conversations(df: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """(conv_id, window, text, repeated, loss) from rows of conv_id, turn, role and text.

    ``loss`` lists the stretches of ``text`` to learn from.  The windows of a conversation follow each other in one
    partition.  Null roles and texts count as empty, rows with the same turn number are ordered by role and text, a
    turn over the budget gets a window of its own and is never cut, other columns are left out.
    """
    ship_package(df.sparkSession)
    turns = df.select(F.col("conv_id").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                      F.coalesce("text", F.lit("")).alias("text"), "turn")
    turns = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
    span = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()), ("repeated", pa.int32()), ("loss", span)])

    def form(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return row_batches(((conv, k, *window) for conv, rows in groupby(rows_of(batches), key=lambda r: r[0])
                         for k, window in enumerate(windows(((r[1], r[2]) for r in rows), budget, history))), schema)

    return turns.mapInArrow(form, "conv_id long, window int, text string, repeated int, loss array<struct<begin:int,end:int>>")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """What the formatted windows hold, read back from them: turns, their digest, and that of the text under the loss.

    Takes the direct result of :func:`format_conversations`, where a conversation's windows follow each other.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results() -> Iterator[tuple]:
            for conv, rows in groupby(rows_of(batches), key=lambda r: r[0]):
                n, chars, learned = 0, 0, 0
                turns, loss = hashlib.sha256(), hashlib.sha256()
                for _, _, text, repeated, spans in rows:
                    chars += len(text)
                    for role, said in read_turns(text)[repeated:]:
                        n += 1
                        turns.update(f"{role}\n{said}\n".encode())
                    for span in spans:
                        said = unescape(text[span["begin"]:span["end"]])
                        learned += len(said)
                        loss.update(said.encode())
                yield conv, n, turns.hexdigest(), learned, loss.hexdigest(), chars
        return row_batches(results(), schema)

    return formatted.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
