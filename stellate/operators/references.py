"""Deletes that follow the declared references, from any table.

A reference says what becomes of a row whose parent is deleted: it goes too (cascade), it forbids the delete (restrict), or
it loses the reference (clear).  :func:`delete_rows` carries out one batch of requests for any of the tables as a whole:
what counts for a restriction is whether the blocking row survives the batch, not the order of the requests.

Rows are marked by their keys and never collected.  Tables are walked from parents to children to spread the deletes, and
back to take away those that a surviving row forbids.  A row that is spared can block others in turn, so both walks are
repeated until nothing more is spared, as often as restrictions can follow each other.  Tables that can't forbid anything,
usually the largest ones, are left out of this and walked once.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stellate.operators.declared import CASCADE, CLEAR, RESTRICT, Reference, Table
from stellate.sources.storage import write_table


@dataclass(frozen=True)
class Outcome:
    """Keys of the rows that a batch deleted, refused to delete, or cleared a reference of, by table."""

    deleted: dict[str, DataFrame]
    refused: dict[str, DataFrame]
    cleared: dict[str, DataFrame]


def parents_first(declared: dict[str, Table]) -> list[str]:
    """The tables in an order in which every parent stands before its children."""
    order: list[str] = []
    while len(order) < len(declared):
        waits = lambda t: any(r.parent in declared and r.parent not in order for r in declared[t].references)
        ready = [t for t in declared if t not in order and not waits(t)]
        if not ready:
            raise ValueError(f"references form a circle among {sorted(set(declared) - set(order))}")
        order += ready
    return order


def _known(columns: Iterable[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def _match(rows: DataFrame, columns: Iterable[str], keys: DataFrame, of: Iterable[str], how: str) -> DataFrame:
    """``rows`` joined on ``columns`` with the columns ``of`` of ``keys``; NULL matches NULL."""
    named = keys.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(of)]).distinct()
    return rows.join(named, [F.col(c).eqNullSafe(F.col(f"_k{i}")) for i, c in enumerate(columns)], how)


def _named_by(rows: DataFrame, r: Reference, parents: DataFrame) -> DataFrame:
    """``rows`` that refer to one of ``parents``."""
    return _match(rows.where(_known(r.columns)), r.columns, parents, r.keys, "left_semi")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames).distinct()


def delete_rows(tables: dict[str, DataFrame], declared: dict[str, Table], requests: dict[str, DataFrame], target: str) -> Outcome:
    """Delete the requested rows and all that hangs on them; write every table's surviving rows under ``target``.

    ``requests`` has keys for some of the tables; repeated and unknown ones change nothing.  A row is refused if a row that
    survives the batch forbids its delete, or forbids that of a row that would have to go with it.  Rows that share a key go
    together.  References to tables that aren't given are ignored.
    """
    declared = {t: declared[t] for t in tables}
    order = parents_first(declared)
    links = [(t, r) for t in order for r in declared[t].references if r.parent in tables]
    key = {t: declared[t].key for t in tables}
    needed = {t: dict.fromkeys([*key[t], *[c for child, r in links for c in (*(r.columns if child == t else ()), *(r.keys if r.parent == t else ()))]]) for t in tables}
    slim = {t: df.select(*needed[t]) for t, df in tables.items()}
    asked = {t: write_table(_match(slim[t], key[t], rows, key[t], "left_semi").distinct(), f"{target}/_asked/{t}") for t, rows in requests.items()}
    parents = {r.parent for _, r in links}
    forbidding = [t for t in order if t in parents or t in asked or any(child == t and r.on_delete == RESTRICT for child, r in links)]
    spared: dict[str, DataFrame] = {}

    def spread(names: list[str], doomed: dict[str, DataFrame], step: str) -> dict[str, DataFrame]:
        """Adds the rows of ``names`` that go: requested ones and those of doomed parents, but for spared ones."""
        for t in names:
            found = [asked[t]] if t in asked else []
            found += [_named_by(slim[t], r, doomed[r.parent]) for child, r in links if child == t and r.on_delete == CASCADE and r.parent in doomed]
            if found:
                rows = _union(found)
                doomed[t] = write_table(_match(rows, key[t], spared[t], key[t], "left_anti") if t in spared else rows, f"{target}/_doomed/{step}/{t}")
        return doomed

    step, count = 0, 0
    while True:
        doomed = spread(forbidding, {}, str(step))
        for t in reversed(forbidding):
            held = []
            for child, r in links:
                if r.parent == t and t in doomed and r.on_delete == RESTRICT:
                    left = _match(slim[child], key[child], doomed[child], key[child], "left_anti") if child in doomed else slim[child]
                    held.append(_match(doomed[t], r.keys, left.where(_known(r.columns)), r.columns, "left_semi"))
                if r.parent == t and t in doomed and r.on_delete == CASCADE and child in spared:
                    held.append(_match(doomed[t], r.keys, spared[child].where(_known(r.columns)), r.columns, "left_semi"))
            if held:
                spared[t] = write_table(_union([*held, *([spared[t]] if t in spared else [])]), f"{target}/_spared/{step}/{t}")
        now = sum(rows.count() for rows in spared.values())
        if now == count:
            break
        step, count = step + 1, now
    doomed = spread([t for t in order if t not in forbidding], doomed, "last")

    cleared = {}
    for t in order:
        rows = _match(tables[t], key[t], doomed[t], key[t], "left_anti") if t in doomed else tables[t]
        lost = [r for child, r in links if child == t and r.on_delete == CLEAR and r.parent in doomed]
        for i, r in enumerate(lost):
            gone = doomed[r.parent].select(*[F.col(c).alias(f"_k{j}") for j, c in enumerate(r.keys)], F.lit(True).alias(f"_gone{i}")).distinct()
            rows = rows.join(gone, [F.col(c) == F.col(f"_k{j}") for j, c in enumerate(r.columns)], "left").drop(*[f"_k{j}" for j in range(len(r.keys))])
            rows = rows.withColumns({c: F.when(F.col(f"_gone{i}").isNull(), F.col(c)) for c in r.columns})
        if lost:
            changed = _union([_named_by(slim[t], r, doomed[r.parent]).select(*key[t]) for r in lost])
            cleared[t] = _match(changed, key[t], doomed[t], key[t], "left_anti") if t in doomed else changed
        write_table(rows.select(*tables[t].columns), f"{target}/{t}")
    only_keys = lambda rows, t: rows.select(*key[t]).distinct()
    return Outcome({t: only_keys(rows, t) for t, rows in doomed.items()},
                   {t: only_keys(_match(rows, key[t], doomed[t], key[t], "left_anti"), t) for t, rows in asked.items()}, cleared)
