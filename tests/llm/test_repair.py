"""Repaired conversations against a plain search for the cheapest edits; all turns are made up and damaged on purpose."""

from __future__ import annotations

import random
import re
from functools import lru_cache
from hashlib import sha256

from stellate.llm.repair import digest_turns, plan_repair, repair_conversations


def cheapest(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, list[tuple[str, str]]]:
    """The least (cost, audit) of all edits of (role, text, fault) turns that give a sound conversation, and its turns."""
    sound = lambda said: bool(re.fullmatch(r"(s?(ua)*u?)?", said)) if said else True

    @lru_cache(maxsize=None)
    def best(i: int, last: str) -> tuple:
        """From turn ``i`` on, after turns of which ``last`` is the last initial."""
        options = [(0, "", ())] if i == len(turns) and last in ("", "a") else []
        follow = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        new = follow[-1]
        name = {"u": "user", "a": "assistant"}[new]

        def add(cost: int, letter: str, rest: tuple, made: tuple) -> None:
            options.append((cost + rest[0], letter + rest[1], made + rest[2]))

        if i < len(turns):
            role, text, fault = turns[i]
            add(4, "D", best(i + 1, last), ())
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                if role[:1] and role[:1] in follow:
                    add(more, "K", best(i + 1, role[0]), ((role, text),))
                add(3 + more, "R", best(i + 1, new), ((name, text),))
        # After an inserted turn another one may follow, but a third never pays.
        for n in (1, 2):
            if i == len(turns) or n == 1:
                made, at = [], last
                for _ in range(n):
                    at = {"": "u", "s": "u", "u": "a", "a": "u"}[at]
                    made.append(({"u": "user", "a": "assistant"}[at], ""))
                if i == len(turns):
                    if at == "a":
                        options.append((3 * n, "I" * n, tuple(made)))
                else:
                    for two in (False, True):
                        m, a = list(made), at
                        if two:
                            a = {"u": "a", "a": "u"}[a]
                            m.append(({"u": "user", "a": "assistant"}[a], ""))
                        rest = without_insert(i, a)
                        add(3 * len(m), "I" * len(m), rest, tuple(m))
        return min(options)

    @lru_cache(maxsize=None)
    def without_insert(i: int, last: str) -> tuple:
        follow, options = {"s": "u", "u": "a", "a": "u"}[last], []
        role, text, fault = turns[i]
        name = {"u": "user", "a": "assistant"}[follow]
        for cost, letter, at, made in [(4, "D", last, ())] + ([] if fault in ("blank", "duplicate") else [
                (3 + 3 * (fault == "truncated"), "R", follow, ((name, text),))] + ([(3 * (fault == "truncated"), "K", follow, ((role, text),))] if role[:1] == follow else [])):
            rest = best(i + 1, at)
            options.append((cost + rest[0], letter + rest[1], made + rest[2]))
        return min(options)

    cost, audit, made = best(0, "")
    assert sound("".join(r[0] for r, _ in made))
    return cost, audit, list(made)


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    out, seen = [], set()
    for role, text in turns:
        last = text.rstrip(" \t\n\v\f\r")[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else None if last in ".!?" else "truncated")
        seen.add((role, text))
    return out


def test_repairs_are_the_cheapest_and_first_by_letter(spark):
    rnd = random.Random(8)
    said = ["Yes.", "No!", "cut off", "", " \n", "Why? \n", "What"]
    rows = {c: [(k, rnd.choice(["user", "assistant", "system", "tool", "user", "assistant"]), rnd.choice(said) if rnd.random() < 0.6 else f"Turn {k}.")
                for k in sorted(rnd.choices([None, *range(12)], k=rnd.randint(1, 9)), key=lambda t: (t is not None, t or 0))] for c in range(150)}
    rows[200] = [(None, None, None)]
    rows[201] = [(k, ("user", "assistant")[k % 2], f"Turn {k}.") for k in range(300)]
    rows[202] = [(k, "user", f"Turn {k}.") for k in range(77)]
    flat = [(c, *r, "clash") for c, turns in rows.items() for r in turns]
    rnd.shuffle(flat)
    repaired, report = repair_conversations(spark.createDataFrame(flat, "conv_id long, turn long, role string, text string, nth string").repartition(3))
    made = {c: [] for c in rows}
    for r in repaired.orderBy("conv_id", "place", "step").collect():
        made[r.conv_id].append((r.role, r.text))
    digests = {r.conv_id: r.turns_sha256 for r in digest_turns(repaired).collect()}
    for r in report.collect():
        turns = sorted(((t, role or "", text or "") for t, role, text in rows[r.conv_id]), key=lambda x: (x[0] is not None, x[0] or 0, x[1], sha256(f"{x[1]}\n{x[2]}".encode()).hexdigest()))
        wrong = faults([x[1:] for x in turns])
        cost, audit, want = cheapest([(role, text, f) for (_, role, text), f in zip(turns, wrong)])
        numbers = {t for t, *_ in turns if t is not None}
        assert (r.cost, r.audit, made[r.conv_id]) == (cost, audit, want), turns
        assert (r.blank, r.duplicate, r.truncated) == tuple(wrong.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert digests.get(r.conv_id, sha256(b"").hexdigest()) == sha256("\n".join(f"{a}:{b}" for a, b in want).encode()).hexdigest()
    assert report.count() == len(rows)


def test_long_runs_cost_what_their_turns_cost():
    cost, illegal, letters, roles = plan_repair("u" * 100_000)
    assert (cost, illegal, len(letters)) == (150_000, 99_999, 100_001)
    assert plan_repair("") == (0, 0, [], [])


def test_no_turns_give_no_report(spark):
    repaired, report = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == repaired.count() == digest_turns(repaired).count() == 0
