"""Repair of conversations, against a search that tries all edits.  All chat turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from gaugeflow.llm.dialogue import conversation_reports

TEXTS = ["Hi.", "Well?", "no end", " ", "", "Fine!\n", None, "Why? because", "ß.", "a", "b.", "c.", "d.", "e."]
SPACE = " \t\n\x0b\x0c\r"


def plain_report(rows: list[tuple]) -> tuple:
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    # The best edits so far, by the initial of the last row written.
    best = {"": (0, "", [])}

    def better(table, key, value):
        if key not in table or value[:2] < table[key][:2]:
            table[key] = value

    def follow(key, role):
        return role[:1] if re.fullmatch("s?(ua)*u?", {"a": "ua"}.get(key, key) + role[:1]) else None

    def insert(table):
        for _ in range(2):
            for key, (cost, audit, lines) in list(table.items()):
                for role in ("user", "assistant"):
                    if (new := follow(key, role)) is not None:
                        better(table, new, (cost + 5, audit + "I", [*lines, role + ":"]))
        return table

    for (_, role, text), fault in zip(rows, faults, strict=True):
        after = {}
        for key, (cost, audit, lines) in insert(best).items():
            better(after, key, (cost + 2, audit + "D", lines))
            if fault in ("blank", "duplicate"):
                continue
            extra = 5 * (fault == "truncated")
            if role and (new := follow(key, role)) is not None:
                better(after, new, (cost + extra, audit + "K", [*lines, f"{role}:{text}"]))
            for other in ("user", "assistant"):
                if (new := follow(key, other)) is not None:
                    better(after, new, (cost + 1 + extra, audit + "R", [*lines, f"{other}:{text}"]))
        best = after
    cost, audit, lines = min((v for k, v in insert(best).items() if k in ("", "a")), key=lambda v: v[:2])
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows[:-1], rows[1:], strict=True))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def made_up(seed: int) -> dict[int, list[tuple]]:
    rng = random.Random(seed)
    roles = ["user", "assistant", "user", "assistant", "system", None, "tool"]
    out = {}
    for conv in range(300):
        n = rng.choice([1, 2, 3, 5, 8, 40])
        steady = rng.random() < 0.5
        rows = [(t if rng.random() < 0.95 else None, ("user", "assistant")[t % 2] if steady and rng.random() < 0.9 else rng.choice(roles), rng.choice([*TEXTS, f"{t}."])) for t in range(n) if rng.random() < 0.95]
        if rows:
            out[conv] = rows + rng.sample(rows, rng.randint(0, 1))
    # Roles that can't be kept tell a chunk nothing, so its right neighbour decides.
    out[1000] = [(t, "tool", f"{t}.") for t in range(61)]
    out[1001] = [(t, "tool", f"{t}.") for t in range(60)] + [(60, "user", "So?")]
    return out


@pytest.mark.parametrize("chunk_rows", [4096, 4])
def test_reports(spark, chunk_rows):
    convs = made_up(chunk_rows)
    rows = [(c, *r, 1, "x") for c, rows in convs.items() for r in rows]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int, fault string").repartition(3)
    got = {r[0]: tuple(r)[1:] for r in conversation_reports(df, chunk_rows=chunk_rows).collect()}
    assert got == {c: plain_report(rows) for c, rows in convs.items()}


def test_no_rows(spark):
    df = spark.createDataFrame([(None, 1, "user", "Hi.")], "conv_id long, turn long, role string, text string")
    assert conversation_reports(df).collect() == []
