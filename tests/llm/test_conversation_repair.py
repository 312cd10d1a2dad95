"""Repair of conversations against a plain search over all edits. The chat turns are made up for the tests."""

import hashlib
import random
import re
from collections import defaultdict
from functools import lru_cache

import pytest

from featurelab.llm import conversation_repair

ROLES = ["system", "user", "assistant", "tool", None]
TEXTS = ["Hello.", "Why?", "Yes!", "Cut off", "Ends in blanks. \n", "", " \t", None, "漢字。", " "]


def _cheapest(turns):
    """(cost, audit, lines) of the cheapest edits, by trying all with up to two insertions in a row."""

    @lru_cache(None)
    def best(k, tail, inserted=0):
        """``tail`` is the first letter of the last role so far, if there is one."""
        wanted, name = ("a", "assistant") if tail == "u" else ("u", "user")
        options = [(0, "", ())] if k == len(turns) and tail in ("", "a") else []

        def add(paid, letter, line, rest):
            options.append((paid + rest[0], letter + rest[1], (*line, *rest[2])))

        if inserted < 2:
            add(5, "I", [f"{name}:"], best(k, wanted, inserted + 1))
        if k < len(turns):
            role, text, fault = turns[k]
            add(2, "D", [], best(k + 1, tail))
            if fault not in ("blank", "duplicate"):
                paid = 5 * (fault == "truncated")
                add(paid + 1, "R", [f"{name}:{text}"], best(k + 1, wanted))
                if role[:1] == wanted or (role[:1] == "s" and tail == ""):
                    add(paid, "K", [f"{role}:{text}"], best(k + 1, role[0]))
        return min(options, default=(10**6, "", ()))

    cost, audit, lines = best(0, "")
    assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))
    return cost, audit, lines


def _expected(rows):
    """Faults of turns in order, then the cheapest edits."""
    turns, seen, numbers = [], set(), [n for n, _, _ in rows if n is not None]
    for _, role, text in rows:
        role, text = role or "", text or ""
        solid = re.sub(r"[\x20\x09-\x0D]+", "", text)
        fault = "blank" if not solid else "duplicate" if (role, text) in seen else "truncated" if solid[-1] not in ".!?" else None
        seen.add((role, text))
        turns.append((role, text, fault))
    illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, lines = _cheapest(turns)
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults = [sum(turn[2] == fault for turn in turns) for fault in ("blank", "duplicate", "truncated")]
    return (gaps, *faults, illegal, cost, audit), hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("segment", [1, 4, conversation_repair.SEGMENT])
def test_repairs_are_the_cheapest_and_first_by_letters(spark, segment):
    r = random.Random(segment)
    logs = defaultdict(list)
    for c in range(150):
        start = r.choice([None, 0, 3])
        for k in range(r.randint(1, 9)):
            role = r.choice(ROLES) if r.random() < 0.5 else ("user", "assistant")[k % 2]
            text = r.choice(TEXTS) if r.random() < 0.5 else f"Turn {k}."
            # At most one turn has no number, and no two share one, so that their order is known.
            logs[c].append((None if start is None and k == 0 else (start or 0) + k + (k > 4), role, text))
    logs[None] = [(1, "user", "Hello."), (2, "assistant", "Yes!")]
    rows = [(c, *turn, "x") for c, turns in logs.items() for turn in turns]
    r.shuffle(rows)
    df = spark.createDataFrame(rows, "conv long, turn long, role string, text string, place string")
    summary, repaired = conversation_repair.repair_conversations(df, "conv", "turn", "role", "text", segment)
    got = {row[0]: tuple(row)[1:] for row in summary.collect()}
    digests = dict(map(tuple, conversation_repair.turn_digests(repaired).collect()))
    assert got.keys() == logs.keys()
    for c, turns in logs.items():
        want, digest = _expected(turns)
        assert got[c] == want, (turns, got[c], want)
        assert digests.get(c, hashlib.sha256(b"").hexdigest()) == digest


def test_turns_with_the_same_number_all_count(spark):
    df = spark.createDataFrame([(1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 2, "assistant", "Yes."), (1, None, "system", "Be kind.")], "c long, t long, r string, x string")
    summary, repaired = conversation_repair.repair_conversations(df, "c", "t", "r", "x")
    row = summary.first()
    assert (row.gaps, row.blank, row.duplicate, row.truncated) == (0, 0, 1, 0) and sorted(row.audit) in (["D", "K", "K", "K"], ["D", "K", "R", "R"])
    assert [r.role for r in repaired.orderBy("place", "part").collect()] == ["system", "user", "assistant"]


def test_an_empty_table_gives_empty_results(spark):
    df = spark.createDataFrame([], "c long, t long, r string, x string")
    summary, repaired = conversation_repair.repair_conversations(df, "c", "t", "r", "x")
    assert summary.collect() == [] and conversation_repair.turn_digests(repaired).collect() == []
