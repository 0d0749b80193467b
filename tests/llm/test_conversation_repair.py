"""Conversation repair against a plain search over single turns.  All conversations are made up."""

import hashlib
import random
from functools import lru_cache

import pytest

from hearth.llm import conversation_repair
from hearth.llm.conversation_repair import repair_digests, repaired

TURNS = "conv_id long, turn long, role string, text string, last string"


def plain(rows):
    """The figures of one conversation, found turn by turn with the edits as text."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""))
    turns = [(r or "", t or "") for _, r, t in rows]
    faults = []
    for i, (role, text) in enumerate(turns):
        words = text.strip(" \t\n\v\f\r")
        faults.append("b" if not words else "d" if (role, text) in turns[:i] else "" if words[-1] in ".!?" else "t")

    @lru_cache(None)
    def best(i, done, inserted=0):
        """Cheapest (cost, edits, roles and texts) from turn i on, given the initials written so far."""
        found = []
        if i == len(turns) and done in ("", "a"):
            found.append((0, "", ()))
        expected = "a" if done == "u" else "u"
        name = {"a": "assistant", "u": "user"}[expected]

        def add(cost, edit, rest, line=None):
            if rest:
                found.append((cost + rest[0], edit + rest[1], ((line,) if line is not None else ()) + rest[2]))

        if inserted < 3:
            add(2, "I", best(i, expected, inserted + 1), f"{name}:")
        if i < len(turns):
            (role, text), fault = turns[i], faults[i]
            add(3, "D", best(i + 1, done))
            if fault not in ("b", "d"):
                extra = fault == "t"
                if role[:1] == expected or (role[:1] == "s" and done == ""):
                    add(extra, "K", best(i + 1, role[0]), f"{role}:{text}")
                add(2 + extra, "R", best(i + 1, expected), f"{name}:{text}")
        return min(found, default=None)

    cost, audit, lines = best(0, "")
    numbers = {r[0] for r in rows if r[0] is not None}
    initials = [r[:1] for r, _ in turns]
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *(faults.count(f) for f in "bdt"),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("stretch", [1, 3, 1000])
def test_repair_equals_the_plain_search(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    rng = random.Random(stretch)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None, "unknown"]
    texts = ["Hello.", "Well?", "Broken off", " \n", "", None, "Yes! ", "So it goes.", "One more.", "Another.", "And"]
    rows = [(conv, rng.choice([None, *range(12)]), rng.choice(roles), rng.choice(texts), "x") for conv in range(150) for _ in range(rng.randint(1, 14))]
    rows += [(None, i, "user", f"Turn {i}.", "x") for i in range(5)]
    rows += [(1000, i, "user" if i % 60 < 40 else "assistant", f"Turn {i % 90}.", "x") for i in range(180)]
    wanted = {conv: plain([r[1:4] for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}
    found = {r[0]: tuple(r[1:]) for r in repair_digests(repaired(spark.createDataFrame(rows, TURNS).repartition(7))).collect()}
    assert found == wanted


def test_long_runs_use_few_tables():
    conversation_repair.power.cache_clear()
    assert conversation_repair.run_costs("u", 1_000_000, conversation_repair.END)[0] == 1_000_000  # every second one gets the other role
    assert conversation_repair.power.cache_info().currsize <= 20


def test_no_turns(spark):
    assert repair_digests(repaired(spark.createDataFrame([], TURNS))).collect() == []
