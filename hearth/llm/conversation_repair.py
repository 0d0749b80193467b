"""The cheapest edits that make conversations well formed.

A well-formed conversation is empty, or an optional system turn followed by user and assistant
turns in pairs.  Turns can be kept, given the other role, deleted or inserted; blank turns and
repeated ones must go, and a turn that breaks off costs extra if it stays.

What an edit may do depends on the turn's role and fault only, so a turn is one of few symbols and
each symbol has a small table of costs from state to state.  Tables are joined by a min-plus
product: a run of equal turns is a power of its table, put together from cached powers of two.
The costs at the ends of all runs are found that way from the last run back; then the choices are
written out run by run from the start.

A conversation of any length is dealt over several tasks in stretches.  Only the last pass, which
writes a conversation's edits in order, follows one conversation at a time, a stretch at once.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.corpus import saved

# Costs of the edits, and of leaving a turn in that breaks off.
KEEP, REROLE, DELETE, INSERT, BROKEN = 0, 2, 3, 2, 1
SPACE, ENDS = " \t\n\v\f\r", (".", "!", "?")
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
# For each, the role that may come next (besides a system turn at the start) and the state after it.
NEXT = (("u", 2), ("u", 2), ("a", 3), ("u", 2))
AFTER_SYSTEM, COMPLETE = 1, (0, 3)
STATES, NEVER = range(4), 1 << 60
# Turns in a stretch.
STRETCH = 1000

PLACED = "conv_id {id}, stretch long, turns array<long>, roles array<string>, texts array<string>, digests array<binary>"
REPAIRED = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
            "last boolean, roles array<string>, texts array<string>")


def options(state: int, symbol: str) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) for a turn, apart from insertions before it.

    A symbol is the turn's role initial, with '!' if the turn breaks off, or 'x' if it must go."""
    found = [("D", DELETE, state)]
    if symbol != "x":
        extra = BROKEN if symbol.endswith("!") else 0
        role, after = NEXT[state]
        if symbol[0] == role:
            found.append(("K", KEEP + extra, after))
        elif state == 0 and symbol[0] == "s":
            found.append(("K", KEEP + extra, AFTER_SYSTEM))
        found.append(("R", REROLE + extra, after))
    return found


def with_insertions(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end by state, if turns may be inserted first."""
    best = list(costs)
    for _ in STATES:
        for s in STATES:
            best[s] = min(best[s], INSERT + best[NEXT[s][1]])
    return tuple(best)


END = with_insertions(tuple(0 if s in COMPLETE else NEVER for s in STATES))


def through(table: tuple, costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs before the turns that ``table`` stands for, given those after them."""
    return tuple(min(a + b for a, b in zip(row, costs)) for row in table)


def joined(first: tuple, second: tuple) -> tuple:
    columns = list(zip(*second))
    return tuple(tuple(min(min(a + b for a, b in zip(row, c)), NEVER) for c in columns) for row in first)


@lru_cache(maxsize=4096)
def power(symbol: str, exponent: int) -> tuple:
    """The cost table of 2 ** exponent turns of one symbol: from each state (row) to each other."""
    if exponent:
        half = power(symbol, exponent - 1)
        return joined(half, half)
    ends = []
    for end in STATES:
        costs = [min([c for _, c, s in options(state, symbol) if s == end], default=NEVER) for state in STATES]
        ends.append(with_insertions(tuple(costs)))
    return tuple(zip(*ends))


def runs(symbols: list[str]) -> list[tuple[str, int]]:
    return [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)]


def run_costs(symbol: str, length: int, costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs before a run of ``length`` equal turns, given those after it."""
    for bit in range(length.bit_length()):
        if length >> bit & 1:
            costs = through(power(symbol, bit), costs)
    return costs


def table_of(symbols: list[str]) -> tuple:
    """The cost table of a whole stretch."""
    table = tuple(tuple(0 if s == t else NEVER for t in STATES) for s in STATES)
    for symbol, length in runs(symbols):
        for bit in range(length.bit_length()):
            if length >> bit & 1:
                table = joined(table, power(symbol, bit))
    return table


def edits(symbols: list[str], state: int, after: tuple[int, ...], last: bool) -> tuple[str, int]:
    """The cheapest edits of a stretch from ``state`` on, and the state they end in.

    ``after`` holds the costs behind the stretch.  Of equally cheap ones, the first by alphabet is
    taken at each step.  Insertions behind the last turn are written if it ends the conversation."""
    ends, parts = [after], runs(symbols)
    for symbol, length in reversed(parts):
        ends.append(run_costs(symbol, length, ends[-1]))
    ends.pop()
    out = []
    for symbol, length in parts:
        costs = [ends.pop()]
        for _ in range(length):
            costs.append(through(power(symbol, 0), costs[-1]))
        own = costs.pop()
        while costs:
            rest = costs[-1]
            choices = [(edit, cost + rest[s], s, True) for edit, cost, s in options(state, symbol)]
            choices.append(("I", INSERT + own[NEXT[state][1]], NEXT[state][1], False))
            edit, _, state, done = min(c for c in choices if c[1] == own[state])
            out.append(edit)
            if done:
                own = costs.pop()
    while last and state not in COMPLETE:
        out.append("I")
        state = NEXT[state][1]
    return "".join(out), state


def rows_of(batches):
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns)) if batch.num_rows else ()


def in_batches(rows, schema: pa.Schema, size: int = 64):
    """``rows`` (tuples) as record batches; a row may hold a whole stretch, so few go together."""
    rows, held = iter(rows), []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema)


def mapped(df: DataFrame, function, columns: str) -> DataFrame:
    """``df`` with each partition's rows passed through ``function``, which yields tuples."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(columns))
    return df.mapInArrow(lambda batches: in_batches(function(rows_of(batches)), schema), columns)


def digest(role: str, text: str) -> bytes:
    return hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()


def stretches(rows):
    """Stretches of the ordered turns of a partition, numbered so that they keep the order."""
    number = TaskContext.get().partitionId() << 32
    for conv, turns in groupby(rows, lambda r: r[0]):
        while own := [t for t, _ in zip(turns, range(STRETCH))]:
            _, at, roles, texts = zip(*own)
            roles, texts = [r or "" for r in roles], [t or "" for t in texts]
            yield conv, number, at, roles, texts, list({digest(r, t) for r, t in zip(roles, texts)})
            number += 1


def faults(roles: list[str], texts: list[str], seen: set[bytes]) -> list[str]:
    """Each turn's fault: 'blank', 'duplicate', 'truncated' or none (''); ``seen`` is added to."""
    found = []
    for role, text in zip(roles, texts):
        end, own = text.rstrip(SPACE), digest(role, text)
        found.append("blank" if not end else "duplicate" if own in seen else "" if end.endswith(ENDS) else "truncated")
        seen.add(own)
    return found


def symbols_of(roles: list[str], found: list[str]) -> list[str]:
    initials = [r[:1] if r[:1] in ("s", "u", "a") else "o" for r in roles]
    return [i if not f else i + "!" if f == "truncated" else "x" for i, f in zip(initials, found)]


def tables(rows):
    for conv, stretch, roles, texts, seen in rows:
        table = table_of(symbols_of(roles, faults(roles, texts, set(seen or ()))))
        yield conv, stretch, seen, [c for row in table for c in row]


def costs_behind(rows):
    """For stretches from the last to the first of each conversation, the costs after each."""
    for _, own in groupby(rows, lambda r: r[0]):
        costs, last = END, True
        for conv, stretch, seen, table in own:
            yield conv, stretch, seen, costs, last
            costs, last = through(tuple(table[4 * s : 4 * s + 4] for s in STATES), costs), False


def repairs(rows):
    for conv, own in groupby(rows, lambda r: r[0]):
        state, before, least, most, different = 0, None, None, None, 0
        for _, turns, roles, texts, seen, after, last in own:
            found = faults(roles, texts, set(seen or ()))
            symbols, start = symbols_of(roles, found), state
            after, last = tuple(after or END), last is None or last
            audit, state = edits(symbols, start, after, last)
            costs = after
            for symbol, length in reversed(runs(symbols)):
                costs = run_costs(symbol, length, costs)
            for turn in turns:
                if turn is not None and turn != most:
                    least, most, different = turn if least is None else least, turn, different + 1
            initials = [r[:1] for r in roles]
            pairs = zip(([before] if before is not None else []) + initials, initials if before is not None else initials[1:])
            before = initials[-1]
            new_roles, new_texts, at, role_state = [], [], 0, start
            for edit in audit:
                if edit == "D":
                    at += 1
                    continue
                role, role_state_after = NEXT[role_state]
                if edit == "K" and roles[at][:1] != role:
                    role_state_after = AFTER_SYSTEM
                new_roles.append(roles[at] if edit == "K" else ROLES[role])
                new_texts.append("" if edit == "I" else texts[at])
                at, role_state = at + (edit != "I"), role_state_after
            yield (conv, most - least + 1 - different if last and different else 0,
                   *(found.count(f) for f in ("blank", "duplicate", "truncated")), sum(a + b not in LEGAL for a, b in pairs),
                   costs[start] - (0 if last else after[state]), audit, last, new_roles, new_texts)


def repaired(turns: DataFrame) -> DataFrame:
    """The repaired conversations of ``turns`` (conv_id, turn, role, text); see REPAIRED for the columns.

    Turns come in order of ``turn``, those without a number first; equal numbers go by role and
    text.  A null role or text counts as empty, and turns without conv_id form one conversation.
    Long conversations come in several rows, in order and in one partition, the last one marked:
    their figures add up, and their turns and edits (K, R, D, I) follow one another.  A text that
    occurred before under the same role is a duplicate."""
    kind = turns.schema["conv_id"].dataType.simpleString()
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")]
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    placed = saved(mapped(rows.repartitionByRange(*order).sortWithinPartitions(*order), stretches, PLACED.format(id=kind)), "turns")

    # A struct matches null ids too.
    placed = placed.withColumn("conv", F.struct("conv_id"))
    several = placed.groupBy("conv").count().filter("count > 1")
    long = placed.join(several, "conv", "left_semi")
    held = long.select("conv", "stretch", F.explode("digests").alias("digest"))
    firsts = held.groupBy("conv", "digest").agg(F.min("stretch").alias("first"))
    seen = held.join(firsts, ["conv", "digest"]).filter("stretch > first").groupBy("stretch").agg(F.collect_list("digest").alias("seen"))
    behind = f"conv_id {kind}, stretch long, seen array<binary>"
    costs = mapped(long.join(seen, "stretch", "left").select("conv_id", "stretch", "roles", "texts", "seen"), tables, behind + ", table array<long>")
    costs = costs.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("stretch"))
    costs = saved(mapped(costs, costs_behind, behind + ", after array<long>, last boolean"), "stretch-costs").drop("conv_id")

    known = placed.join(costs, "stretch", "left").repartition("conv_id").sortWithinPartitions("conv_id", "stretch")
    return mapped(known.select("conv_id", "turns", "roles", "texts", "seen", "after", "last"), repairs, REPAIRED.format(id=kind))


def repair_digests(conversations: DataFrame) -> DataFrame:
    """One row for each conversation that repaired() gives: its figures, all its edits, and the
    digest of its turns, written as 'role:text' on lines of their own."""
    kind = conversations.schema["conv_id"].dataType.simpleString()
    figures = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def summed(rows):
        for conv, own in groupby(rows, lambda r: r[0]):
            totals, audit, text, first = [0] * len(figures), [], hashlib.sha256(), True
            for _, *counts, part, _, roles, texts in own:
                totals = [a + b for a, b in zip(totals, counts)]
                audit.append(part)
                for role, words in zip(roles, texts):
                    text.update(f"{'' if first else chr(10)}{role}:{words}".encode())
                    first = False
            yield conv, *totals, "".join(audit), text.hexdigest()

    return mapped(conversations, summed, f"conv_id {kind}, {', '.join(f'{c} long' for c in figures)}, audit string, repaired_sha256 string")
