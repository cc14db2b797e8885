"""Conversation repair: the cheapest edits that make a damaged conversation well formed.

A well-formed conversation is empty, or has one or more exchanges of a user and
an assistant, after an optional system message.  Messages may be kept, given
another role or deleted, and empty ones inserted.  Iterative-deepening A* looks
for the cheapest edits: a depth-first search tries them in the order of their
initials and gives up beyond a bound on the cost, which then grows by one.  The
first path that succeeds is the cheapest, and the first in ASCII order among
those.  States that failed are remembered with what could still be spent there.

A long conversation is cut into blocks of turns, so no task holds it whole.  A
block's cheapest cost between each pair of states is a small table.  From these
tables follows what each state costs from the end of a block to the end of the
conversation, and with that the blocks are searched on their own.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import if_small, kept

# States: nothing yet, after a system message, after a user's, after an assistant's.
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
FILLED = (2, 2, 3, 2)          # the state after an inserted message or a new role
TO_END = (0, 4, 2, 0)          # the cost of the messages still missing at the end
STATES = range(4)
DELETE, INSERT, CHANGE, LEFT_TRUNCATED = 3, 2, 2, 1
WHITE = "\x20\x09\x0A\x0B\x0C\x0D"
BLOCK_TURNS = 256

# A message's code: "!" if it must go, else its role's initial, in upper case if it is truncated.
MUST_GO = "!"


def _steps(code: str, state: int) -> list[tuple[str, int, int, int]]:
    """Edits of a message in a state, by their initials: initial, cost, messages used up, next state."""
    steps = [("D", DELETE, 1, state), ("I", INSERT, 0, FILLED[state])]
    if code != MUST_GO:
        truncated = LEFT_TRUNCATED if code.isupper() else 0
        if (state, code.lower()) in FOLLOWS:
            steps.append(("K", truncated, 1, FOLLOWS[state, code.lower()]))
        steps.append(("R", CHANGE + truncated, 1, FILLED[state]))
    return steps


STEPS = {code: [_steps(code, state) for state in STATES] for code in "!suaoSUAO"}


def cheapest_edits(codes: str, state: int = 0, ahead: tuple[int, ...] = TO_END) -> tuple[str, int, int]:
    """The edits of a block entered in ``state``, the state they end in, and their cost.

    ``ahead`` is what each state costs from the block's end on; it decides
    between the edits, but isn't part of the cost.
    """
    least = list(itertools.accumulate((DELETE if code == MUST_GO else int(code.isupper()) for code in reversed(codes)),
                                      initial=min(ahead)))[::-1]
    failed: dict[tuple[int, int], int] = {}
    for bound in itertools.count(least[0]):
        waiting = [(0, state, 0, None)]
        while waiting:
            at, now, cost, trail = waiting.pop()
            if at == len(codes):
                if cost + ahead[now] <= bound:
                    edits = []
                    while trail:
                        trail, edit = trail
                        edits.append(edit)
                    return "".join(reversed(edits)), now, cost
                continue
            if failed.get((at, now), -1) >= bound - cost:
                continue
            failed[at, now] = bound - cost
            for edit, more, used, then in reversed(STEPS[codes[at]][now]):
                if cost + more + least[at + used] <= bound:
                    waiting.append((at + used, then, cost + more, (trail, edit)))


def block_costs(codes: str) -> list[float]:
    """The least cost from each state before a block to each state after it, row by row."""
    table = []
    for first in STATES:
        costs = [0.0 if state == first else math.inf for state in STATES]
        for code in codes:
            for state in (0, 1, 3, 2):   # inserted messages lead from state to state
                costs[FILLED[state]] = min(costs[FILLED[state]], costs[state] + INSERT)
            after = [math.inf] * 4
            for state in STATES:
                for _, more, used, then in STEPS[code][state]:
                    if used:
                        after[then] = min(after[then], costs[state] + more)
            costs = after
        table += costs
    return table


def first_faults(roles: list[str], texts: list[str], repeated: list[bool]) -> list[str]:
    """Each message's first fault: blank, duplicate, truncated or none; ``repeated`` tells of earlier blocks."""
    seen, faults = set(), []
    for role, text, before in zip(roles, texts, repeated):
        shown = text.strip(WHITE)
        if not shown:
            faults.append("blank")
        elif before or (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("" if shown[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def message_codes(roles: list[str], faults: list[str]) -> str:
    initials = (role[0] if role[:1] in ("s", "u", "a") else "o" for role in roles)
    return "".join(MUST_GO if fault in ("blank", "duplicate") else initial.upper() if fault else initial
                   for initial, fault in zip(initials, faults))


def edited(roles: list[str], texts: list[str], edits: str, state: int) -> list[dict[str, str]]:
    """The messages after ``edits``, which start in ``state``."""
    messages, source = [], iter(zip(roles, texts))
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(source)
        if edit == "D":
            continue
        state = FOLLOWS[state, role[0]] if edit == "K" else FILLED[state]
        messages.append({"role": role if edit == "K" else ("user" if state == 2 else "assistant"), "text": text})
    return messages


def illegal_steps(initials: str) -> int:
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, itertools.pairwise(initials)))


BLOCK = ["conv_id", "block"]
REPAIRED = ("edits string, cost long, blank long, duplicate long, truncated long, illegal long, first_role string, "
            "last_role string, messages array<struct<role:string,text:string>>")


def _repair(roles: pd.Series, texts: pd.Series, repeated: pd.Series, state: pd.Series, ahead: pd.Series,
            last: pd.Series) -> pd.DataFrame:
    rows = []
    for role, text, before, first, later, ends in zip(roles, texts, repeated, state, ahead, last):
        faults = first_faults(role, text, before)
        edits, then, cost = cheapest_edits(message_codes(role, faults), int(first), tuple(later))
        if ends:
            edits, cost = edits + "I" * (TO_END[then] // INSERT), cost + TO_END[then]
        initials = [name[:1] or " " for name in role]
        rows.append((edits, cost, *[faults.count(kind) for kind in ("blank", "duplicate", "truncated")],
                     illegal_steps(initials), initials[0], initials[-1], edited(role, text, edits, int(first))))
    return pd.DataFrame(rows, columns=[field.split()[0] for field in REPAIRED.split(", ")])


def _block_costs(roles: pd.Series, texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
    codes = [message_codes(*side[:1], first_faults(*side)) for side in zip(roles, texts, repeated)]
    return pd.DataFrame({"codes": codes, "costs": [block_costs(code) for code in codes]})


def _ends(codes: pd.Series, ahead: pd.Series) -> pd.Series:
    """The state that a block's best edits end in, for each state before it."""
    return pd.Series([[cheapest_edits(code, state, tuple(later))[1] for state in STATES]
                      for code, later in zip(codes, ahead)])


def costs_ahead(costs: list[list[float]]) -> list[list[int]]:
    """From the cost tables of a conversation's blocks: what each state costs from each block's end on."""
    ahead = [list(TO_END)]
    for table in reversed(costs[1:]):
        ahead.append([int(min(table[4 * state + then] + ahead[-1][then] for then in STATES)) for state in STATES])
    return ahead[::-1]


def states_before(ends: list[list[int]]) -> list[int]:
    """The state before each block, given where its edits lead from each state."""
    return list(itertools.accumulate(ends[:-1], lambda state, end: int(end[state]), initial=0))


def _along(blocks: DataFrame, column: str, work: Callable[[list], list], name: str, kind: str) -> DataFrame:
    """``blocks`` with a column worked out from ``column`` of all blocks of the conversation, in order."""
    def over(values: pd.Series) -> pd.Series:
        return pd.Series([work(list(value)) for value in values])

    joined = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", column))).alias("all"))
    worked = joined.select("conv_id", F.explode(F.arrays_zip(
        F.col("all.block").alias("block"), F.pandas_udf(over, f"array<{kind}>")(F.col(f"all.{column}")).alias(name))).alias("b"))
    return blocks.join(worked.select(F.col("conv_id").alias("_id"), F.col("b.block").alias("_block"), f"b.{name}"),
                       F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("block") == F.col("_block"))).drop("_id", "_block")


def _blocks(messages: DataFrame) -> DataFrame:
    """A row per block of turns with its messages in order."""
    ordered = F.array_sort(F.collect_list(F.struct("turn", "role", "text", "repeated"))).alias("all")
    return messages.groupBy(*BLOCK).agg(ordered).select(
        *BLOCK, *[F.col(f"all.{name}").alias(name) for name in ("role", "text", "repeated")],
        F.array_min("all.turn").alias("first_turn"), F.array_max("all.turn").alias("last_turn"),
        F.size(F.array_distinct(F.filter("all.turn", lambda turn: turn.isNotNull()))).alias("n_turns"))


def _long_blocks(messages: DataFrame) -> DataFrame:
    """The blocks of conversations with several, each with the state before it and the costs after it."""
    same = ["conv_id", "role", "text"]
    first = messages.groupBy(*same).agg(F.min("block").alias("first"), F.max("block").alias("last")).where("first < last")
    first = first.select(*[F.col(name).alias(f"_{name}") for name in same], "first")
    told = messages.drop("repeated").join(first, F.expr(" AND ".join(f"{name} <=> _{name}" for name in same)), "left")
    blocks = kept(_blocks(told.withColumn("repeated", F.coalesce(F.col("block") > F.col("first"), F.lit(False)))))
    coded = blocks.select(*BLOCK, F.pandas_udf(_block_costs, "codes string, costs array<double>")(
        "role", "text", "repeated").alias("c")).select(*BLOCK, "c.*")
    ahead = kept(_along(coded, "costs", costs_ahead, "ahead", "array<int>"))
    ends = ahead.select(*BLOCK, "ahead", F.pandas_udf(_ends, "array<int>")("codes", "ahead").alias("ends"))
    plan = _along(ends, "ends", states_before, "state", "int")
    final = plan.groupBy("conv_id").agg(F.max("block").alias("final"))
    plan = plan.join(final.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id"))).select(
        F.col("conv_id").alias("_id"), F.col("block").alias("_block"), "state", "ahead",
        (F.col("block") == F.col("final")).alias("last"))
    return blocks.join(plan, F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("block") == F.col("_block"))).drop("_id", "_block")


def repair(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Repaired conversations, a row per block of ``block_turns`` turns.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored.  A conversation's messages are taken by turn (nulls
    first), then role and text.  A null role or text counts as empty.  Blank
    messages and repeats of earlier ones are always deleted.  Returned are the
    initials of the ``edits`` (Delete, Insert, Keep, Rerole), their ``cost``, the
    repaired ``messages``, counts of faults and of illegal steps between roles,
    and the turns covered.  An empty table gives an empty result.
    """
    block = F.coalesce(F.floor(F.col("turn") / block_turns), F.lit(-(1 << 62)))
    messages = conversations.select("conv_id", block.alias("block"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                                    F.coalesce("text", F.lit("")).alias("text"), F.lit(False).alias("repeated"))
    long = kept(messages.groupBy("conv_id").agg((F.min("block") < F.max("block")).alias("long")).where("long")
                .select(F.col("conv_id").alias("_id")))
    is_long = F.col("conv_id").eqNullSafe(F.col("_id"))
    whole = (F.lit(0).alias("state"), F.array(*map(F.lit, TO_END)).alias("ahead"), F.lit(True).alias("last"))
    if long.isEmpty():
        blocks = _blocks(messages).select("*", *whole)
    else:
        long = if_small(long)
        blocks = (_blocks(messages.join(long, is_long, "left_anti")).select("*", *whole)
                  .unionByName(_long_blocks(messages.join(long, is_long, "left_semi"))))
    return blocks.select(*BLOCK, "first_turn", "last_turn", "n_turns",
                         F.pandas_udf(_repair, REPAIRED)("role", "text", "repeated", "state", "ahead", "last").alias("r")).select(
        *BLOCK, "first_turn", "last_turn", "n_turns", "r.*")


COUNTS = ["blank", "duplicate", "truncated", "illegal", "cost"]
REPORT_ROWS = 1000
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation: missing turns, faults, the edits with their cost, and a digest of the result.

    The digest is that of the lines ``role:text``.  Blocks pass through a task in
    order, one after another, so a long conversation isn't held whole.
    """

    def merged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks = (block for batch in batches for block in batch.itertuples())
        columns, rows = [field.split()[0] for field in REPORT.split(", ")], []
        for conv_id, parts in itertools.groupby(blocks, lambda block: None if pd.isna(block.conv_id) else block.conv_id):
            total, turns, known, audit = dict.fromkeys(COUNTS, 0), [], 0, []
            digest, begun, role = hashlib.sha256(), False, ""
            for part in parts:
                for name in COUNTS:
                    total[name] += getattr(part, name)
                total["illegal"] += illegal_steps(role + part.first_role) if role else 0
                role = part.last_role
                audit.append(part.edits)
                known += part.n_turns
                if part.n_turns:
                    turns = [turns[0] if turns else part.first_turn, part.last_turn]
                if part.lines is not None:
                    digest.update(("\n" * begun + part.lines).encode())
                    begun = True
            gaps = int(turns[1] - turns[0]) + 1 - known if turns else 0
            rows.append((conv_id, gaps, *total.values(), "".join(audit), digest.hexdigest()))
            if len(rows) == REPORT_ROWS:
                yield pd.DataFrame(rows, columns=columns).astype({"conv_id": "Int64"})
                rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns).astype({"conv_id": "Int64"})

    lines = F.when(F.size("messages") > 0, F.array_join(
        F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n"))
    return (repaired.withColumn("lines", lines).drop("messages").repartition("conv_id")
            .sortWithinPartitions("conv_id", "block").mapInPandas(merged, REPORT))
