"""Conversation repair against Dijkstra's search, on messages made up for the tests."""

import collections
import hashlib
import heapq
import random

import pytest

from strata.llm import conversations

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def expected_report(rows):
    """Counts of faults and the cheapest edits, the first in ASCII order among equals."""
    seen, faults = set(), []
    for _, role, text in rows:
        shown = text.strip(" \t\n\v\f\r")
        faults.append("b" if not shown else "d" if (role, text) in seen else "" if shown[-1] in ".!?" else "t")
        seen.add((role, text))
    waiting, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, state, out = heapq.heappop(waiting)
        if at == len(rows) and state in ("", "a"):
            break
        if (at, state) in done:
            continue
        done.add((at, state))
        role = "assistant" if state == "u" else "user"
        heapq.heappush(waiting, (cost + 2, edits + "I", at, role[0], out + (role + ":",)))
        if at < len(rows):
            own, text = rows[at][1:]
            heapq.heappush(waiting, (cost + 3, edits + "D", at + 1, state, out))
            if faults[at] in ("", "t"):
                cost += faults[at] == "t"
                heapq.heappush(waiting, (cost + 2, edits + "R", at + 1, role[0], out + (f"{role}:{text}",)))
                if (state, own[:1]) in NEXT:
                    heapq.heappush(waiting, (cost, edits + "K", at + 1, own[0], out + (f"{own}:{text}",)))
    turns = {turn for turn, _, _ in rows if turn is not None}
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, faults.count("b"), faults.count("d"),
            faults.count("t"), illegal, cost, edits, hashlib.sha256("\n".join(out).encode()).hexdigest())


@pytest.mark.parametrize("block_turns", [256, 7, 3])
def test_repair_equals_dijkstra(spark, block_turns):
    draw = random.Random(3)
    rows = [(conv, draw.choice([None, *range(40)]), draw.choice(["user", "assistant", "system", "tool", ""]),
             draw.choice(["a.", "b", "", "c!", "d?", "e", " "]), "x") for conv in range(40) for _ in range(draw.randint(1, 50))]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block string")
    found = {row["conv_id"]: tuple(row)[1:] for row in
             conversations.reports(conversations.repair(table, block_turns)).collect()}
    by_id = collections.defaultdict(list)
    for conv, *message, _ in rows:
        by_id[conv].append(message)
    order = lambda m: (m[0] is not None, m[0] or 0, m[1], m[2])
    assert found == {conv: expected_report(sorted(messages, key=order)) for conv, messages in by_id.items()}


def test_nulls_and_an_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    table = spark.createDataFrame([(None, 1, "user", "Hi."), (None, 900, "assistant", "Yes."), (2, None, None, None)], schema)
    found = {row["conv_id"]: row for row in conversations.reports(conversations.repair(table)).collect()}
    assert (found[None]["audit"], found[None]["gaps"]) == ("KK", 898)
    assert (found[2]["audit"], found[2]["blank"]) == ("D", 1)
    assert conversations.reports(conversations.repair(table.limit(0))).collect() == []
