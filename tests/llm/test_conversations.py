"""Conversation repair against a search over all edits of small made-up conversations."""

import hashlib
import heapq
import random
import re

import pytest

from trendline.llm import conversation_repair as repair

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool"}


def _faults(turns):
    seen, out = set(), []
    for role, text in turns:
        if not re.search(r"[^\x20\x09-\x0D]", text):
            out.append("blank")
        elif (role, text) in seen:
            out.append("duplicate")
        else:
            out.append("ok" if text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def _cheapest(turns):
    """Cost, letters and lines of the best repair, by a search in order of cost and letters."""
    faults = _faults(turns)
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, letters, at, roles, lines = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters, "\n".join(lines)
        if (at, roles[-1:]) in seen or not re.fullmatch("s?(ua)*u?", roles):
            continue
        seen.add((at, roles[-1:]))
        for new in "ua":
            heapq.heappush(queue, (cost + 3, letters + "I", at, roles + new, (*lines, f"{ROLES[new]}:")))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(queue, (cost + 4, letters + "D", at + 1, roles, lines))
            if faults[at] in ("ok", "truncated"):
                more = cost + 3 * (faults[at] == "truncated")
                heapq.heappush(queue, (more, letters + "K", at + 1, roles + role[0], (*lines, f"{role}:{text}")))
                for new in "ua":
                    heapq.heappush(queue, (more + 3, letters + "R", at + 1, roles + new, (*lines, f"{ROLES[new]}:{text}")))


def _expected(rows):
    turns = [(r, t) for _, r, t in rows]
    numbers = [n for n, _, _ in rows if n is not None]
    faults, letters = _faults(turns), "".join(r[0] for r, _ in turns)
    cost, audit, text = _cheapest(turns)
    return (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(letters[i:i + 2] not in ("su", "ua", "au") for i in range(len(letters) - 1)), cost, audit,
            hashlib.sha256(text.encode()).hexdigest())


def _made_up(rng, n):
    texts = ["Yes.", "No!", "Why?", "Because it", "", " \n", "So. ", "Then\t"]
    rows = [(rng.choice([None, *range(9)]), ROLES[rng.choice("suauauat")], rng.choice(texts) + str(rng.choice(["", "", i, f" {i}."])))
            for i in range(n)]
    return sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


@pytest.mark.parametrize("ranges", ["1", "40"])
def test_reports_equal_a_full_search(spark, ranges):
    rng = random.Random(7)
    made = {i: _made_up(rng, rng.randrange(12)) for i in range(150)} | {200: _made_up(rng, 300)}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", ranges)  # a conversation may lie in many ranges
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        turns = spark.createDataFrame([(i, *r) for i, rows in made.items() for r in rows], "conv_id long, turn long, role string, text string")
        ids = spark.createDataFrame([(i,) for i in made], "conv_id long")
        got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(turns, ids).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got == {i: _expected(rows) for i, rows in made.items()}


def test_long_runs_by_powers():
    for count in (1, 2, 7, 1000):
        slow = repair.AT_END
        for _ in range(count):
            slow = repair.times(repair.power(4 * repair.USER, 0), slow)
        assert (repair.before_run(4 * repair.USER, count, repair.AT_END) == slow).all()


def test_conversations_of_odd_rows(spark):
    rows = [(None, 1, "user", "Hi."), (None, None, None, None), (1, None, "user", "Hi."), (1, None, "user", "Hi."), (1, None, "", "x" * 99999)]
    turns = spark.createDataFrame([(*r, 7) for r in rows], "conv_id long, turn long, role string, text string, part int")
    got = {r.conv_id: r for r in repair.repair_report(turns, turns).collect()}
    assert (got[None].blank, got[None].audit, got[1].duplicate, got[1].truncated) == (1, "DKI", 1, 1)
    assert repair.repair(turns).where("edit != 'I'").count() == len(rows)
    assert repair.repair_report(turns.limit(0), turns.limit(0)).count() == 0
