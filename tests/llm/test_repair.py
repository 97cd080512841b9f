"""Repaired conversations against a search over all edits.  All turns are made up for the test."""

import random
from functools import cache

from keyedlog.llm import repair

SCHEMA = "conv_id long, turn int, role string, text string, key long, audit string"


def all_edits(turns):
    """The least (cost, initials) over every sequence of edits, with at most two inserts in a row."""

    @cache
    def best(at, state, inserted):
        options = []
        if at == len(turns) and state in "-a":
            options.append((0, ""))
        following = {"-": "u", "s": "u", "u": "a", "a": "u"}[state]

        def add(cost, letter, rest):
            if rest:
                options.append((cost + rest[0], letter + rest[1]))

        if inserted < 2:
            add(2, "I", best(at, following, inserted + 1))
        if at < len(turns):
            role, fault = turns[at]
            add(3, "D", best(at + 1, state, 0))
            if fault != "gone":
                extra = fault == "cut"
                add(2 + extra, "R", best(at + 1, following, 0))
                if role == following or (role == "s" and state == "-"):
                    add(extra, "K", best(at + 1, role, 0))
        return min(options, default=None)

    return best(0, "-", 0)


def code(role, fault):
    return repair.GONE if fault == "gone" else repair.TURNS.index((role, int(fault == "cut")))


def test_equals_a_search_over_all_edits():
    rng = random.Random(2)
    for _ in range(4000):
        turns = [(rng.choice("suuaa-"), rng.choice(["", "", "cut", "gone"])) for _ in range(rng.randrange(13))]
        assert repair.cheapest_edits(bytes(code(*t) for t in turns)) == all_edits(tuple(turns)), turns


def one(spark, rows):
    return repair.repair(spark.createDataFrame([(1, *r, 0, "") for r in rows], SCHEMA)).collect()[0]


def test_faults_and_repaired_turns(spark):
    rows = [(0, "system", "Be brief."), (1, "user", "How far is it?"), (1, "user", "How far is it?"),
            (4, "assistant", "Nine miles, but the road"), (5, "assistant", " \t"), (6, "user", "Thanks!")]
    row = one(spark, rows)
    assert row.asDict(recursive=True) == {
        "conv_id": 1, "gaps": 2, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 2, "cost": 9,
        "audit": "KKDKDKI", "repaired": [
            {"role": "system", "text": "Be brief."}, {"role": "user", "text": "How far is it?"},
            {"role": "assistant", "text": "Nine miles, but the road"}, {"role": "user", "text": "Thanks!"},
            {"role": "assistant", "text": ""}]}


def test_nulls_and_unknown_roles(spark):
    row = one(spark, [(None, None, "Hello."), (None, "tool", None), (3, "assistant", "Hi.")])
    assert (row.gaps, row.blank, row.cost, row.audit) == (0, 1, 5, "RDK")
    assert [r.role for r in row.repaired] == ["user", "assistant"]


def test_long_conversations_and_no_rows(spark):
    rows = [(n, ("user", "assistant")[n % 2], f"Turn {n}.") for n in range(25_000)]
    row = one(spark, rows)
    assert (row.cost, row.audit, len(row.repaired)) == (0, "K" * 25_000, 25_000)
    assert repair.repair(spark.createDataFrame([], SCHEMA)).collect() == []
