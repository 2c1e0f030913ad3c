"""Conversation repair against a plain search over all edits; all chat turns are made up for the test."""

import hashlib
import heapq
import itertools
import re

import pytest

from shoplens.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string"
SOUND = re.compile(r"(s?(ua)+)?")


def best_plan(roles, faults):
    """Least (cost, letters) of all edits whose roles form a sound conversation, cheapest first."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, letters, at, out = heapq.heappop(heap)
        if at == len(roles) and SOUND.fullmatch(out):
            return cost, letters
        if (letters, out) in seen:
            continue
        seen.add((letters, out))
        for role in "ua":
            if len(out) < 2 * len(roles) + 2:
                heapq.heappush(heap, (cost + 3, letters + "I", at, out + role))
        if at < len(roles):
            heapq.heappush(heap, (cost + 4, letters + "D", at + 1, out))
            if faults[at] in "t-":
                extra = 3 * (faults[at] == "t")
                heapq.heappush(heap, (cost + extra, letters + "K", at + 1, out + roles[at]))
                for role in "ua":
                    heapq.heappush(heap, (cost + 3 + extra, letters + "R", at + 1, out + role))


@pytest.mark.parametrize("length", range(4))
def test_edits_equal_a_search_over_all_plans(length):
    for rows in itertools.product(["u-", "a-", "s-", "x-", "ut", "at", "ub"], repeat=length):
        roles, faults = "".join(r[0] for r in rows), "".join(r[1] for r in rows)
        cost, edits, _ = cr.cheapest_edits(roles, faults)
        assert (cost, "".join(edits)) == (best_plan(roles, faults) if rows else (0, "")), rows


def test_long_runs_cost_what_their_edits_add_up_to():
    for roles in ("u" * 1001, "a" * 64 + "u" * 999, "s" * 50 + "ua" * 20):
        cost, edits, turns = cr.cheapest_edits(roles, "-" * len(roles))
        assert cost == sum({"D": 4, "I": 3, "R": 3, "K": 0}[e] for e in "".join(edits))
        assert SOUND.fullmatch("".join(turns).replace("-", ""))


def repaired(spark, rows):
    report, lines = cr.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    texts = {}
    for r in sorted(lines.collect(), key=lambda r: (r.at, r.step)):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    digests = {r.conv_id: r.sha256 for r in cr.conversation_digests(lines).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in texts.items()}
    return {r.conv_id: tuple(r)[1:] for r in report.collect()}, texts


def test_faults_gaps_and_repaired_lines(spark):
    report, texts = repaired(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 4, "assistant", "Well"),
        (2, None, "user", None), (2, 3, None, "Who?"),
        (3, 5, "assistant", "Yes.\n "), (3, 2, "user", "\t\r"),
        (None, 1, "user", "Lost!"), (None, 2, "assistant", "Found!")])
    assert report == {
        1: (2, 0, 1, 1, 1, 7, "KKDK"), 2: (0, 1, 0, 0, 1, 8, "DD"), 3: (2, 1, 0, 0, 0, 7, "DIK"),
        None: (0, 0, 0, 0, 0, 0, "KK")}
    assert texts == {1: ["system:Be kind.", "user:Hi.", "assistant:Well"], 3: ["user:", "assistant:Yes.\n "],
                     None: ["user:Lost!", "assistant:Found!"]}


def test_one_long_conversation_beside_short_ones(spark):
    many = 3 * 2 ** cr.BLOCK_BITS
    report, texts = repaired(spark, [(7, i, "user" if i % 2 else "assistant", f"{i}.") for i in range(many)]
                             + [(i, 0, "user", "One.") for i in range(8, 40)])
    assert (report[7][5], report[7][6][:3], len(texts[7])) == (6, "IKK", many + 2)
    assert texts[7][:3] == ["user:", "assistant:0.", "user:1."] and texts[9] == ["user:One.", "assistant:"]


def test_an_empty_table_stays_empty(spark):
    assert repaired(spark, []) == ({}, {})
