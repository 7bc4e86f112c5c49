"""Repairs against a plain alignment of whole conversations. All turns are made up for these tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from cellar.llm import conversation_repair
from cellar.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id bigint, turn int, role string, text string, place string, position string"


def cheapest(turns):
    """``(cost, audit)`` of ``(initial, fault)`` turns, over every length of the sound string."""
    found = []
    for length in (0, *range(2, len(turns) + 4)):
        target = "s" * (length % 2) + "ua" * (length // 2)
        best = {(0, 0): (0, "")}
        for i in range(len(turns) + 1):
            for j in range(length + 1):
                options = [best[0, 0]] if i == j == 0 else []
                if j and target[j - 1] != "s" and (i, j - 1) in best:
                    options.append((best[i, j - 1][0] + 5, best[i, j - 1][1] + "I"))
                if i and (i - 1, j) in best:
                    options.append((best[i - 1, j][0] + 2, best[i - 1, j][1] + "D"))
                if i and j and turns[i - 1][1] not in ("blank", "duplicate") and (i - 1, j - 1) in best:
                    cost, audit = best[i - 1, j - 1]
                    cost += 5 * (turns[i - 1][1] == "truncated")
                    if turns[i - 1][0] == target[j - 1]:
                        options.append((cost, audit + "K"))
                    elif target[j - 1] != "s":
                        options.append((cost + 1, audit + "R"))
                if options:
                    best[i, j] = min(options)
        if (len(turns), length) in best:
            found.append(best[len(turns), length])
    return min(found)


def plain_repair(rows):
    """The report and the repaired turns of every conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        conversations[conv_id].append(((turn is not None, turn or 0), " " if role is None else role, " " if text is None else text))
    report, repaired = {}, {}
    for conv_id, turns in conversations.items():
        turns.sort()
        faults, seen = [], set()
        for _, role, text in turns:
            end = re.sub(r"[\x20\x09-\x0D]+\Z", "", text)[-1:]
            faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
            seen.add((role, text))
        numbers = {turn for (known, turn), *_ in turns if known}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        initials = [role[:1] for _, role, _ in turns]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, audit = cheapest(list(zip(initials, faults)))
        report[conv_id] = (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit)
        given, lines = iter(turns), []
        size = len(audit) - audit.count("D")
        for edit in audit:
            _, role, text = (None, "", "") if edit == "I" else next(given)
            if edit != "D":
                wanted = ("user", "assistant")[(len(lines) + size) % 2] if edit in "RI" else role
                lines.append((wanted, text))
        repaired[conv_id] = lines
    return report, repaired


def repaired_by_spark(spark, rows):
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    lines = defaultdict(list)
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        assert r.place == len(lines[r.conv_id])
        lines[r.conv_id].append((r.role, r.text))
    return {r.conv_id: tuple(r)[1:] for r in report.collect()}, lines


@pytest.mark.parametrize("block", [1, 3, 64])
def test_equals_a_plain_alignment(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block)
    draw = random.Random(block)
    rows = []
    for conv_id in range(250):
        for turn in range(draw.randrange(1, 12)):
            role = draw.choice(["user", "assistant"] * 4 + ["system", "system", "tool", "", None])
            text = draw.choice(["Yes.", "No!", f"Fact {turn}.", f"Fact {turn}?\n", "Cut of", "", " \t", None])
            rows += [(conv_id, draw.choice([turn, turn, turn, None, 2 * turn]), role, text, "x", None)] * draw.choice([1, 1, 1, 2])
    rows += [(None, 1, "user", "No id.", None, None), (None, 2, "assistant", "Right.", None, None)]
    report, lines = plain_repair(rows)
    found_report, found_lines = repaired_by_spark(spark, rows)
    assert found_report == report
    assert found_lines == {conv_id: turns for conv_id, turns in lines.items() if turns}


def test_a_long_conversation_of_many_blocks(spark):
    draw = random.Random(2)
    rows = [(1, n, draw.choice(["user", "assistant"]), draw.choice([f"Point {n}.", f"Cut {n}", "Again."]), None, None) for n in range(200)]
    report, lines = plain_repair(rows)
    found_report, found_lines = repaired_by_spark(spark, rows)
    assert found_report == report and found_lines == lines


def test_no_conversations(spark):
    assert repaired_by_spark(spark, []) == ({}, {})
