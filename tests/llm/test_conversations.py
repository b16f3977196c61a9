"""Tests for conversation repair against an exhaustive search of edit scripts. All chat turns are synthetic."""

import hashlib
import heapq
import itertools
import random
import re

import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from wakemap.llm.conversations import (
    repair_conversations,
    select_repaired_turns,
    report_repairs,
)
from wakemap.llm.page_stack import SpillableStack
from wakemap.session import configured

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def reference_faults(rows: list[tuple]) -> list[str | None]:
    faults = []
    for i, (_, role, text) in enumerate(rows):
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            faults.append("blank")
        elif (role, text) in [row[1:] for row in rows[:i]]:
            faults.append("duplicate")
        else:
            faults.append(None if non_whitespace[-1] in ".!?" else "truncated")
    return faults


def reference_repair(rows: list[tuple], faults: list) -> tuple[int, str, tuple]:
    """Search edit scripts by cost, then lexicographically, and return the first that yields a valid role sequence."""
    heap = [(0, "", 0, ())]
    while True:
        cost, script, position, repaired = heapq.heappop(heap)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, script, repaired
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        edits = [(3, "I", 0, ((role, ""),)) for role in ("user", "assistant")]
        if position < len(rows):
            (_, original_role, text), penalty = rows[position], 3 * (
                faults[position] == "truncated"
            )
            edits.append((4, "D", 1, ()))
            if faults[position] not in ("blank", "duplicate"):
                edits.append((penalty, "K", 1, ((original_role, text),)))
                edits += [
                    (3 + penalty, "R", 1, ((role, text),))
                    for role in ("user", "assistant")
                ]
        for edit_cost, opcode, consumed, emitted in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    script + opcode,
                    position + consumed,
                    repaired + emitted,
                ),
            )


def reference_report(rows: list[tuple]) -> tuple:
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    faults = reference_faults(rows)
    turns = {turn for turn, *_ in rows} - {None}
    cost, script, repaired = reference_repair(rows, faults)
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            a[1][:1] + b[1][:1] not in ("su", "ua", "au")
            for a, b in itertools.pairwise(rows)
        ),
        cost,
        script,
        hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest(),
    )


def reports(spark, conversations: dict, **options) -> dict:
    turns = spark.createDataFrame(
        [(key, *row) for key, rows in conversations.items() for row in rows],
        TURN_SCHEMA,
    )
    report_rows = report_repairs(repair_conversations(turns, **options)).collect()
    assert len(report_rows) == len(conversations)
    return {row[0]: tuple(row[1:]) for row in report_rows}


def test_short_conversations_get_min_cost_repair_with_lexicographic_tie_break(spark):
    templates = [
        *itertools.product(
            ("system", "user", "assistant", "tool"), ("Turn {}.", "Turn {}")
        ),
        ("user", " "),
    ]
    sequences = (
        sequence
        for length in range(1, 5)
        for sequence in itertools.product(templates, repeat=length)
    )
    conversations = {
        key: [
            (turn, role, text.format(turn))
            for turn, (role, text) in enumerate(sequence)
        ]
        for key, sequence in enumerate(sequences)
    }
    assert reports(spark, conversations) == {
        key: reference_report(rows) for key, rows in conversations.items()
    }


@pytest.mark.parametrize(
    ("batch_rows", "held_bytes"), [(10_000, 1 << 20), (3, 1 << 20), (2, 0)]
)
def test_edge_case_rows_match_reference_across_batch_sizes_and_spill_limits(
    spark, batch_rows, held_bytes
):
    rng = random.Random(1)
    turns = [None, -2, 0, 1, 1, 2, 5, 2**60 + 1]
    roles = [None, "", "system", "user", "user", "assistant", "agent", "ü"]
    texts = [
        None,
        "",
        " \t\x0b",
        "Yes.",
        "Yes.",
        "Why? \n",
        "cut off",
        "日本語。",
        "\xa0",
        "a\nb!",
    ]
    conversations = {
        key: [
            tuple(map(rng.choice, (turns, roles, texts)))
            for _ in range(rng.randint(1, 5))
        ]
        for key in [None, 2**60 + 1, 2**60 + 2, *range(120)]
    }
    with configured(spark, ARROW_BATCH_SIZE_KEY, str(batch_rows)):
        actual = reports(spark, conversations, held_bytes=held_bytes)
    assert actual == {
        key: reference_report(rows) for key, rows in conversations.items()
    }


def test_repair_steps_contain_repaired_conversation(spark):
    rows = [
        ("a", 0, "system", "Be brief."),
        ("a", 1, "assistant", "Hi"),
        ("a", 2, "user", ""),
        ("b", 7, "user", "So?"),
    ]
    turns = spark.createDataFrame(
        rows, "chat string, turn int, role string, text string"
    )
    conflicting_df = turns.withColumns(
        dict.fromkeys(("id", "step", "edit", "kind", "copy", "fault"), F.lit("theirs"))
    )
    steps = repair_conversations(conflicting_df, id_column="chat")
    assert sorted(map(tuple, steps.collect())) == [
        ("a", 0, "Keep", 0, None, 0, "system", "system", "Be brief."),
        ("a", 1, "Insert", 3, None, None, None, "user", ""),
        ("a", 2, "Keep", 3, "truncated", 1, "assistant", "assistant", "Hi"),
        ("a", 3, "Delete", 4, "blank", 2, "user", "user", ""),
        ("b", 0, "Keep", 0, None, 7, "user", "user", "So?"),
        ("b", 1, "Insert", 3, None, None, None, "assistant", ""),
    ]
    assert [
        row.role[0]
        for row in select_repaired_turns(steps, "chat")
        .orderBy("chat", "step")
        .collect()
    ] == list("suaua")


def test_large_conversation_with_long_text_streams_through_spill_files(spark):
    rows = [
        (turn, ("user", "assistant")[turn % 2], f"Turn {turn}.")
        for turn in range(60_000)
    ]
    rows[10] = (10, "user", "long " * 1_000_000 + "text.")
    lines = (
        f"{role}:{'' if turn % 1000 == 501 else text}" for turn, role, text in rows
    )
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    actual = reports(
        spark, {1: [row for row in rows if row[0] % 1000 != 501]}, held_bytes=100_000
    )
    assert actual == {
        1: (60, 0, 0, 0, 60, 180, ("K" * 501 + "I" + "K" * 498) * 60, digest)
    }


def test_stack_spills_above_max_bytes_and_cleans_up_files(tmp_path):
    stack = SpillableStack(tmp_path.as_uri(), max_bytes=20_000)
    for number in range(7):
        stack.push(pd.DataFrame({"number": [number] * 1000}))
    assert len(list(tmp_path.iterdir())) == 6
    assert [page["number"][0] for page in stack.drain()] == [6, 5, 4, 3, 2, 1, 0]
    assert not list(tmp_path.iterdir())


def test_empty_input_plans_one_shuffle_and_returns_no_rows(spark):
    report = report_repairs(
        repair_conversations(spark.createDataFrame([], TURN_SCHEMA))
    )
    assert report._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert report.collect() == []


def test_rejects_out_of_order_steps(spark):
    steps = repair_conversations(
        spark.createDataFrame([(1, 0, "user", "So?")], TURN_SCHEMA)
    )
    with pytest.raises(PythonException, match="in order"):
        report_repairs(steps.sortWithinPartitions(F.desc("step"))).collect()
