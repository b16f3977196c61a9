"""Repair the structure of conversations so that a chat template can be applied to each of them.

Rows are shuffled once by conversation, sorted by turn, and streamed through Python. No stage needs a whole
conversation in memory: the search carries one integer of state between batches and stores one byte of backpointers
per row, and the rows of a very large conversation are spilled to files until all of them have been read.
"""

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from wakemap.llm import turn_grammar as grammar
from wakemap.llm.columns import null_to_empty
from wakemap.llm.page_stack import SpillableStack
from wakemap.sources import files
from wakemap.sources.scratch import new_folder

FAULT_TYPES = ("blank", "duplicate", "truncated")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
SENTENCE_TERMINATORS = (".", "!", "?")
MAX_BUFFER_BYTES = 64 << 20

_WHITESPACE = " \t\n\v\f\r"
_STEP_SCHEMA = "id string, step long, edit string, cost int, fault string, turn string, was string, role string, text string"
_COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")
_REPORTS_PER_BATCH = 4096
_MAX_LONG = 2**63 - 1


def repair_conversations(
    turns: DataFrame, id_column: str = "conv_id", held_bytes: int = MAX_BUFFER_BYTES
) -> DataFrame:
    """Return each conversation's minimum-cost repair steps, given rows with an id, ``turn``, ``role`` and ``text``.

    A repaired conversation is empty, or has an optional system row followed by user/assistant pairs. Roles are matched
    on their first letter. Each output row has a zero-based ``step``, its ``edit`` and ``cost``, the input row's
    ``fault``, ``turn`` and ``original_role``, and the repaired ``role`` and ``text``:

    * Keep costs 0, and Rerole (to user or assistant) costs 3. Either costs 3 more for a truncated row.
    * Delete costs 4, and is the only option for a blank or duplicate row.
    * Insert costs 3, and adds a user or assistant row with empty text and a null turn, fault and original role.

    A row's fault is the first that applies: ``blank`` if it has no words, ``duplicate`` if an earlier row has the same
    role and text, ``truncated`` unless its last word ends in one of ``SENTENCE_TERMINATORS``. Ties between equal-cost
    repairs go to the lexicographically smallest edit sequence.

    Rows are ordered by turn (nulls first), then role, then text. A null role or text is treated as empty, rows with a
    null id form one conversation, and other columns are dropped. Ids may be numbers or strings. A task buffers at most
    ``held_bytes`` of one conversation in memory. An empty input produces no steps.
    """
    spark = turns.sparkSession
    spill_folder = files.get_qualified_uri(spark, new_folder(spark, "waiting-turns"))

    def repair_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _steps(
            _reverse_conversations(
                _with_backpointers(batches), SpillableStack(spill_folder, held_bytes)
            )
        )

    # Pass numbers as strings, because pandas converts integer columns with nulls to doubles and loses precision.
    df = turns.select(
        F.col(id_column).cast("string"),
        F.col("turn").cast("long"),
        null_to_empty("role"),
        null_to_empty("text"),
    )
    df = df.toDF("id", "turn", "role", "text").repartition("id")
    df = df.withColumn(
        "copy",
        F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("turn")),
    )
    latest_first = df.sortWithinPartitions(
        "id", *map(F.desc, ("turn", "role", "text", "copy"))
    )
    flagged = latest_first.select(
        "id",
        F.col("turn").cast("string"),
        "role",
        "text",
        _detect_fault().alias("fault"),
    )
    steps = flagged.withColumn("kind", _classify_turn()).mapInPandas(
        repair_partition, _STEP_SCHEMA
    )
    casts = {
        "id": F.col("id").cast(turns.select(id_column).schema[0].dataType),
        "turn": F.col("turn").cast("long"),
    }
    return steps.withColumns(casts).withColumnsRenamed(
        {"id": id_column, "was": "original_role"}
    )


def select_repaired_turns(steps: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Select the ``role`` and ``text`` of the repaired conversations. The ``step`` column gives the turn order."""
    return steps.where("edit != 'Delete'").select(id_column, "step", "role", "text")


def report_repairs(steps: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Summarise faults and repairs in one row per conversation, without a shuffle.

    Each row has ``gaps`` (turn numbers missing between the minimum and maximum), a count for each of ``FAULT_TYPES``,
    ``illegal`` (invalid role transitions between adjacent input rows), the total ``cost``, ``audit`` (the initials of
    the edits), and ``repaired_sha256`` over the repaired ``role:text`` lines. The steps must keep the partitioning and
    order of ``repair_conversations``; repartition stored steps by id and sort them within partitions by id and step.
    """
    projected = steps.select(
        id_column,
        "step",
        "edit",
        "cost",
        "fault",
        "turn",
        "original_role",
        "role",
        "text",
    )
    field_types = {
        id_column: to_arrow_type(projected.schema[0].dataType),
        **dict.fromkeys(_COUNT_COLUMNS, pa.int64()),
    }
    schema = pa.schema(
        {**field_types, "audit": pa.string(), "repaired_sha256": pa.string()}
    )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        reports = (
            {id_column: key, **_build_report(group)}
            for key, group in groupby(rows, itemgetter(0))
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), schema)
            for chunk in batched(reports, _REPORTS_PER_BATCH)
        )

    return projected.mapInArrow(summarise_partition, from_arrow_schema(schema))


def _detect_fault() -> Column:
    last_char = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    is_truncated = ~last_char.isin(*SENTENCE_TERMINATORS)
    return (
        F.when(last_char == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(is_truncated, "truncated")
    )


def _classify_turn() -> Column:
    role_index = F.array_position(
        F.lit(list(grammar.ROLE_INITIALS)), F.left("role", F.lit(1))
    )
    kind = 2 * role_index + F.col("fault").isNotNull().cast("int")
    return (
        F.when(F.col("fault").isin("blank", "duplicate"), grammar.FORCED_DELETE)
        .otherwise(kind)
        .cast("byte")
    )


def _with_backpointers(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add ``pointers`` and ``is_last`` (final turn of a conversation) to rows sorted by descending turn."""
    turn_grammar = grammar.TurnGrammar()
    state = 0
    current_id = object()
    for batch in filter(len, batches):
        ids = batch["id"].to_numpy(object, na_value=None)
        is_last = np.concatenate([[ids[0] != current_id], ids[1:] != ids[:-1]])
        pointers, state = turn_grammar.point(
            batch["kind"].tolist(), is_last.tolist(), state
        )
        current_id = ids[-1]
        yield batch.assign(pointers=np.frombuffer(pointers, np.uint8), is_last=is_last)


def _reverse_conversations(
    batches: Iterable[pd.DataFrame], stack: SpillableStack
) -> Iterator[pd.DataFrame]:
    """Yield the rows of complete conversations in reverse order, buffering the incomplete one on ``stack``."""
    for batch in batches:
        split_index = max(np.flatnonzero(batch["is_last"]), default=None)
        if split_index is not None:
            yield batch.iloc[:split_index].iloc[::-1]
            yield from (page.iloc[::-1] for page in stack.drain())
        stack.push(batch.iloc[split_index:])
    yield from (page.iloc[::-1] for page in stack.drain())


def _steps(pages: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Follow the backpointers of rows sorted by ascending turn, and apply the edits."""
    state, step_offset = grammar.START, 0
    for page in filter(len, pages):
        path, state = grammar.follow(
            zip(*(page[name].tolist() for name in ("kind", "pointers", "is_last"))),
            state,
        )
        row_indices, edit, states = np.array(path).T
        is_last = page["is_last"].to_numpy()
        conv_indices = (np.cumsum(is_last) - is_last)[row_indices]
        step = (
            np.arange(len(row_indices))
            - np.searchsorted(conv_indices, conv_indices)
            + step_offset * (conv_indices == 0)
        )
        step_offset = 0 if is_last[-1] else step[-1] + 1
        yield _build_edit_steps(
            page.iloc[row_indices].reset_index(drop=True), edit, states
        ).assign(step=step)


def _build_edit_steps(
    rows: pd.DataFrame, edit: np.ndarray, states: np.ndarray
) -> pd.DataFrame:
    is_insert = edit == grammar.INSERT
    is_retained = np.isin(edit, (grammar.KEEP, grammar.REROLE))
    cost = np.take(grammar.EDIT_COSTS, edit) + grammar.TRUNCATION_COST * (
        is_retained & rows["fault"].notna()
    )
    return pd.DataFrame(
        {
            "id": rows["id"],
            "edit": np.take(grammar.EDITS, edit),
            "cost": cost.astype(np.int32),
            "fault": rows["fault"].mask(is_insert, None),
            "turn": rows["turn"].mask(is_insert, None),
            "was": rows["role"].mask(is_insert, None),
            "role": rows["role"].mask(
                is_insert | (edit == grammar.REROLE),
                np.take(grammar.EXPECTED_ROLES, states),
            ),
            "text": rows["text"].mask(is_insert, ""),
        }
    )


def _build_report(steps: Iterable[tuple]) -> dict:
    counts = Counter()
    audit = bytearray()
    digest = hashlib.sha256()
    prev_turn = prev_initial = None
    separator = ""
    for _, step, edit, cost, fault, turn, original_role, role, text in steps:
        if step != len(audit):
            raise ValueError(
                "the steps of a conversation must lie together and in order"
            )
        audit.append(ord(edit[0]))
        counts["cost"] += cost
        counts[fault] += 1
        if turn is not None:
            counts["gaps"] += 0 if prev_turn is None else max(turn - prev_turn - 1, 0)
            prev_turn = turn
        if edit != "Insert":
            counts["illegal"] += (
                prev_initial is not None
                and prev_initial + original_role[:1] not in VALID_ROLE_TRANSITIONS
            )
            prev_initial = original_role[:1]
        if edit != "Delete":
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
    totals = {name: min(counts[name], _MAX_LONG) for name in _COUNT_COLUMNS}
    return {**totals, "audit": audit.decode(), "repaired_sha256": digest.hexdigest()}
