"""Format conversations as training segments with loss flags and validate their turn order."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, max_by, when
from pyspark.sql.pandas.types import from_arrow_schema

from ledgermart.llm.batches import prepare_workers, iter_text_slices
from ledgermart.llm.chat_template import INSTRUCT, INVALID, ChatTemplate, TurnOrder
from ledgermart.operators.joins import join_null_safe
from ledgermart.operators.ordering import split_skewed_groups

_TURN_SORT_KEYS = ["turn IS NULL", "turn", "role", "text"]
_SEGMENTS_TYPE = pa.list_(pa.struct({"text": pa.string(), "loss": pa.bool_()}))
_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.string(),
        "position": pa.int64(),
        "role": pa.string(),
        "state": pa.string(),
        "segments": _SEGMENTS_TYPE,
    }
)
_TRANSITIONS_SCHEMA = pa.schema(
    {
        "conv_id": pa.string(),
        "piece": pa.int32(),
        "turns": pa.int64(),
        "ends": pa.list_(pa.string()),
    }
)

# Maps (conv_id, chunk_id) to the start position and state of each chunk of a split conversation.
_ChunkStartStates = dict[tuple[str | None, int], tuple[int, str]]


def format_turns(
    conversations_df: DataFrame, template: ChatTemplate = INSTRUCT
) -> DataFrame:
    """Format each row (``conv_id``, ``turn``, ``role``, ``text``) of ``conversations``; other columns are ignored.

    The result has one row per turn: ``conv_id``, ``position`` from 0, ``role``, the ``state`` of the template's
    state machine after it, and ``segments`` of ``text`` and ``loss``. No turn is dropped: from the first one out
    of order, the state is ``invalid``. A null role or text is empty, null turn numbers come last, ties go by
    role and text, repeated rows are separate turns, and rows without an id form one conversation.

    Turns stream through their task. A conversation too long for one task is cut into pieces. Each piece first
    reports where it would take the machine from every state, which tells the state that the next one starts in.
    """
    prepare_workers(conversations_df.sparkSession)
    turns_df = conversations_df.selectExpr(
        "string(conv_id) AS conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    chunked_df = split_skewed_groups(turns_df, ["conv_id"], _TURN_SORT_KEYS)
    start_states = _collect_chunk_start_states(chunked_df, template.order)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key = position = state = None
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                rows = []
                for conv_id, chunk_id, role, text in zip(
                    *batch[row_slice].to_pydict().values()
                ):
                    if (conv_id, chunk_id) != current_key:
                        current_key = conv_id, chunk_id
                        position, state = start_states.get(
                            current_key, (0, template.order.start)
                        )
                    state = template.order.after(state, role)
                    rows.append(
                        (
                            conv_id,
                            position,
                            role,
                            state,
                            template.segments(role, text, position == 0),
                        )
                    )
                    position += 1
                yield pa.record_batch(list(zip(*rows)), schema=_FORMATTED_SCHEMA)

    sorted_df = _repartition_and_sort(chunked_df).select(
        "conv_id", "piece", "role", "text"
    )
    formatted_df = sorted_df.mapInArrow(
        format_partition, from_arrow_schema(_FORMATTED_SCHEMA)
    )
    return formatted_df.withColumn(
        "conv_id",
        col("conv_id").cast(conversations_df.select("conv_id").schema[0].dataType),
    )


def validate_conversations(
    formatted_df: DataFrame, turn_order: TurnOrder = INSTRUCT.order
) -> DataFrame:
    """Return one validation summary row per conversation in the output of ``format_turns``.

    Each row has ``n_turns``, the position of the ``first_invalid`` turn (null if all are in order), and whether the
    conversation is ``complete``, meaning it ends in an accepting state.
    """
    return formatted_df.groupBy("conv_id").agg(
        count("*").alias("n_turns"),
        F.min(when(col("state") == INVALID, col("position"))).alias("first_invalid"),
        max_by(col("state").isin(*turn_order.complete), "position").alias("complete"),
    )


def _repartition_and_sort(chunked_df: DataFrame) -> DataFrame:
    return chunked_df.repartition("conv_id", "piece").sortWithinPartitions(
        "conv_id", "piece", *map(expr, _TURN_SORT_KEYS)
    )


def _collect_chunk_start_states(
    chunked_df: DataFrame, turn_order: TurnOrder
) -> _ChunkStartStates:
    """Return the start position and state for each chunk of the split conversations.

    Collecting to the driver is safe because these total at most four chunks per shuffle partition.
    """
    states = list(turn_order.transitions)

    def compute_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (conv_id, chunk_id), turns in groupby(rows, lambda row: row[:2]):
            num_turns, end_states = 0, states
            for _, _, role in turns:
                num_turns, end_states = num_turns + 1, [
                    turn_order.after(state, role) for state in end_states
                ]
            yield pa.record_batch(
                [[conv_id], [chunk_id], [num_turns], [end_states]],
                schema=_TRANSITIONS_SCHEMA,
            )

    skewed_df = join_null_safe(
        chunked_df,
        broadcast(chunked_df.where("piece > 0").select("conv_id").distinct()),
        ["conv_id"],
    )
    transitions_df = (
        _repartition_and_sort(skewed_df)
        .select("conv_id", "piece", "role")
        .mapInArrow(compute_transitions, from_arrow_schema(_TRANSITIONS_SCHEMA))
    )
    start_states, latest_states = {}, {}
    for conv_id, chunk_id, num_turns, end_states in sorted(
        transitions_df.collect(), key=lambda row: row.piece
    ):
        position, state = start_states[conv_id, chunk_id] = latest_states.get(
            conv_id, (0, turn_order.start)
        )
        latest_states[conv_id] = position + num_turns, dict(
            zip(states, end_states)
        ).get(state, INVALID)
    return start_states
