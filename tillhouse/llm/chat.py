"""Format conversations as training text with a loss mask, and validate their turn order."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.chat_template import INSTRUCT_TEMPLATE, ChatTemplate
from tillhouse.llm.tasks import Columns, map_batches

_POSITION_FIELDS = {
    "conv_id": pa.int64(),
    "part": pa.int64(),
    "piece": pa.int32(),
    "is_whole": pa.bool_(),
}
_FORMATTED_SCHEMA = pa.schema(
    {
        **_POSITION_FIELDS,
        "segments": pa.list_(pa.struct({"text": pa.string(), "loss": pa.bool_()})),
        "problems": pa.list_(pa.struct({"turn": pa.int64(), "problem": pa.string()})),
    }
)
_COUNT_FIELDS = dict.fromkeys(
    ("n_turns", "loss_chars", "formatted_chars", "n_problems"), pa.int64()
)
_CONTENT_FIELDS = dict.fromkeys(("turns", "loss"), pa.string())
_PARSED_SCHEMA = pa.schema({**_POSITION_FIELDS, **_COUNT_FIELDS, **_CONTENT_FIELDS})
_DIGEST_SCHEMA = pa.schema({"conv_id": pa.int64(), **_COUNT_FIELDS, **_CONTENT_FIELDS})

_ROWS_PER_SLICE = 64
_NULL_TURN_SENTINEL = (1 << 63) - 1


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch.slice(start, _ROWS_PER_SLICE).to_pylist()


def _map_rows(
    rows: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: pa.Schema
) -> DataFrame:
    """Stream each partition's rows through `func` as dicts."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        results = func(_iter_rows(batches))
        while output_rows := list(islice(results, _ROWS_PER_SLICE)):
            yield {name: [row[name] for row in output_rows] for name in schema.names}

    return map_batches(rows, process_partition, schema)


def _format_part(
    template: ChatTemplate, max_chars: int, rows: Iterable[dict]
) -> Iterator[dict]:
    """Run the state machine over one part. In a multi-part conversation, the first row holds the initial state."""
    state = None
    is_last_part = True
    is_split = False
    previous_turn = None
    piece = {"piece": 0, "segments": [], "problems": []}
    n_chars = 0
    for row in rows:
        if row["is_last_part"] is not None:
            state = row["role"]
            is_last_part = row["is_last_part"]
            is_split = True
            continue
        if n_chars >= max_chars:
            yield {**piece, "is_whole": False}
            piece = {"piece": piece["piece"] + 1, "segments": [], "problems": []}
            n_chars = 0
            is_split = True
        if row["turn"] is None or row["turn"] == previous_turn:
            piece["problems"].append((row["turn"], "turn_number"))
        if not template.allows(state, row["role"]):
            piece["problems"].append((row["turn"], "role_order"))
        segments = template.emit(state, row["role"], row["text"])
        piece["segments"] += segments
        state = row["role"]
        previous_turn = row["turn"]
        n_chars = n_chars + sum(len(text) for text, _ in segments)
    if is_last_part and state not in template.final:
        piece["problems"].append((previous_turn, "unfinished"))
    yield {**piece, "is_whole": not is_split}


def _format_partition(
    template: ChatTemplate, max_chars: int, rows: Iterator[dict]
) -> Iterator[dict]:
    for (conv_id, part), part_rows in groupby(rows, itemgetter("conv_id", "part")):
        for piece in _format_part(template, max_chars, part_rows):
            yield {"conv_id": conv_id, "part": part, **piece}


def _get_initial_states(turns: DataFrame) -> DataFrame:
    """Return the preceding role and a last-part flag for each part of a multi-part conversation."""
    part_window = Window.partitionBy("conv_id").orderBy("part")
    parts_df = turns.groupBy("conv_id", "part").agg(
        F.max(F.struct("turn", "role"))["role"].alias("last_role")
    )
    return parts_df.select(
        "conv_id",
        "part",
        F.lag("last_role").over(part_window).alias("role"),
        F.lead("part").over(part_window).isNull().alias("is_last_part"),
    ).filter("role IS NOT NULL OR NOT is_last_part")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    part_turns: int = 1024,
    max_chars: int = 1 << 20,
) -> DataFrame:
    """Format rows of (conv_id, turn, role, text) in turn order.

    Returns conv_id, part, piece, is_whole, the formatted `text`, its `segments` (text, loss) and any
    validation `problems` (turn, problem): `role_order`, `turn_number` or `unfinished`. Invalid
    conversations are still formatted. Nearly every conversation yields one row, marked `is_whole`.
    Very large ones are split into parts spanning `part_turns` turn numbers and formatted in parallel.
    An output row ends with the turn that reaches `max_chars`. Concatenating the rows in (part, piece)
    order gives the same text as formatting the conversation unsplit.

    A null text or role is treated as an empty string. Turns are not deduplicated: duplicate turn
    numbers are ordered by role and text, and null turn numbers sort last. A null conv_id is treated
    as a regular key. Other columns are ignored, and empty input returns no rows.
    """
    turns = turns.select(
        F.col("conv_id").cast("long"),
        F.coalesce(
            F.expr(f"turn div {part_turns:d}"), F.lit(_NULL_TURN_SENTINEL)
        ).alias("part"),
        F.col("turn").cast("long"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    sorted_df = (
        turns.unionByName(_get_initial_states(turns), allowMissingColumns=True)
        .repartition("conv_id", "part")
        .sortWithinPartitions(
            "conv_id", "part", F.asc_nulls_last("is_last_part"), "turn", "role", "text"
        )
    )
    formatted_df = _map_rows(
        sorted_df, partial(_format_partition, template, max_chars), _FORMATTED_SCHEMA
    )
    return formatted_df.withColumn("text", F.array_join("segments.text", ""))


def _parse_formatted_rows(
    template: ChatTemplate, rows: Iterator[dict]
) -> Iterator[dict]:
    for row in rows:
        turns = [f"{role}\n{text}\n" for role, text in template.parse(row["text"])]
        loss_text = template.unescape(row["loss"])
        counts = {
            "n_turns": len(turns),
            "loss_chars": len(loss_text),
            "formatted_chars": len(row["text"]),
        }
        yield {**row, **counts, "turns": "".join(turns), "loss": loss_text}


def _digest_conversations(rows: Iterator[dict]) -> Iterator[dict]:
    for conv_id, pieces in groupby(rows, itemgetter("conv_id")):
        counts, hashers = dict.fromkeys(_COUNT_FIELDS, 0), {
            name: hashlib.sha256() for name in _CONTENT_FIELDS
        }
        for piece in pieces:
            counts = {name: count + piece[name] for name, count in counts.items()}
            for name, hasher in hashers.items():
                hasher.update(piece[name].encode())
        digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        yield piece if piece["is_whole"] else {"conv_id": conv_id, **counts, **digests}


def audit_chats(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse the output of `format_chats` and compute checksums to verify that formatting was lossless.

    Returns one row per conversation: n_turns, turns_sha256 (over role, newline, text, newline for each
    turn), loss_chars and loss_sha256 (over the unescaped text included in the loss), formatted_chars
    and n_problems. Unsplit conversations are hashed before the shuffle. SHA-256 is sequential, so the
    pieces of a split conversation are streamed in order through a single task.
    """
    loss_text = F.array_join(
        F.filter("segments", lambda segment: segment.loss)["text"], ""
    )
    pieces_df = formatted_df.select(
        *_POSITION_FIELDS,
        "text",
        loss_text.alias("loss"),
        F.size("problems").alias("n_problems"),
    )
    pieces_df = _map_rows(
        pieces_df, partial(_parse_formatted_rows, template), _PARSED_SCHEMA
    ).withColumns(
        {
            name: F.when(F.col("is_whole"), F.sha2(name, 256)).otherwise(F.col(name))
            for name in _CONTENT_FIELDS
        }
    )
    sorted_df = pieces_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part", "piece"
    )
    return _map_rows(sorted_df, _digest_conversations, _DIGEST_SCHEMA).selectExpr(
        "conv_id",
        "n_turns",
        "turns AS turns_sha256",
        "loss_chars",
        "loss AS loss_sha256",
        "formatted_chars",
        "n_problems",
    )
