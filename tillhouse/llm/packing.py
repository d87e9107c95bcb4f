"""Pack documents into training sequences using best-fit bin packing over a length histogram.

In best-fit decreasing, pieces of equal length are interchangeable, as are sequences with equal
remaining capacity. The algorithm can therefore run on counts, and the plan size depends only on the
sequence length, not the corpus size. Each piece is then assigned a slot in the plan by its rank
among pieces of the same length.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.tasks import Columns, map_batches
from tillhouse.llm.text import to_binary_array, counts_to_offsets, concat_ranges
from tillhouse.llm.tokens import bulk_tokenizer
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.workspace import materialize

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
        "salt": pa.int64(),
    }
)
_SHARDS_PER_PARTITION = 4


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    eos_id: int,
    special_tokens_as_text: bool = False,
) -> DataFrame:
    """Tokenize each row's `text`, append `eos_id`, and split only documents that exceed `capacity`.

    Returns doc_id, piece, start, length and token_ids (little-endian 32-bit). A split document's first
    piece holds the remainder; the others are full. Null and empty texts yield only the EOS token. Rows
    with a null or duplicate doc_id are kept, so that a mix can repeat documents; `salt` distinguishes
    duplicates within a batch. Other columns are ignored.
    """
    tokenizer_json_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenizer = bulk_tokenizer(tokenizer_json_bc.value, special_tokens_as_text)
        for batch in batches:
            doc_ids = pd.Series(batch["doc_id"].fill_null(0).to_numpy())
            salts = doc_ids.groupby(doc_ids).cumcount().to_numpy()
            row_offset = 0
            for ids, offsets in tokenizer.encode(batch["text"]):
                full_pieces, remainders = np.divmod(
                    np.diff(offsets).astype(np.int64), capacity
                )
                row = np.repeat(np.arange(len(remainders)), full_pieces + 1)
                piece = concat_ranges(np.zeros_like(remainders), full_pieces + 1)
                end = remainders[row] + 1 + piece * capacity
                length = np.minimum(end, capacity)
                ids_with_eos = np.insert(ids, offsets[1:], eos_id).astype(
                    "<u4", copy=False
                )
                yield {
                    "doc_id": batch["doc_id"].take(row_offset + row),
                    "piece": piece,
                    "start": end - length,
                    "length": length,
                    "token_ids": to_binary_array(
                        ids_with_eos, counts_to_offsets(length)
                    ),
                    "salt": salts[row_offset + row],
                }
                row_offset += len(remainders)

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        tokenize_and_split,
        _PIECE_SCHEMA,
    )


class SlotRange(NamedTuple):
    """A rank range of equal-length pieces in consecutive sequences, `per_sequence` each, from `first_offset`."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan a best-fit decreasing packing for `histogram[length]` pieces of each length.

    Sequences with the same layout are tracked as one run. Each length splits at most two runs, and a
    run's remaining capacity at least halves whenever the whole run is filled, so the plan has
    O(capacity * log(capacity)) entries.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Pieces must have from 1 to {capacity} tokens")
    plan = []
    runs = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, first_seq, num_seqs = runs.pop(bisect_left(runs, (length,)))
            per_seq = min(free_space // length, count - rank)
            num_used = min(num_seqs, (count - rank) // per_seq)
            plan.append(
                SlotRange(
                    length,
                    rank,
                    rank + num_used * per_seq,
                    first_seq,
                    per_seq,
                    capacity - free_space,
                )
            )
            rank += num_used * per_seq
            insort(runs, (free_space - per_seq * length, first_seq, num_used))
            if num_used < num_seqs:
                insort(runs, (free_space, first_seq + num_used, num_seqs - num_used))
    return plan


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Assign each piece a 0-based rank within its length. Frequent lengths are sharded to avoid skew."""
    spark = pieces.sparkSession
    shard_rows = max(
        1,
        sum(histogram.values())
        / (_SHARDS_PER_PARTITION * get_shuffle_partitions(spark)),
    )
    shard_counts = pa.table(
        {
            "length": pa.array(list(histogram), pa.int64()),
            "shards": pa.array(
                [math.ceil(count / shard_rows) for count in histogram.values()],
                pa.int64(),
            ),
        }
    )
    sharded = (
        pieces.select(
            "length",
            F.struct("*").alias("row"),
            F.xxhash64("doc_id", "piece", "salt").alias("draw"),
        )
        .join(F.broadcast(spark.createDataFrame(shard_counts)), "length")
        .withColumn("shard", F.pmod("draw", "shards"))
    )
    # Small enough to broadcast: at most one shard per length, plus a few per shuffle partition.
    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    shard_starts = (
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", shard_offset.alias("before"))
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("draw")
    )
    return sharded.join(F.broadcast(shard_starts), ["length", "shard"]).select(
        "row", (F.col("before") + rank_in_shard - 1).alias("rank")
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece from `tokenize_into_pieces` a `sequence_id` and an `offset`, leaving no gaps.

    Other columns are passed through, so drop or hash `token_ids` first if only the layout is needed.
    Pieces of equal length are assigned to slots in a deterministic hash order. Empty input produces
    empty output.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotRange._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(SlotRange._fields, slots.T)))
    )
    join_condition = (F.col("row.length") == F.col("length")) & F.expr(
        "first_rank <= rank AND rank < end_rank"
    )
    return (
        _rank_within_length(pieces, histogram)
        .join(F.broadcast(plan), join_condition)
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
        .drop("salt")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids` and the `pieces` that define attention mask boundaries."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.transform("pieces", lambda piece: piece.dropFields("token_ids")).alias(
                "pieces"
            ),
        )
    )
