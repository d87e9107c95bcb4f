"""Link similar members within groups of any size, without materializing all pairs."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import TILE_COLUMNS, assign_tiles
from tillhouse.llm.tasks import Columns, map_groups
from tillhouse.operators.keys import join_aggregate
from tillhouse.sources.workspace import materialize

# Returns a boolean matrix indicating which (left, right) item pairs match.
Comparison = Callable[[list[bytes], list[bytes]], np.ndarray]

_LINK_SCHEMA = pa.schema({"id": pa.int64(), "root": pa.int64()})
_BLOCK_LINK_SCHEMA = pa.schema(
    [*_LINK_SCHEMA, ("group", pa.int64()), ("loose", pa.bool_())]
)

BLOCK_ROWS = 64
BLOCK_BYTES = 4 << 20
_ANCHOR_RARITY = 4


def _find_roots(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the minimum id in each id's connected component. Edges (`left`, `right`) index into `ids`."""
    nodes, node_indices = np.unique(ids, return_inverse=True)
    left = node_indices[left]
    right = node_indices[right]
    parent = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        left, right = parent[left], parent[right]
    return nodes[parent[node_indices]]


def _link_block(compare: Comparison, block: pa.RecordBatch) -> Columns:
    ids = block["id"].to_numpy()
    items = block["item"].to_pylist()
    roots = _find_roots(ids, *np.nonzero(compare(items, items)))
    is_loose = np.full(len(ids), block["blocks"][0].as_py() > 1)
    if is_loose[0] and (is_anchor := np.asarray(block["is_anchor"])).any():
        # Compute the core component from the anchors only, so it is the same in every block of the group.
        anchor_items = block["item"].filter(is_anchor).to_pylist()
        anchor_roots = _find_roots(
            ids[is_anchor], *np.nonzero(compare(anchor_items, anchor_items))
        )
        candidates, sizes = np.unique(anchor_roots, return_counts=True)
        is_loose = ~is_anchor & (roots != roots[ids == candidates[sizes.argmax()]])
    emit = is_loose | (roots != ids)
    return {
        "id": ids[emit],
        "root": roots[emit],
        "group": block["group"].to_numpy()[emit],
        "loose": is_loose[emit],
    }


def _link_tile(compare: Comparison, tile: pa.RecordBatch) -> Columns:
    ids = tile["id"].to_numpy()
    is_left = np.asarray(tile["is_left"])
    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(~is_left)
    roots = ids
    if len(left_rows) and len(right_rows):
        left, right = np.nonzero(
            compare(
                *(
                    tile["item"].take(side).to_pylist()
                    for side in (left_rows, right_rows)
                )
            )
        )
        roots = _find_roots(ids, left_rows[left], right_rows[right])
    return {"id": ids[roots != ids], "root": roots[roots != ids]}


def _block_count(row_count: Column, max_rows: int) -> Column:
    """Return the number of blocks needed for `row_count` group members, based on their mean size."""
    estimated_bytes = row_count * (F.col("group_bytes") / F.col("group_rows"))
    return F.least(
        row_count,
        F.greatest(F.ceil(row_count / max_rows), F.ceil(estimated_bytes / BLOCK_BYTES)),
    )


def link_blocks(
    members: DataFrame,
    items: DataFrame,
    compare: Comparison,
    block_rows: int = BLOCK_ROWS,
    is_hub: Column | bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Return sparse edges (id, smaller root) connecting matching group members, and the loose members.

    `members` has group, id, group_rows and group_bytes; `items` has id and a binary item. A large
    group is hash-partitioned into bounded blocks, and its anchors (a small random sample plus rows
    matching `is_hub`) are replicated to every block. Members connected to the largest anchor component
    are therefore connected across blocks too, so a large cluster of near-duplicates takes linear time.
    Only the remaining members, returned as loose members (group, id), can still have missing edges.
    """
    hash_bucket = F.pmod(F.xxhash64("id", "group"), F.col("blocks") * _ANCHOR_RARITY)
    is_anchor = (hash_bucket == 0) | is_hub
    block_ids = F.when(is_anchor, F.sequence(F.lit(0), F.col("blocks") - 1))
    assigned = members.withColumn(
        "blocks", _block_count(F.col("group_rows"), block_rows)
    ).select(
        "id",
        "group",
        "blocks",
        is_anchor.alias("is_anchor"),
        F.explode(block_ids.otherwise(F.array(hash_bucket % F.col("blocks")))).alias(
            "block"
        ),
    )
    edges = map_groups(
        assigned.join(items, "id"),
        ["group", "block"],
        partial(_link_block, compare),
        _BLOCK_LINK_SCHEMA,
    )
    edges = materialize(edges, "block-links")
    return edges.filter("id <> root").select("id", "root"), edges.filter(
        "loose"
    ).select("group", "id")


def link_loose(
    loose: DataFrame,
    members: DataFrame,
    items: DataFrame,
    compare: Comparison,
    tile_rows: int = 1024,
) -> DataFrame:
    """Find edges missed by `link_blocks` by comparing loose members with their group in bounded tiles."""
    if loose.isEmpty():
        return loose.toDF("id", "root").limit(0)
    candidates = join_aggregate(
        members,
        loose.groupBy("group").agg(F.count("*").alias("loose_rows")),
        ["group"],
        "inner",
    )
    block_counts = [
        _block_count(F.col(count_col), tile_rows)
        for count_col in ("loose_rows", "group_rows")
    ]
    assigned = assign_tiles(
        candidates.join(loose, ["group", "id"], "left_semi"), candidates, *block_counts
    )
    tiles = assigned.select("id", "group", *TILE_COLUMNS, "is_left").join(items, "id")
    return map_groups(
        tiles, ["group", *TILE_COLUMNS], partial(_link_tile, compare), _LINK_SCHEMA
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every id has exactly one root and no root is itself a child."""
    endpoints = edges.selectExpr("stack(2, id, true, root, false) AS (node, is_child)")
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.bool_or("is_child").alias("is_child")
    )
    return nodes.filter("is_child AND links > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce edges (id, smaller root) to one per id, pointing to the minimum id in its component.

    In each iteration, an id keeps only the edge to its smallest root, shortened by pointer jumping,
    and its other edges are reassigned to that root. Path lengths roughly halve each time. High-degree
    nodes are only joined and aggregated; their neighbours are never collected.
    """
    edges = materialize(edges.distinct(), "links")
    while not _is_star_forest(edges):
        parents = edges.groupBy("id").agg(F.min("root").alias("parent"))
        joined = join_aggregate(
            join_aggregate(edges, parents, ["id"]),
            parents.toDF("root", "above"),
            ["root"],
        )
        src = F.when(F.col("root") == F.col("parent"), F.col("id")).otherwise(
            F.col("parent")
        )
        dst = F.coalesce("above", "root")
        updated = joined.filter(src != dst).select(
            F.greatest(src, dst).alias("id"), F.least(src, dst).alias("root")
        )
        edges = materialize(updated.distinct(), "links")
    return edges
