"""Verify similarity join candidates exactly, without materializing candidate pairs.

Candidates are grouped into neighbourhoods: rows of ``pivot``, ``node`` and ``probing``, where each
probing node must be compared with all other nodes that share its pivot. ``nodes`` holds each node's
``text``, size in ``bytes`` and ``first`` id. Neighbourhoods of any size are split into blocks, and
a task processes at most two blocks at a time.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tallyport.llm.frames import Materializer
from tallyport.llm.segments import Similarity
from tallyport.operators.skew import salted_join

# Approximate limits per block, in bytes of text and in number of texts.
BLOCK_BYTES = 2 << 20
BLOCK_TEXTS = 2000

_TILE_KEYS = ["pivot", "grid", "row", "column"]


def find_spanning_edges(
    candidates: DataFrame,
    nodes: DataFrame,
    similarity: Similarity,
    materialize: Materializer,
) -> DataFrame:
    """Return sparse (``node``, ``root``) edges with the same connectivity as all similar pairs.

    The pivot is replicated to each of its blocks. Texts connected to the pivot within their own
    block are already in one component, so only the remaining texts need cross-block comparison.
    """
    candidates = materialize(candidates.join(nodes["node", "bytes"], "node"))
    block_counts = candidates.groupBy("pivot").agg(_blocks(lit(True)).alias("blocks"))
    with_counts = salted_join(candidates, block_counts, ["pivot"], spread_by=["node"])
    is_pivot = col("node") == col("pivot")
    blocks = with_counts.withColumns(
        {"block": _assign_blocks(~is_pivot, "blocks"), "probed": lit(True)}
    )
    within_block = materialize(
        _cluster_within_tiles(blocks, ["pivot", "blocks", "block"], nodes, similarity)
    )

    is_disconnected = col("root") != col("pivot")
    is_probing = col("probing")
    multi_block_candidates = within_block.filter((col("blocks") > 1) & ~is_pivot)
    if multi_block_candidates.filter(is_disconnected).isEmpty():
        return within_block["node", "root"]
    grids = [
        (is_disconnected & is_probing, lit(True)),
        (~is_disconnected & is_probing, is_disconnected & ~is_probing),
    ]
    cross_block = _cluster_within_tiles(
        _build_tiles(multi_block_candidates, grids, nodes, materialize),
        _TILE_KEYS,
        nodes,
        similarity,
    )
    return within_block["node", "root"].union(
        materialize(cross_block["node", "root"].filter("node != root"))
    )


def find_all_edges(
    candidates: DataFrame,
    nodes: DataFrame,
    similarity: Similarity,
    materialize: Materializer,
) -> DataFrame:
    """Return each similar pair once, as ``first`` and ``second`` ids with their ``similarity``."""

    def find_similar_pairs(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        pairs = list(
            similarity.pairs(tile["text"].to_pylist(), tile["probing"].to_pylist())
        )
        pair_type = pa.struct({"lower": "int64", "higher": "int64", "value": "double"})
        lower, higher, scores = pa.array(pairs, pair_type).flatten()
        endpoints = (
            tile[name].take(side)
            for name in ("node", "first")
            for side in (lower, higher)
        )
        return pa.table([*endpoints, scores], schema.names)

    output_exprs = (
        "node",
        "node as other",
        "first",
        "first as second",
        "0D as similarity",
    )
    schema = nodes.selectExpr(*output_exprs).schema.toNullable()
    tiles = _build_tiles(candidates, [(col("probing"), lit(True))], nodes, materialize)
    with_text = tiles.join(nodes["node", "first", "text"], "node")
    pairs = with_text.groupBy(_TILE_KEYS).applyInArrow(find_similar_pairs, schema)
    return pairs.filter("node < other").distinct().drop("node", "other")


def _build_tiles(
    candidates: DataFrame,
    grids: list[tuple[Column, Column]],
    nodes: DataFrame,
    materialize: Materializer,
) -> DataFrame:
    """Build the cross product of blocks for each (probing, probed) condition pair in ``grids``."""
    sides = [
        when(condition, expr(f"struct({grid} as grid, {is_probe_side} as probing)"))
        for grid, conditions in enumerate(grids)
        for is_probe_side, condition in zip((True, False), conditions)
    ]
    exploded = candidates.select(
        "pivot", "node", inline(F.filter(array(*sides), isnotnull))
    )
    exploded = materialize(exploded.join(nodes["node", "bytes"], "node"))
    is_probing = col("probing")
    grid_shapes = exploded.groupBy("pivot", "grid").agg(
        _blocks(is_probing).alias("rows"), _blocks(~is_probing).alias("columns")
    )
    return (
        salted_join(
            exploded, grid_shapes.dropna(), ["pivot", "grid"], spread_by=["node"]
        )
        .withColumn("row", _assign_blocks(is_probing, "rows"))
        .withColumn("column", _assign_blocks(~is_probing, "columns"))
        .withColumn("probed", ~is_probing)
    )


def _blocks(condition: Column) -> Column:
    """Return the number of blocks needed for the texts in a group that satisfy ``condition``."""
    block_fraction = least(col("bytes") / BLOCK_BYTES + 1 / BLOCK_TEXTS, lit(0.5))
    return ceil(
        F.sum(when(condition, (block_fraction * (1 << 20)).cast("long"))) / (1 << 20)
    )


def _assign_blocks(condition: Column, num_blocks_col: str) -> Column:
    """Hash the node to one block if ``condition`` holds; otherwise replicate it to every block."""
    hashed_block = array(pmod(xxhash64("node"), col(num_blocks_col)))
    return explode(
        when(condition, hashed_block).otherwise(
            sequence(lit(0), col(num_blocks_col) - 1)
        )
    )


def _cluster_within_tiles(
    tiles: DataFrame, keys: list[str], nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Label each text with its connected component's ``root`` in the tile, preferring the pivot."""

    def find_roots(tile: pa.Table) -> pa.Table:
        pivot = tile["pivot"][0].as_py()
        columns = (
            tile[name].to_pylist() for name in ("node", "text", "probing", "probed")
        )
        pivot_first = sorted(zip(*columns), key=lambda row: row[0] != pivot)
        node_ids, texts, probing, probed = zip(*pivot_first)
        roots = {}
        for component in similarity.classes(texts, probing, probed):
            roots |= dict.fromkeys(
                (node_ids[i] for i in component), node_ids[min(component)]
            )
        root_ids = pa.array(
            [roots[node] for node in tile["node"].to_pylist()], pa.int64()
        )
        return tile.select([*keys, "node", "probing"]).append_column("root", root_ids)

    schema = tiles.select(*keys, "node", "probing", col("node").alias("root")).schema
    with_text = tiles.select(*keys, "node", "probing", "probed").join(
        nodes["node", "text"], "node"
    )
    return with_text.groupBy(*keys).applyInArrow(find_roots, schema.toNullable())
