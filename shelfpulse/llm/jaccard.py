"""An exact Jaccard self-join on word n-grams, computed as a blocked sparse matrix product.

Rows of the incidence matrix are partitioned into blocks of bounded size, with similar rows
co-located. Each tile, the product of two blocks, is computed by one task. Prefix and size filtering
send a row only to tiles where it shares a prefix column with a row of compatible size, so most
tiles are pruned.

Text is split on ASCII whitespace with A-Z lowercased. A text shorter than the shingle size yields
one shingle; a null text or one without words yields none and matches nothing. Rows with a null id
are dropped, ids are deduplicated, other columns are ignored, and empty input gives empty output.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    size,
)

from shelfpulse.llm.incidence import SimilaritySettings, build_incidence_matrix
from shelfpulse.llm.tiles import label_components, find_tile_links
from shelfpulse.operators.components import connected_components
from shelfpulse.operators.joins import lookup_join
from shelfpulse.schemas import BIGINT, struct
from shelfpulse.sinks.scratch import materialize_to_parquet

# Approximate block size limits, in rows or matrix entries, whichever is reached first.
BLOCK_ROWS = 256
BLOCK_ENTRIES = 250_000

_MATRIX_COLUMNS = ["row", "size", "columns", "weights"]


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns each ``doc_id`` with ``n_shingles``, ``component_id`` (the minimum id in its component)
    and ``class_id`` (the minimum id with an identical shingle set).

    Each block is first compared with itself and its leader. Rows connected in that step need no
    further comparison, so the cost of a near-duplicate cluster is linear in its size. Tiles emit
    spanning edges instead of all pairs.
    """
    matrix = build_incidence_matrix(docs, similarity)
    rows = _assign_blocks(matrix.rows, similarity.percent)

    def find_spanning_edges(tile: pa.Table) -> pa.Table:
        left, right = _split_tile(tile)
        i, j, _ = find_tile_links(left, right, similarity.percent)
        labels = np.append(left["label"].to_numpy(), right["label"].to_numpy())
        nodes, codes = np.unique(labels, return_inverse=True)
        roots = label_components(len(nodes), codes[i], codes[left.num_rows + j])
        return pa.table({"row": nodes, "label": nodes[roots]})

    tiles = _build_cross_block_tiles(rows).groupBy("tile")
    edges = tiles.applyInArrow(find_spanning_edges, "row long, label long")
    components = connected_components(
        rows.select("row", "label").union(edges), "row", "label"
    )
    class_components = materialize_to_parquet(components.toDF("class_id", "component"))
    return lookup_join(matrix.members, class_components, ["class_id"], "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component", "class_id").alias("component_id"),
        "class_id",
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    Each pair has ``left`` < ``right``, ``overlap`` and ``jaccard``. Both ids refer to ``class_id``
    in the second DataFrame, which has one row per ``doc_id``. A near-duplicate cluster produces
    quadratically many pairs; ``find_near_duplicate_groups`` avoids enumerating them.
    """
    matrix = build_incidence_matrix(docs, similarity)
    rows = _assign_blocks(matrix.rows, similarity.percent).withColumn(
        "label", col("row")
    )

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        left, right = _split_tile(tile)
        i, j, overlap = find_tile_links(left, right, similarity.percent)
        pair_ids = np.stack([left["row"].to_numpy()[i], right["row"].to_numpy()[j]])
        union = left["size"].to_numpy()[i] + right["size"].to_numpy()[j] - overlap
        pairs = {
            "left": pair_ids.min(axis=0),
            "right": pair_ids.max(axis=0),
            "overlap": overlap,
        }
        return pa.table(pairs | {"jaccard": overlap / union}).filter(
            (i < j) | (left is not right)
        )

    diagonal = rows.select(
        *_MATRIX_COLUMNS, "block", "label", array("block", "block").alias("tile")
    )
    tiles = diagonal.unionByName(_build_cross_block_tiles(rows))
    schema = "left long, right long, overlap long, jaccard double"
    return tiles.groupBy("tile").applyInArrow(find_tile_pairs, schema), matrix.members


def _explode_prefixes(rows: DataFrame, *cols: Column | str) -> DataFrame:
    return rows.select(
        *cols, explode(F.slice("columns", 1, col("prefix"))).alias("column")
    )


def _assign_blocks(rows: DataFrame, percent: int) -> DataFrame:
    """Add each row's ``block``, index within the block (``seat``) and local component ``label``.

    A leader is replicated to each of its blocks, so a cluster split across them gets one label.
    """

    def label_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("resident", "ascending"), ("row", "ascending")])
        i, j, _ = find_tile_links(block, block, percent)
        labels = block["row"].take(label_components(block.num_rows, i, j))
        indexed = block.append_column("seat", [np.arange(block.num_rows)])
        return indexed.append_column("label", labels).filter(block["resident"])

    assigned = rows.join(_compute_placements(rows), "row")
    schema = struct(assigned.schema, seat=BIGINT, label=BIGINT)
    return materialize_to_parquet(
        assigned.groupBy("block").applyInArrow(label_block, schema).drop("resident")
    )


def _compute_placements(rows: DataFrame) -> DataFrame:
    """Group rows by leader and split each group into one or more blocks.

    A row's leader is its candidate match with the highest ``commonness``.
    """
    prefixes = _explode_prefixes(
        rows, "row", "commonness", size("columns").alias("entries")
    )
    column_leaders = prefixes.groupBy("column").agg(
        F.max(F.struct("commonness", "row")).alias("best")
    )
    row_leaders = materialize_to_parquet(
        lookup_join(prefixes, materialize_to_parquet(column_leaders), ["column"])
        .groupBy("row", "entries")
        .agg(F.max("best")["row"].alias("leader"))
    )
    load = greatest(count("*") / BLOCK_ROWS, F.sum("entries") / BLOCK_ENTRIES)
    leaders = materialize_to_parquet(
        row_leaders.groupBy("leader").agg(ceil(load).alias("parts"))
    )
    assignments = lookup_join(
        row_leaders, leaders.filter("parts > 1"), ["leader"], "left"
    ).selectExpr(
        "row",
        "leader",
        "pmod(xxhash64(row), coalesce(parts, 1)) AS part",
        "true AS resident",
    )
    leader_replicas = leaders.selectExpr(
        "leader", "leader", "explode(sequence(0, parts - 1))", "false"
    )
    block = concat_ws("/", "leader", "part")
    return assignments.union(leader_replicas).select(
        "row", block.alias("block"), "resident"
    )


def _build_cross_block_tiles(rows: DataFrame) -> DataFrame:
    """Replicate each row to every cross-block ``tile`` where it may match a different label.

    If two labels in a column differ, at least one is not the column's most frequent label. Using
    only those minority groups on one side of the join avoids self-joining a large cluster with a
    single label. A group's rows are encoded as 64-bit masks (``bench`` is the mask index), so a
    row is not listed once per shared column.
    """
    row_bit = expr("shiftleft(1L, int(seat % 64))")
    with_bits = rows.withColumns({"bench": expr("seat DIV 64"), "bits": row_bit})
    bounds = {
        "smallest": F.min,
        "largest": F.max,
        "least_partner": F.min,
        "largest_partner": F.max,
    }
    bound_aggs = [agg_fn(name).alias(name) for name, agg_fn in bounds.items()]
    with_bounds = with_bits.withColumns(
        {"smallest": col("size"), "largest": col("size")}
    )
    groups = materialize_to_parquet(
        _explode_prefixes(with_bounds, "block", "label", "bench", "bits", *bounds)
        .groupBy("column", "block", "label", "bench")
        .agg(bit_or("bits").alias("bits"), *bound_aggs)
    )
    multi_label_columns = (
        groups.groupBy("column", "label")
        .agg(F.sum(bit_count("bits")).alias("count"))
        .groupBy("column")
        .agg(
            F.max(F.struct("count", "label"))["label"].alias("usual"),
            count("*").alias("kinds"),
        )
        .filter("kinds > 1")
    )
    candidate_groups = (
        lookup_join(groups, materialize_to_parquet(multi_label_columns), ["column"])
        .repartition("column", "block")
        .groupBy("column", "block", expr("label != usual").alias("unusual"), "bench")
        .agg(bit_or("bits").alias("bits"), *bound_aggs)
        .groupBy("column", "block", "unusual")
        .agg(
            collect_list(F.struct("block", "bench", "bits")).alias("benches"),
            *bound_aggs,
        )
    )
    tile_masks = (
        candidate_groups.filter("unusual")
        .alias("a")
        .join(candidate_groups.alias("b"), "column")
        .filter("a.block != b.block AND (NOT b.unusual OR a.block < b.block)")
        .filter("a.least_partner <= b.largest AND a.largest_partner >= b.smallest")
        .filter("b.least_partner <= a.largest AND b.largest_partner >= a.smallest")
        .selectExpr(
            "sort_array(array(a.block, b.block)) AS tile",
            "inline(a.benches || b.benches)",
        )
        .groupBy("tile", "block", "bench")
        .agg(bit_or("bits").alias("wanted"))
    )
    replicated = with_bits.join(tile_masks, ["block", "bench"]).filter(
        "bits & wanted != 0"
    )
    return replicated.select(*_MATRIX_COLUMNS, "block", "label", "tile")


def _split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a tile into its two blocks. For a diagonal tile, return the same table twice."""
    left_block, right_block = tile["tile"][0].as_py()
    if left_block == right_block:
        return tile, tile
    is_left = pc.equal(tile["block"], left_block)
    return tile.filter(is_left), tile.filter(pc.invert(is_left))
