"""Cluster near-duplicate documents with a multi-index Hamming join of MinHash signatures (see `minhash`).

1. Documents with the same shingle set are collapsed into one *node*.
2. Nodes that share a pigeonhole key, directly or transitively, form a *neighbourhood*. Every pair within
   the signature distance falls in the same neighbourhood, and most nodes belong to none.
3. Each task self-joins the nodes of a *tile*, a bucket of complete small neighbourhoods, and returns
   only the links needed to connect the matches. Document pairs are never materialised.

Boilerplate and heavy duplication cause skew: neighbourhoods too large for a tile. These are split into
*circles*, subgroups of nodes that share many keys. A small circle is joined in one tile. A large one is
split into a ring of blocks, each joined with the next, which merges any large group of near duplicates at
linear cost. A node can have further links only if enough of its shingles occur outside the nodes it has
been compared with. The few remaining candidates are joined block against block, skipping comparisons
within their largest cluster.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulewright.llm.common.packets import group_count
from rulewright.llm.common.texts import Results, TextBlock, annotate, quoted_col
from rulewright.llm.dedup.minhash import MinHashScheme
from rulewright.llm.dedup.postings import link_by_shared_keys, count_private_shingles
from rulewright.operators.common.components import (
    linked_components,
    local_connected_components,
)
from rulewright.operators.common.lookup import Lookup, lookup_join
from rulewright.sources.scratch import materialize_to_parquet

# Target size of a block of nodes, measured in shingles plus keys. A tile holds two blocks.
BLOCK_WEIGHT = 400_000

# Nodes that share this fraction of their keys go in the same circle. Affects performance only, never the result.
_CIRCLE_KEY_SHARE = 0.05
_FITS_IN_TILE = "blocks <= 2"
_DOCUMENT_KEY = ["id", "text_hash"]


def near_duplicate_classes(
    docs: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, `n_shingles`, `component_id` (the smallest id in its cluster) and `kept` flag.

    The document with the smallest id in each cluster is kept, with null ids last and ties broken by a hash
    of the text. Rows with the same id and text count as one document and get the same result. A text with
    no words never matches another. Other columns are not returned.
    """
    clusters = _assign_duplicate_classes(docs, scheme, id_col, text_col)
    return clusters.select(
        F.col("id").alias(id_col), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    scheme: MinHashScheme = MinHashScheme(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row, with all input columns, for each document that `near_duplicate_classes` keeps."""
    clusters = _assign_duplicate_classes(docs, scheme, id_col, text_col)
    doc_status = clusters.groupBy(*_DOCUMENT_KEY).agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("copies")
    )
    duplicate_lookup = Lookup(
        doc_status.filter("NOT kept OR copies > 1").drop("copies"),
        _DOCUMENT_KEY,
        counting="kept",
    )
    flagged = duplicate_lookup.attach_to(
        docs.select(
            F.struct("*").alias("row"), *_document_key_columns(id_col, text_col)
        ),
        "left",
    )
    deduplicated = flagged.filter("kept IS NULL")
    if duplicate_lookup.counted:
        deduplicated = deduplicated.unionByName(
            flagged.filter("kept").dropDuplicates(_DOCUMENT_KEY)
        )
    return deduplicated.select("row.*")


def _document_key_columns(id_col: str, text_col: str) -> list[Column]:
    return [
        quoted_col(id_col).alias("id"),
        F.xxhash64(quoted_col(text_col)).alias("text_hash"),
    ]


def _assign_duplicate_classes(
    docs: DataFrame, scheme: MinHashScheme, id_col: str, text_col: str
) -> DataFrame:
    texts = docs.select(
        *_document_key_columns(id_col, text_col), quoted_col(text_col).alias("text")
    )
    signatures = materialize_to_parquet(_compute_signatures(texts, scheme))
    first_doc = F.min(F.struct(F.isnull("id").alias("unnamed"), *_DOCUMENT_KEY)).alias(
        "first"
    )
    by_shingle_set = signatures.filter("n_shingles > 0").groupBy(
        "set_digest", "n_shingles"
    )
    nodes = by_shingle_set.agg(
        first_doc, F.first("signature").alias("signature"), F.count("*").alias("copies")
    )
    # Materialise so that the non-deterministic node ids cannot change on recomputation.
    nodes = materialize_to_parquet(
        nodes.withColumn("node", F.monotonically_increasing_id())
    )

    clustered = nodes.drop("signature").join(
        _find_components(nodes, texts, scheme), "node", "left"
    )
    clustered = materialize_to_parquet(
        _fill_singleton_groups(
            clustered.filter("component IS NOT NULL OR copies > 1"), "component"
        )
    )
    canonical = lookup_join(
        clustered,
        clustered.groupBy("component").agg(F.min("first").alias("keeper")),
        ["component"],
    )
    assignments = lookup_join(
        signatures.drop("signature"),
        canonical.select("set_digest", "keeper"),
        ["set_digest"],
        "left",
    )
    return assignments.selectExpr(
        *_DOCUMENT_KEY,
        "n_shingles",
        "IF(keeper IS NULL, id, keeper.id) AS component_id",
        "keeper IS NULL OR (keeper.id <=> id AND keeper.text_hash = text_hash) AS kept",
    )


def _compute_signatures(texts: DataFrame, scheme: MinHashScheme) -> DataFrame:
    def compute_block_signatures(block: TextBlock) -> Results:
        sets = scheme.shingle(block)
        return {
            "n_shingles": sets.sizes,
            "set_digest": sets.digests(),
            "signature": [*map(bytes, scheme.sign(sets))],
        }

    schema = "n_shingles bigint, set_digest binary, signature binary"
    return annotate(texts, F.col("text"), schema, compute_block_signatures).drop("text")


def _find_components(
    nodes: DataFrame, texts: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Return the connected `component` of every `node` that has a verified link."""
    links = materialize_to_parquet(link_by_shared_keys(nodes, scheme))
    weight = (F.col("n_shingles") + scheme.keys_per_signature).alias("weight")
    members = nodes.select("node", "first.id", "first.text_hash", "n_shingles", weight)
    neighbourhoods = linked_components(links).toDF("node", "neighbourhood")
    members = _with_block_count(members.join(neighbourhoods, "node"), "neighbourhood")
    members = materialize_to_parquet(
        lookup_join(texts, members, _DOCUMENT_KEY)
        .drop(*_DOCUMENT_KEY)
        .dropDuplicates(["node"])
    )
    total_weight, skewed_weight = members.selectExpr(
        "sum(weight)", f"sum(IF({_FITS_IN_TILE}, 0, weight))"
    ).first()
    tiles_expr = _ring_tiles_expr(group_count(members, total_weight or 0, BLOCK_WEIGHT))
    unskewed_nodes = members.filter(_FITS_IN_TILE).withColumn(
        "circle", F.col("neighbourhood")
    )
    if not skewed_weight:
        return linked_components(
            _join_tiles(unskewed_nodes, tiles_expr, "node", scheme)
        )

    subgroups = linked_components(
        links.filter(F.col("keys") >= _CIRCLE_KEY_SHARE * scheme.keys_per_signature)
    )
    skewed_nodes = (
        members.filter(f"NOT {_FITS_IN_TILE}")
        .drop("blocks")
        .join(subgroups.toDF("node", "circle"), "node", "left")
    )
    skewed_nodes = _with_block_count(
        materialize_to_parquet(_fill_singleton_groups(skewed_nodes, "circle")), "circle"
    )
    components = linked_components(
        _join_tiles(
            unskewed_nodes.unionByName(skewed_nodes), tiles_expr, "node", scheme
        )
    )

    with_owner = skewed_nodes.withColumn(
        "owner", F.expr(f"IF({_FITS_IN_TILE}, circle, node)")
    )
    with_counts = skewed_nodes.join(
        count_private_shingles(with_owner, skewed_weight, scheme), "node", "left"
    ).join(components, "node", "left")
    candidates = with_counts.filter(
        f"100 * (n_shingles - coalesce(private, 0)) >= {scheme.percent} * n_shingles"
    )
    return linked_components(
        _join_blocks(
            materialize_to_parquet(_fill_singleton_groups(candidates, "component")),
            scheme,
        ).union(components)
    )


def _fill_singleton_groups(nodes: DataFrame, group_col: str) -> DataFrame:
    return nodes.withColumn(group_col, F.coalesce(group_col, "node"))


def _block_count(condition: str = "true") -> Column:
    return F.expr(
        f"least(ceil(sum(IF({condition}, weight, 0)) / {BLOCK_WEIGHT}), count_if({condition}))"
    )


def _with_block_count(nodes: DataFrame, group_col: str) -> DataFrame:
    """Add a `blocks` column with the block count of each node's group, or 1 if the group fits in a tile."""
    large_groups = (
        nodes.groupBy(group_col)
        .agg(_block_count().alias("blocks"))
        .filter(f"NOT {_FITS_IN_TILE}")
    )
    return lookup_join(nodes, large_groups, [group_col], "left").fillna(1, ["blocks"])


def _ring_tiles_expr(n_shared_tiles: int) -> str:
    """Build the SQL for a node's tile ids: one shared tile, or the two tiles adjacent to its block in a ring."""
    block_expr = "pmod(xxhash64(node), blocks)"
    ring_expr = f"array(xxhash64(circle, {block_expr}), xxhash64(circle, ({block_expr} + 1) % blocks))"
    return f"IF({_FITS_IN_TILE}, array(pmod(xxhash64(circle), {n_shared_tiles})), {ring_expr})"


def _join_blocks(nodes: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Join every pair of blocks in each neighbourhood, unless both are `closed` (hold only its largest component)."""
    component_weights = nodes.groupBy("neighbourhood", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest_components = component_weights.groupBy("neighbourhood").agg(
        F.max_by("component", "weight").alias("largest")
    )
    nodes = lookup_join(nodes, largest_components, ["neighbourhood"])
    block_counts = _block_count("component != largest").alias("open"), _block_count(
        "component = largest"
    ).alias("closed")
    nodes = lookup_join(
        nodes,
        nodes.groupBy("neighbourhood").agg(*block_counts).filter("open > 0"),
        ["neighbourhood"],
    )
    block_expr = "IF(component = largest, open + pmod(xxhash64(node), closed), pmod(xxhash64(node), open))"
    candidate_blocks_expr = (
        "sequence(0L, IF(component = largest, open, open + closed) - 1)"
    )
    # A tile also self-joins each of its blocks, so a block needs its own tile only when it is the sole block.
    paired_blocks_expr = f"IF(open + closed = 1, array(block), array_remove({candidate_blocks_expr}, block))"
    tiles_expr = f"transform({paired_blocks_expr}, other -> xxhash64(neighbourhood, least(block, other), greatest(block, other)))"
    return _join_tiles(
        nodes.withColumn("block", F.expr(block_expr)), tiles_expr, "component", scheme
    )


def _join_tiles(
    nodes: DataFrame, tiles_expr: str, label_col: str, scheme: MinHashScheme
) -> DataFrame:
    """Self-join the nodes in each tile of `tiles_expr` and return links between the clusters in `label_col`."""

    def join_tile(tile: pa.Table) -> pa.Table:
        labels = tile["known"].to_numpy()
        a, b = local_connected_components(
            labels, scheme.link(scheme.shingle(TextBlock.of(tile["text"])), labels)
        )
        return pa.table({"a": a[a != b], "b": b[a != b]})

    tiled = nodes.selectExpr(
        f"explode({tiles_expr}) AS tile", f"{label_col} AS known", "text"
    )
    return tiled.groupBy("tile").applyInArrow(join_tile, "a bigint, b bigint")
