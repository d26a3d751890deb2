"""Near-duplicate detection using an exact Jaccard similarity join over vertically partitioned n-gram sets.

The global n-gram ordering is partitioned into fragments, which splits every set into segments (Rong et al., 2017).
A pair's overlap is counted independently in each fragment, and the counts are summed.

Candidate pairs come from prefix and positional filtering (Xiao et al., 2008): two similar sets both appear in the
*bucket* of their rarest shared n-gram, where neither is larger than the other's *reach* (maximum partner size). A
bucket with many near duplicates is never expanded into all its pairs. Its members are first compared with its leader.
After that, only pairs still in different connected components are verified, unless the bitmap filter rules them out
(Sandes et al., 2020). All these filters are exact, so no edge that affects the components is missed.
"""

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.text import quoted_col
from starmart.llm.columns import document_key, alias_columns, unused_column_name
from starmart.llm.shingles import BITMAP_WORDS, shingle_sets
from starmart.operators.components import connected_components
from starmart.operators.joins import many_to_many_join, spread_join
from starmart.session import setting_where_unset
from starmart.sources.literals import create_empty_df
from starmart.sources.scratch import materialize, materialize_and_clean_up

# Edges are contracted in blocks of about this size before connected components are computed across blocks.
BLOCK_LINKS = 500_000
# Every step is materialized, so its shuffle files are never read again and can be cleaned up.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_CANDIDATE_PAIR_CONDITION = (
    "component != other.component AND size <= other.reach AND other.size <= reach"
)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    fragments: int = 8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `text_hash`, `n_shingles`, `component_id` and `leads` per row.

    Each text becomes a set of `width`-word shingles, split on ASCII whitespace with A-Z lowercased; a shorter text
    is a single shingle. Rows match if their Jaccard similarity is at least `percent` percent. `component_id` is the
    minimum id in the connected component, and `leads` flags the group's leader. Shingles are compared by 64-bit
    hash. Overlaps are counted in `fragments` vertical partitions.

    A null or blank text has an empty set and matches nothing. Every row is compared on its own full text, even if
    its id is duplicated. Rows with a null id match normally, but can only be the leader if all ids in the group are
    null. If different texts share the minimum id, the one with the smallest hash is the leader. Other columns are
    ignored, and empty input gives an empty result.
    """

    def build_groups() -> DataFrame:
        shingled = shingle_sets(docs, doc_id, text, width, percent, fragments)
        sets = _select_representatives(shingled, "family")
        return _assign_groups(shingled, sets, _find_components(sets, percent))

    with setting_where_unset(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_and_clean_up(build_groups)


def similar_pairs(
    docs: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    fragments: int = 8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the matching pairs behind `near_duplicate_groups`, as `doc_id`, `similar_id` and `similarity`.

    Rows with identical sets are represented by the one with the minimum id, and the others are paired only with it.
    Every match between different sets is listed once, so the output grows with the number of matches. If only the
    groups are needed, `near_duplicate_groups` avoids that cost. Both functions handle edge cases the same way.
    """

    def build_pairs() -> DataFrame:
        shingled = shingle_sets(docs, doc_id, text, width, percent, fragments)
        sets = _select_representatives(shingled, "digest")
        members = _unresolved_members(
            _assign_buckets(sets, percent), _empty_components(sets)
        )
        candidates = _pairs_with_every_leader(members).union(
            _remaining_pairs(members, sets, percent)
        )
        deduped = candidates.selectExpr(
            "least(node, partner) AS node", "greatest(node, partner) AS partner"
        ).distinct()
        links = _similar(deduped, sets, percent)
        for side in ("node", "partner"):
            links = spread_join(
                links,
                sets.selectExpr(f"node AS {side}", f"first_row AS {side}_row"),
                side,
            )
        links = links.selectExpr(
            "least(node_row, partner_row)",
            "greatest(node_row, partner_row)",
            "similarity",
        )
        duplicates = spread_join(
            shingled.select("digest", _leader_sort_key().alias("row")), sets, "digest"
        )
        duplicates = (
            duplicates.where("row != first_row")
            .selectExpr("first_row", "row", "1D AS similarity")
            .distinct()
        )
        return duplicates.union(links).selectExpr(
            "first_row.doc_id", "row.doc_id AS similar_id", "similarity"
        )

    with setting_where_unset(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_and_clean_up(build_pairs)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the leader of each group from `near_duplicate_groups`, preserving all columns.

    Rows with the same id and text are deduplicated to one row. Texts without words are never near duplicates.
    """
    groups = near_duplicate_groups(
        docs, width=width, percent=percent, doc_id=doc_id, text=text
    )
    key_col = unused_column_name(docs)
    keyed = docs.withColumn(
        key_col, F.struct(*alias_columns(document_key(doc_id, text)))
    )
    rank_col = unused_column_name(keyed)
    tiebreaker = F.to_json(
        F.struct(*(quoted_col(name) for name in docs.columns if name != text))
    )
    ranked = keyed.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
    )
    duplicate_keys = (
        groups.where("NOT leads")
        .select(F.struct("doc_id", "text_hash").alias(key_col))
        .distinct()
    )
    return (
        ranked.where(F.col(rank_col) == 1)
        .join(duplicate_keys, key_col, "left_anti")
        .drop(key_col, rank_col)
    )


def _select_representatives(shingled: DataFrame, group_col: str) -> DataFrame:
    """Collapse rows that could match another into one numbered `node` per `group_col` value (digest or family)."""
    set_columns = (
        F.first(name).alias(name)
        for name in ("size", "shared", "segments", "prefix", "bitmap")
    )
    sets = (
        shingled.where("shared > 0")
        .groupBy(group_col)
        .agg(*set_columns, F.min(_leader_sort_key()).alias("first_row"))
    )
    return materialize(sets.withColumn("node", F.monotonically_increasing_id()))


def _leader_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")


def _empty_components(sets: DataFrame) -> DataFrame:
    return create_empty_df(sets.sparkSession, {"node": "long", "component": "long"})


def _find_components(sets: DataFrame, percent: int) -> DataFrame:
    """Return the connected `component` of each `node` that has a match."""
    components = _empty_components(sets)
    members = _unresolved_members(_assign_buckets(sets, percent), components)
    generate_remaining = functools.partial(_remaining_pairs, sets=sets, percent=percent)
    for generate_candidates in (
        _pairs_with_best_leader,
        _pairs_with_every_leader,
        generate_remaining,
    ):
        if members.isEmpty():
            break
        links = materialize(
            _similar(generate_candidates(members), sets, percent).drop("similarity")
        )
        if not links.isEmpty():
            components = _components_from_edges(links.union(components))
            if generate_candidates is not generate_remaining:
                members = _unresolved_members(members, components)
    return components


def _assign_buckets(sets: DataFrame, percent: int) -> DataFrame:
    """Return the sets in each `bucket`, with their `reach`.

    The reach is the maximum size of a matching set whose first shared n-gram is in that bucket. N-grams that occur
    in the prefixes of exactly the same sets are merged into one bucket.
    """
    prefixes = sets.select(
        "node", "size", "shared", F.posexplode("prefix").alias("place", "shingle")
    )
    reach_expr = f"((shared - place) * {100 + percent} - size * {percent}) DIV {percent} AS reach"
    postings = prefixes.selectExpr("shingle", "node", "size", reach_expr)
    buckets = postings.groupBy("shingle").agg(
        F.bit_xor(F.xxhash64("node")).alias("bucket"), F.count("*").alias("sets")
    )
    members = spread_join(postings, buckets.where("sets > 1"), "shingle")
    return materialize(
        members.groupBy("bucket", "node", "size").agg(F.max("reach").alias("reach"))
    )


def _unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members that could still match in buckets spanning several components, with each bucket's leader.

    The leader has the highest reach-to-size ratio, i.e. the smallest share of n-grams that the others lack. If that
    ratio is below 1, no two members can match; otherwise the leader is unchanged while the bucket is unresolved.
    """
    members = spread_join(
        members.select("bucket", "node", "size", "reach"), components, "node", "left"
    )
    members = members.withColumn("component", F.coalesce("component", "node"))
    buckets = members.groupBy("bucket").agg(
        F.expr("min(component) != max(component) AS mixed"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.expr(
            "max(struct(reach / size AS merit, node, size, reach, component)) AS leader"
        ),
    )
    size_filter = F.expr("size <= most_reach AND least_size <= reach")
    unresolved = spread_join(
        members,
        buckets.where("mixed AND leader.merit >= 1"),
        "bucket",
        where=size_filter,
    )
    return materialize(unresolved.select(*members.columns, "leader"))


def _filter_leader_candidates(members: DataFrame) -> DataFrame:
    return members.withColumnRenamed("leader", "other").where(_CANDIDATE_PAIR_CONDITION)


def _pairs_with_best_leader(members: DataFrame) -> DataFrame:
    return (
        _filter_leader_candidates(members)
        .groupBy("node")
        .agg(F.max("other")["node"].alias("partner"))
    )


def _pairs_with_every_leader(members: DataFrame) -> DataFrame:
    return (
        _filter_leader_candidates(members)
        .selectExpr("node", "other.node AS partner")
        .distinct()
    )


def _remaining_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return all candidate pairs of non-leaders that could merge two components.

    Each pair has at least one node outside its bucket's largest component. The bitmap filter uses a lower bound on
    the symmetric difference of two sets: their unshared n-gram counts plus the Hamming distance of their bitmaps.
    """
    members = members.where("node != leader.node").drop("leader")
    sizes = members.groupBy("bucket", "component").count()
    largest = sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    members = spread_join(
        members, sets.selectExpr("node", "size - shared AS unshared", "bitmap"), "node"
    )
    members = materialize(spread_join(members, largest, "bucket"))
    others = members.selectExpr(
        "bucket", "struct(node, size, reach, component, unshared, bitmap) AS other"
    )
    hamming = " + ".join(
        f"bit_count(bitmap[{word}] ^ other.bitmap[{word}])"
        for word in range(BITMAP_WORDS)
    )
    bitmap_filter = f"{100 + percent} * (unshared + other.unshared + {hamming}) <= {100 - percent} * (size + other.size)"
    dedup_filter = "other.component = largest OR node < other.node"
    join_condition = F.expr(
        f"{_CANDIDATE_PAIR_CONDITION} AND ({dedup_filter}) AND {bitmap_filter}"
    )
    pairs = many_to_many_join(
        members.where("component != largest"), others, "bucket", where=join_condition
    )
    return pairs.selectExpr("other.node AS node", "node AS partner").distinct()


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold, summing each pair's overlap across fragments."""
    segments = sets.select(
        "node", "size", F.posexplode("segments").alias("fragment", "segment")
    )
    partner_segments = segments.toDF(
        "partner", "partner_size", "fragment", "partner_segment"
    )
    joined = spread_join(
        spread_join(pairs, segments, "node"), partner_segments, ["partner", "fragment"]
    )
    overlaps = joined.groupBy("node", "partner", "size", "partner_size").agg(
        F.sum(F.size(F.array_intersect("segment", "partner_segment"))).alias("overlap")
    )
    union_size = "(size + partner_size - overlap)"
    matches = overlaps.where(f"100 * overlap >= {percent} * {union_size}")
    return matches.selectExpr(
        "node", "partner", f"overlap / {union_size} AS similarity"
    )


def _components_from_edges(links: DataFrame) -> DataFrame:
    block = F.pmod(
        F.xxhash64("node", "partner"), F.lit(math.ceil(links.count() / BLOCK_LINKS))
    )
    contracted = (
        links.withColumn("block", block)
        .groupBy("block")
        .applyInArrow(_contract_edges, "node long, root long")
    )
    return materialize(connected_components(contracted, "node", "root"))


def _contract_edges(links: pa.Table) -> pa.Table:
    """Replace a block of edges with one edge from each node to the minimum node of its component in that block."""
    edges = np.stack([links["node"].to_numpy(), links["partner"].to_numpy()])
    nodes, edges = np.unique(edges, return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
    return pa.table({"node": nodes, "root": nodes[roots]})


def _assign_groups(
    shingled: DataFrame, sets: DataFrame, components: DataFrame
) -> DataFrame:
    labelled = sets.join(components, "node", "left").selectExpr(
        "family", "first_row", "coalesce(component, node) AS component"
    )
    leaders = labelled.groupBy("component").agg(F.min("first_row").alias("leader"))
    family_leaders = spread_join(labelled, leaders, "component").select(
        "family", "leader"
    )
    grouped = spread_join(
        shingled.select("doc_id", "text_hash", "size", "family"),
        family_leaders,
        "family",
        "left",
    )
    leader = F.coalesce("leader", _leader_sort_key())
    return grouped.select(
        "doc_id",
        "text_hash",
        F.col("size").alias("n_shingles"),
        leader["doc_id"].alias("component_id"),
        (leader == _leader_sort_key()).alias("leads"),
    )
