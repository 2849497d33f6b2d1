"""Detect and drop near-duplicate documents with BagMinHash.

Texts that share a signature band fall into the same LSH *bucket*. Two of them are *linked* if the
exact weighted Jaccard similarity of their shingle bags meets the threshold. A *cluster* (``class``
in column names) is a connected component of the links. Buckets are not capped in size, and the
following steps avoid enumerating all their pairs:

1. Exact duplicates collapse into one node. Heavily duplicated texts (*hot keys*) later get their
   cluster through a separate small broadcast join, so their rows are never shuffled to one task.
2. Each bucket member is compared only with the bucket's most central member. This connects a group
   of near duplicates of any size with about one comparison per text.
3. A bucket that still spans multiple clusters may contain missed links. A text too far from the
   centre can match another only if both differ from it in similar ways, so candidates are joined
   on their rare shingles. This prunes nearly all non-matching pairs without losing any links.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.errors import UsageError
from gustline.llm.arrays import to_list_array, parent_indices
from gustline.llm.bag_minhash import Bags, band_keys
from gustline.llm.chunks import Columns, doc_id, sanitize_text, with_text_results
from gustline.operators.components import connected_components
from gustline.sources.scratch import lookup_table, materialize

# A text with more copies than this is a hot key, so there is at most one per this many rows.
FLOOD_COPIES = 50_000

# Prevents floating-point rounding from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no band with probability ``(1 - s**band_slots) ** bands``.
    By default this false negative rate is 6e-5 at the threshold and 3e-7 at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_slots) < 1
        ):
            raise UsageError(
                "The threshold must be above 0 and at most 1, and all sizes positive"
            )

    @property
    def least(self) -> float:
        return self.threshold - _TOLERANCE


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``is_duplicate`` for each input row.

    ``class_id`` is the smallest id in the cluster, or null if all its ids are null. A row is a
    duplicate if its id differs from ``class_id``. Case and whitespace are normalized. Null and
    empty texts form one cluster, and a text shorter than a shingle matches only the same words.
    Repeated rows all count towards ``class_size``. Other columns are ignored.
    """
    signatures_df = _compute_signatures(docs, similarity)
    hot_keys_df, regular_keys_df = _build_clusters(docs, signatures_df, similarity)
    clustered_df = signatures_df.join(hot_keys_df, "digest", "left_anti").join(
        regular_keys_df, "digest", "left"
    )
    clustered_df = clustered_df.unionByName(signatures_df.join(hot_keys_df, "digest"))
    class_id = F.when(F.col("class_size").isNull(), F.col("doc_id")).otherwise(
        F.col("class_id")
    )
    return clustered_df.select(
        "doc_id",
        class_id.alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (~class_id.eqNullSafe(F.col("doc_id"))).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster, with all its columns, choosing the smallest non-null id."""
    signatures_df = _compute_signatures(docs, similarity)
    cluster_dfs = _build_clusters(docs, signatures_df, similarity)
    # Only representatives repeated with the same text and id need a shuffle to deduplicate.
    representatives = reduce(_keep_representatives, cluster_dfs, signatures_df).groupBy(
        "digest"
    )
    representatives = representatives.agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("rows")
    )
    ties_df = lookup_table(representatives.where("rows > 1").drop("rows"))

    keyed_df = docs.select(F.struct("*").alias("row"), doc_id(), _text_digest())
    unique_df = reduce(
        _keep_representatives,
        cluster_dfs,
        keyed_df.join(ties_df, "digest", "left_anti"),
    )
    deduplicated_df = (
        keyed_df.join(ties_df, "digest")
        .where("doc_id <=> class_id")
        .dropDuplicates(["digest"])
    )
    return unique_df.select("row.*").union(deduplicated_df.select("row.*"))


def _keep_representatives(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep rows that are not in ``classes`` or match their cluster representative's text and id."""
    is_duplicate = F.expr("digest = member AND NOT (leads AND doc_id <=> class_id)")
    return rows.join(
        classes.withColumnRenamed("digest", "member"), is_duplicate, "left_anti"
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(sanitize_text(), 256)).alias("digest")


def _compute_signatures(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's id, text ``digest``, shingle bag ``size`` and LSH ``buckets``."""
    keyed_df = docs.select(doc_id(), _text_digest(), "text")
    signatures_df = with_text_results(
        keyed_df,
        partial(_compute_chunk_signatures, similarity),
        "size long, buckets array<long>",
    )
    return materialize(signatures_df.drop("text"), "signatures")


def _build_clusters(
    docs: DataFrame, signatures: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Assign a cluster to each ``digest`` that has exact or near duplicates.

    Returns one DataFrame for hot keys and one for all other texts. ``leads`` flags each cluster's
    representative text.
    """
    distinct_df = signatures.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        F.first("size").alias("size"),
        F.first("buckets").alias("buckets"),
    )
    texts_df = materialize(
        distinct_df.withColumn("node", F.monotonically_increasing_id()), "texts"
    )
    members_df = _find_shared_bucket_members(texts_df)
    bags_df = _build_candidate_bags(docs, texts_df, members_df, similarity)

    star_edges_df = _build_star_edges(members_df)
    labels_df = connected_components(_verified(star_edges_df, bags_df, similarity))
    cross_cluster_df = _find_cross_cluster_pairs(
        star_edges_df, labels_df, bags_df, similarity
    )
    labels_df = _merge_clusters(
        labels_df, _verified(cross_cluster_df, bags_df, similarity)
    )

    labelled_df = texts_df.drop("buckets").join(lookup_table(labels_df), "node", "left")
    duplicates_df = labelled_df.where(
        F.col("label").isNotNull() | (F.col("copies") > 1)
    )
    duplicates_df = duplicates_df.withColumn("label", F.coalesce("label", "node"))
    representative = F.min(
        F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "digest", "node")
    )
    cluster_stats_df = duplicates_df.groupBy("label").agg(
        representative["doc_id"].alias("class_id"),
        representative["node"].alias("leader"),
        F.sum("copies").alias("class_size"),
    )
    is_representative = (F.col("node") == F.col("leader")).alias("leads")
    clusters_df = duplicates_df.join(lookup_table(cluster_stats_df), "label")
    is_hot_key = F.col("copies") > FLOOD_COPIES
    return tuple(
        lookup_table(
            clusters_df.where(condition).select(
                "digest", "class_id", "class_size", is_representative
            )
        )
        for condition in (is_hot_key, ~is_hot_key)
    )


def _find_shared_bucket_members(texts: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``size`` and ``centrality`` for members of shared buckets.

    A node's ``centrality`` is the total member count of its shared buckets.
    """
    members_df = texts.select(F.explode("buckets").alias("bucket"), "node", "size")
    shared_buckets_df = lookup_table(
        members_df.groupBy("bucket").count().where(F.col("count") > 1)
    )
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    return materialize(
        members_df.join(shared_buckets_df, "bucket").select(
            "bucket", "node", "size", centrality
        )
    )


def _build_candidate_bags(
    docs: DataFrame, texts: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compute the shingle ``bag`` for each ``node`` in a shared bucket, which skips most texts."""
    candidates_df = texts.join(members.select("node").distinct(), "node")
    candidates_df = lookup_table(
        candidates_df.select("node", "digest", F.col("doc_id").alias("first_id"))
    )
    keyed_df = docs.select(
        doc_id(), _text_digest().alias("own_digest"), sanitize_text()
    )
    same_text = F.col("own_digest") == F.col("digest")
    keyed_df = keyed_df.join(
        candidates_df, same_text & F.col("doc_id").eqNullSafe(F.col("first_id"))
    )
    keyed_df = keyed_df.select("node", "text").dropDuplicates(["node"])
    bags_df = with_text_results(
        keyed_df, partial(_compute_chunk_bags, similarity), "bag array<long>"
    )
    return materialize(bags_df.drop("text"), "bags")


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Pair each bucket member with the most central one as ``other``, excluding self-pairs."""
    hub = F.max(F.struct("centrality", "node", "size"))
    buckets = members.groupBy("bucket")
    hubs_df = buckets.agg(hub["node"].alias("other"), hub["size"].alias("other_size"))
    return members.join(lookup_table(hubs_df), "bucket").where(
        F.col("node") != F.col("other")
    )


def _verified(
    pairs: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct ``node``, ``other`` pairs whose bags meet the similarity threshold."""
    size_cols = ("size", "other_size")
    size_filter = F.least(*size_cols) >= similarity.least * F.greatest(*size_cols)
    pairs = lookup_table(pairs.where(size_filter).select("node", "other").distinct())
    # Nothing downstream needs the second join's partitioning, so Spark can split a hub's skewed
    # partition.
    joined_df = bags.join(pairs, "node").join(
        bags.toDF("other", "other_bag").hint("merge"), "other"
    )
    overlap = F.size(F.array_intersect("bag", "other_bag"))
    total_size = F.size("bag").cast("long") + F.size("other_bag")
    is_similar = overlap * (1 + similarity.least) >= total_size * similarity.least
    return materialize(joined_df.where(is_similar).select("node", "other"), "links")


def _find_cross_cluster_pairs(
    star_edges: DataFrame,
    labels: DataFrame,
    bags: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find candidate pairs that could merge two clusters among members of multi-cluster buckets."""
    members_df = _with_label(star_edges.select("bucket", "node"), lookup_table(labels))
    mixed_buckets_df = (
        members_df.groupBy("bucket").agg(_spans_multiple_clusters()).where("crosses")
    )
    candidates_df = (
        members_df.join(lookup_table(mixed_buckets_df), "bucket")
        .select("node", "label")
        .distinct()
    )
    postings_df = _find_rare_shingles(candidates_df, bags, similarity)

    # Every cross-cluster pair has a node outside the largest cluster containing the shingle. Join
    # that node to the shingle's distinct bag sizes first, then only to nodes of compatible sizes.
    size_groups = postings_df.groupBy("shingle", F.col("size").alias("other_size"))
    size_groups = size_groups.agg(F.max("reach").alias("widest"))
    cluster_counts = postings_df.groupBy("shingle", "label").count().groupBy("shingle")
    size_groups = size_groups.join(
        cluster_counts.agg(F.max_by("label", "count").alias("largest")), "shingle"
    )
    probe_df = postings_df.join(lookup_table(size_groups), "shingle")
    probe_df = probe_df.where(
        "label != largest AND other_size <= reach AND size <= widest"
    )
    other_postings_df = postings_df.toDF(
        "shingle", "other", "other_label", "other_size", "other_reach"
    )
    return other_postings_df.join(
        lookup_table(probe_df), ["shingle", "other_size"]
    ).where(
        "size <= other_reach AND label != other_label AND (other_label = largest OR node < other)"
    )


def _find_rare_shingles(
    nodes: DataFrame, bags: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``shingle`` that could be the rarest one a ``node`` shares with another cluster.

    The overlap is then limited to that shingle and the node's more frequent ones. Bags of sizes
    ``a`` and ``b`` need an overlap of ``(a + b) * t / (1 + t)`` for similarity ``t``, which gives
    an upper bound on the other bag's size, stored as ``reach``. This is positional prefix
    filtering (Xiao et al., 2008).
    """
    shingles_df = bags.join(lookup_table(nodes), "node").withColumn(
        "size", F.size("bag")
    )
    shingles_df = shingles_df.select(
        "node", "label", "size", F.explode("bag").alias("shingle")
    )
    shingle_stats_df = shingles_df.groupBy("shingle").agg(
        _spans_multiple_clusters(), F.count("*").alias("holders")
    )
    cross_cluster_df = shingles_df.join(
        lookup_table(shingle_stats_df.where("crosses").drop("crosses")), "shingle"
    )
    max_overlap = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    )
    prefix_df = cross_cluster_df.withColumn("overlap", max_overlap).where(
        f"overlap >= {similarity.least}D * size"
    )
    max_other_size = F.col("overlap") * (1 + 1 / similarity.least) - F.col("size")
    return materialize(
        prefix_df.select(
            "shingle", "node", "label", "size", max_other_size.alias("reach")
        )
    )


def _spans_multiple_clusters() -> Column:
    return (F.min("label") != F.max("label")).alias("crosses")


def _merge_clusters(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Merge the clusters connected by additional ``links`` and return the updated labels."""
    if links.isEmpty():
        return labels
    return connected_components(links.union(labels.select("node", "label")))


def _with_label(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    return nodes.join(labels, "node", "left").withColumn(
        "label", F.coalesce("label", "node")
    )


def _compute_chunk_signatures(similarity: SimilarityConfig, texts: pa.Array) -> Columns:
    bags = Bags.of(texts, similarity.shingle_words)
    keys = band_keys(
        bags.signatures(similarity.bands * similarity.band_slots), similarity.bands
    )
    row_indices = np.repeat(np.arange(len(texts)), similarity.bands)
    return {
        "size": bags.sizes,
        "buckets": to_list_array(keys.ravel(), row_indices, len(texts)),
    }


def _compute_chunk_bags(similarity: SimilarityConfig, texts: pa.Array) -> Columns:
    bags = Bags.of(texts, similarity.shingle_words)
    return {
        "bag": to_list_array(bags.occurrences(), parent_indices(bags.sizes), len(texts))
    }
