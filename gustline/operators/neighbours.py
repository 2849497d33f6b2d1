"""Pairwise correlation of hourly series between turbines at the same site.

To avoid a row per turbine pair, a site's turbines are hashed into blocks and each pair of blocks
forms a tile. A task correlates one tile by matrix multiplication and emits a row per turbine. A
typical site fits in one tile and a very large site spans many. The result is exact in both cases.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from gustline.functions.clock import SECONDS_PER_HOUR, period_index
from gustline.model import HOUR, POWER, SITE, SPEED, TURBINE
from gustline.operators.components import connected_components
from gustline.operators.register import turbines_with_site
from gustline.operators.summaries import hourly_means
from gustline.series import Readings, aggregate_per_turbine
from gustline.sources.scratch import lookup_table, materialize

BLOCK_TURBINES = 256
BLOCK_HOURS = 2048
MIN_COMMON_HOURS = 48


def find_best_reference_turbines(
    readings: Readings,
    register: DataFrame,
    min_hours: int = MIN_COMMON_HOURS,
    block_turbines: int = BLOCK_TURBINES,
) -> DataFrame:
    """For each turbine, find the turbine at the same site with the highest wind speed correlation.

    ``speed_ratio`` scales the reference's speed to estimate this turbine's if its sensor fails.
    """
    correlate = _make_correlation_fn(min_hours)

    def find_best_in_tile(tile: pd.DataFrame) -> pd.DataFrame:
        ids, correlation, overlap, means = correlate(tile)
        turbine_idx = np.flatnonzero(np.isfinite(correlation).any(axis=1))
        ref_idx = correlation[turbine_idx].argmax(axis=1)
        return pd.DataFrame(
            {
                TURBINE: ids[turbine_idx],
                "reference_id": ids[ref_idx],
                "correlation": correlation[turbine_idx, ref_idx],
                "common_hours": overlap[turbine_idx, ref_idx].astype("int64"),
                "speed_ratio": means[turbine_idx, ref_idx]
                / means[ref_idx, turbine_idx],
            }
        )

    candidates = _group_by_block_pair(
        readings, register, SPEED, block_turbines
    ).applyInPandas(
        find_best_in_tile,
        f"{TURBINE} long, reference_id long, correlation double, common_hours long, "
        "speed_ratio double",
    )
    sort_key = F.struct(-F.col("correlation"), "reference_id")
    best = F.min_by(F.struct(*candidates.columns[1:]), sort_key).alias("best")
    return candidates.groupBy(TURBINE).agg(best).select(TURBINE, "best.*")


def correlated_clusters(
    readings: Readings,
    register: DataFrame,
    threshold: float = 0.85,
    min_hours: int = MIN_COMMON_HOURS,
    block_turbines: int = BLOCK_TURBINES,
) -> DataFrame:
    """Group registered turbines into connected components by power correlation above ``threshold``.

    The cluster id is its minimum turbine id. A turbine with no links forms a singleton cluster.
    """
    correlate = _make_correlation_fn(min_hours)

    def cluster_tile(tile: pd.DataFrame) -> pd.DataFrame:
        ids, correlation, _, _ = correlate(tile)
        adjacency = correlation > threshold
        roots, previous = np.arange(len(ids)), None
        while not np.array_equal(roots, previous):
            previous = roots
            roots = roots[np.where(adjacency, roots, roots[:, None]).min(axis=1)]
        nodes = pd.DataFrame(
            {TURBINE: ids, "root": ids[roots], "links": adjacency.sum(axis=1)}
        )
        return nodes[nodes["links"] > 0]

    tiles = _group_by_block_pair(readings, register, POWER, block_turbines)
    tile_clusters = tiles.applyInPandas(
        cluster_tile, f"{TURBINE} long, root long, links long"
    )
    tile_clusters = materialize(tile_clusters, "links")
    clusters = connected_components(tile_clusters.select(TURBINE, "root")).toDF(
        TURBINE, "cluster_id"
    )
    sizes = clusters.groupBy("cluster_id").agg(F.count("*").alias("size"))
    link_counts = tile_clusters.groupBy(TURBINE).agg(F.sum("links").alias("links"))
    clustered = clusters.join(lookup_table(sizes), "cluster_id").join(
        link_counts, TURBINE
    )
    return register.join(clustered, TURBINE, "left").select(
        TURBINE,
        F.coalesce("cluster_id", TURBINE).alias("cluster_id"),
        F.coalesce("size", F.lit(1)).alias("cluster_size"),
        F.zeroifnull("links").alias("link_count"),
    )


def _group_by_block_pair(
    readings: Readings, register: DataFrame, measure: str, block_turbines: int
) -> GroupedData:
    """Collect each turbine's hourly series into one row, then group by site and block pair."""
    hour = F.when(F.col(measure).isNotNull(), period_index(HOUR, SECONDS_PER_HOUR))
    series = aggregate_per_turbine(
        hourly_means(readings, measure),
        [],
        F.collect_list(
            F.when(hour.isNotNull(), F.struct(hour.alias("hour"), measure))
        ).alias("at"),
    )
    series = series.where(F.size("at") > 0).select(
        TURBINE, F.col("at.hour").alias("hours"), F.col(f"at.{measure}").alias("values")
    )

    turbines = turbines_with_site(register).select(TURBINE, SITE)
    block_counts = turbines.groupBy(SITE).agg(
        F.ceil(F.count("*") / block_turbines).alias("blocks")
    )
    block = F.pmod(F.xxhash64(TURBINE), "blocks")
    turbine_blocks = turbines.join(lookup_table(block_counts), SITE).withColumn(
        "block", block
    )
    paired_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    replicated = series.join(turbine_blocks, TURBINE).withColumn(
        "partner", paired_block
    )
    tile_key = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return (
        replicated.withColumns(tile_key)
        .drop("blocks", "partner")
        .groupBy(SITE, "low", "high")
    )


def _make_correlation_fn(
    min_hours: int,
) -> Callable[[pd.DataFrame], tuple[np.ndarray, ...]]:
    """Build the per-tile correlation function as a closure, so it can be serialized to executors.

    The function returns the ids in ascending order and three matrices computed over each pair's
    overlapping hours: the Pearson correlation to six decimal places (``-inf`` if the pair cannot be
    compared in this tile), the number of overlapping hours, and the mean of the row's turbine.
    """

    def correlate(tile: pd.DataFrame) -> tuple[np.ndarray, ...]:
        tile = tile.sort_values(TURBINE)
        hours, col_idx = np.unique(
            np.concatenate(tile["hours"].tolist()), return_inverse=True
        )
        row_idx = np.repeat(np.arange(len(tile)), tile["hours"].map(len))
        turbine_means = tile["values"].map(np.mean).to_numpy()
        centred = np.concatenate(tile["values"].tolist()) - turbine_means[row_idx]

        # Accumulate in time chunks so that matrix size does not grow with the history length.
        overlap, sums, sum_sq, cross_products = np.zeros((4, len(tile), len(tile)))
        chunk_ids, col_idx = np.divmod(col_idx, BLOCK_HOURS)
        for chunk_id in range(chunk_ids.max() + 1):
            in_chunk = chunk_ids == chunk_id
            present, values = np.zeros((2, len(tile), min(len(hours), BLOCK_HOURS)))
            present[row_idx[in_chunk], col_idx[in_chunk]] = 1
            values[row_idx[in_chunk], col_idx[in_chunk]] = centred[in_chunk]
            overlap += present @ present.T
            sums += values @ present.T
            sum_sq += (values * values) @ present.T
            cross_products += values @ values.T
        means = sums / np.maximum(overlap, 1)
        sum_sq_dev = sum_sq - sums * means
        # Variance below this tolerance is floating-point error from a constant series.
        has_variance = sum_sq_dev > 1e-12 * sum_sq + 1e-24 * overlap

        block = tile["block"].to_numpy()
        is_diagonal = tile["low"].iloc[0] == tile["high"].iloc[0]
        pair_mask = (
            ~np.eye(len(tile), dtype=bool) if is_diagonal else block[:, None] != block
        )
        is_comparable = (
            pair_mask & (overlap >= min_hours) & has_variance & has_variance.T
        )
        denominator = np.sqrt(np.where(is_comparable, sum_sq_dev * sum_sq_dev.T, 1))
        pearson = (
            cross_products - sums * sums.T / np.maximum(overlap, 1)
        ) / denominator
        correlation = np.where(is_comparable, pearson.round(6), -np.inf)
        return (
            tile[TURBINE].to_numpy(),
            correlation,
            overlap,
            means + turbine_means[:, None],
        )

    return correlate
