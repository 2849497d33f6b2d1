"""Tests that splitting a site into multiple tiles gives the same results as processing it in one task."""

import random

from gustline.operators.components import connected_components
from gustline.operators.neighbours import (
    find_best_reference_turbines,
    correlated_clusters,
)
from gustline.queries.fleet import (
    BEST_REFERENCE_TURBINE_SQL,
    CORRELATED_TURBINE_CLUSTERS_SQL,
)
from gustline.queries.inputs import readings, register
from tests.comparison import assert_same_rows, run_sql


def test_finds_best_reference_turbine_across_tiles(spark, odd_dataset):
    inputs = readings(spark, odd_dataset), register(spark, odd_dataset)
    expected = run_sql(BEST_REFERENCE_TURBINE_SQL, odd_dataset)
    assert_same_rows(find_best_reference_turbines(*inputs, block_turbines=2), expected)


def test_computes_clusters_and_edge_counts_across_tiles(spark, odd_dataset):
    inputs = readings(spark, odd_dataset), register(spark, odd_dataset)
    expected = run_sql(CORRELATED_TURBINE_CLUSTERS_SQL, odd_dataset)
    assert_same_rows(correlated_clusters(*inputs, block_turbines=2), expected)


def test_connected_components_labels_long_chains_with_min_node_id(spark):
    ascending = list(range(40))
    shuffled = random.Random(2).sample(range(100, 160), 60)
    edges = [edge for chain in (ascending, shuffled) for edge in zip(chain, chain[1:])]
    labels_df = connected_components(
        spark.createDataFrame([*edges, (500, 500)], "a long, b long")
    )
    expected = dict.fromkeys(ascending, 0) | dict.fromkeys(shuffled, 100) | {500: 500}
    assert dict(labels_df.collect()) == expected
