"""A binary decision tree classifier, fitted on small tables and applied as a column expression."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    """A node that routes rows with ``feature <= threshold`` to ``low``. Leaves are class labels."""

    feature: str
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def fit_tree(
    features: pd.DataFrame, labels: np.ndarray, max_depth: int, min_leaf: int = 2
) -> Tree:
    """Fit a tree by greedily minimising Gini impurity. Ties go to the earlier feature."""
    best_split = None
    best_impurity = _gini_impurity(labels.sum(), len(labels)) - 1e-9
    for name in features if max_depth else ():
        order = np.argsort(features[name].to_numpy(float), kind="stable")
        values = features[name].to_numpy(float)[order]
        positives = np.cumsum(labels[order])
        n_low = np.flatnonzero(np.diff(values)) + 1
        n_low = n_low[(n_low >= min_leaf) & (n_low <= len(labels) - min_leaf)]
        low = positives[n_low - 1]
        impurities = _gini_impurity(low, n_low) + _gini_impurity(
            labels.sum() - low, len(labels) - n_low
        )
        if len(n_low) and impurities.min() < best_impurity:
            split_idx = n_low[impurities.argmin()]
            best_split = (name, float(values[split_idx - 1 : split_idx + 1].mean()))
            best_impurity = impurities.min() - 1e-9
    if not best_split:
        return bool(2 * labels.sum() >= len(labels))

    is_low = features[best_split[0]].to_numpy(float) <= best_split[1]
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(*best_split, low, high)


def verdict(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Return the tree's prediction as nested ``when`` expressions over numeric columns."""
    if not isinstance(tree, Split):
        return F.lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return F.when(is_low, verdict(tree.low, features)).otherwise(
        verdict(tree.high, features)
    )


def _gini_impurity(positives: np.ndarray, count: np.ndarray) -> np.ndarray:
    return positives * (count - positives) / np.maximum(count, 1)
