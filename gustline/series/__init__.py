"""Per-turbine time series operations that stay parallel when the data is skewed by turbine.

A window partitioned by turbine is the cheapest way to process a series, but it puts the whole
series into one task. :class:`Series` therefore estimates row counts first and uses two paths:

* Ordinary turbines are shuffled once, and every step is a window over that partitioning.
* Skewed (``dense``) turbines exceed the per-task row limit and are never shuffled into a single
  partition. Their windows run on time slices, and a small table of per-slice summaries carries
  state across slices. Their statistics use partial aggregation and are joined back.

Both paths give the same result, so operators are written once, against the :class:`Series` API.
"""

from gustline.series.copies import least_copies
from gustline.series.core import (
    Readings,
    Series,
    aggregate_per_hour,
    aggregate_per_turbine,
    as_frame,
    as_series,
    join_per_turbine,
    per_turbine,
    series_operator,
)
from gustline.series.density import TASK_ROWS_SETTING
from gustline.series.folds import Filled, Fold, Latest, RunningTotal
from gustline.series.medians import exact_median

__all__ = [
    "TASK_ROWS_SETTING",
    "Filled",
    "Fold",
    "Latest",
    "Readings",
    "RunningTotal",
    "Series",
    "aggregate_per_hour",
    "aggregate_per_turbine",
    "as_frame",
    "as_series",
    "exact_median",
    "join_per_turbine",
    "least_copies",
    "per_turbine",
    "series_operator",
]
