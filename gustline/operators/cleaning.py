"""Cleaning operators: deduplicate readings, impute missing measures and cap power outliers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.measures import clamp, has_valid_key, is_valid, min_row
from gustline.model import (
    CAP_SIGMAS,
    DIRECTION,
    EPSILON,
    INGESTED_AT,
    KEY,
    MEASURES,
    PLAUSIBLE_RANGES,
    POWER,
    SPEED,
    TIME,
    TURBINE,
)
from gustline.series import (
    Filled,
    Latest,
    Readings,
    Series,
    least_copies,
    per_turbine,
    series_operator,
)

FILL_SOURCE_COLUMNS = {
    SPEED: "speed_fill",
    DIRECTION: "direction_fill",
    POWER: "power_fill",
}


@series_operator
def deduplicate(readings: Series, order_by: Sequence[str] = MEASURES) -> Series:
    """Keep the first row per turbine and time, sorted by ``order_by`` and then the other columns.

    The sort is ascending, with numbers before NaN and NaN before null, which favours the most
    complete row. Null ids and times are grouped like any other key value.
    """
    return readings.one_per_time(order_by)


def deduplicate_latest(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Keep the most recently ingested row per turbine and time, breaking ties by lowest values."""
    return least_copies(rows, prefer=[F.desc(INGESTED_AT)], within=within)


def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Deduplicate, adding each key's total (``copies``) and distinct (``variants``) row counts."""
    series = Series.of(rows.select(*KEY, *MEASURES))
    return series.route(_count_by_sorting, _count_by_aggregating).frame()


@per_turbine
def measured_powers(readings: DataFrame) -> DataFrame:
    """Select the key and power columns, dropping rows where any of them is missing."""
    return readings.select(*KEY, POWER).dropna()


@per_turbine
def null_out_of_range(
    rows: DataFrame, ranges: Mapping[str, tuple[float, float]] = PLAUSIBLE_RANGES
) -> DataFrame:
    """Replace NaN and values outside their inclusive range with null, without dropping rows."""
    return rows.withColumns(
        {
            name: F.when(F.col(name).between(*bounds), F.col(name))
            for name, bounds in ranges.items()
        }
    )


@series_operator
def forward_fill(readings: Series, columns: Sequence[str] = MEASURES) -> Series:
    """Fill nulls with the turbine's previous non-null value, with no limit on gap length."""
    return readings.scan({name: Latest(F.col(name)) for name in columns})


@series_operator
def backward_fill(readings: Series, columns: Sequence[str] = MEASURES) -> Series:
    """Fill nulls with the turbine's next non-null value, with no limit on gap length."""
    return readings.scan({name: Latest(F.col(name)) for name in columns}, backward=True)


@series_operator
def impute_missing(
    readings: Series, columns: Sequence[str] = MEASURES, mark_sources: bool = False
) -> Series:
    """Forward-fill each column and backward-fill its leading nulls. No rows are added.

    After a forward fill only leading nulls remain, and all of them take the first non-null value,
    so one pass in time order does both. ``mark_sources`` adds a fill source column per measure:
    ``measured``, ``forward``, ``backward`` or, if all the turbine's values are null, ``none``.
    """
    if not mark_sources:
        return readings.scan({name: Filled(F.col(name)) for name in columns})

    folds, values, sources = {}, {}, {}
    for name in columns:
        ffill_col = f"_carried_{name}"
        filled_col = f"_filled_{name}"
        folds |= {ffill_col: Latest(F.col(name)), filled_col: Filled(F.col(name))}
        values[name] = F.col(filled_col)
        sources[FILL_SOURCE_COLUMNS.get(name, f"{name}_fill")] = (
            F.when(F.col(name).isNotNull(), "measured")
            .when(F.col(ffill_col).isNotNull(), "forward")
            .when(F.col(filled_col).isNotNull(), "backward")
            .otherwise("none")
        )
    return (
        readings.scan(folds)
        .with_columns(values | sources)
        .select(*readings.columns, *sources)
    )


@series_operator
def cap_outliers(
    readings: Series, sigmas: float = CAP_SIGMAS, keep_nulls: bool = False
) -> Series:
    """Clamp power to the turbine's mean plus or minus ``sigmas`` standard deviations.

    The statistics are computed once and include the outliers. Turbines with a single reading and
    rows with a null id are unchanged. Expects imputed readings: a null power is replaced with the
    turbine's upper bound, if there is one, unless ``keep_nulls`` is set.
    """
    power = (
        F.col("capped_power")
        if keep_nulls
        else F.coalesce("capped_power", "upper_bound")
    )
    capped = _with_capped_power(readings, sigmas)
    return capped.with_columns({POWER: power}).select(*readings.columns)


@series_operator
def capped_values(readings: Series, sigmas: float = CAP_SIGMAS) -> Series:
    """Return the power values that :func:`cap_outliers` changes, with the statistics it uses."""
    is_capped = F.abs(F.col(POWER) - F.col("capped_power")) > EPSILON
    capped = _with_capped_power(readings, sigmas).where(is_capped)
    original_power = F.col(POWER).alias("original_power")
    return capped.select(
        *KEY, original_power, "capped_power", "turbine_mean", "turbine_std"
    )


@series_operator
def clean(
    valid_rows: Series,
    sigmas: float = CAP_SIGMAS,
    measures: Sequence[str] = MEASURES,
    order_by: Sequence[str] = MEASURES,
) -> Series:
    """Deduplicate, impute and cap rows that have passed validation.

    ``measures`` must include power. Other measures are used only for deduplication, which keeps
    the first row by ``order_by``, and are then dropped.
    """
    return _impute_and_cap(deduplicate(valid_rows, order_by), sigmas, measures)


@series_operator
def clean_with_repair(
    rows: Series, sigmas: float = CAP_SIGMAS, measures: Sequence[str] = MEASURES
) -> Series:
    """Clean unvalidated rows, imputing out-of-range values instead of rejecting the readings."""
    return _impute_and_cap(null_out_of_range(deduplicate(rows)), sigmas, measures)


def compare_cleaning_strategies(
    rows: Readings, sigmas: float = CAP_SIGMAS
) -> DataFrame:
    """Compare per-turbine statistics from :func:`clean` and :func:`clean_with_repair`.

    Both strategies are computed as columns of the same row, so only one shuffle is needed.
    """
    keyed = Series.of(rows).select(*KEY, *MEASURES).where(has_valid_key()).clustered()
    deduped_power = min_row(MEASURES)[POWER]
    readings = keyed.aggregate(
        [TIME],
        F.bool_or(is_valid()).alias("passes"),
        min_row(MEASURES, among=is_valid())[POWER].alias("gated"),
        F.when(deduped_power.between(*PLAUSIBLE_RANGES[POWER]), deduped_power).alias(
            "repaired"
        ),
    )
    strategies = ("gated", "repaired")
    filled = readings.scan(
        {strategy: Filled(F.col(strategy)) for strategy in strategies}
    )
    filled = filled.with_columns({"gated": F.when(F.col("passes"), F.col("gated"))})

    stats = {f"{strategy}_mean": F.avg(strategy) for strategy in strategies}
    stats |= {f"{strategy}_std": F.stddev_samp(strategy) for strategy in strategies}
    capped = {
        strategy: _cap_column(strategy, strategy, sigmas) for strategy in strategies
    }
    cleaned = filled.with_stats(stats).with_columns(capped)
    return cleaned.aggregate(
        [],
        F.count_if("passes").alias("gated_rows"),
        F.count("*").alias("repaired_rows"),
        *(F.avg(strategy).alias(f"{strategy}_mean") for strategy in strategies),
        *(F.max(strategy).alias(f"{strategy}_max") for strategy in strategies),
    ).frame()


def _count_by_sorting(rows: DataFrame) -> DataFrame:
    """Sort the retained row last, so its row number and dense rank are the key's row counts."""
    desc_window = Window.partitionBy(*KEY).orderBy(*map(F.desc_nulls_first, MEASURES))
    ranked = rows.repartition(TURBINE).withColumns(
        {
            "copies": F.row_number().over(desc_window).cast("long"),
            "variants": F.dense_rank().over(desc_window).cast("long"),
            "_is_least": F.lead(F.lit(False), default=True).over(desc_window),
        }
    )
    return ranked.where("_is_least").drop("_is_least")


def _count_by_aggregating(rows: DataFrame) -> DataFrame:
    """Count duplicates with groupBy. Slower per row, but map-side aggregation handles hot keys."""
    variants = rows.groupBy(*KEY, *MEASURES).count()
    deduped = variants.groupBy(*KEY).agg(
        min_row(MEASURES).alias("kept"),
        F.sum("count").alias("copies"),
        F.count("*").alias("variants"),
    )
    return deduped.select(
        *KEY, *(f"kept.{measure}" for measure in MEASURES), "copies", "variants"
    )


def _impute_and_cap(readings: Series, sigmas: float, measures: Sequence[str]) -> Series:
    projected = readings.map(
        lambda rows: rows.drop(*set(MEASURES).difference(measures))
    )
    return cap_outliers(impute_missing(projected, measures), sigmas, keep_nulls=True)


def _with_capped_power(readings: Series, sigmas: float) -> Series:
    stats = {"turbine_mean": F.avg(POWER), "turbine_std": F.stddev_samp(POWER)}
    upper_bound = F.col("turbine_mean") + F.col("turbine_std") * sigmas
    cap_cols = {
        "capped_power": _cap_column(POWER, "turbine", sigmas),
        "upper_bound": upper_bound,
    }
    return readings.with_stats(stats).with_columns(cap_cols)


def _cap_column(column: str, prefix: str, sigmas: float) -> Column:
    """Clamp a column to ``<prefix>_mean`` plus or minus ``sigmas`` times ``<prefix>_std``."""
    value = F.col(column)
    mean = F.col(f"{prefix}_mean")
    std = F.col(f"{prefix}_std")
    # Skip zero-variance series, where rounding error in the mean could alter the readings.
    return F.when(
        std > 0, clamp(value, mean - std * sigmas, mean + std * sigmas)
    ).otherwise(value)
