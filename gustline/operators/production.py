"""Turbine production metrics relative to rated power and to peer turbines.

Readings are aggregated per turbine by hour, day or week before joining the register, and site
metrics are aggregated and joined back, so high-frequency loggers and large sites cause no skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import to_date, hours, truncate_to_week
from gustline.functions.measures import is_stopped, round_half_up
from gustline.model import (
    ANOMALY_THRESHOLD,
    DATE,
    EPSILON,
    GROUP,
    HOUR,
    POWER,
    RATED,
    READINGS_PER_DAY,
    SITE,
    SPEED,
    TURBINE,
    WEEK,
)
from gustline.operators.register import turbines_with_rated_power, turbines_with_site
from gustline.operators.summaries import hourly_means
from gustline.series import (
    Readings,
    aggregate_per_turbine,
    as_series,
    exact_median,
    join_per_turbine,
    per_turbine,
)
from gustline.series.sizing import repartition_if_large, required_partitions
from gustline.sources.scratch import lookup_table, materialize

LOAD = "load_factor"


def energy_rollup(readings: Readings, register: DataFrame) -> DataFrame:
    """Compute weekly energy and capacity factor per turbine, per site and for the fleet (unit 0).

    Each hour contributes its mean power as MWh. Missing hours are excluded from both metrics.
    """
    weekly = aggregate_per_turbine(
        hourly_means(readings, POWER),
        [truncate_to_week(HOUR)],
        F.count(POWER).alias("hours"),
        F.sum(POWER).alias("energy"),
    )
    weekly = weekly.where(F.col("hours") > 0).join(
        turbines_with_rated_power(register), TURBINE
    )
    units = {"turbine": F.col(TURBINE), "site": F.col(SITE), "fleet": F.lit(0)}
    id_cols = [WEEK, "hours", "energy", RATED]
    unpivoted = weekly.withColumns(units).unpivot(
        id_cols, list(units), "unit_level", "unit_id"
    )
    unpivoted = unpivoted.where(F.col("unit_id").isNotNull())
    return unpivoted.groupBy("unit_level", "unit_id", WEEK).agg(
        F.sum("hours").alias("turbine_hours"),
        F.sum("energy").alias("energy_mwh"),
        (F.sum("energy") / F.sum(F.col("hours") * F.col(RATED))).alias(
            "capacity_factor"
        ),
    )


def lowest_load_turbines(
    readings: Readings,
    register: DataFrame,
    count: int = 3,
    min_readings: int = READINGS_PER_DAY,
) -> DataFrame:
    """Return the turbines with the lowest load factor per site and week, for inspection."""
    weekly = aggregate_per_turbine(
        readings,
        [truncate_to_week()],
        F.avg(POWER).alias(POWER),
        F.count(POWER).alias("powers"),
    )
    loads = _materialize_load_factors(
        weekly.where(F.col("powers") >= min_readings), register, WEEK
    )
    loads = loads.withColumn(LOAD, round_half_up(LOAD, 6))
    site_counts = loads.groupBy(SITE, WEEK).agg(F.count("*").alias("ranked_turbines"))
    rank = F.row_number().over(Window.partitionBy(SITE, WEEK).orderBy(LOAD, TURBINE))
    lowest_loads = loads.withColumn("rank_no", rank).where(F.col("rank_no") <= count)
    return lowest_loads.join(site_counts, [SITE, WEEK]).select(
        SITE, WEEK, "rank_no", TURBINE, LOAD, "ranked_turbines"
    )


def peer_outlier_days(
    readings: Readings, register: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return turbine-days whose load factor is an outlier for the site, e.g. an all-day fault."""
    loads = _daily_load_factors(readings, register)
    site_stats = loads.groupBy(SITE, DATE).agg(
        F.avg(LOAD).alias("site_mean"),
        F.stddev_samp(LOAD).alias("site_std"),
        F.count("*").alias("turbine_count"),
    )
    peers = loads.join(
        lookup_table(site_stats.where(F.col("site_std") >= EPSILON)), [SITE, DATE]
    )
    z_score = round_half_up(
        F.try_divide(F.col(LOAD) - F.col("site_mean"), F.col("site_std")), 4
    )
    scored = peers.select(
        TURBINE, DATE, SITE, LOAD, "site_mean", "turbine_count", z_score.alias("peer_z")
    )
    return scored.where(F.abs("peer_z") > threshold)


def detect_level_shifts(
    readings: Readings,
    register: DataFrame,
    min_shift: float = 0.25,
    min_days: int = 7,
    min_site_load: float = 0.1,
) -> DataFrame:
    """Detect a sustained shift in a turbine's load relative to the site median, e.g. from damage.

    Low-wind days are skipped because their ratio is mostly noise. The change point is the best
    two-segment piecewise-constant fit to the daily ratios, with ties going to the earliest date.
    """
    loads = _daily_load_factors(readings, register)
    medians = exact_median(loads, [SITE, DATE], F.col(LOAD), "site_load")
    windy_days = lookup_table(
        medians.where(round_half_up("site_load", 6) >= min_site_load)
    )
    ratios = loads.join(windy_days, [SITE, DATE]).withColumn(
        "ratio", F.try_divide(LOAD, "site_load")
    )
    shifts = _find_change_points(ratios, min_days)
    return shifts.where(F.abs(F.col("ratio_after") - F.col("ratio_before")) > min_shift)


def site_power_ramps(
    readings: Readings, register: DataFrame, min_share: float = 0.3
) -> DataFrame:
    """Return hours in which a site's output changes by more than ``min_share`` of its rated power.

    Only turbines with power readings in both hours count, so missing data causes no false ramp.
    """
    steps = hourly_steps(hourly_means(readings, POWER))
    site_steps = as_series(steps).join(
        turbines_with_site(turbines_with_rated_power(register))
    )
    power_delta = F.sum(POWER) - F.sum("previous_power")
    ramps = site_steps.regroup(SITE, HOUR).agg(
        F.count("*").alias("turbine_count"),
        F.sum("previous_power").alias("previous_mw"),
        F.sum(POWER).alias("current_mw"),
        round_half_up(power_delta / F.sum(RATED), 4).alias("ramp_share"),
    )
    return ramps.where(F.abs("ramp_share") > min_share)


@per_turbine
def hourly_steps(hourly: DataFrame) -> DataFrame:
    """Add the preceding hour's power as ``previous_power``, dropping rows missing either value."""
    window = Window.partitionBy(TURBINE).orderBy(HOUR)
    is_consecutive = F.lag(HOUR).over(window) == F.col(HOUR) - hours(1)
    steps = hourly.withColumn(
        "previous_power", F.when(is_consecutive, F.lag(POWER).over(window))
    )
    return steps.dropna(subset=[POWER, "previous_power"])


def stoppages(readings: Readings, register: DataFrame) -> DataFrame:
    """Find consecutive hours in which a turbine is stopped in usable wind, and the energy lost.

    The hourly loss is the mean power of the producing turbines in the same group, or 0 if none.
    """
    hourly = as_series(hourly_means(readings, SPEED, POWER)).join(register)
    hourly = hourly.where((F.col(POWER) > 0) | is_stopped())
    # Null the ids of producing turbines so one pass averages them per group and keeps stopped rows.
    hourly = hourly.with_columns({TURBINE: F.when(F.col(POWER) == 0, F.col(TURBINE))})
    means = hourly.regroup(GROUP, HOUR, TURBINE).agg(F.avg(POWER).alias(POWER))
    means = materialize(means, "stoppages")
    counts = means.agg(F.count("*"), F.count(TURBINE)).first()
    join_partitions, stop_partitions = (
        required_partitions(means.sparkSession, n) for n in counts
    )
    means = repartition_if_large(means, join_partitions, GROUP, HOUR)
    # Force a sort-merge join: the means compress so well that Spark would broadcast millions of rows.
    producing = means.where(F.col(TURBINE).isNull()).drop(TURBINE).hint("merge")
    stopped = means.where(F.col(TURBINE).isNotNull()).drop(POWER)

    row_number = F.row_number().over(Window.partitionBy(TURBINE).orderBy(HOUR))
    losses = repartition_if_large(
        stopped.join(producing, [GROUP, HOUR], "left"), stop_partitions, TURBINE
    )
    runs = losses.withColumn("run", F.col(HOUR) - hours(row_number)).groupBy(
        TURBINE, "run"
    )
    return runs.agg(
        F.min(HOUR).alias("stop_start"),
        F.count("*").alias("stopped_hours"),
        F.zeroifnull(F.sum(POWER)).alias("lost_mwh"),
    ).drop("run")


def _find_change_points(ratios: DataFrame, min_days: int) -> DataFrame:
    """Return each turbine's best-fitting ``shift_date`` and the mean ratio before and after it."""
    window = Window.partitionBy(TURBINE)
    preceding = window.orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)
    day_count = F.count("ratio")
    ratio_sum = F.sum("ratio")
    splits = ratios.select(
        TURBINE,
        F.col(DATE).alias("shift_date"),
        day_count.over(preceding).alias("days_before"),
        (day_count.over(window) - day_count.over(preceding)).alias("days_after"),
        ratio_sum.over(preceding).alias("sum_before"),
        (ratio_sum.over(window) - ratio_sum.over(preceding)).alias("sum_after"),
    ).where(F.least("days_before", "days_after") >= min_days)
    for side in ("before", "after"):
        splits = splits.withColumn(
            f"ratio_{side}", F.try_divide(f"sum_{side}", f"days_{side}")
        )

    # A split's squared error is a per-turbine constant minus this score, so higher is better.
    fit = F.col("sum_before") * F.col("ratio_before") + F.col("sum_after") * F.col(
        "ratio_after"
    )
    best = splits.withColumn("is_best", fit >= F.max(fit).over(window) - EPSILON).where(
        "is_best"
    )
    earliest_split = F.min(F.struct("shift_date", "ratio_before", "ratio_after")).alias(
        "split"
    )
    return best.groupBy(TURBINE).agg(earliest_split).select(TURBINE, "split.*")


def _daily_load_factors(readings: Readings, register: DataFrame) -> DataFrame:
    daily = aggregate_per_turbine(readings, [to_date()], F.avg(POWER).alias(POWER))
    return _materialize_load_factors(daily, register, DATE)


def _materialize_load_factors(
    mean_powers: DataFrame, register: DataFrame, period: str
) -> DataFrame:
    """Materialize load factors per turbine and period: they are small and always read twice."""
    turbines = turbines_with_site(turbines_with_rated_power(register))
    joined = mean_powers.where(F.col(POWER).isNotNull()).join(turbines, TURBINE)
    load_factor = (F.col(POWER) / F.col(RATED)).alias(LOAD)
    return materialize(joined.select(TURBINE, period, SITE, load_factor), "loads")
