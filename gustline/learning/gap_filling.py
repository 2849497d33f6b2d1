"""Imputation from neighbouring turbines and other sensors, preserving variation in long gaps."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import truncate_to_hour
from gustline.functions.measures import vector_to_bearing, clamp, is_finite, unit_vector
from gustline.learning.hours import over_site_hour, apply_per_site, site_window
from gustline.learning.power_curve import EXPECTED_LOAD, PowerCurve
from gustline.model import (
    DIRECTION,
    HOUR,
    KEY,
    MEASURES,
    MODEL,
    PLAUSIBLE_RANGES,
    POWER,
    RATED,
    SITE,
    SPEED,
    TURBINE,
)
from gustline.operators.cleaning import FILL_SOURCE_COLUMNS, impute_missing
from gustline.operators.register import normalize_model_names
from gustline.series import Series, series_operator
from gustline.series.sizing import scan_parallelism
from gustline.sources.scratch import materialize

# Prior weight (m/s or MW) shrinking learned factors towards 1; stabilizes turbines with little history.
PRIOR_WEIGHT = 5.0


@series_operator
def fill_from_neighbours(readings: Series, register: DataFrame) -> Series:
    """Impute missing measures in deduplicated readings and record the source of each value.

    Each ``*_fill`` column names the first source that provided a value:

    * ``measured``: the original value was present.
    * ``same_hour``: the turbine's own mean in that clock hour.
    * ``neighbours``: the site's other turbines in that hour, corrected by this turbine's observed
      speed ratio or vane offset relative to them.
    * ``power_curve``: power from measured or imputed speed, scaled by the turbine's typical
      performance and its site's in that hour; or speed from power, where the curve is not flat.
    * ``forward``, ``backward`` or ``none``: forward fill, backfill or no fill, as in ``impute_missing``.
    """
    baseline = impute_missing(
        readings.select(*KEY, *MEASURES), mark_sources=True
    ).store()
    measured_cols = {
        measure: F.when(F.col(source) == "measured", F.col(measure))
        for measure, source in FILL_SOURCE_COLUMNS.items()
    }
    hourly = _build_turbine_hours(baseline.with_columns(measured_cols), register)
    with scan_parallelism(hourly.sparkSession, readings.tasks):
        estimate_hours = partial(_estimate_hourly_values, curve=PowerCurve.fit(hourly))
        estimates = materialize(apply_per_site(hourly, estimate_hours), "estimates")

    filled_cols = {}
    for measure, source in FILL_SOURCE_COLUMNS.items():
        estimate = F.col(f"estimated_{measure}")
        use_estimate = (F.col(source) != "measured") & estimate["value"].isNotNull()
        filled_cols[measure] = F.when(use_estimate, estimate["value"]).otherwise(
            F.col(measure)
        )
        filled_cols[source] = F.when(use_estimate, estimate["source"]).otherwise(
            F.col(source)
        )
    # Join only incomplete readings to the estimates, to avoid shuffling complete ones.
    sources = F.array(*FILL_SOURCE_COLUMNS.values())
    is_complete = sources == F.lit(["measured"] * len(MEASURES))
    gaps = baseline.where(~is_complete).with_columns({HOUR: truncate_to_hour()})
    imputed = gaps.join(estimates, by=[HOUR], how="left").with_columns(filled_cols)
    return baseline.where(is_complete).union(imputed.select(*baseline.columns))


def _build_turbine_hours(readings: Series, register: DataFrame) -> DataFrame:
    hourly = readings.clustered().aggregate(
        [truncate_to_hour()],
        F.avg(SPEED).alias(SPEED),
        vector_to_bearing(*map(F.avg, unit_vector(F.col(DIRECTION)))).alias(DIRECTION),
        F.avg(POWER).alias(POWER),
        (F.least(*map(F.count, MEASURES)) < F.count("*")).alias("has_gap"),
    )
    rated_power = F.when(
        (F.col(RATED) > 0) & is_finite(F.col(RATED)), F.col(RATED)
    ).alias(RATED)
    turbines = normalize_model_names(register).select(TURBINE, SITE, MODEL, rated_power)
    return materialize(hourly.join(turbines, how="left").frame(), "hours")


def _estimate_hourly_values(hourly: DataFrame, curve: PowerCurve) -> DataFrame:
    """Return an estimated ``value`` and ``source`` per measure for each turbine-hour with a gap."""
    rated_power = F.coalesce(RATED, F.max(POWER).over(site_window(TURBINE)))
    enriched = _with_neighbour_stats(curve.with_expected_load(hourly)).withColumn(
        RATED, rated_power
    )
    estimate_cols = {
        f"estimated_{SPEED}": _estimate_speed(curve),
        f"estimated_{DIRECTION}": _estimate_direction(),
        "full_power": _estimate_full_load_power(),
    }
    gaps = enriched.withColumns(estimate_cols).where("has_gap")

    with_estimated_speed = gaps.withColumn(SPEED, F.col(f"estimated_{SPEED}.value"))
    loads = curve.with_expected_load(with_estimated_speed.drop(EXPECTED_LOAD))
    curve_power = F.when(
        F.lit(bool(curve.fleet.any())), F.col(EXPECTED_LOAD) * F.col("full_power")
    )
    estimates = loads.withColumn(
        f"estimated_{POWER}",
        _coalesce_with_source(same_hour=F.col(POWER), power_curve=curve_power),
    )
    return estimates.select(TURBINE, HOUR, *map(_constrain_estimate, MEASURES))


def _estimate_speed(curve: PowerCurve) -> Column:
    return _coalesce_with_source(
        same_hour=F.col(SPEED),
        neighbours=F.col("near_speed")
        * _turbine_correction_factor(F.col(SPEED), F.col("near_speed")),
        power_curve=curve.speed_at(F.try_divide(POWER, RATED)),
    )


def _estimate_direction() -> Column:
    east, north = map(
        _turbine_total, unit_vector(F.col(DIRECTION) - F.col("near_direction"))
    )
    # Add one zero-offset pseudo-observation so that a turbine with no comparisons gets offset 0.
    vane_offset = vector_to_bearing(east, north + 1)
    corrected = (F.col("near_direction") + vane_offset) % 360
    return _coalesce_with_source(same_hour=F.col(DIRECTION), neighbours=corrected)


def _estimate_full_load_power() -> Column:
    """Estimate power at full load from current site performance and typical turbine performance."""
    site_adjusted_power = F.col(RATED) * F.coalesce("near_performance", F.lit(1.0))
    actual_power = F.when(F.col(POWER) > 0, F.col(POWER))
    return site_adjusted_power * _turbine_correction_factor(
        actual_power, F.col(EXPECTED_LOAD) * site_adjusted_power
    )


def _constrain_estimate(measure: str) -> Column:
    estimate = F.col(f"estimated_{measure}")
    value = clamp(estimate["value"], *PLAUSIBLE_RANGES[measure])
    return estimate.withField("value", value).alias(f"estimated_{measure}")


def _with_neighbour_stats(hourly: DataFrame) -> DataFrame:
    """Add the speed, direction and performance of the site's other turbines in the same hour."""
    east, north = unit_vector(F.col(DIRECTION))
    expected_power = F.col(EXPECTED_LOAD) * F.col(RATED)
    is_producing = (F.col(POWER) > 0) & (expected_power > 0)
    terms = {
        "speed": F.col(SPEED),
        "speeds": F.col(SPEED).isNotNull().cast("int"),
        "east": east,
        "north": north,
        "directions": F.col(DIRECTION).isNotNull().cast("int"),
        "delivered": F.when(is_producing, F.least(F.col(POWER), expected_power * 1.5)),
        "expected": F.when(is_producing, expected_power),
    }
    site_sums = {name: over_site_hour(F.sum(term)) for name, term in terms.items()}
    neighbour_sums = {
        name: F.col(name) - F.zeroifnull(term) for name, term in terms.items()
    }
    direction = F.when(
        neighbour_sums["directions"] > 0,
        vector_to_bearing(neighbour_sums["east"], neighbour_sums["north"]),
    )
    return hourly.withColumns(site_sums).select(
        *hourly.columns,
        F.try_divide(neighbour_sums["speed"], neighbour_sums["speeds"]).alias(
            "near_speed"
        ),
        direction.alias("near_direction"),
        (
            (neighbour_sums["delivered"] + PRIOR_WEIGHT)
            / (neighbour_sums["expected"] + PRIOR_WEIGHT)
        ).alias("near_performance"),
    )


def _turbine_total(value: Column) -> Column:
    return F.zeroifnull(F.sum(value).over(site_window(TURBINE)))


def _turbine_correction_factor(actual: Column, predicted: Column) -> Column:
    """Return a turbine's smoothed actual-to-predicted ratio over the hours that have both values."""
    has_both = actual.isNotNull() & predicted.isNotNull()
    return (_turbine_total(F.when(has_both, actual)) + PRIOR_WEIGHT) / (
        _turbine_total(F.when(has_both, predicted)) + PRIOR_WEIGHT
    )


def _coalesce_with_source(**sources: Column) -> Column:
    return F.coalesce(
        *(
            F.when(
                value.isNotNull(),
                F.struct(value.alias("value"), F.lit(name).alias("source")),
            )
            for name, value in sources.items()
        )
    )
