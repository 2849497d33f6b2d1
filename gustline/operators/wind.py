"""Wind statistics and power curves. All operators expect deduplicated readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.functions.clock import to_date, truncate_to_hour
from gustline.functions.measures import vector_to_bearing, round_half_up, unit_vector
from gustline.model import DIRECTION, EPSILON, HOUR, MODEL, POWER, SITE, SPEED, TURBINE
from gustline.operators.register import turbines_with_site, normalize_model_names
from gustline.series import Readings, Series, aggregate_per_turbine, exact_median
from gustline.sources.scratch import lookup_table, materialize

SECTORS = 16
BAND_WIDTH, TOP_BAND = 5, 25


def daily_wind_summary(readings: Readings) -> DataFrame:
    """Summarise wind per turbine and date. Direction is a circular mean: 350 and 10 give 0."""
    east, north = map(F.avg, unit_vector(F.col(DIRECTION)))
    direction = F.when(
        F.hypot(east, north) >= EPSILON,
        round_half_up(vector_to_bearing(east, north), 2) % 360,
    )
    return aggregate_per_turbine(
        readings,
        [to_date()],
        F.count(SPEED).alias("speed_count"),
        F.avg(SPEED).alias("mean_speed"),
        F.max(SPEED).alias("max_speed"),
        direction.alias("mean_direction"),
    )


def wind_rose(readings: Readings, register: DataFrame) -> DataFrame:
    """Compute each site's wind frequency across 16 direction sectors and 5 m/s speed bands.

    Sector 0 is centred on north, and the top band has no upper bound.
    """
    sector_width = 360 / SECTORS
    sector = F.floor((F.col(DIRECTION) + sector_width / 2) / sector_width) % SECTORS
    band = F.when(F.col(SPEED) >= TOP_BAND, TOP_BAND)
    band = band.otherwise(F.floor(F.col(SPEED) / BAND_WIDTH) * BAND_WIDTH)
    turbine_bins = aggregate_per_turbine(
        readings,
        [sector.cast("int").alias("sector"), band.cast("int").alias("speed_band")],
        F.count("*").alias("readings"),
        F.count(POWER).alias("powers"),
        F.sum(POWER).alias("power_sum"),
    ).dropna(subset=["sector", "speed_band"])

    keys = [SITE, "sector", "speed_band"]
    site_bins = turbine_bins.join(turbines_with_site(register), TURBINE).groupBy(keys)
    site_bins = site_bins.agg(
        F.sum("readings").alias("reading_count"),
        F.try_divide(F.sum("power_sum"), F.sum("powers")).alias("mean_power"),
    )
    share = F.col("reading_count") / F.sum("reading_count").over(
        Window.partitionBy(SITE)
    )
    return site_bins.select(
        *keys, "reading_count", share.alias("site_share"), "mean_power"
    )


def power_curve_bins(
    readings: Readings, register: DataFrame, bin_width: float = 0.5
) -> DataFrame:
    """Compute each turbine model's power curve: mean and exact median power per wind speed bin."""
    models = normalize_model_names(register).where(F.col(MODEL).isNotNull())
    speed_bin = (F.floor(F.col(SPEED) / bin_width) * bin_width).alias("speed_bin")
    points = Series.of(readings).join(models).frame().dropna(subset=[SPEED, POWER])
    points = points.select(MODEL, speed_bin, TURBINE, POWER)

    # Count each bin's readings by turbine and by power in one pass; both grouping sets are small.
    keys = [MODEL, "speed_bin"]
    counts = points.groupingSets(
        [[*keys, TURBINE], [*keys, POWER]], *keys, TURBINE, POWER
    )
    counts = materialize(counts.agg(F.count("*").alias("readings")), "curve")
    reading_count = F.sum(F.when(F.col(POWER).isNotNull(), F.col("readings")))
    bins = counts.groupBy(keys).agg(
        reading_count.alias("reading_count"),
        F.count(TURBINE).alias("turbine_count"),
        (F.sum(F.col(POWER) * F.col("readings")) / reading_count).alias("mean_power"),
    )
    medians = exact_median(
        counts, keys, F.col(POWER), "median_power", copies=F.col("readings")
    )
    return bins.join(medians, keys)


def vane_offsets(
    readings: Readings, register: DataFrame, min_peers: int = 2
) -> DataFrame:
    """Estimate each turbine's wind vane offset relative to its site peers, in degrees.

    Each hour, its direction is compared with the circular mean of at least ``min_peers`` other
    turbines, computed as the site's vector sum minus its own vector to avoid a pairwise self-join.
    The offset is in (-180, 180], or null if the hourly differences cancel out.
    """
    east, north = map(F.sum, unit_vector(F.col(DIRECTION)))
    hourly = Series.of(readings).aggregate(
        [truncate_to_hour()], *_normalize_vector(east, north, "own")
    )
    hourly = hourly.where(F.col("own_east").isNotNull())
    hourly = materialize(
        hourly.join(turbines_with_site(register).select(TURBINE, SITE)).frame()
    )

    own_east = F.col("own_east")
    own_north = F.col("own_north")
    site_sums = hourly.groupBy(SITE, HOUR).agg(
        F.sum(own_east).alias("east"),
        F.sum(own_north).alias("north"),
        F.count("*").alias("vanes"),
    )
    joined = hourly.join(
        lookup_table(site_sums.where(F.col("vanes") > min_peers)), [SITE, HOUR]
    )
    peer_vector = _normalize_vector(
        F.col("east") - own_east, F.col("north") - own_north, "near"
    )
    joined = joined.select("*", *peer_vector).where(F.col("near_east").isNotNull())

    sine = F.sum(own_east * F.col("near_north") - own_north * F.col("near_east"))
    cosine = F.sum(own_east * F.col("near_east") + own_north * F.col("near_north"))
    offset = round_half_up(F.degrees(F.atan2(sine, cosine)), 4)
    offset = F.when(offset == -180, 180.0).otherwise(offset)
    return joined.groupBy(TURBINE, SITE).agg(
        F.count("*").alias("compared_hours"),
        F.when(F.hypot(sine, cosine) >= EPSILON, offset).alias("offset_degrees"),
    )


def _normalize_vector(east: Column, north: Column, name: str) -> list[Column]:
    """Scale a vector to unit length, returning nulls if its magnitude is near zero."""
    length = F.when(F.hypot(east, north) >= EPSILON, F.hypot(east, north))
    return [
        (east / length).alias(f"{name}_east"),
        (north / length).alias(f"{name}_north"),
    ]
