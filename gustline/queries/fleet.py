"""Production and wind queries at turbine, site and fleet level."""

from pyspark.sql import DataFrame, SparkSession

from gustline.operators import monitors, neighbours, production, wind
from gustline.queries import sql_steps as sql
from gustline.queries.inputs import cleaned_power, read_valid_rows, readings, register


def energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly energy and capacity factor by turbine, site and fleet."""
    return production.energy_rollup(
        cleaned_power(spark, data_dir), register(spark, data_dir)
    )


ENERGY_ROLLUP_SQL = f"""
SELECT ['turbine', 'site', 'fleet'][grouping(turbine_id, site_id)] AS unit_level,
    [turbine_id, site_id, 0][grouping(turbine_id, site_id)] AS unit_id, week_start,
    count(*) AS turbine_hours, sum(power) AS energy_mwh,
    sum(power) / sum(rated_mw) AS capacity_factor
FROM (SELECT *, date_trunc('week', hour_start)::DATE AS week_start FROM {sql.hourly(sql.CLEANED)})
JOIN turbines USING (turbine_id) WHERE power IS NOT NULL AND {sql.HAS_RATED_POWER}
GROUP BY week_start, GROUPING SETS (turbine_id, site_id, ()) HAVING unit_id IS NOT NULL
"""


def weakest_turbines_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three turbines with the lowest load factor per site and week."""
    return production.lowest_load_turbines(
        cleaned_power(spark, data_dir), register(spark, data_dir)
    )


WEAKEST_TURBINES_BY_SITE_SQL = f"""
SELECT site_id, week_start,
    row_number() OVER (site_week ORDER BY load_factor, turbine_id)::INT AS rank_no,
    turbine_id, load_factor, count(*) OVER site_week AS ranked_turbines
FROM (SELECT site_id, date_trunc('week', reading_time)::DATE AS week_start, turbine_id,
        {sql.rounded("avg(power_output) / any_value(rated_mw)", 6)} AS load_factor
    FROM {sql.CLEANED} JOIN turbines USING (turbine_id) WHERE site_id IS NOT NULL AND {sql.HAS_RATED_POWER}
    GROUP BY ALL HAVING count(power_output) >= 24)
WINDOW site_week AS (PARTITION BY site_id, week_start) QUALIFY rank_no <= 3
"""


def peer_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turbine-days whose load factor is over two standard deviations from the site mean."""
    return production.peer_outlier_days(
        cleaned_power(spark, data_dir), register(spark, data_dir)
    )


def _daily_load_factors(source: str) -> str:
    return f"""(SELECT turbine_id, reading_time::DATE AS reading_date, site_id,
            avg(power_output) / any_value(rated_mw) AS load_factor
        FROM {source} JOIN turbines USING (turbine_id)
        WHERE power_output IS NOT NULL AND site_id IS NOT NULL AND {sql.HAS_RATED_POWER} GROUP BY ALL)"""


PEER_OUTLIER_DAYS_SQL = f"""
SELECT * EXCLUDE (spread), {sql.rounded("(load_factor - site_mean) / spread")} AS peer_z
FROM (SELECT *, avg(load_factor) OVER site AS site_mean, count(*) OVER site AS turbine_count,
        stddev_samp(load_factor) OVER site AS spread
    FROM {_daily_load_factors(sql.CLEANED)} WINDOW site AS (PARTITION BY site_id, reading_date))
WHERE spread >= 1e-9 AND abs(peer_z) > 2
"""


def output_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained shifts in turbine output relative to the site, with each shift's date."""
    return production.detect_level_shifts(
        readings(spark, data_dir), register(spark, data_dir)
    )


OUTPUT_LEVEL_SHIFT_SQL = f"""
WITH ratios AS (
    SELECT turbine_id, reading_date, load_factor / median(load_factor) OVER site AS ratio
    FROM {_daily_load_factors(sql.READINGS)} WINDOW site AS (PARTITION BY site_id, reading_date)
    QUALIFY {sql.rounded("median(load_factor) OVER site", 6)} >= 0.1),
splits AS (
    SELECT turbine_id, reading_date AS shift_date,
        avg(ratio) OVER head AS ratio_before, avg(ratio) OVER tail AS ratio_after,
        var_pop(ratio) OVER head * count(*) OVER head
            + var_pop(ratio) OVER tail * count(*) OVER tail AS error
    FROM ratios
    WINDOW days AS (PARTITION BY turbine_id ORDER BY reading_date),
        head AS (days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        tail AS (days ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    QUALIFY count(*) OVER head >= 7 AND count(*) OVER tail >= 7),
best AS (FROM splits QUALIFY error <= min(error) OVER (PARTITION BY turbine_id) + 1e-9)
SELECT * EXCLUDE (error) FROM best
QUALIFY shift_date = min(shift_date) OVER (PARTITION BY turbine_id)
    AND abs(ratio_after - ratio_before) > 0.25
"""


def site_power_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours in which a site's output changes by more than 30% of its rated power."""
    return production.site_power_ramps(
        readings(spark, data_dir), register(spark, data_dir)
    )


SITE_POWER_RAMPS_SQL = f"""
WITH hours AS (FROM {sql.hourly(sql.READINGS)} WHERE power IS NOT NULL)
SELECT site_id, now.hour_start, count(*) AS turbine_count, sum(was.power) AS previous_mw,
    sum(now.power) AS current_mw,
    {sql.rounded("(sum(now.power) - sum(was.power)) / sum(rated_mw)")} AS ramp_share
FROM hours now JOIN turbines USING (turbine_id)
JOIN hours was
    ON was.turbine_id = now.turbine_id AND was.hour_start + INTERVAL 1 HOUR = now.hour_start
WHERE site_id IS NOT NULL AND {sql.HAS_RATED_POWER} GROUP BY ALL HAVING abs(ramp_share) > 0.3
"""


def stoppage_lost_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stoppages at operating wind speeds and estimate lost energy from the turbine's group."""
    return production.stoppages(readings(spark, data_dir), register(spark, data_dir))


STOPPAGE_LOST_ENERGY_SQL = f"""
WITH hours AS (
    SELECT *, avg(power) FILTER (power > 0) OVER (PARTITION BY group_id, hour_start) AS lost
    FROM {sql.hourly(sql.READINGS)} JOIN turbines USING (turbine_id))
SELECT turbine_id, min(hour_start) AS stop_start, count(*) AS stopped_hours,
    coalesce(sum(lost), 0) AS lost_mwh
FROM (SELECT *, hour_start
        - to_hours(row_number() OVER (PARTITION BY turbine_id ORDER BY hour_start)) AS run
    FROM hours WHERE power = 0 AND speed BETWEEN 5 AND 25)
GROUP BY turbine_id, run
"""


def approx_power_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fleet-wide power percentiles per day and for the whole period."""
    return monitors.power_quantiles(read_valid_rows(spark, data_dir))


def power_curve_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the measured power curve of each turbine model in 0.5 m/s bins."""
    return wind.power_curve_bins(readings(spark, data_dir), register(spark, data_dir))


POWER_CURVE_BINS_SQL = f"""
SELECT upper(trim(model_name, ' ')) AS model_name, floor(wind_speed * 2) / 2 AS speed_bin,
    count(*) AS reading_count, count(DISTINCT turbine_id) AS turbine_count,
    avg(power_output) AS mean_power, median(power_output) AS median_power
FROM {sql.READINGS} JOIN turbines USING (turbine_id)
WHERE wind_speed IS NOT NULL AND power_output IS NOT NULL AND trim(model_name, ' ') <> ''
GROUP BY ALL
"""


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's wind frequency distribution by direction sector and speed band."""
    return wind.wind_rose(readings(spark, data_dir), register(spark, data_dir))


WIND_ROSE_SQL = f"""
SELECT site_id, floor((wind_direction + 11.25) / 22.5)::INT % 16 AS sector,
    least(floor(wind_speed / 5) * 5, 25)::INT AS speed_band, count(*) AS reading_count,
    count(*) / sum(count(*)) OVER (PARTITION BY site_id) AS site_share,
    avg(power_output) AS mean_power
FROM {sql.READINGS} JOIN turbines USING (turbine_id)
WHERE wind_speed IS NOT NULL AND wind_direction IS NOT NULL AND site_id IS NOT NULL
GROUP BY site_id, sector, speed_band
"""


def daily_wind_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and maximum wind speed and circular mean direction per turbine and day."""
    return wind.daily_wind_summary(readings(spark, data_dir))


DAILY_WIND_SUMMARY_SQL = f"""
SELECT * EXCLUDE (east, north), CASE WHEN sqrt(east * east + north * north) >= 1e-9
    THEN {sql.rounded("(degrees(atan2(east, north)) + 360) % 360", 2)} % 360 END AS mean_direction
FROM (SELECT turbine_id, reading_time::DATE AS reading_date, count(wind_speed) AS speed_count,
        avg(wind_speed) AS mean_speed, max(wind_speed) AS max_speed,
        avg(sin(radians(wind_direction))) AS east, avg(cos(radians(wind_direction))) AS north
    FROM {sql.READINGS} GROUP BY ALL)
"""


def best_reference_turbine(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each turbine, find the neighbour with the highest wind speed correlation."""
    return neighbours.find_best_reference_turbines(
        readings(spark, data_dir), register(spark, data_dir)
    )


def _correlations(measure: str) -> str:
    return f"""(WITH hours AS (FROM {sql.hourly(sql.READINGS)} JOIN turbines USING (turbine_id)
            WHERE {measure} IS NOT NULL)
        SELECT a.turbine_id, b.turbine_id AS reference_id,
            round(corr(a.{measure}, b.{measure}), 6) AS correlation, count(*) AS common_hours,
            avg(a.{measure}) / avg(b.{measure}) AS speed_ratio
        FROM hours a JOIN hours b USING (site_id, hour_start) WHERE a.turbine_id <> b.turbine_id
        GROUP BY ALL HAVING count(*) >= 48 AND max(a.{measure}) - min(a.{measure}) > 1e-9
            AND max(b.{measure}) - min(b.{measure}) > 1e-9)"""


BEST_REFERENCE_TURBINE_SQL = f"""
SELECT * FROM {_correlations("speed")}
QUALIFY row_number() OVER (PARTITION BY turbine_id ORDER BY correlation DESC, reference_id) = 1
"""


def correlated_turbine_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster turbines by power correlation; uncorrelated turbines form singleton clusters."""
    return neighbours.correlated_clusters(
        readings(spark, data_dir), register(spark, data_dir)
    )


CORRELATED_TURBINE_CLUSTERS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (FROM {_correlations("power")} WHERE correlation > 0.85),
reach AS (
    SELECT turbine_id, turbine_id AS reached FROM turbines
    UNION SELECT reach.turbine_id, reference_id FROM reach JOIN links ON links.turbine_id = reached)
SELECT turbine_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    (SELECT count(*) FROM links WHERE links.turbine_id = clusters.turbine_id) AS link_count
FROM (SELECT turbine_id, min(reached) AS cluster_id FROM reach GROUP BY ALL) clusters
"""


def vane_misalignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each turbine's wind vane offset relative to its neighbours."""
    return wind.vane_offsets(readings(spark, data_dir), register(spark, data_dir))


def _circular_mean(radians: str) -> str:
    sin_sum = f"sum(sin({radians}))"
    cos_sum = f"sum(cos({radians}))"
    return f"CASE WHEN sqrt({sin_sum} ** 2 + {cos_sum} ** 2) >= 1e-9 THEN atan2({sin_sum}, {cos_sum}) END"


VANE_MISALIGNMENT_SQL = f"""
WITH hourly AS (
    SELECT turbine_id, site_id, date_trunc('hour', reading_time) AS hour_start,
        {_circular_mean("radians(wind_direction)")} AS angle
    FROM {sql.READINGS} JOIN turbines USING (turbine_id) GROUP BY ALL HAVING angle IS NOT NULL),
compared AS (
    SELECT own.turbine_id, site_id, own.angle - {_circular_mean("near.angle")} AS turn
    FROM hourly own JOIN hourly near USING (site_id, hour_start)
    WHERE own.turbine_id <> near.turbine_id
    GROUP BY own.turbine_id, site_id, hour_start, own.angle HAVING count(*) >= 2),
offsets AS (
    SELECT turbine_id, site_id, count(*) AS compared_hours,
        {sql.rounded(f"degrees({_circular_mean('turn')})")} AS degrees
    FROM compared WHERE turn IS NOT NULL GROUP BY ALL)
SELECT * EXCLUDE (degrees), if(degrees = -180, 180, degrees) AS offset_degrees FROM offsets
"""
