"""Views of the turbine register, which is maintained manually and has missing values.

The register grows with the fleet, so it never gets a broadcast hint: Spark auto-broadcasts it while
it is small enough. Where possible, readings are aggregated per turbine before the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.functions.measures import is_finite
from gustline.model import MODEL, RATED, SITE


def turbines_with_site(register: DataFrame) -> DataFrame:
    """Return the turbines with a non-null site."""
    return register.where(F.col(SITE).isNotNull())


def turbines_with_rated_power(register: DataFrame) -> DataFrame:
    """Return the turbines with a positive, finite rated power."""
    return register.where((F.col(RATED) > 0) & is_finite(F.col(RATED)))


def normalize_model_names(register: DataFrame) -> DataFrame:
    """Trim and upper-case the model names, converting blanks to null."""
    return register.withColumn(MODEL, F.nullif(F.upper(F.trim(MODEL)), F.lit("")))
