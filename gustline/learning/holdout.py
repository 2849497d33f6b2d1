"""Date-based train/holdout split, so models are evaluated only on days after their training data."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.functions.clock import date_literal
from gustline.model import DATE
from gustline.sources.warehouse import distinct_dates

HOLDOUT_DAYS = 7


def is_holdout(samples: DataFrame, days: int = HOLDOUT_DAYS) -> Column:
    """Check whether ``reading_date`` falls in or after the last ``days`` dates of ``samples``."""
    if days < 1:
        raise ValueError("At least one day must be held out")
    holdout_dates = distinct_dates(samples)[-days:]
    return F.col(DATE) >= date_literal(holdout_dates[0] if holdout_dates else date.max)
