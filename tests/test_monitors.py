"""Tests that approximate aggregates stay within their documented error bounds."""

import numpy as np
import pytest
from gustline.queries.fleet import approx_power_quantiles
from gustline.queries.sql_steps import VALID
from tests.comparison import run_sql


@pytest.fixture(params=["medium_dataset", "odd_dataset"])
def dataset(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def valid(dataset):
    return run_sql(
        f"SELECT *, reading_time::DATE AS day FROM {VALID}", dataset
    ).to_pandas()


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, dataset, valid):
    power_pdf = valid.dropna(subset="power_output")
    periods = {"all": power_pdf} | {
        str(day): day_pdf for day, day_pdf in power_pdf.groupby("day")
    }
    estimates = approx_power_quantiles(spark, dataset).collect()

    assert sorted(row.period_name for row in estimates) == sorted(periods)
    for period_name, count, *quantiles in estimates:
        values = periods[period_name]["power_output"].to_numpy()
        assert count == len(values)
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.05, 0.5, 0.95, 0.99), quantiles):
            assert np.mean(values < estimate) <= probability + 0.005
            assert np.mean(values <= estimate) >= probability - 0.005
