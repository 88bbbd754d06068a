"""Series jobs against SQL statements of their results."""

from __future__ import annotations

import pytest

from kpiforge.plans import series
from tests.oracle import assert_same

CASES = [
    (series.series_mean_by_instant, series.SERIES_MEAN_BY_INSTANT_SQL),
    (series.series_zscores, series.SERIES_ZSCORES_SQL),
    (series.series_frequency, series.SERIES_FREQUENCY_SQL),
    (series.series_labels, series.SERIES_LABELS_SQL),
    (series.series_calendar, series.SERIES_CALENDAR_SQL),
    (series.series_linear_forecast, series.SERIES_LINEAR_FORECAST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["mid_dir", "odd_dir"])
def test_series_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), folder, sql)
