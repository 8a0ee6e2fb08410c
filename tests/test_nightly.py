"""Tables kept from nightly arrivals, against the same figures computed in one go."""

import numpy as np
import pandas as pd
import pytest

from meterflow.plans import nightly
from tests.compare import assert_same_rows, duck_rows

#: Daily energy from all readings at once: the first arrival counts, and a night's changes follow from arrival dates.
DAILY_RESTATEMENTS_SQL = """
WITH first AS (
  SELECT source_id, time, active_power_kwh v, CAST(received_at AS DATE) AS batch, date_trunc('day', time) AS day
  FROM meter_readings WHERE time = date_trunc('hour', time) AND time >= '2023-01-01' AND time < '2025-01-01'
    AND source_id IN (SELECT source_id FROM meter_sources)
  QUALIFY row_number() OVER (PARTITION BY source_id, time ORDER BY received_at, seq_no) = 1)
SELECT day, source_id, count(*) AS n_rows, sum(v) AS total_kwh, max(v) AS peak_kw,
  sum(v) FILTER (batch <= CAST(day AS DATE) + 1) AS published_kwh,
  count(DISTINCT batch) FILTER (batch > CAST(day AS DATE) + 1) AS restatements, max(batch) AS last_batch
FROM first GROUP BY day, source_id"""


@pytest.fixture
def own_store(spark, tmp_path):
    """A new store for a test that builds stored tables step by step."""
    spark.conf.set("spark.meterflow.store", str(tmp_path))
    yield
    spark.conf.unset("spark.meterflow.store")


def test_nights_add_up_to_the_whole(spark, duck, sf01, own_store):
    for through in ("2023-12-05", "2024-03-01", "2024-03-02", "2024-03-02", None, None):
        got = nightly.daily_restatements(spark, sf01, through).toPandas()
    expected = duck_rows(duck, DAILY_RESTATEMENTS_SQL)
    got["last_batch"] = pd.to_datetime(got.last_batch)
    expected["last_batch"] = pd.to_datetime(expected.last_batch)
    assert (got.restatements > 0).any()
    assert_same_rows(got, expected, ["day", "source_id"])


def test_baselines_hold_the_usual_range(spark, duck, sf01, own_store):
    for through in ("2024-02-10", "2024-02-10", None, None):
        got = nightly.load_baselines(spark, sf01, through).toPandas().set_index(["source_id", "hour", "month"])
    loads = duck_rows(duck, """
        SELECT source_id, hour(time) AS hour, month(time) AS month, v FROM (
          SELECT source_id, time, active_power_kwh v FROM meter_readings WHERE time >= '2023-01-01' AND time < '2025-01-01'
          QUALIFY row_number() OVER (PARTITION BY source_id, time ORDER BY received_at, seq_no) = 1) WHERE v IS NOT NULL""")
    groups = loads.groupby(["source_id", "hour", "month"]).v
    assert got.readings.to_dict() == groups.size().to_dict()
    for key, values in groups:
        n, row = len(values), got.loc[key]
        assert row.low <= row.typical <= row.high
        for q, point in zip(nightly.USUAL_RANGE, (row.low, row.typical, row.high)):
            assert np.isin(point, values) and (values < point).sum() < (q + 0.01) * n + 1 and (values <= point).sum() >= (q - 0.01) * n - 1
