"""Each report job against its reference SQL."""

import pytest

from meterflow.plans import reports, reports_sql
from tests.compare import assert_same_rows, duck_rows, spark_rows

REPORTS = {
    reports.filter_date_range: (reports_sql.FILTER_DATE_RANGE_SQL, ["source_id", "time"]),
    reports.filter_day_type: (reports_sql.FILTER_DAY_TYPE_SQL, ["source_id", "time"]),
    reports.load_profile: (reports_sql.LOAD_PROFILE_SQL, ["source_id", "hour"]),
    reports.weekday_hour_heatmap: (reports_sql.WEEKDAY_HOUR_HEATMAP_SQL, ["source_id", "dow"]),
    reports.monthly_by_season: (reports_sql.MONTHLY_BY_SEASON_SQL, ["source_id", "month"]),
    reports.submeter_breakdown: (reports_sql.SUBMETER_BREAKDOWN_SQL, ["source_id", "month", "circuit"]),
    reports.selection_kpis: (reports_sql.SELECTION_KPIS_SQL, ["source_id"]),
    reports.feature_stats: (reports_sql.FEATURE_STATS_SQL, ["source_id"]),
    reports.capacity_factor_by_month: (reports_sql.CAPACITY_FACTOR_BY_MONTH_SQL, ["source_id", "month"]),
    reports.generation_kpis: (reports_sql.GENERATION_KPIS_SQL, ["source_id"]),
    reports.empirical_power_curve: (reports_sql.EMPIRICAL_POWER_CURVE_SQL, ["source_id", "ws_bin"]),
}


@pytest.mark.parametrize("job", REPORTS, ids=lambda job: job.__name__)
def test_report_matches_reference_sql(spark, sf01, duck, job):
    sql, keys = REPORTS[job]
    got = spark_rows(job(spark, sf01))
    for day in {"first_day", "last_day"} & set(got.columns):
        got[day] = got[day].astype("datetime64[us]")
    assert_same_rows(got, duck_rows(duck, sql), keys)
