import pytest

from storeroom.plans import metering as m
from tests.oracle import assert_same, duck

CASES = [
    (m.daily_energy_usage_job, m.DAILY_ENERGY_USAGE_SQL),
    (m.daily_energy_usage_by_branch_job, m.DAILY_ENERGY_USAGE_BY_BRANCH_SQL),
    (m.daily_energy_usage_local_time_job, m.DAILY_ENERGY_USAGE_LOCAL_TIME_SQL),
    (m.energy_usage_by_branch_day_job, m.ENERGY_USAGE_BY_BRANCH_DAY_SQL),
    (m.branch_day_first_last_job, m.BRANCH_DAY_FIRST_LAST_SQL),
    (m.meter_resets_job, m.METER_RESETS_SQL),
    (m.missing_reading_days_job, m.MISSING_READING_DAYS_SQL),
    (m.monthly_energy_usage_job, m.MONTHLY_ENERGY_USAGE_SQL),
    (m.energy_unit_violations_job, m.ENERGY_UNIT_VIOLATIONS_SQL),
    (m.energy_readings_in_period_job, m.ENERGY_READINGS_IN_PERIOD_SQL),
    (m.dedupe_energy_readings_job, m.DEDUPE_ENERGY_READINGS_SQL),
    (m.energy_usage_message_job, m.ENERGY_USAGE_MESSAGE_SQL),
    (m.top_energy_branches_job, m.TOP_ENERGY_BRANCHES_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, root_name, job, sql):
    root = f"{data_dir}/{root_name}"
    assert_same(job(spark, root), duck(root), sql)
