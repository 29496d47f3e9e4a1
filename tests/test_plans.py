"""Physical plans keep the properties the jobs rely on at scale."""

import pytest

from storeroom.plans import billing, customers, metering, orders, tickets


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def full_metadata(spark):
    """Print scan metadata (pushed filters, read schema) without truncation."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_ticket_filter_and_columns_reach_the_scan(spark, sf001):
    p = plan(tickets.open_ticket_ids_job(spark, sf001))
    assert "EqualTo(status,10)" in p
    assert "ReadSchema: struct<id:bigint,status:smallint>" in p


def test_day_bounds_reach_the_scan(spark, sf001):
    p = plan(metering.daily_energy_usage_job(spark, sf001))
    assert "GreaterThanOrEqual(reading_time,2024-03-10" in p and "LessThan(reading_time,2024-03-11" in p
    assert "unit" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_aggregation_is_partial_before_the_shuffle(spark, sf001):
    for df in (metering.energy_usage_by_branch_day_job(spark, sf001), billing.customer_revenue_job(spark, sf001),
               orders.top_items_job(spark, sf001)):
        p = plan(df)
        assert "partial_" in p


@pytest.mark.parametrize("job", [metering.meter_resets_job, metering.branch_day_first_last_job])
def test_no_window_over_a_branch(spark, sf001, job):
    assert "windowspecdefinition(branch_id" not in plan(job(spark, sf001))


def test_no_cartesian_products(spark, sf001):
    jobs = [billing.invoice_customer_lookup_job, billing.payment_reconciliation_job, billing.daily_revenue_job,
            orders.order_status_mismatches_job, customers.marketing_audience_job, tickets.ticket_backlog_by_day_job,
            metering.daily_energy_usage_local_time_job, metering.missing_reading_days_job]
    for job in jobs:
        p = plan(job(spark, sf001))
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p, job.__name__
