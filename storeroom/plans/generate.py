"""Set-based generation of linked order tables and tickets.

Builds the same shapes as a per-row seeding loop, but every table is a
projection of an integer range: ids come from the range, times are an origin
plus the row number in seconds or minutes, and "random" values hash the id
with a seed, so generation needs no shuffle and gives the same rows on any
cluster layout.
"""

from __future__ import annotations

from datetime import datetime, time, timedelta, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.functions.hashing import random_int
from storeroom.functions.time import DEFAULT_AS_OF, run_time, shift_time, time_step, to_instant, ts_lit
from storeroom.operators.sampling import update_sample
from storeroom.plans.billing import invoice_reminders
from storeroom.sources.literals import series
from storeroom.sources.tables import read_table

UTC = timezone.utc

# Seed-data constants: the historical cohort starts at 2023-10-18 00:01:28+01,
# every order is for one of 1,000 items from one of 14,000 customers, every
# invoice and payment is 59.95, sampled orders become service 21, and tickets
# start at 2023-05-01 (closed) and 2024-05-01 (open), one minute apart, with
# the text 'issue text'; closed tickets close a day after opening.
FULFILLED_ORIGIN = datetime(2023, 10, 17, 23, 1, 28, tzinfo=UTC)
N_CUSTOMERS = 14_000
N_ITEMS = 1_000
ORDER_AMOUNT = Decimal("59.95")
SERVICE_CODE = 21
CLOSED_TICKETS_ORIGIN = datetime(2023, 5, 1, tzinfo=UTC)
OPEN_TICKETS_ORIGIN = datetime(2024, 5, 1, tzinfo=UTC)
TICKET_TEXT = b"issue text"


def _cohort(spark: SparkSession, n: int, first_id: int, status: str, origin) -> DataFrame:
    rows = series(spark, 1, n, "i")
    return rows.select(
        (F.col("i") + F.lit(first_id - 1)).alias("id"),
        F.lit(status).alias("status"),
        time_step(origin, "i", "SECOND").alias("t"),
    )


def generate_order_tables(spark: SparkSession, n_fulfilled: int = 50_000, n_placed: int = 200_000,
                          as_of: datetime | None = None, seed: int = 1, n_customers: int = N_CUSTOMERS,
                          n_items: int = N_ITEMS, n_service: int = 1350, n_unpaid: int = 1350) -> dict[str, DataFrame]:
    """Linked customers, order groups, orders, invoices, payments and reminder e-mails.

    A fulfilled cohort starts at the historical origin and a placed cohort two
    days before the UTC midnight of ``as_of``, one group per second. Each group
    has one order, one paid invoice and one payment 30 seconds later. Then
    ``n_service`` random orders become service orders, ``n_unpaid`` random
    invoices are marked unpaid (keeping their payments), and every unpaid
    invoice gets a reminder a day after it was created.
    """
    now = run_time(as_of)
    recent_origin = datetime.combine(now.astimezone(UTC).date(), time(0), tzinfo=UTC) - timedelta(days=2)
    base = _cohort(spark, n_fulfilled, 1, "Fulfilled", ts_lit(FULFILLED_ORIGIN)).unionByName(
        _cohort(spark, n_placed, n_fulfilled + 1, "Placed", ts_lit(recent_origin))
    )
    customer = random_int("id", n_customers, f"{seed}:customer").cast("bigint")
    groups = base.select("id", "status", F.col("t").alias("placed_at"), F.col("t").alias("updated_at"),
                         customer.alias("customer"))
    orders = base.select("id", F.col("id").alias("order_group"), "status", F.col("t").alias("placed_at"),
                         F.col("t").alias("updated_at"), random_int("id", n_items, f"{seed}:item").alias("item"),
                         F.lit(None).cast("int").alias("service"))
    paid_at = shift_time("t", 30, "SECOND")
    invoices = base.select("id", F.lit(ORDER_AMOUNT).cast("decimal(20,6)").alias("amount"), customer.alias("customer"),
                           F.lit(True).alias("paid"), F.col("id").alias("order_group"),
                           paid_at.alias("updated_at"), F.col("t").alias("created_at"))
    payments = base.select("id", paid_at.alias("tstamp"), F.lit(ORDER_AMOUNT).cast("decimal(20,6)").alias("amount"),
                           F.col("id").alias("invoice"))
    orders = update_sample(orders, "id", n_service, f"{seed}:service",
                           {"item": F.lit(None), "service": F.lit(SERVICE_CODE)})
    invoices = update_sample(invoices, "id", n_unpaid, f"{seed}:unpaid", {"paid": F.lit(False)})
    customers = series(spark, 1, n_customers, "id").select(
        "id", F.concat(F.lit("Customer "), F.col("id").cast("string")).alias("first_name"),
        F.lit(None).cast("string").alias("middle_name"), F.lit(None).cast("string").alias("last_name"),
        F.lit(False).alias("marketing_consent"),
    )
    return {
        "customers": customers,
        "order_groups": groups,
        "shop_orders": orders,
        "invoices": invoices,
        "payments": payments,
        "sent_emails": invoice_reminders(invoices),
    }


def generate_tickets(spark: SparkSession, n_closed: int = 1_000_000, n_open: int = 500) -> DataFrame:
    """Closed tickets a minute apart, closed a day after opening, then open tickets
    a minute apart; ids follow the order of the two batches."""
    closed = series(spark, 1, n_closed, "n").select(
        F.col("n").alias("id"), F.lit(TICKET_TEXT).alias("content"), F.lit(20).cast("smallint").alias("status"),
        time_step(ts_lit(CLOSED_TICKETS_ORIGIN), "n", "MINUTE").alias("opened_at"),
    ).withColumn("closed_at", shift_time("opened_at", 1, "DAY"))
    opened = series(spark, 1, n_open, "n").select(
        (F.col("n") + F.lit(n_closed)).alias("id"), F.lit(TICKET_TEXT).alias("content"),
        F.lit(10).cast("smallint").alias("status"),
        time_step(ts_lit(OPEN_TICKETS_ORIGIN), "n", "MINUTE").alias("opened_at"),
        F.lit(None).cast("timestamp").alias("closed_at"),
    )
    return closed.unionByName(opened)


# ---------------------------------------------------------------------------
# Jobs sized from the given tables, so the generated volume follows them.


def generate_order_tables_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, seed: int = 1) -> DataFrame:
    """Generate order tables with as many fulfilled and placed groups as the stored
    order groups, and return one row per generated group with its order,
    invoice, payment and reminder."""
    counts = read_table(spark, root, "order_groups").agg(
        F.count_if(F.col("status") == "Fulfilled").alias("f"), F.count_if(F.col("status") == "Placed").alias("p")
    ).first()
    t = generate_order_tables(spark, counts["f"], counts["p"], to_instant(as_of), seed)
    o = t["shop_orders"].select("id", "item", "service")
    i = t["invoices"].select("id", "amount", "paid", "created_at")
    p = t["payments"].select(F.col("invoice").alias("id"), F.col("tstamp").alias("paid_at"))
    r = t["sent_emails"].select(F.col("invoice").alias("id"), F.col("tstamp").alias("reminder_at"))
    return t["order_groups"].join(o, "id").join(i, "id").join(p, "id").join(r, "id", "left")


def generate_tickets_job(spark: SparkSession, root: str) -> DataFrame:
    """Generate as many closed and open tickets as the stored tickets table holds."""
    counts = read_table(spark, root, "tickets").agg(
        F.count_if(F.col("status") == 20).alias("c"), F.count_if(F.col("status") == 10).alias("o")
    ).first()
    return generate_tickets(spark, counts["c"], counts["o"])


# Reference SQL (DuckDB) for the generated tickets.
GENERATE_TICKETS_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE status = 20) AS nc, count(*) FILTER (WHERE status = 10) AS no FROM tickets)
SELECT n AS id, CAST('issue text' AS BLOB) AS content, CAST(20 AS SMALLINT) AS status,
       TIMESTAMPTZ '2023-05-01 00:00:00+00' + n * INTERVAL 1 MINUTE AS opened_at,
       TIMESTAMPTZ '2023-05-01 00:00:00+00' + n * INTERVAL 1 MINUTE + INTERVAL 1 DAY AS closed_at
FROM c, range(1, c.nc + 1) r(n)
UNION ALL
SELECT c.nc + n, CAST('issue text' AS BLOB), CAST(10 AS SMALLINT),
       TIMESTAMPTZ '2024-05-01 00:00:00+00' + n * INTERVAL 1 MINUTE, NULL
FROM c, range(1, c.no + 1) r(n)
"""

# Reference SQL (DuckDB) for the generated order tables with the default run
# instant (placed cohort from 2024-03-09 00:00 UTC) and seed 1.
GENERATE_ORDER_TABLES_SQL = """
WITH c AS (
    SELECT count(*) FILTER (WHERE status = 'Fulfilled') AS nf, count(*) FILTER (WHERE status = 'Placed') AS np
    FROM order_groups
), base AS (
    SELECT i AS id, 'Fulfilled' AS status, TIMESTAMPTZ '2023-10-17 23:01:28+00' + i * INTERVAL 1 SECOND AS t
    FROM c, range(1, c.nf + 1) r(i)
    UNION ALL
    SELECT c.nf + i, 'Placed', TIMESTAMPTZ '2024-03-09 00:00:00+00' + i * INTERVAL 1 SECOND
    FROM c, range(1, c.np + 1) r(i)
), g AS (
    SELECT *,
           CAST(floor(CAST(CAST('0x' || substr(md5('1:customer:' || id), 1, 8) AS BIGINT) AS DOUBLE)
                      / 4294967296.0 * 14000) + 1 AS BIGINT) AS customer,
           CAST(floor(CAST(CAST('0x' || substr(md5('1:item:' || id), 1, 8) AS BIGINT) AS DOUBLE)
                      / 4294967296.0 * 1000) + 1 AS INTEGER) AS item0
    FROM base
), svc AS (SELECT id FROM base ORDER BY md5('1:service:' || id), id LIMIT 1350),
unp AS (SELECT id FROM base ORDER BY md5('1:unpaid:' || id), id LIMIT 1350)
SELECT g.id, g.status, g.t AS placed_at, g.t AS updated_at, g.customer,
       CASE WHEN svc.id IS NULL THEN g.item0 END AS item,
       CASE WHEN svc.id IS NOT NULL THEN 21 END AS service,
       CAST(59.95 AS DECIMAL(20,6)) AS amount, unp.id IS NULL AS paid, g.t AS created_at,
       g.t + INTERVAL 30 SECOND AS paid_at,
       CASE WHEN unp.id IS NOT NULL THEN g.t + INTERVAL 1 DAY END AS reminder_at
FROM g LEFT JOIN svc USING (id) LEFT JOIN unp USING (id)
"""
