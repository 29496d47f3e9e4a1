"""Invoices, payments and reminders.

Amounts are exact decimals: sums widen to decimal(38,6) and never pass
through floating point. Payments are aggregated per invoice before they are
joined to invoices, so an invoice with many payments is reduced map-side.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeroom.functions.time import (
    DEFAULT_AS_OF,
    hours_between,
    in_period,
    month_start,
    run_time,
    shift_time,
    to_instant,
    ts_lit,
    utc_date,
    whole_days_between,
)
from storeroom.operators.integrity import check_foreign_key, check_primary_key
from storeroom.operators.lookup import lookup_value
from storeroom.operators.quantiles import exact_quantiles
from storeroom.operators.sampling import sample_keys, update_rows
from storeroom.session import checkpoint_root, scratch_path
from storeroom.sources.sinks import write_clustered
from storeroom.sources.tables import read_table

TOTAL = "decimal(38,6)"
REMINDER = "Invoice reminder"


def customer_revenue(invoices: DataFrame) -> DataFrame:
    """Per invoiced customer: invoice count, total and paid-flagged amounts, first and last invoice."""
    amount = F.col("amount")
    return (
        invoices.where(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_invoices"),
            F.sum(amount).cast(TOTAL).alias("total_amount"),
            F.coalesce(F.sum(F.when(F.col("paid"), amount)), F.lit(0)).cast(TOTAL).alias("paid_amount"),
            F.min("created_at").alias("first_invoice_at"),
            F.max("created_at").alias("last_invoice_at"),
        )
    )


def top_customers_by_revenue(invoices: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest invoiced total, ties to the smaller id, with names.

    Customers are reduced to the ``k`` winners, sent to every task, before anything of them is shuffled.
    """
    checkpoint_root(invoices.sparkSession)
    totals = invoices.where(F.col("customer").isNotNull()).groupBy("customer").agg(
        F.sum("amount").cast(TOTAL).alias("total_amount")
    )
    top = totals.orderBy(F.col("total_amount").desc(), F.col("customer").asc()).limit(k).checkpoint()
    names = customers.select(F.col("id").alias("customer"), "first_name", "last_name")
    names = names.join(F.broadcast(top.select("customer")), "customer", "left_semi")
    w = Window.orderBy(F.col("total_amount").desc(), F.col("customer").asc())
    return (
        top.join(names, "customer", "left")
        .select(F.row_number().over(w).cast("int").alias("rank"), "customer", "total_amount", "first_name", "last_name")
    )


def daily_revenue(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Per UTC day: invoices created and their amount, payments received and their amount."""
    inv = (
        invoices.where(F.col("created_at").isNotNull())
        .groupBy(utc_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_invoices"), F.sum("amount").alias("invoiced"))
    )
    pay = payments.groupBy(utc_date("tstamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum("amount").alias("received")
    )
    return inv.join(pay, "day", "full").select(
        "day",
        F.coalesce("n_invoices", F.lit(0)).cast("bigint").alias("n_invoices"),
        F.coalesce("invoiced", F.lit(0)).cast(TOTAL).alias("invoiced"),
        F.coalesce("n_payments", F.lit(0)).cast("bigint").alias("n_payments"),
        F.coalesce("received", F.lit(0)).cast(TOTAL).alias("received"),
    )


def invoice_reminders(invoices: DataFrame, delay_days: int = 1) -> DataFrame:
    """One reminder e-mail row per unpaid invoice, dated ``delay_days`` after creation."""
    return invoices.where(~F.col("paid")).select(
        shift_time("created_at", delay_days, "DAY").alias("tstamp"),
        F.col("customer"),
        F.lit(REMINDER).alias("type"),
        F.col("id").alias("invoice"),
    )


def reminder_problems(reminders: DataFrame, sent_emails: DataFrame, customers: DataFrame) -> DataFrame:
    """(invoice, tstamp, problem) for reminders that break the e-mail history's rules.

    Problems: ``null_tstamp``; ``duplicate_tstamp`` (equal to another
    reminder's or a stored e-mail's timestamp); ``unknown_customer``.
    """
    nulls = reminders.where(F.col("tstamp").isNull()).select("invoice", "tstamp", F.lit("null_tstamp").alias("problem"))
    clashes = check_primary_key(
        reminders.where(F.col("tstamp").isNotNull()), "tstamp", sent_emails.select("tstamp")
    ).select("tstamp")
    dups = reminders.join(clashes, "tstamp", "left_semi").select(
        "invoice", "tstamp", F.lit("duplicate_tstamp").alias("problem")
    )
    unknown = check_foreign_key(reminders, "customer", customers).select(
        "invoice", "tstamp", F.lit("unknown_customer").alias("problem")
    )
    return nulls.unionByName(dups).unionByName(unknown)


def record_invoice_reminders(invoices: DataFrame, customers: DataFrame, sent_emails_path: str,
                             delay_days: int = 1) -> DataFrame:
    """Append the unpaid-invoice reminders to the e-mail history at ``sent_emails_path``.

    The whole batch is checked first; any problem refuses the whole batch and
    the history stays as it was. Returns the problems: empty means written.
    """
    spark = invoices.sparkSession
    checkpoint_root(spark)
    reminders = invoice_reminders(invoices, delay_days).checkpoint(eager=True)
    history = spark.read.parquet(sent_emails_path)
    problems = reminder_problems(reminders, history, customers).checkpoint(eager=True)
    if problems.limit(1).count() == 0:
        reminders.select("tstamp", "customer", "type", "invoice").write.mode("append").parquet(sent_emails_path)
    return problems


def sample_unpaid_invoices(invoices: DataFrame, n: int = 1350, seed: int = 7, target: str | None = None) -> DataFrame:
    """Mark an exact-size repeatable random sample of invoices unpaid and write the new snapshot.

    Payments, amounts and timestamps are left as they are. Returns the
    snapshot as read back from ``target`` (a new location).
    """
    chosen = sample_keys(invoices, "id", n, seed)
    updated = update_rows(invoices, chosen, "id", {"paid": F.lit(False)})
    return _write_snapshot(updated, target)


def _write_snapshot(df: DataFrame, target: str | None) -> DataFrame:
    spark = df.sparkSession
    path = target or scratch_path(spark, "snapshot")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def invoice_customer_lookup(invoices: DataFrame, order_groups: DataFrame) -> DataFrame:
    """Each invoice's customer beside its order group's customer; fails if a group id repeats."""
    looked = lookup_value(invoices, order_groups, "order_group", "id", "customer", "group_customer")
    same = F.when(F.col("customer").isNotNull() & F.col("group_customer").isNotNull(),
                  F.col("customer") == F.col("group_customer"))
    return looked.select("id", "order_group", "customer", "group_customer", same.alias("same_customer"))


def payment_reconciliation(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """Every invoice's amount and paid flag against the payments recorded for it."""
    per_invoice = payments.where(F.col("invoice").isNotNull()).groupBy(F.col("invoice").alias("id")).agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum("amount").alias("total_paid")
    )
    joined = invoices.select("id", "amount", "paid").join(per_invoice, "id", "left")
    n = F.coalesce("n_payments", F.lit(0)).cast("bigint")
    paid_sum = F.coalesce("total_paid", F.lit(0)).cast(TOTAL)
    balance = (F.col("amount") - paid_sum).cast(TOTAL)
    out = joined.select("id", "amount", "paid", n.alias("n_payments"), paid_sum.alias("total_paid"),
                        balance.alias("balance"))
    state = F.when(F.col("balance") == 0, "settled").when(F.col("balance") > 0, "underpaid").otherwise("overpaid")
    mismatch = (F.col("paid") & (F.col("balance") > 0)) | (
        ~F.col("paid") & (F.col("balance") <= 0) & (F.col("n_payments") > 0)
    )
    return out.select("*", state.alias("state"), mismatch.alias("flag_mismatch"))


def unpaid_invoice_aging(invoices: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Unpaid invoices by age at ``as_of``: 0-30, 31-60, 61-90, 91+ days, or unknown."""
    now = ts_lit(run_time(as_of))
    unpaid = invoices.where(~F.col("paid") & (F.col("created_at").isNull() | (F.col("created_at") <= now)))
    age = whole_days_between(F.col("created_at"), now)
    bucket = (
        F.when(F.col("created_at").isNull(), "unknown")
        .when(age <= 30, "0-30")
        .when(age <= 60, "31-60")
        .when(age <= 90, "61-90")
        .otherwise("91+")
    )
    return unpaid.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_invoices"), F.sum("amount").cast(TOTAL).alias("total_amount")
    )


def write_payments_by_time(payments: DataFrame, target: str) -> str:
    """Write payments laid out by ``tstamp``, so a time range reads few files and row groups, with
    bloom filters for lookups by payment or invoice."""
    return write_clustered(payments, target, by=["tstamp"], lookup=["id", "invoice"])


def payments_in_period(spark: SparkSession, clustered_path: str, start, end) -> DataFrame:
    """Payments with ``start <= tstamp < end`` from a copy laid out by payment time."""
    return spark.read.parquet(clustered_path).where(in_period("tstamp", to_instant(start), to_instant(end))).select(
        "id", "tstamp", "amount", "invoice"
    )


def uninvoiced_order_groups(order_groups: DataFrame, invoices: DataFrame) -> DataFrame:
    """Order groups not cancelled (NULL and unknown labels included) that no invoice refers to."""
    billable = order_groups.where(~F.col("status").eqNullSafe("Cancelled"))
    billed = invoices.where(F.col("order_group").isNotNull()).select(F.col("order_group").alias("id"))
    return billable.join(billed, "id", "left_anti").select("id", "status", "placed_at", "customer")


def duplicate_payments(payments: DataFrame) -> DataFrame:
    """Payments submitted more than once: the same invoice, amount and time under different ids.

    One row per repeated (invoice, tstamp, amount) with the ids involved and
    the amount received beyond the first copy. Payments without an invoice are
    left out.
    """
    return (
        payments.where(F.col("invoice").isNotNull())
        .groupBy("invoice", "tstamp", "amount")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_copies"), F.collect_list("id").alias("ids"))
        .where(F.col("n_copies") > 1)
        .select(
            "invoice", "tstamp", "amount", "n_copies", F.array_sort("ids").alias("payment_ids"),
            (F.col("amount") * (F.col("n_copies") - 1)).cast(TOTAL).alias("excess_amount"),
        )
    )


def payment_delay_by_month(invoices: DataFrame, payments: DataFrame) -> DataFrame:
    """How long invoices wait for their first payment, per UTC month of creation.

    The first payment of an invoice is its earliest payment row (refunds
    included); invoices whose first payment precedes their creation, or that
    have no creation time, are counted in ``n_inconsistent`` and not measured.
    Invoices without payments count in ``n_unpaid``. Median and 90th
    percentile are exact values from the data (lower middle; smallest value
    with at least 90% at or below it).
    """
    first_paid = payments.where(F.col("invoice").isNotNull()).groupBy(F.col("invoice").alias("id")).agg(
        F.min("tstamp").alias("first_paid_at")
    )
    joined = invoices.select("id", "created_at").join(first_paid, "id", "left")
    measurable = F.col("created_at").isNotNull() & (F.col("first_paid_at") >= F.col("created_at"))
    hours = F.when(measurable, hours_between("created_at", "first_paid_at"))
    delays = joined.where(F.col("created_at").isNotNull() | F.col("first_paid_at").isNotNull()).select(
        month_start(F.coalesce("created_at", "first_paid_at")).alias("month"),
        hours.alias("_h"),
        F.col("first_paid_at").isNull().alias("_unpaid"),
        (F.col("first_paid_at").isNotNull() & ~measurable).alias("_odd"),
    )
    summary = delays.groupBy("month").agg(
        F.count("_h").cast("bigint").alias("n_paid"),
        F.avg("_h").alias("mean_hours"),
        F.count_if("_unpaid").cast("bigint").alias("n_unpaid"),
        F.count_if("_odd").cast("bigint").alias("n_inconsistent"),
    )
    middle = exact_quantiles(delays, ["month"], "_h", {"median_hours": 0.5, "p90_hours": 0.9})
    return summary.join(middle, "month", "left").select(
        "month", "n_paid", "mean_hours", "median_hours", "p90_hours", "n_unpaid", "n_inconsistent"
    )


# ---------------------------------------------------------------------------
# Jobs over a table root.


def customer_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Per invoiced customer: invoice count, total and paid-flagged amounts, first and last invoice.

    Reads the tables under ``root``.
    """
    return customer_revenue(read_table(spark, root, "invoices"))


def top_customers_by_revenue_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest invoiced total, ties to the smaller id, with names.

    Reads the tables under ``root``.
    """
    return top_customers_by_revenue(read_table(spark, root, "invoices"), read_table(spark, root, "customers"), k)


def daily_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: invoices created and their amount, payments received and their amount.

    Reads the tables under ``root``.
    """
    return daily_revenue(read_table(spark, root, "invoices"), read_table(spark, root, "payments"))


def invoice_reminders_job(spark: SparkSession, root: str, delay_days: int = 1) -> DataFrame:
    """One reminder e-mail row per unpaid invoice, dated ``delay_days`` after creation.

    Reads the tables under ``root``.
    """
    return invoice_reminders(read_table(spark, root, "invoices"), delay_days)


def sample_unpaid_invoices_job(spark: SparkSession, root: str, n: int = 1350, seed: int = 7) -> DataFrame:
    """Mark an exact-size repeatable random sample of invoices unpaid and write the new snapshot.

    Reads the tables under ``root``.
    """
    return sample_unpaid_invoices(read_table(spark, root, "invoices"), n, seed)


def invoice_customer_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """Each invoice's customer beside its order group's customer; fails if a group id repeats.

    Reads the tables under ``root``.
    """
    return invoice_customer_lookup(read_table(spark, root, "invoices"), read_table(spark, root, "order_groups"))


def payment_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Every invoice's amount and paid flag against the payments recorded for it. Reads the tables
    under ``root``.
    """
    return payment_reconciliation(read_table(spark, root, "invoices"), read_table(spark, root, "payments"))


def unpaid_invoice_aging_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Unpaid invoices by age at ``as_of``: 0-30, 31-60, 61-90, 91+ days, or unknown.

    Reads the tables under ``root``.
    """
    return unpaid_invoice_aging(read_table(spark, root, "invoices"), to_instant(as_of))


def payments_in_period_job(spark: SparkSession, root: str, start="2024-01-01T00:00:00+00:00",
                           end="2024-02-01T00:00:00+00:00") -> DataFrame:
    """Payments with ``start <= tstamp < end`` from a copy laid out by payment time.

    Reads the tables under ``root``.
    """
    path = write_payments_by_time(read_table(spark, root, "payments"), scratch_path(spark, "payments-by-time"))
    return payments_in_period(spark, path, start, end)


def payment_delay_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """How long invoices wait for their first payment, per UTC month of creation. Reads the tables
    under ``root``.
    """
    return payment_delay_by_month(read_table(spark, root, "invoices"), read_table(spark, root, "payments"))


def duplicate_payments_job(spark: SparkSession, root: str) -> DataFrame:
    """Payments submitted more than once: the same invoice, amount and time under different ids.

    Reads the tables under ``root``.
    """
    return duplicate_payments(read_table(spark, root, "payments"))


def uninvoiced_order_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Order groups not cancelled (NULL and unknown labels included) that no invoice refers to.

    Reads the tables under ``root``.
    """
    return uninvoiced_order_groups(read_table(spark, root, "order_groups"), read_table(spark, root, "invoices"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above with default parameters.

CUSTOMER_REVENUE_SQL = """
SELECT customer, count(*) AS n_invoices, CAST(sum(amount) AS DECIMAL(38,6)) AS total_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE paid), 0) AS DECIMAL(38,6)) AS paid_amount,
       min(created_at) AS first_invoice_at, max(created_at) AS last_invoice_at
FROM invoices WHERE customer IS NOT NULL GROUP BY customer
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = """
WITH t AS (
    SELECT customer, CAST(sum(amount) AS DECIMAL(38,6)) AS total_amount
    FROM invoices WHERE customer IS NOT NULL GROUP BY customer
), r AS (
    SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, customer) AS INTEGER) AS rank, customer, total_amount
    FROM t
)
SELECT r.rank, r.customer, r.total_amount, c.first_name, c.last_name
FROM r LEFT JOIN customers c ON c.id = r.customer WHERE r.rank <= 10
"""

DAILY_REVENUE_SQL = """
WITH i AS (
    SELECT CAST(timezone('UTC', created_at) AS DATE) AS day, count(*) AS n, sum(amount) AS s
    FROM invoices WHERE created_at IS NOT NULL GROUP BY 1
), p AS (
    SELECT CAST(timezone('UTC', tstamp) AS DATE) AS day, count(*) AS n, sum(amount) AS s FROM payments GROUP BY 1
)
SELECT coalesce(i.day, p.day) AS day, coalesce(i.n, 0) AS n_invoices,
       CAST(coalesce(i.s, 0) AS DECIMAL(38,6)) AS invoiced, coalesce(p.n, 0) AS n_payments,
       CAST(coalesce(p.s, 0) AS DECIMAL(38,6)) AS received
FROM i FULL JOIN p ON i.day = p.day
"""

INVOICE_REMINDERS_SQL = """
SELECT created_at + INTERVAL 1 DAY AS tstamp, customer, 'Invoice reminder' AS type, id AS invoice
FROM invoices WHERE NOT paid
"""

INVOICE_CUSTOMER_LOOKUP_SQL = """
SELECT i.id, i.order_group, i.customer,
       (SELECT g.customer FROM order_groups g WHERE g.id = i.order_group) AS group_customer,
       CASE WHEN i.customer IS NOT NULL
                 AND (SELECT g.customer FROM order_groups g WHERE g.id = i.order_group) IS NOT NULL
            THEN i.customer = (SELECT g.customer FROM order_groups g WHERE g.id = i.order_group) END
           AS same_customer
FROM invoices i
"""

PAYMENT_RECONCILIATION_SQL = """
WITH p AS (SELECT invoice, count(*) AS n, sum(amount) AS s FROM payments WHERE invoice IS NOT NULL GROUP BY invoice),
j AS (
    SELECT i.id, i.amount, i.paid, coalesce(p.n, 0) AS n_payments,
           CAST(coalesce(p.s, 0) AS DECIMAL(38,6)) AS total_paid
    FROM invoices i LEFT JOIN p ON p.invoice = i.id
)
SELECT id, amount, paid, n_payments, total_paid, CAST(amount - total_paid AS DECIMAL(38,6)) AS balance,
       CASE WHEN amount - total_paid = 0 THEN 'settled' WHEN amount - total_paid > 0 THEN 'underpaid'
            ELSE 'overpaid' END AS state,
       (paid AND amount - total_paid > 0) OR (NOT paid AND amount - total_paid <= 0 AND n_payments > 0)
           AS flag_mismatch
FROM j
"""

UNPAID_INVOICE_AGING_SQL = """
WITH u AS (
    SELECT amount, created_at,
           floor((epoch_us(TIMESTAMPTZ '2024-03-11 08:00:00+00') - epoch_us(created_at)) / 86400000000.0) AS age
    FROM invoices
    WHERE NOT paid AND (created_at IS NULL OR created_at <= TIMESTAMPTZ '2024-03-11 08:00:00+00')
)
SELECT CASE WHEN created_at IS NULL THEN 'unknown' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
            WHEN age <= 90 THEN '61-90' ELSE '91+' END AS bucket,
       count(*) AS n_invoices, CAST(sum(amount) AS DECIMAL(38,6)) AS total_amount
FROM u GROUP BY 1
"""

PAYMENTS_IN_PERIOD_SQL = """
SELECT id, tstamp, amount, invoice FROM payments
WHERE tstamp >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND tstamp < TIMESTAMPTZ '2024-02-01 00:00:00+00'
"""

UNINVOICED_ORDER_GROUPS_SQL = """
SELECT g.id, g.status, g.placed_at, g.customer FROM order_groups g
WHERE g.status IS DISTINCT FROM 'Cancelled'
  AND NOT EXISTS (SELECT 1 FROM invoices i WHERE i.order_group = g.id)
"""

SAMPLE_UNPAID_INVOICES_SQL = """
WITH chosen AS (SELECT id FROM invoices ORDER BY md5('7:' || CAST(id AS VARCHAR)), id LIMIT 1350)
SELECT i.id, i.amount, i.customer, CASE WHEN c.id IS NULL THEN i.paid ELSE false END AS paid,
       i.order_group, i.updated_at, i.created_at
FROM invoices i LEFT JOIN chosen c ON c.id = i.id
"""

DUPLICATE_PAYMENTS_SQL = """
SELECT invoice, tstamp, amount, count(*) AS n_copies, list_sort(list(id)) AS payment_ids,
       CAST(amount * (count(*) - 1) AS DECIMAL(38,6)) AS excess_amount
FROM payments WHERE invoice IS NOT NULL
GROUP BY invoice, tstamp, amount HAVING count(*) > 1
"""

PAYMENT_DELAY_BY_MONTH_SQL = """
WITH f AS (SELECT invoice, min(tstamp) AS first_paid_at FROM payments WHERE invoice IS NOT NULL GROUP BY invoice),
j AS (
    SELECT i.created_at, f.first_paid_at,
           i.created_at IS NOT NULL AND f.first_paid_at >= i.created_at AS ok
    FROM invoices i LEFT JOIN f ON f.invoice = i.id
    WHERE i.created_at IS NOT NULL OR f.first_paid_at IS NOT NULL
), h AS (
    SELECT CAST(date_trunc('month', timezone('UTC', coalesce(created_at, first_paid_at))) AS DATE) AS month,
           CASE WHEN ok THEN (epoch_us(first_paid_at) - epoch_us(created_at)) / 3600000000.0 END AS h,
           first_paid_at IS NULL AS unpaid,
           first_paid_at IS NOT NULL AND NOT coalesce(ok, false) AS odd
    FROM j
)
SELECT month, count(h) AS n_paid, avg(h) AS mean_hours, quantile_disc(h, 0.5) AS median_hours,
       quantile_disc(h, 0.9) AS p90_hours, count(*) FILTER (WHERE unpaid) AS n_unpaid,
       count(*) FILTER (WHERE odd) AS n_inconsistent
FROM h GROUP BY month
"""
