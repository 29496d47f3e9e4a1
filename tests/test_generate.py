"""Generated order tables and tickets keep the seed's invariants."""

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from storeroom.plans.generate import generate_order_tables, generate_tickets

AS_OF = datetime(2024, 3, 11, 8, 0, tzinfo=timezone.utc)


def test_order_tables_invariants(spark):
    t = generate_order_tables(spark, as_of=AS_OF)
    for name in ("order_groups", "shop_orders", "invoices", "payments"):
        assert t[name].count() == 250_000, name
    for name in ("invoices", "payments"):
        assert t[name].agg(F.sum("amount")).first()[0] == Decimal("14987500.000000")
    orders = t["shop_orders"]
    assert orders.where(F.col("item").isNull() == F.col("service").isNull()).count() == 0
    assert orders.where(F.col("service") == 21).count() == 1350
    unpaid = {r["id"] for r in t["invoices"].where(~F.col("paid")).select("id").collect()}
    reminded = {r["invoice"] for r in t["sent_emails"].select("invoice").collect()}
    assert len(unpaid) == 1350 and unpaid == reminded
    last = t["order_groups"].where(F.col("status") == "Fulfilled").agg(F.max("placed_at")).first()[0]
    assert last == datetime(2023, 10, 18, 12, 54, 48)
    customers = t["order_groups"].agg(F.min("customer"), F.max("customer")).first()
    assert 1 <= customers[0] and customers[1] <= 14_000
    joined = t["invoices"].join(t["order_groups"].select("id", F.col("customer").alias("gc")), "id")
    assert joined.where(F.col("customer") != F.col("gc")).count() == 0


def test_generation_does_not_depend_on_layout(spark):
    a = generate_order_tables(spark, 300, 700, AS_OF)["shop_orders"]
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = generate_order_tables(spark, 300, 700, AS_OF)["shop_orders"]
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_ticket_invariants(spark):
    tickets = generate_tickets(spark)
    assert tickets.count() == 1_000_500
    closed = tickets.where(F.col("status") == 20).agg(F.max("opened_at")).first()[0]
    assert closed == datetime(2025, 3, 25, 10, 40)
    opened = tickets.where(F.col("status") == 10).agg(F.max("opened_at"), F.min("id"), F.max("id")).first()
    assert tuple(opened) == (datetime(2024, 5, 1, 8, 20), 1_000_001, 1_000_500)
    assert tickets.where((F.col("status") == 20) & (F.col("closed_at") != F.timestamp_add("DAY", F.lit(1), "opened_at"))).count() == 0


def test_generated_tables_pass_integrity_checks(spark):
    from storeroom.operators.integrity import row_violations
    from storeroom.sources.specs import spec
    from storeroom.sources.tables import conform

    t = generate_order_tables(spark, 2_000, 3_000, AS_OF, n_customers=500)
    tables = {name: conform(df, name) for name, df in t.items()}
    for name, df in tables.items():
        parents = {p: tables[p] for _, p in spec(name).references}
        bad = row_violations(df, spec(name), parents)
        assert bad.count() == 0, (name, bad.select("reason").distinct().collect())
