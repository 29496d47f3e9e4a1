"""Copies laid out for lookups and joins. All rows are made up for the tests."""

from pyspark.sql import functions as F

from storeroom.plans import payment_copies
from storeroom.plans.billing import payment_reconciliation
from storeroom.plans.recommendations import items_ordered_together
from storeroom.sources.sinks import write_clustered


def rows_scanned(df):
    """Rows that the scan of ``df``, a plain filter, hands on after leaving out row groups."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_absent_keys_read_no_row_group(spark, tmp_out):
    # Even ids in no order, so every file's smallest and largest id surround the odd ones.
    rows = spark.range(20_000).select((F.xxhash64("id") % 1_000_000 * 2).alias("id"), F.col("id").alias("tstamp"))
    plain = write_clustered(rows, f"{tmp_out}/plain", by=["tstamp"])
    found = write_clustered(rows, f"{tmp_out}/found", by=["tstamp"], lookup=["id"])
    absent, present = 4321, rows.first()["id"]
    assert rows_scanned(spark.read.parquet(plain).where(F.col("id") == absent)) > 0
    assert rows_scanned(payment_copies.find_payments(spark, found, [absent])) < 20_000 / 4
    assert payment_copies.find_payments(spark, found, [absent]).count() == 0
    assert payment_copies.find_payments(spark, found, [present]).count() == rows.where(F.col("id") == present).count()
    assert payment_copies.find_payments(spark, found, []).count() == 0


def test_bucketed_copies_join_without_a_shuffle(spark, tmp_out):
    invoices = spark.range(200).select("id", F.lit(3).cast("decimal(20,6)").alias("amount"), (F.col("id") % 2 == 0).alias("paid"))
    ids = F.when(F.col("id") % 7 > 0, F.col("id") % 150)
    payments = spark.range(900).select("id", F.lit(1).cast("decimal(20,6)").alias("amount"), ids.alias("invoice"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = payment_copies.reconcile_in_buckets(invoices, payments, tmp_out, buckets=4)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan
        assert sorted(found.collect()) == sorted(payment_reconciliation(invoices, payments).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_pairs_of_a_large_order_group_are_whole(spark, monkeypatch):
    monkeypatch.setattr("storeroom.plans.recommendations.LARGE_GROUP", 4)
    rows = [(1, i) for i in range(11)] + [(2, 3), (2, 4), (2, 4), (None, 1), (3, None)]
    found = {(r.item_a, r.item_b): r.n_groups for r in items_ordered_together(spark.createDataFrame(rows, "order_group long, item long")).collect()}
    assert found == {(a, b): 1 + ((a, b) == (3, 4)) for b in range(11) for a in range(b)}
