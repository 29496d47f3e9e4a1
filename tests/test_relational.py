"""Thin relational operators and scalar helpers."""

from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from storeroom.functions.formatting import exact_difference, timestamp_text, usage_message
from storeroom.functions.hashing import random_int
from storeroom.functions.time import parse_flag, parse_instant, shift_time, time_step
from storeroom.operators.relational import (
    derive_columns,
    filter_equals,
    filter_period,
    insert_select,
    project,
    staged_query,
    total,
    union_batches,
)
from storeroom.operators.sampling import sample_exact
from storeroom.operators.windows import first_per_group

UTC = timezone.utc


def test_project_filter_derive(spark):
    df = spark.createDataFrame([(1, 10, True), (2, None, False), (3, 10, None)], "id int, status int, flag boolean")
    assert project(df, ["id"]).columns == ["id"] and project(df).columns == df.columns
    assert [r["id"] for r in filter_equals(df, "status", 10).collect()] == [1, 3]
    assert [r["id"] for r in filter_equals(df, "flag", True).collect()] == [1]
    out = derive_columns(df, {"k": F.lit("x"), "twice": F.col("id") * 2}).orderBy("id").collect()
    assert [(r["k"], r["twice"]) for r in out] == [("x", 2), ("x", 4), ("x", 6)]


def test_filter_period_is_half_open(spark):
    ts = [datetime(2024, 1, 1, 23, 59, 59, 999999, tzinfo=UTC), datetime(2024, 1, 2, tzinfo=UTC),
          datetime(2024, 1, 2, 23, 59, tzinfo=UTC), datetime(2024, 1, 3, tzinfo=UTC)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "i int, t timestamp")
    day = filter_period(df, "t", "2024-01-02T00:00:00+00:00", "2024-01-03T00:00:00+00:00")
    assert [r["i"] for r in day.orderBy("i").collect()] == [1, 2]


def test_total_is_one_row_even_when_empty(spark):
    df = spark.createDataFrame([(Decimal("1.50"),), (Decimal("-0.25"),)], "v decimal(20,6)")
    assert total(df, "v").first()["total"] == Decimal("1.25")
    assert total(df.where("v > 100"), "v").collect()[0]["total"] is None


def test_union_batches_fills_missing_columns(spark):
    a = spark.createDataFrame([(1, "x")], "id int, c string")
    b = spark.createDataFrame([(2,)], "id int")
    assert sorted(tuple(r) for r in union_batches(a, b).collect()) == [(1, "x"), (2, None)]


def test_staged_query_and_insert_select(spark, tmp_out):
    df = spark.createDataFrame([(1, 10), (2, 20), (3, 10)], "id int, status int")
    out = staged_query(spark, {"t": df}, "SELECT id FROM {t} WHERE status = :s", {"s": 10})
    assert sorted(r["id"] for r in out.collect()) == [1, 3]
    target = f"{tmp_out}/log"
    spark.createDataFrame([(0,)], "id int").write.parquet(target)
    insert_select(spark, "SELECT id FROM {t} WHERE status = :s", target, {"s": 20}, {"t": df})
    assert sorted(r["id"] for r in spark.read.parquet(target).collect()) == [0, 2]


def test_time_helpers(spark):
    df = spark.createDataFrame([("2023-10-18 00:01:28+01", "t", 3)], "s string, f string, n int")
    row = df.select(
        parse_instant("s").alias("i"), parse_flag("f").alias("b"),
        time_step(datetime(2023, 5, 1, tzinfo=UTC), "n", "MINUTE").alias("m"),
        shift_time(parse_instant("s"), 30, "SECOND").alias("p"),
        timestamp_text(parse_instant("s")).alias("txt"),
    ).first()
    assert row["i"] == datetime(2023, 10, 17, 23, 1, 28) and row["b"] is True
    assert row["m"] == datetime(2023, 5, 1, 0, 3) and row["p"] == datetime(2023, 10, 17, 23, 1, 58)
    assert row["txt"] == "2023-10-17 23:01:28.000000"


def test_exact_difference_and_message(spark):
    df = spark.createDataFrame([(Decimal("110.25"), Decimal("100"))], "a decimal(20,6), b decimal(20,6)")
    row = df.select(exact_difference("a", "b").alias("d"),
                    usage_message(F.lit("2024-03-10").cast("date"), F.lit(None).cast("decimal(38,6)")).alias("m")).first()
    assert row["d"] == Decimal("10.25") and row["m"] == "Energy usage for 2024-03-10: no readings"


def test_random_int_range_and_spread(spark):
    df = spark.range(1, 20001).select(random_int("id", 10, 3).alias("r"))
    counts = {r["r"]: r["count"] for r in df.groupBy("r").count().collect()}
    assert set(counts) == set(range(1, 11))
    assert min(counts.values()) > 1700


def test_sample_exact_rows_and_first_per_group(spark):
    df = spark.createDataFrame([(i, i % 3) for i in range(1, 11)], "id bigint, g int")
    assert sample_exact(df, "id", 4, 9).count() == 4
    firsts = sorted(tuple(r) for r in first_per_group(df, ["g"], [F.col("id").desc()]).collect())
    assert firsts == [(8, 2), (9, 0), (10, 1)]


def test_insert_select_with_table_rules(spark, tmp_out):
    import pytest

    from storeroom.sources.sinks import BatchRefused
    from storeroom.sources.specs import spec

    target = f"{tmp_out}/audit"
    s = spec("audit_log")
    spark.createDataFrame([(1, "a", "x", None)], s.schema).write.parquet(target)
    sql = "SELECT CAST(:id AS BIGINT) AS id, 'b' AS what"
    insert_select(spark, sql, target, {"id": 2}, spec=s)
    rows = sorted((r["id"], r["what"], r["who"]) for r in spark.read.parquet(target).collect())
    assert rows == [(1, "a", "x"), (2, "b", None)]
    with pytest.raises(BatchRefused):
        insert_select(spark, sql, target, {"id": 1}, spec=s)
    assert spark.read.parquet(target).count() == 2


def test_match_keys_keeps_each_row_once(spark):
    from storeroom.operators.sampling import match_keys

    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id bigint, v string")
    keys = spark.createDataFrame([(2,), (2,), (3,), (None,)], "id bigint")
    assert sorted(tuple(r) for r in match_keys(df, keys, "id").collect()) == [(2, "b"), (3, "c")]


def test_jobs_read_tables_stored_as_folders(spark, sf001, tmp_out):
    from storeroom.plans import metering, tickets

    for name in ("energy_usage", "tickets"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_out}/{name}")
    assert metering.daily_energy_usage_job(spark, tmp_out).collect() == metering.daily_energy_usage_job(spark, sf001).collect()
    assert sorted(r["id"] for r in tickets.open_ticket_ids_job(spark, tmp_out).collect()) == \
        sorted(r["id"] for r in tickets.open_ticket_ids_job(spark, sf001).collect())
