"""Streaming jobs stopped and restarted as files arrive end with the batch result."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from storeroom.plans import loading, metering
from storeroom.sources.tables import read_table
from storeroom.streaming import balances, payments, readings, resets, tickets
from tests.oracle import assert_same, duck, spark_rows


def split_table(src: str, folder: str, name: str, parts: int) -> list[str]:
    """Write a table as ``parts`` files in arrival order."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}-{name}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


@pytest.fixture()
def arrivals(tmp_out):
    def make(root, name, parts=4):
        staged = os.path.join(tmp_out, "staged", name)
        live = os.path.join(tmp_out, "live", name)
        os.makedirs(staged)
        os.makedirs(live)
        return split_table(f"{root}/{name}.parquet", staged, name, parts), live
    return make


def deliver(files, live):
    for f in files:
        shutil.copy(f, live)


def test_daily_usage_stream_survives_restarts(spark, odd, arrivals, tmp_out):
    files, live = arrivals(odd, "energy_usage")
    target, ckpt = f"{tmp_out}/usage", f"{tmp_out}/ckpt"
    deliver(files[:2], live)
    readings.streaming_daily_energy_usage(spark, live, target, ckpt, max_files_per_trigger=1)
    deliver(files[2:], live)
    readings.streaming_daily_energy_usage(spark, live, target, ckpt, max_files_per_trigger=1)
    again = readings.streaming_daily_energy_usage(spark, live, target, ckpt)
    batch = metering.energy_usage_by_branch_day(read_table(spark, odd, "energy_usage"))
    assert spark_rows(again) == spark_rows(batch.select(*again.columns))


def test_reading_ingest_has_no_loss_or_duplicates(spark, odd, arrivals, tmp_out):
    files, live = arrivals(odd, "energy_usage", 3)
    args = (f"{tmp_out}/readings", f"{tmp_out}/quarantine", f"{tmp_out}/ckpt")
    deliver(files[:1], live)
    readings.stream_energy_readings(spark, live, *args)
    deliver(files[1:], live)
    out = readings.stream_energy_readings(spark, live, *args)
    out = readings.stream_energy_readings(spark, live, *args)
    src = read_table(spark, odd, "energy_usage")
    assert out.count() == src.dropna().count()
    assert spark_rows(out.drop("reading_date")) == spark_rows(src.dropna())


def test_payment_totals_and_hours_count_each_row_once(spark, odd, arrivals, tmp_out):
    files, live = arrivals(odd, "payments", 3)
    deliver(files[:2], live)
    payments.stream_payment_totals(spark, live, f"{tmp_out}/t", f"{tmp_out}/ct")
    payments.payment_arrivals_stream_by_hour(spark, live, f"{tmp_out}/h", f"{tmp_out}/ch")
    deliver(files[2:], live)
    totals = payments.stream_payment_totals(spark, live, f"{tmp_out}/t", f"{tmp_out}/ct")
    hours = payments.payment_arrivals_stream_by_hour(spark, live, f"{tmp_out}/h", f"{tmp_out}/ch")
    src = read_table(spark, odd, "payments")
    assert totals.agg({"n_payments": "sum"}).first()[0] == src.where("invoice IS NOT NULL").count()
    assert hours.agg({"n_payments": "sum"}).first()[0] == src.count()


def test_ticket_backlog_stream(spark, odd, arrivals, tmp_out):
    files, live = arrivals(odd, "tickets", 2)
    deliver(files[:1], live)
    tickets.stream_ticket_backlog(spark, live, f"{tmp_out}/b", f"{tmp_out}/cb")
    deliver(files[1:], live)
    out = {r["status"]: r["n_tickets"] for r in tickets.stream_ticket_backlog(spark, live, f"{tmp_out}/b", f"{tmp_out}/cb").collect()}
    src = {r["status"]: r["count"] for r in read_table(spark, odd, "tickets").groupBy("status").count().collect()}
    assert out == src


def test_streams_over_an_empty_folder_return_no_rows(spark, tmp_out):
    live = os.path.join(tmp_out, "empty")
    os.makedirs(live)
    assert payments.stream_payment_totals(spark, live, f"{tmp_out}/t", f"{tmp_out}/c").count() == 0
    got = readings.stream_energy_readings(spark, live, f"{tmp_out}/r", f"{tmp_out}/q", f"{tmp_out}/cr")
    assert got.count() == 0 and "reading_date" in got.columns


@pytest.mark.parametrize("order", [("invoices", "payments"), ("payments", "invoices")])
def test_balances_whichever_table_arrives_first(spark, sf001, arrivals, tmp_out, order):
    staged = {name: arrivals(sf001, name, 3) for name in order}
    args = (staged["invoices"][1], staged["payments"][1], f"{tmp_out}/balances", f"{tmp_out}/checkpoint")
    table = balances.balance_table(spark, f"{tmp_out}/balances")
    for name in order:
        files, live = staged[name]
        for some in (files[2:], files[:2]):
            deliver(some, live)
            out = balances.stream_customer_balances(spark, *args, max_files_per_trigger=1)
        before = spark_rows(out)
        table.compact()
        assert spark_rows(balances.customer_balances(table)) == before == spark_rows(out)
    assert_same(balances.stream_customer_balances(spark, *args), duck(sf001), balances.CUSTOMER_BALANCES_SQL)


def test_a_repeated_batch_adds_nothing(spark, tmp_out):
    table = balances.balance_table(spark, tmp_out)
    assert table.rows().count() == 0
    rows = spark.createDataFrame([(1, 1, 5, 0, 0)], "customer long, n_invoices long, invoiced int, n_payments long, received int")
    rows = rows.select("customer", "n_invoices", rows.invoiced.cast("decimal(38,6)"), "n_payments", rows.received.cast("decimal(38,6)"))
    for number in (0, 1, 1):
        table.add_batch(rows, number)
    table.compact()
    table.add_batch(rows, 1)
    table.add_batch(rows, 2)
    table.compact()
    table.compact()
    assert [row.n_invoices for row in table.rows().collect()] == [3]


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
def test_resets_follow_late_readings(spark, data_dir, arrivals, tmp_out, root_name):
    root = f"{data_dir}/{root_name}"
    files, live = arrivals(root, "energy_usage", 4)
    args = (f"{tmp_out}/resets", f"{tmp_out}/checkpoint")
    for some in (files[3:], files[1:2], files[:1]):
        deliver(some, live)
        resets.stream_meter_resets(spark, live, *args)
        resets.reset_table(spark, args[0]).compact()
    deliver(files[2:3], live)
    assert_same(resets.stream_meter_resets(spark, live, *args), duck(root), metering.METER_RESETS_SQL)


def test_columns_omitted_by_some_files_get_their_default(spark, tmp_out):
    """Made-up readings: two files without a unit, one in Wh, one whose unit is NULL throughout."""
    live = f"{tmp_out}/live"
    rows = spark.range(3).selectExpr("cast(id as int) branch_id", "timestamp'2024-03-01 00:00:00' reading_time", "cast(id as decimal(20,6)) reading")
    for unit in (None, None, "'Wh'", "cast(NULL as string)"):
        (rows.selectExpr("*", f"{unit} unit") if unit else rows).coalesce(1).write.mode("append").parquet(live)
    expected = {"kWh": 6, "Wh": 3}
    streamed = readings.stream_energy_readings(spark, live, f"{tmp_out}/s", f"{tmp_out}/sq", f"{tmp_out}/c")
    loaded = loading.load_energy_readings(loading.read_supplied(spark, live, "energy_usage"), f"{tmp_out}/b", f"{tmp_out}/bq")
    for out, aside in ((streamed, "sq"), (loaded, "bq")):
        assert {row.unit: row["count"] for row in out.groupBy("unit").count().collect()} == expected
        assert spark.read.parquet(f"{tmp_out}/{aside}").count() == 3
