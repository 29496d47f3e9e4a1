"""Customer clusters against a brute-force union-find, loads and table reports."""

import os
from decimal import Decimal
from datetime import datetime, timezone

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from storeroom.operators.components import connected_components
from storeroom.plans import customers as c
from storeroom.plans import loading, orders
from storeroom.sources.tables import read_table


def _union_find_clusters(contacts, people):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    def norm(v):
        return v.strip(" \t\n\x0b\f\r").lower() if v is not None else None

    by_key = {}
    for cid, email, street, city in contacts:
        if cid not in people:
            continue
        first, last = people[cid]
        keys = []
        e = norm(email)
        if e:
            keys.append(("e", e))
        parts = [norm(first), norm(last), norm(street), norm(city)]
        if all(p is not None for p in parts):
            keys.append(("n", tuple(parts)))
        for k in keys:
            by_key.setdefault(k, []).append(cid)
    for members in by_key.values():
        for m in members[1:]:
            union(members[0], m)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_email_clusters_match_union_find(spark, data_dir):
    for name in ("sf0.01", "odd"):
        root = f"{data_dir}/{name}"
        contacts = read_table(spark, root, "contact_details")
        people = read_table(spark, root, "customers")
        got = {r["id"]: (r["cluster_id"], r["cluster_size"]) for r in c.customer_email_clusters(contacts, people).collect()}
        crow = contacts.select("id", "email", "street_address", "city").collect()
        prow = {r["id"]: (r["first_name"], r["last_name"]) for r in people.collect()}
        assert got == _union_find_clusters([tuple(r) for r in crow], prow)
        assert got, "expected some linked customers"


def test_components_on_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 200)] + [(500, 501)], "src bigint, dst bigint")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert set(got.values()) == {1, 500} and len(got) == 202


def test_customers_by_email_normalises(spark, data_dir, tmp_out):
    root = f"{data_dir}/sf0.01"
    contacts = read_table(spark, root, "contact_details")
    sample = contacts.where(F.trim("email") != "").orderBy("id").first()["email"]
    path = c.write_contacts_by_email(contacts, f"{tmp_out}/by_email")
    got = c.customers_by_email(spark, path, read_table(spark, root, "customers"), "  " + sample.upper() + " ")
    want = [r["id"] for r in contacts.collect() if r["email"].strip().lower() == sample.strip().lower()]
    assert sorted(r["id"] for r in got.collect()) == sorted(want)
    assert c.customers_by_email(spark, path, read_table(spark, root, "customers"), "   ").count() == 0


def test_approx_daily_customers_within_five_percent(spark, data_dir):
    groups = read_table(spark, f"{data_dir}/sf0.1", "order_groups")
    exact = {r["day"]: r["n"] for r in groups.where(F.col("placed_at").isNotNull())
             .groupBy(F.to_date("placed_at").alias("day")).agg(F.count_distinct("customer").alias("n")).collect()}
    for r in orders.approx_daily_customers(groups).collect():
        assert abs(r["approx_customers"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_load_order_tables_accounts_for_every_row(spark, data_dir, tmp_out):
    root = f"{data_dir}/odd"
    out = {r["table_name"]: r for r in loading.load_order_tables(spark, root, f"{tmp_out}/load").collect()}
    assert set(out) == set(loading.ORDER_TABLES)
    for name, r in out.items():
        assert r["n_written"] + r["n_quarantined"] == r["n_input"] == pq.ParquetFile(f"{root}/{name}.parquet").metadata.num_rows
    assert out["order_groups"]["n_quarantined"] > 0
    q = spark.read.parquet(f"{tmp_out}/load/quarantine")
    assert q.where(F.col("reason").contains("bad label status")).count() > 0


def test_marketing_audience_trims_names(spark):
    people = spark.createDataFrame([(1, "  Ann ", True), (2, "Bob", False), (3, "Cy", True)],
                                   "id bigint, first_name string, marketing_consent boolean")
    contacts = spark.createDataFrame([(1, " ANN@X.COM "), (2, "b@x.com"), (3, "  ")], "id bigint, email string")
    assert [tuple(r) for r in c.marketing_audience(people, contacts).collect()] == [(1, "Ann", "ann@x.com")]


def test_reading_times_are_utc_instants(spark, data_dir):
    df = read_table(spark, f"{data_dir}/sf0.01", "energy_usage")
    assert df.schema["reading_time"].dataType.simpleString() == "timestamp"
    first = df.where(F.col("reading_time") >= datetime(2024, 1, 1, tzinfo=timezone.utc)).agg(F.min("reading_time"))
    assert first.first()[0] >= datetime(2024, 1, 1)


def test_reading_loads_default_omitted_columns_and_quarantine_nulls(spark, tmp_out):
    from decimal import Decimal

    as_of = datetime(2024, 3, 11, 8, 0, tzinfo=timezone.utc)
    omitted = spark.createDataFrame([(1, Decimal("5"))], "branch_id int, reading decimal(20,6)")
    good = loading.load_energy_readings(omitted, f"{tmp_out}/a", f"{tmp_out}/qa", as_of).collect()
    assert [(r["unit"], r["reading_time"], str(r["reading_date"])) for r in good] == [
        ("kWh", datetime(2024, 3, 11, 8, 0), "2024-03-11")]
    explicit = spark.createDataFrame([(1, None, Decimal("5"), None), (2, as_of, Decimal("6"), "kWh")],
                                     "branch_id int, reading_time timestamp, reading decimal(20,6), unit string")
    good = loading.load_energy_readings(explicit, f"{tmp_out}/b", f"{tmp_out}/qb", as_of).collect()
    assert [r["branch_id"] for r in good] == [2]
    bad = spark.read.parquet(f"{tmp_out}/qb").collect()
    assert [(r["branch_id"], r["reason"]) for r in bad] == [(1, "null reading_time, unit")]


def test_payment_copy_by_time_holds_every_row(spark, odd, tmp_out):
    from storeroom.plans import billing
    from tests.oracle import spark_rows

    src = read_table(spark, odd, "payments")
    path = billing.write_payments_by_time(src, f"{tmp_out}/payments")
    assert spark_rows(spark.read.parquet(path).select(*src.columns)) == spark_rows(src)
    period = billing.payments_in_period(spark, path, "2024-01-01T00:00:00+00:00", "2024-01-01T00:00:00+00:00")
    assert period.count() == 0  # an empty half-open period holds nothing


def test_readings_whose_files_omit_the_unit_are_kept(spark, tmp_out):
    """Made-up readings, read by the jobs themselves from a folder under a URI root."""
    from storeroom.plans.loading import load_energy_readings_job
    from storeroom.streaming.readings import stream_energy_readings_job

    rows = [(1, datetime(2024, 3, 10, hour), Decimal(hour)) for hour in range(5)]
    spark.createDataFrame(rows, "branch_id int, reading_time timestamp, reading decimal(20,6)").write.parquet(f"{tmp_out}/energy_usage")
    for job in (load_energy_readings_job, stream_energy_readings_job):
        loaded = job(spark, f"file://{tmp_out}").collect()
        assert len(loaded) == 5 and {row["unit"] for row in loaded} == {"kWh"}


def test_components_of_a_long_chain(spark):
    chain = [1, *range(400, 1, -1)]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src bigint, dst bigint")
    found = connected_components(edges).collect()
    assert len(found) == 400 and {row["component"] for row in found} == {1}
