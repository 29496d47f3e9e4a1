"""Matching, discovery and period counts against brute force over the stored tables."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from storeroom.plans import discovery
from storeroom.plans.active_customers import active_customers_by_period_job
from storeroom.plans.discovery import STORED_TABLES, discover_references, discover_references_job
from storeroom.plans.matching import match_unassigned_payments, match_unassigned_payments_job
from storeroom.sources.specs import SPECS
from tests.oracle import duck


def closest_pairs(payments, invoices):
    """All fitting pairs in order, each payment and invoice once. Rows are (id, time, amount)."""
    by_amount = defaultdict(list)
    for invoice in invoices:
        by_amount[invoice[2]].append(invoice)
    fitting = sorted((p[1] - i[1], p[0], i[0]) for p in payments for i in by_amount[p[2]] if i[1] <= p[1])
    matched, used = {}, set()
    for _, payment, invoice in fitting:
        if payment not in matched and invoice not in used:
            matched[payment] = invoice
            used.add(invoice)
    return matched


def test_matches_on_stored_tables(spark, sf001):
    con = duck(sf001)
    loose = con.execute("SELECT id, tstamp, amount FROM payments p WHERE NOT EXISTS (FROM invoices i WHERE i.id = p.invoice)").fetchall()
    unpaid = con.execute("SELECT id, created_at, amount FROM invoices i WHERE created_at IS NOT NULL AND NOT EXISTS (FROM payments p WHERE i.id = p.invoice)").fetchall()
    expected = closest_pairs(loose, unpaid)
    found = match_unassigned_payments_job(spark, sf001).collect()
    assert len(found) == len(loose) and expected
    assert {row.id: row.matched_invoice for row in found if row.matched_invoice} == expected


@pytest.mark.parametrize("seed", range(3))
def test_matches_with_many_ties(spark, seed):
    """One amount, few different times: made-up rows in which most pairs tie."""
    times = F.timestamp_seconds(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(40)))
    amount = F.when(F.col("id") % 7 == 0, 2).otherwise(1).cast("decimal(20,6)").alias("amount")
    invoices = spark.range(300).select("id", amount, times.alias("created_at"))
    payments = spark.range(1000, 1250).select("id", times.alias("tstamp"), amount, F.lit(None).cast("long").alias("invoice"))
    expected = closest_pairs([(r.id, r.tstamp, r.amount) for r in payments.collect()], [(r.id, r.created_at, r.amount) for r in invoices.collect()])
    found = match_unassigned_payments(payments, invoices).collect()
    assert {row.id: row.matched_invoice for row in found if row.matched_invoice is not None} == expected


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
def test_references_equal_a_comparison_of_all_columns(spark, data_dir, root_name):
    root = f"{data_dir}/{root_name}"
    con = duck(root)
    columns, keys = {}, {}
    for table in STORED_TABLES:
        for name, kind, *_ in con.execute(f"DESCRIBE {table}").fetchall():
            kind = "INT" if kind in ("SMALLINT", "INTEGER", "BIGINT") else kind
            values = [row[0] for row in con.execute(f"SELECT {name} FROM {table}").fetchall()]
            distinct = {v for v in values if v is not None}
            columns[table, name] = kind, distinct
            if values and len(distinct) == len(values):
                keys[table, name] = kind, distinct
    expected = {}
    for column, (kind, values) in columns.items():
        for key, (key_kind, key_values) in keys.items():
            n = len(values & key_values) if kind == key_kind else 0
            if column != key and values and n * 100 >= 95 * len(values):
                expected[(*column, *key)] = (len(values), n, n / len(key_values))
    found = {tuple(row)[:4]: tuple(row)[4:] for row in discover_references_job(spark, root).collect()}
    assert found == expected
    if root_name == "sf0.001":
        declared = {(s.name, column, parent, "id") for s in SPECS.values() for column, parent in s.references}
        assert ("contact_details", "id", "customers", "id") in declared & set(found)


def test_references_leave_no_copy_of_the_values(spark, tmp_out, monkeypatch):
    """What is written on the way follows the number of columns, not that of the (made-up) values."""
    parents = spark.range(50_000).select("id", F.concat(F.lit("name "), "id").alias("name"))
    children = spark.range(40_000).select((F.col("id") + 5_000).cast("int").alias("parent"), F.lit(None).cast("string").alias("note"))
    monkeypatch.setattr(discovery, "scratch_path", lambda spark, name: f"{tmp_out}/{name}")
    found = discover_references({"parents": parents, "children": children}, f"{tmp_out}/keys").collect()
    pairs = {(row.column_name, row.key_column): tuple(row)[4:] for row in found}
    assert pairs == {("parent", "id"): (40_000, 40_000, 0.8)}
    assert 0 < sum(os.path.getsize(f"{folder}/{name}") for folder, _, names in os.walk(tmp_out) for name in names) < 100_000


def test_period_counts_are_close_to_the_exact_ones(spark, sf001):
    exact = duck(sf001).execute("""
        WITH g AS (SELECT CAST(timezone('UTC', placed_at) AS DATE) AS d, customer FROM order_groups WHERE placed_at IS NOT NULL),
        p AS (SELECT unnest([7, 30, 90]) AS n), days AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS day FROM g)
        SELECT day, n, count(*), count(DISTINCT customer) FROM days, p JOIN g ON g.d <= day AND g.d > day - n::INTEGER GROUP BY ALL
    """).fetchall()
    found = {(row.day, row.period_days): row for row in active_customers_by_period_job(spark, sf001).collect()}
    assert len(found) == len(exact)
    for day, period, groups, customers in exact:
        row = found[day, period]
        assert row.n_groups == groups
        assert abs(row.approx_customers - customers) <= 0.05 * customers
