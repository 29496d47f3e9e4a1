"""Integrity checks, generated ids, sampling, updates, lookups and batch mapping."""

from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeroom.operators.batches import filter_rows, map_batches
from storeroom.operators.identity import assign_identity, link_generated_keys, rank_rows
from storeroom.operators.integrity import (
    apply_defaults,
    bad_row_flag,
    check_enum,
    check_foreign_key,
    check_not_null,
    check_primary_key,
)
from storeroom.operators.lookup import lookup_value
from storeroom.operators.sampling import sample_keys, update_rows
from storeroom.plans.billing import invoice_reminders, reminder_problems
from storeroom.plans.tickets import load_tickets, open_ticket_ids, open_ticket_ids_batch_filter
from storeroom.sources.literals import series, values_table
from storeroom.sources.sinks import BatchRefused, append_rows
from storeroom.sources.specs import ORDER_STATUS, spec

UTC = timezone.utc
AS_OF = datetime(2024, 3, 11, 8, 0, tzinfo=UTC)


def test_defaults_fill_only_omitted_columns(spark):
    batch = spark.createDataFrame([(1, Decimal("5"), None)], "id bigint, amount decimal(20,6), paid boolean")
    out = apply_defaults(batch, spec("invoices"), AS_OF).first()
    assert out["paid"] is None  # explicit NULL stays NULL
    assert out["created_at"] == datetime(2024, 3, 11, 8, 0)
    omitted = apply_defaults(batch.drop("paid"), spec("invoices"), AS_OF)
    assert omitted.first()["paid"] is False
    assert omitted.columns == spec("invoices").names
    assert check_not_null(apply_defaults(batch, spec("invoices"), AS_OF), ["paid"]).count() == 1


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_identity_follows_existing_max_for_any_partitioning(spark, parts):
    batch = spark.createDataFrame([("c",), ("a",), ("b",)], "name string").repartition(parts)
    out = assign_identity(batch, ["name"], 7, partitions=parts)
    assert sorted((r["name"], r["id"]) for r in out.collect()) == [("a", 8), ("b", 9), ("c", 10)]


def test_rank_rows_is_a_permutation(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    ranked = rank_rows(df, ["k"], partitions=5)
    rows = ranked.collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, 5001))
    assert all(r["rank"] == r["k"] + 1 for r in rows)


def test_primary_key_against_existing(spark):
    existing = spark.createDataFrame([(1,)], "id bigint")
    new = spark.createDataFrame([(1,), (2,), (2,), (None,), (3,)], "id bigint")
    got = {r["id"]: (r["n_rows"], r["n_existing"]) for r in check_primary_key(new, "id", existing).collect()}
    assert got == {1: (1, 1), 2: (2, 0), None: (1, 0)}


def test_foreign_key_null_passes(spark):
    parent = spark.createDataFrame([(1,)], "id bigint")
    child = spark.createDataFrame([(10, 1), (11, 9), (12, None)], "cid bigint, ref bigint")
    assert [r["cid"] for r in check_foreign_key(child, "ref", parent).collect()] == [11]


def test_enum_is_exact(spark):
    df = spark.createDataFrame([("Placed",), ("placed",), ("Shipped",), (None,), ("Fulfilled ",)], "status string")
    assert sorted(r["status"] for r in check_enum(df, "status", ORDER_STATUS).collect()) == ["Fulfilled ", "Shipped", "placed"]


def test_bad_row_flag_reasons(spark):
    groups = spark.createDataFrame([(1, "Placed", None, None, 5), (1, "Placed", None, None, 5),
                                    (2, "placed", None, None, 9), (None, None, None, None, None)],
                                   "id bigint, status string, placed_at timestamp, updated_at timestamp, customer bigint")
    customers = spark.createDataFrame([(5,)], "id bigint")
    got = sorted(((r["id"], tuple(r["reasons"])) for r in
                  bad_row_flag(groups, spec("order_groups"), {"customers": customers}).collect()), key=str)
    assert got == sorted([
        (1, ("duplicate id",)), (1, ("duplicate id",)),
        (2, ("bad label status", "unknown customers customer")),
        (None, ("null id",)),
    ], key=str)


def test_append_refuses_bad_batch(spark, tmp_out):
    target = f"{tmp_out}/suppliers"
    s = spec("suppliers")
    spark.createDataFrame([(1, "A", None, "UK", None, None)], s.schema).write.parquet(target)
    with pytest.raises(BatchRefused):
        append_rows(spark.createDataFrame([(1, "B", None, "UK", None, None)], s.schema), s, target)
    with pytest.raises(BatchRefused):
        append_rows(spark.createDataFrame([(2, "B", None, None, None, None), (2, "C", None, None, None, None)],
                                          s.schema), s, target)
    assert spark.read.parquet(target).count() == 1
    append_rows(spark.createDataFrame([(2, "B", None, None, None, None)], s.schema), s, target)
    assert spark.read.parquet(target).count() == 2


def test_update_keeps_every_row(spark):
    df = spark.createDataFrame([(1, 5), (2, 6), (3, 7)], "id bigint, item int")
    keys = spark.createDataFrame([(2,), (2,), (9,)], "id bigint")
    out = sorted(tuple(r) for r in update_rows(df, keys, "id", {"item": F.lit(None)}).collect())
    assert out == [(1, 5), (2, None), (3, 7)]


def test_lookup_single_value_or_fail(spark):
    df = spark.createDataFrame([(1, 10), (2, 20), (3, None)], "id bigint, g bigint")
    dim = spark.createDataFrame([(10, 100), (20, 200), (20, 201)], "id bigint, customer bigint")
    ok = lookup_value(df.where("g = 10 OR g IS NULL"), dim, "g", "id", "customer", "c")
    assert sorted((r["id"], r["c"]) for r in ok.collect()) == [(1, 100), (3, None)]
    with pytest.raises(Exception, match="more than one"):
        lookup_value(df, dim, "g", "id", "customer", "c").collect()
    with pytest.raises(Exception, match="more than one"):
        lookup_value(df, dim, "g", "id", "customer", "c").select("id").count()
    missing = spark.createDataFrame([(4, 99)], "id bigint, g bigint")
    assert lookup_value(missing, dim, "g", "id", "customer", "c").first()["c"] is None


@pytest.mark.parametrize("n,expected", [(0, 0), (3, 3), (9, 5)])
def test_sample_size_and_repeatability(spark, n, expected):
    df = spark.createDataFrame([(i,) for i in range(1, 6)], "id bigint")
    a = sorted(r["id"] for r in sample_keys(df, "id", n, 42).collect())
    b = sorted(r["id"] for r in sample_keys(df.repartition(3), "id", n, 42).collect())
    assert len(a) == expected and len(set(a)) == expected and a == b


def test_sample_is_the_first_keys_by_hash(spark):
    from storeroom.functions.hashing import sample_hash

    df = spark.range(1, 2001).select(F.col("id"))
    first = [r["id"] for r in df.orderBy(sample_hash("id", 5), "id").limit(700).collect()]
    assert sorted(r["id"] for r in sample_keys(df, "id", 700, 5).collect()) == sorted(first)


def test_series_and_values(spark):
    assert [r["n"] for r in series(spark, 1, 3).collect()] == [1, 2, 3]
    assert series(spark, 1, 0).count() == 0
    rows = values_table(spark, [("x", None), ("y", "z")], "a string, b string", "pos").collect()
    assert [(r["pos"], r["a"], r["b"]) for r in rows] == [(1, "x", None), (2, "y", "z")]


def test_batch_filter_keeps_matches_of_every_batch(spark):
    tickets = spark.createDataFrame([(1, 10), (2, 20), (3, None), (4, 20), (5, 10)], "id bigint, status smallint")
    got = sorted(r["id"] for r in open_ticket_ids_batch_filter(tickets, 10, batch_size=2).collect())
    assert got == [1, 5] == sorted(r["id"] for r in open_ticket_ids(tickets).collect())
    raw = map_batches(tickets, filter_rows(lambda row: row["id"] % 2 == 0, ["id"]), "id bigint", 1)
    assert sorted(r["id"] for r in raw.collect()) == [2, 4]


def test_link_generated_keys(spark):
    parents = spark.createDataFrame([(100,), (200,), (300,)], "ext_ref bigint")
    children = spark.createDataFrame([(1, 100), (2, 100), (3, 300), (4, None), (5, 999)], "id bigint, order_group bigint")
    numbered, linked = link_generated_keys(parents, children, "ext_ref", "order_group", 50, "new_group")
    assert sorted(r["new_group"] for r in numbered.collect()) == [51, 52, 53]
    got = {r["id"]: r["new_group"] for r in linked.collect()}
    assert got[1] == got[2] and got[1] != got[3] and got[4] is None and got[5] is None


def test_reminders_at_one_instant_are_both_kept_and_reported(spark):
    t = datetime(2024, 1, 5, 9, 0, tzinfo=UTC)
    invoices = spark.createDataFrame(
        [(1, Decimal("5"), 7, False, None, t, t), (2, Decimal("6"), 7, False, None, t, t),
         (3, Decimal("7"), 7, True, None, t, t)], spec("invoices").schema)
    reminders = invoice_reminders(invoices)
    assert reminders.count() == 2
    customers = spark.createDataFrame([(7,)], "id bigint")
    history = spark.createDataFrame([], "tstamp timestamp")
    problems = sorted((r["invoice"], r["problem"]) for r in reminder_problems(reminders, history, customers).collect())
    assert problems == [(1, "duplicate_tstamp"), (2, "duplicate_tstamp")]


def test_load_tickets_numbers_after_max_and_refuses_nulls(spark, tmp_out):
    target = f"{tmp_out}/tickets"
    s = spec("tickets")
    t = datetime(2024, 2, 1, tzinfo=UTC)
    spark.createDataFrame([(40, b"a", 20, t, t)], s.schema).write.parquet(target)
    open_batch = spark.createDataFrame([(b"x", 10, t)], "content binary, status smallint, opened_at timestamp")
    other = spark.createDataFrame([(b"y", 20, t, None), (None, None, t, t)],
                                  "content binary, status smallint, opened_at timestamp, closed_at timestamp")
    out = load_tickets([open_batch, other], target, AS_OF).collect()
    assert sorted(r["id"] for r in out) == [41, 42, 43]
    assert spark.read.parquet(target).count() == 4
    no_time = spark.createDataFrame([(b"z", 10, None)], "content binary, status smallint, opened_at timestamp")
    with pytest.raises(ValueError):
        load_tickets([no_time], target, AS_OF)
    assert spark.read.parquet(target).count() == 4
    defaulted = load_tickets([open_batch.drop("opened_at")], target, AS_OF).first()
    assert defaulted["opened_at"] == datetime(2024, 3, 11, 8, 0) and defaulted["id"] == 44


def test_numbering_within_groups_matches_window_form(spark):
    from storeroom.operators.identity import number_within_groups, previous_row

    from storeroom.operators.windows import with_first_value, with_last_value, with_row_number

    # One hot group holding most rows, spread over several partitions.
    rows = [(1 if i % 10 else 2, i * 7919 % 2003, i % 7) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "g int, t int, v int").repartition(6)
    distributed = {(r["g"], r["t"], r["v"]): r["row_number"]
                   for r in number_within_groups(df, ["g"], ["t", "v"], partitions=5).collect()}
    windowed = with_row_number(df, ["g"], ["t", "v"])
    windowed = with_first_value(windowed, "v", ["g"], ["t", "v"])
    windowed = with_last_value(windowed, "v", ["g"], ["t", "v"])
    got = windowed.collect()
    assert distributed == {(r["g"], r["t"], r["v"]): r["row_number"] for r in got}
    firsts = {r["g"]: (r["first_value"], r["last_value"]) for r in got}
    for g in (1, 2):
        ordered = sorted((t, v) for gg, t, v in rows if gg == g)
        assert firsts[g] == (ordered[0][1], ordered[-1][1])
    prev = {(r["g"], r["t"]): r["prev_t"] for r in previous_row(df, ["g"], [F.col("t"), F.col("v")], ["t"], 4).collect()}
    for g in (1, 2):
        ts = sorted(t for gg, t, _ in rows if gg == g)
        assert prev[(g, ts[0])] is None
        assert all(prev[(g, b)] == a for a, b in zip(ts, ts[1:]))


def test_previous_row_by_span_equals_the_ranked_form(spark):
    from storeroom.operators.identity import previous_row

    # One large group, spans of one row, a null group and null values.
    rows = [(1 if i % 10 else i % 3 or None, i * 7919 % 2003, i if i % 7 else None) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "g int, t int, v int").repartition(6).withColumn("span", F.expr("t div 50"))
    for order in (F.col("t"), F.desc("t")):
        ranked = previous_row(df, ["g"], [order], ["t", "v"])
        spans = previous_row(df, ["g"], [order], ["t", "v"], span="span")
        assert spans.columns == ranked.columns
        assert sorted(map(str, spans.collect())) == sorted(map(str, ranked.collect()))
    assert previous_row(df.where("t < 0"), ["g"], ["t"], ["v"], span="span").count() == 0


def test_exact_quantiles_match_brute_force(spark):
    import math
    import random
    from fractions import Fraction

    from storeroom.operators.quantiles import exact_quantiles

    rng = random.Random(3)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(1500)]          # one large group with ties
    rows += [("ten", float(v)) for v in range(10, 0, -1)]                     # 0.9 of 10 must be the 9th value
    rows += [("eleven", float(v)) for v in range(11)]
    rows += [("four", v) for v in (4.0, 1.0, 3.0, 2.0)]                        # even count: lower middle
    rows += [("nulls", None), ("four", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = {r["g"]: (r["median"], r["p90"]) for r in exact_quantiles(df, ["g"], "v", {"median": 0.5, "p90": 0.9}).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    for g, values in groups.items():
        values.sort()
        n = len(values)
        want = tuple(values[max(1, math.ceil(Fraction(q) * n)) - 1] for q in ("0.5", "0.9"))
        assert got[g] == want, g
    assert "nulls" not in got and got["ten"] == (5.0, 9.0) and got["four"] == (2.0, 4.0)


def test_clean_reminder_batch_is_appended(spark, tmp_out):
    from storeroom.plans.billing import record_invoice_reminders

    t1, t2 = datetime(2024, 1, 5, 9, 0, tzinfo=UTC), datetime(2024, 1, 6, 9, 0, tzinfo=UTC)
    invoices = spark.createDataFrame(
        [(1, Decimal("5"), 7, False, None, t1, t1), (2, Decimal("6"), None, False, None, t2, t2),
         (3, Decimal("7"), 7, True, None, t1, t1)], spec("invoices").schema)
    customers = spark.createDataFrame([(7,)], "id bigint")
    history = f"{tmp_out}/sent_emails"
    spark.createDataFrame([(datetime(2023, 1, 1, tzinfo=UTC), 7, "Welcome", None)],
                          spec("sent_emails").schema).write.parquet(history)
    assert record_invoice_reminders(invoices, customers, history).count() == 0
    stored = sorted((r["invoice"], r["tstamp"]) for r in spark.read.parquet(history).where("invoice IS NOT NULL").collect())
    assert stored == [(1, datetime(2024, 1, 6, 9, 0)), (2, datetime(2024, 1, 7, 9, 0))]
    again = sorted((r["invoice"], r["problem"]) for r in record_invoice_reminders(invoices, customers, history).collect())
    assert again == [(1, "duplicate_tstamp"), (2, "duplicate_tstamp")]
    assert spark.read.parquet(history).count() == 3


def test_failed_audit_computation_writes_nothing(spark, tmp_out):
    from storeroom.plans.audit import record_daily_energy_usage

    log = f"{tmp_out}/audit_log"
    spark.createDataFrame([(1, "x", "y", None)], "id bigint, what string, who string, tstamp timestamp").write.parquet(log)
    t = datetime(2024, 3, 10, 6, 0, tzinfo=UTC)
    broken = spark.createDataFrame([(1, t, Decimal("1"), "kWh")],
                                   "branch_id int, reading_time timestamp, reading decimal(20,6), unit string")
    broken = broken.withColumn("reading", F.when(F.col("branch_id") == 1, F.raise_error(F.lit("meter feed failed")))
                               .otherwise(F.col("reading")).cast("decimal(20,6)"))
    with pytest.raises(Exception, match="meter feed failed"):
        record_daily_energy_usage(broken, log, "job", datetime(2024, 3, 11, 8, 0, tzinfo=UTC))
    assert spark.read.parquet(log).count() == 1


def test_top_customers_ties_and_missing_names(spark):
    from storeroom.plans.billing import top_customers_by_revenue

    t = datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(1, Decimal("10"), 5, True, None, t, t), (2, Decimal("10"), 3, False, None, t, t),
            (3, Decimal("-2"), 9, True, None, t, t), (4, Decimal("4"), None, True, None, t, t),
            (5, Decimal("1"), 9, True, None, t, t)]
    invoices = spark.createDataFrame(rows, spec("invoices").schema)
    customers = spark.createDataFrame([(3, "Ann", None, "Lee", True), (5, "Bo", None, None, False)], spec("customers").schema)
    got = [tuple(r) for r in top_customers_by_revenue(invoices, customers, k=2).orderBy("rank").collect()]
    assert got == [(1, 3, Decimal("10"), "Ann", "Lee"), (2, 5, Decimal("10"), "Bo", None)]
    assert top_customers_by_revenue(invoices, customers, k=10).count() == 3
    last = top_customers_by_revenue(invoices, customers, k=10).orderBy("rank").collect()[-1]
    assert (last["customer"], last["total_amount"], last["first_name"]) == (9, Decimal("-1"), None)
