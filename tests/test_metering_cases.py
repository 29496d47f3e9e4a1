"""Meter readings around day bounds, ties, resets and daylight-saving changes."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeroom.functions.time import day_bounds
from storeroom.operators import identity
from storeroom.plans import hourly_load
from storeroom.plans import metering as m
from storeroom.plans.audit import record_daily_energy_usage

UTC = timezone.utc
AS_OF = datetime(2024, 3, 11, 8, 0, tzinfo=UTC)
SCHEMA = "branch_id int, reading_time timestamp, reading decimal(20,6), unit string"


def ts(*parts):
    return datetime(*parts, tzinfo=UTC)


ROWS = [
    (1, ts(2024, 3, 9, 23, 59, 59), Decimal("90"), "kWh"),
    (1, ts(2024, 3, 10, 0, 0, 0), Decimal("100"), "kWh"),
    (1, ts(2024, 3, 10, 12, 0, 0), Decimal("104.5"), "kWh"),
    (1, ts(2024, 3, 10, 23, 59, 59, 999999), Decimal("110.25"), "kWh"),
    (1, ts(2024, 3, 11, 0, 0, 0), Decimal("111"), "kWh"),
    (2, ts(2024, 3, 10, 6, 0, 0), Decimal("50"), "kWh"),
    (3, ts(2024, 3, 10, 1, 0, 0), Decimal("900"), "kWh"),
    (3, ts(2024, 3, 10, 20, 0, 0), Decimal("5"), "kWh"),
    (4, ts(2024, 3, 10, 2, 0, 0), Decimal("12"), "kWh"),
    (4, ts(2024, 3, 10, 2, 0, 0), Decimal("10"), "Wh"),
    (4, ts(2024, 3, 10, 22, 0, 0), Decimal("20"), "kWh"),
    (4, ts(2024, 3, 10, 22, 0, 0), Decimal("20"), "kWh"),
    (5, ts(2024, 3, 8, 10, 0, 0), Decimal("7"), "kWh"),
]


def readings(spark, rows=ROWS):
    return spark.createDataFrame(rows, SCHEMA)


def test_daily_total_and_terms(spark):
    df = readings(spark)
    total = m.daily_energy_usage(df, AS_OF).collect()
    assert total[0]["usage_date"] == date(2024, 3, 10)
    assert total[0]["total"] == Decimal("-874.75")
    by_branch = {r["branch_id"]: r["usage"] for r in m.daily_energy_usage_by_branch(df, AS_OF).collect()}
    assert by_branch == {1: Decimal("10.25"), 2: Decimal("0"), 3: Decimal("-895"), 4: Decimal("10")}


def test_row_order_does_not_matter(spark):
    shuffled = readings(spark, list(reversed(ROWS))).repartition(7)
    assert m.daily_energy_usage(shuffled, AS_OF).first()["total"] == Decimal("-874.75")


def test_window_form_equals_aggregate_form(spark):
    df = readings(spark)
    firsts = m.branch_day_first_last(df, AS_OF).where(F.col("row_number") == 1)
    window_usage = {r["branch_id"]: r["last_value"] - r["first_value"] for r in firsts.collect()}
    agg_usage = {r["branch_id"]: r["usage"] for r in m.daily_energy_usage_by_branch(df, AS_OF).collect()}
    assert window_usage == agg_usage
    counts = m.branch_day_first_last(df, AS_OF).groupBy("branch_id").count().collect()
    assert {r["branch_id"]: r["count"] for r in counts} == {1: 3, 2: 1, 3: 2, 4: 4}


def test_empty_day_gives_one_null_row(spark):
    df = readings(spark)
    rows = m.daily_energy_usage(df, datetime(2024, 3, 20, tzinfo=UTC)).collect()
    assert len(rows) == 1 and rows[0]["total"] is None
    msg = m.energy_usage_message(df).where(F.col("usage_date") == date(2024, 3, 10)).first()["message"]
    assert msg == "Energy usage for 2024-03-10: -874.750000 kWh"


def test_daylight_saving_day_bounds():
    assert day_bounds(date(2024, 3, 31), "Europe/London") == (ts(2024, 3, 31, 0), ts(2024, 3, 31, 23))
    assert day_bounds(date(2024, 10, 27), "Europe/London") == (ts(2024, 10, 26, 23), ts(2024, 10, 28, 0))


def test_local_time_totals_use_local_midnights(spark):
    rows = [
        (1, ts(2024, 3, 30, 23, 30), Decimal("1"), "kWh"),   # 23:30 GMT on the 30th
        (1, ts(2024, 3, 31, 0, 30), Decimal("2"), "kWh"),    # 00:30 GMT on the 31st
        (1, ts(2024, 3, 31, 22, 30), Decimal("5"), "kWh"),   # 23:30 BST on the 31st
        (1, ts(2024, 3, 31, 23, 30), Decimal("9"), "kWh"),   # 00:30 BST on 1 April
    ]
    out = m.daily_energy_usage_local_time(readings(spark, rows), [date(2024, 3, 31), date(2024, 4, 2)])
    got = {r["usage_date"]: r for r in out.collect()}
    assert got[date(2024, 3, 31)]["total"] == Decimal("3")
    assert got[date(2024, 3, 31)]["n_branches"] == 1
    assert got[date(2024, 3, 31)]["day_end"] == datetime(2024, 3, 31, 23, 0)
    assert got[date(2024, 4, 2)]["total"] is None and got[date(2024, 4, 2)]["n_branches"] == 0


def test_meter_resets_across_and_within_days(spark):
    rows = [
        (7, ts(2024, 1, 1, 10), Decimal("100"), "kWh"),
        (7, ts(2024, 1, 1, 23), Decimal("120"), "kWh"),
        (7, ts(2024, 1, 2, 1), Decimal("3"), "kWh"),      # reset across midnight
        (7, ts(2024, 1, 2, 5), Decimal("8"), "kWh"),
        (7, ts(2024, 1, 2, 5), Decimal("6"), "kWh"),      # same time: never a reset
        (7, ts(2024, 1, 2, 9), Decimal("7"), "kWh"),      # below the larger reading at 05:00
        (7, ts(2024, 1, 2, 9), Decimal("7"), "kWh"),      # exact repeat
    ]
    out = sorted(m.meter_resets(readings(spark, rows)).collect(), key=lambda r: r["reset_time"])
    assert [(r["prev_reading"], r["reading"], r["drop"]) for r in out] == [
        (Decimal("120"), Decimal("3"), Decimal("117")),
        (Decimal("8"), Decimal("7"), Decimal("1")),
    ]


@pytest.fixture()
def ranked_rows(monkeypatch):
    """How many rows each ranking over a whole table got."""
    counts, rank = [], identity.rank_rows
    monkeypatch.setattr(identity, "rank_rows", lambda df, *args, **options: counts.append(df.count()) or rank(df, *args, **options))
    return counts


def test_hourly_load_ranks_only_week_ends_to_find_faults(spark, ranked_rows):
    start = ts(2024, 1, 1)
    rows = [(1, start + timedelta(hours=3 * i), Decimal(i if i != 60 else 500), "kWh") for i in range(200)]
    hours = hourly_load.hourly_energy_load(readings(spark, rows)).collect()
    assert len(hours) == 3 * 199
    assert all(abs(hour["kwh"] - 1 / 3) < 1e-9 for hour in hours)
    assert len(ranked_rows) == 3
    assert max(ranked_rows[:2]) <= 2 * 5
    assert ranked_rows[2] == 199


def test_meter_resets_rank_only_week_ends(spark, ranked_rows):
    """Resets within a week, from week to week, over empty weeks, before 1970 and after a missing time, branch or reading."""
    start = ts(1969, 12, 1)
    rows = [(1, start + timedelta(hours=6 * i), Decimal(i % 30), "kWh") for i in range(300)]
    rows += [(2, ts(2024, 1, 1), Decimal(9), "kWh"), (2, ts(2024, 6, 1), Decimal(4), "kWh"), (2, ts(2024, 6, 9), None, "kWh"), (2, ts(2024, 6, 10), Decimal(1), "kWh")]
    rows += [(3, None, Decimal(8), "kWh"), (3, ts(2024, 1, 1), Decimal(7), "kWh"), (None, ts(2024, 1, 1), Decimal(6), "kWh"), (None, ts(2024, 1, 9), Decimal(5), "kWh")]
    found = {(r["branch_id"], r["prev_reading"], r["reading"], r["reset_time"]) for r in m.meter_resets(readings(spark, rows)).collect()}
    expected = {(1, 29, 0, start + timedelta(hours=6 * i)) for i in range(30, 300, 30)}
    expected |= {(2, 9, 4, ts(2024, 6, 1)), (3, 8, 7, ts(2024, 1, 1)), (None, 6, 5, ts(2024, 1, 9))}
    assert found == {(*key, time.replace(tzinfo=None)) for *key, time in expected}
    assert len(ranked_rows) == 1
    assert ranked_rows[0] < 50


def test_missing_reading_days(spark):
    rows = [
        (3, ts(2024, 1, 1, 1), Decimal("1"), "kWh"),
        (3, ts(2024, 1, 4, 1), Decimal("2"), "kWh"),
        (3, ts(2024, 1, 6, 1), Decimal("3"), "kWh"),
        (3, ts(1970, 1, 1, 0), Decimal("0"), "kWh"),      # clock error, ignored
    ]
    out = sorted((r["missing_date"], r["gap_start"], r["gap_days"]) for r in m.missing_reading_days(readings(spark, rows)).collect())
    assert out == [
        (date(2024, 1, 2), date(2024, 1, 2), 2),
        (date(2024, 1, 3), date(2024, 1, 2), 2),
        (date(2024, 1, 5), date(2024, 1, 5), 1),
    ]


def test_dedupe_flags_conflicts(spark):
    out = {(r["branch_id"], r["reading"], r["unit"]): (r["copies"], r["conflict"])
           for r in m.dedupe_energy_readings(readings(spark)).where(F.col("branch_id") == 4).collect()}
    assert out == {
        (4, Decimal("12"), "kWh"): (1, True),
        (4, Decimal("10"), "Wh"): (1, True),
        (4, Decimal("20"), "kWh"): (2, False),
    }


def test_audit_rerun_adds_nothing(spark, tmp_out):
    log = f"{tmp_out}/audit_log"
    spark.createDataFrame([(5, "earlier line", "someone", ts(2024, 1, 1))],
                          "id bigint, what string, who string, tstamp timestamp").write.parquet(log)
    first = record_daily_energy_usage(readings(spark), log, "meter job", AS_OF).collect()
    second = record_daily_energy_usage(readings(spark), log, "meter job", AS_OF).collect()
    assert len(first) == 2 and len(second) == 2
    new = [r for r in second if r["id"] == 6][0]
    assert new["what"] == "Energy usage for 2024-03-10: -874.750000 kWh"
    assert new["tstamp"] == datetime(2024, 3, 11, 8, 0)


def test_quantiles_within_rank_error(spark, sf001):
    from storeroom.sources.tables import read_table

    df = read_table(spark, sf001, "energy_usage")
    usages = sorted(float(r["usage"]) for r in m.energy_usage_by_branch_day(df).collect())
    n = len(usages)
    for row in m.branch_usage_quantiles(df).collect():
        assert row["n_branch_days"] == n
        lo = sum(1 for u in usages if u < row["value"])
        hi = sum(1 for u in usages if u <= row["value"])
        target = row["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_local_time_many_days_matches_few(spark, sf001):
    from datetime import timedelta

    from storeroom.sources.tables import read_table

    df = read_table(spark, sf001, "energy_usage")
    days = [date(2023, 10, 1) + timedelta(days=i) for i in range(0, 182)]
    many = {r["usage_date"]: (r["n_branches"], r["total"]) for r in m.daily_energy_usage_local_time(df, days).collect()}
    few = {}
    for chunk in range(0, len(days), 40):
        for r in m.daily_energy_usage_local_time(df, days[chunk:chunk + 40]).collect():
            few[r["usage_date"]] = (r["n_branches"], r["total"])
    assert many == few and len(many) == 182


def test_forecast_is_mean_of_recent_non_negative_days(spark, sf001):
    from datetime import timedelta

    from storeroom.sources.tables import read_table

    df = read_table(spark, sf001, "energy_usage")
    daily = m.energy_usage_by_branch_day(df).collect()
    target = AS_OF.date()
    got = {r["branch_id"]: r for r in m.branch_usage_forecast(df, AS_OF).collect()}
    basis = {}
    for r in daily:
        if target - timedelta(days=28) <= r["usage_date"] < target and r["usage"] >= 0:
            basis.setdefault(r["branch_id"], []).append(r["usage"])
    assert set(got) == set(basis)
    for b, values in basis.items():
        assert got[b]["n_days"] == len(values)
        assert abs(got[b]["forecast_usage"] - sum(values) / len(values)) < Decimal("0.000001")
        assert got[b]["forecast_date"] == target


def test_hot_branch_matches_brute_force(spark):
    import random
    from datetime import timedelta

    rng = random.Random(11)
    base = ts(2024, 3, 10, 0, 0)
    rows = []
    for i in range(3000):
        branch = 1 if i % 3 == 0 else rng.randint(2, 40)  # branch 1 holds a third of the rows
        t = base + timedelta(seconds=rng.randint(-3600, 86400 + 3600))
        reading = Decimal(rng.randint(0, 5000)) / 4
        rows.append((branch, t, reading, rng.choice(["kWh", "kwh", "Wh"])))
    rows += [rows[0], rows[3], (1, rows[6][1], rows[6][2] + 1, "kWh")]  # exact repeats and a same-time conflict
    df = spark.createDataFrame(rows, SCHEMA).repartition(13)

    start, end = day_bounds(date(2024, 3, 10))
    in_day = sorted((b, t, r) for b, t, r, _ in rows if start <= t < end)
    expected = {}
    for b, t, r in in_day:
        expected.setdefault(b, []).append((t, r))
    usage = {b: v[-1][1] - v[0][1] for b, v in expected.items()}
    assert {r["branch_id"]: r["usage"] for r in m.daily_energy_usage_by_branch(df, AS_OF).collect()} == usage

    positions = {}
    for r in m.branch_day_first_last(df, AS_OF).collect():
        positions.setdefault(r["branch_id"], []).append((r["row_number"], r["reading_time"].replace(tzinfo=UTC), r["reading"]))
        assert r["last_value"] - r["first_value"] == usage[r["branch_id"]]
    for b, v in expected.items():
        got = sorted(positions[b])
        assert [p for p, _, _ in got] == list(range(1, len(v) + 1))
        assert [(t, rd) for _, t, rd in got] == v

    per_branch = {}
    for b, t, r, _ in rows:
        per_branch.setdefault(b, set()).add((t, r))
    resets = set()
    for b, pts in per_branch.items():
        ordered = sorted(pts)
        for (pt, pr), (ct, cr) in zip(ordered, ordered[1:]):
            if ct != pt and cr < pr:
                resets.add((b, pt, pr, ct, cr))
    got = {(r["branch_id"], r["prev_time"].replace(tzinfo=UTC), r["prev_reading"], r["reset_time"].replace(tzinfo=UTC),
            r["reading"]) for r in m.meter_resets(df).collect()}
    assert got == resets


def test_kwh_normalisation_mixes_units(spark):
    rows = [
        (8, ts(2024, 3, 10, 1), Decimal("100000"), "Wh"),   # 100 kWh
        (8, ts(2024, 3, 10, 9), Decimal("104.5"), " kWh"),
        (8, ts(2024, 3, 10, 20), Decimal("110"), "KWH"),
        (8, ts(2024, 3, 10, 21), Decimal("7"), "MWh"),      # unknown unit: counted, not used
        (9, ts(2024, 3, 10, 5), Decimal("3"), "litres"),    # only unknown units
    ]
    got = {r["branch_id"]: (r["usage_kwh"], r["n_readings"], r["n_unknown_unit"])
           for r in m.energy_usage_kwh_by_branch_day(readings(spark, rows)).collect()}
    assert got == {8: (Decimal("10"), 3, 1), 9: (None, 0, 1)}


def test_clustered_copy_holds_every_input_row(spark, odd, tmp_out):
    from storeroom.sources.tables import read_table
    from tests.oracle import spark_rows

    src = read_table(spark, odd, "energy_usage")
    day = m.cluster_readings_by_time(src, f"{tmp_out}/by_time", "2024-01-15")
    copy = spark.read.parquet(f"{tmp_out}/by_time").select(*src.columns)
    assert spark_rows(copy) == spark_rows(src)
    assert day.count() == src.where("reading_time >= '2024-01-15' AND reading_time < '2024-01-16'").count()


def test_report_day_follows_the_local_date_of_the_run(spark):
    rows = [
        (1, ts(2024, 7, 1, 22, 30), Decimal("10"), "kWh"),  # 23:30 BST on 1 July
        (1, ts(2024, 7, 1, 23, 30), Decimal("15"), "kWh"),  # 00:30 BST on 2 July
        (1, ts(2024, 7, 2, 22, 0), Decimal("18"), "kWh"),   # 23:00 BST on 2 July
    ]
    run = datetime(2024, 7, 2, 23, 30, tzinfo=UTC)           # 00:30 BST on 3 July
    london = m.daily_energy_usage(readings(spark, rows), run, "Europe/London").first()
    assert london["usage_date"] == date(2024, 7, 2) and london["total"] == Decimal("3")
    utc = m.daily_energy_usage(readings(spark, rows), run, "UTC").first()
    assert utc["usage_date"] == date(2024, 7, 1) and utc["total"] == Decimal("5")
