"""Invoices delivered as text: what is read, what is set aside, and the new ids."""

from pyspark.sql import functions as F

from storeroom.plans import invoice_imports
from storeroom.sources.tables import conform


def loaded(spark, tmp_out, lines):
    """Load made-up lines against one known customer (1), one order group (5) and a largest invoice id of 40."""
    columns = "line_id bigint, amount string, customer bigint, paid string, order_group bigint, updated_at string, created_at string"
    target, aside = f"{tmp_out}/invoices", f"{tmp_out}/aside"
    out = invoice_imports.load_invoice_imports(
        spark.createDataFrame(lines, columns),
        conform(spark.range(40, 41), "invoices"), conform(spark.range(1, 2), "customers"), conform(spark.range(5, 6), "order_groups"),
        target, aside,
    )
    return out, spark.read.parquet(target), spark.read.parquet(aside)


def test_readable_lines_are_appended_and_others_kept_as_delivered(spark, tmp_out):
    lines = [
        (1, " +59.97 ", 1, "T", 5, "2024-02-29", "2024-03-01 10:00:00+1"),
        (2, "-1", None, " off", None, "", "2024-03-01 10:00:00.5-05:30"),
        (3, "1", 1, "yes", 5, None, "  "),
        (4, "1.0000001", 1, "t", 5, None, None),
        (5, "1", 1, "?", 5, None, None),
        (6, "1", 2, "t", 5, None, None),
        (7, "1", 1, "t", 6, None, None),
        (8, "1", 1, "t", 5, "2023-02-29", None),
        (9, None, 1, " ", 5, None, None),
        (10, "1", 1, "t", 5, None, "2024-03-01 24:00:00"),
        (11, "1\n", 1, "t", 5, None, None),
    ]
    out, stored, aside = loaded(spark, tmp_out, lines)
    rows = {r["line_id"]: r for r in out.select("*", F.date_format("created_at", "yyyy-MM-dd HH:mm:ss.S").alias("at")).collect()}
    assert set(rows) == {1, 2, 3}
    assert sorted(r["id"] for r in rows.values()) == [41, 42, 43]
    assert float(rows[1]["amount"]) == 59.97 and rows[1]["paid"] is True and rows[2]["paid"] is False
    assert [rows[i]["at"] for i in (1, 2, 3)] == ["2024-03-01 09:00:00.0", "2024-03-01 15:30:00.5", None]
    assert rows[1]["updated_at"] is not None and rows[2]["updated_at"] is None
    assert stored.columns[0] == "id" and stored.count() == 3
    kept = {r["line_id"]: r for r in aside.collect()}
    assert set(kept) == set(range(4, 12))
    assert kept[6]["reason"] == "unknown customer" and kept[9]["reason"] == "null amount; null paid"
    assert kept[11]["amount"] == "1\n"


def test_no_lines(spark, tmp_out):
    out, _, aside = loaded(spark, tmp_out, [])
    assert out.count() == 0 and aside.count() == 0
