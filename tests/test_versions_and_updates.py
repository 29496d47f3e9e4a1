"""Tables changed a version at a time, and the jobs that change them. All small rows are made up for the tests."""

from decimal import Decimal

import pytest

from storeroom.plans.merging import merge_duplicate_customers
from storeroom.plans.paid_flags import correct_paid_flags
from storeroom.sources.versions import TableFolder, VersionConflict


def split_by_id(df, parts):
    return df.repartitionByRange(parts, df.columns[0])


def test_only_files_with_a_changed_row_are_written(spark, tmp_out):
    tables = TableFolder(spark, tmp_out)
    tables = tables.publish({"t": tables.write("t", split_by_id(spark.range(100), 5)), "other": tables.write("other", spark.range(3))})
    keys = spark.createDataFrame([(3,), (5,), (1000,)], "id long")
    files = tables.rewrite("t", keys, "id", lambda rows: rows.join(keys, "id", "left_anti"))
    assert len(set(files) & set(tables.files["t"])) == 4
    assert tables.read("t").count() == TableFolder(spark, tmp_out).read("t").count() == 100
    later = tables.publish({"t": files})
    assert later.read("t").count() == 98 and tables.read("t").count() == 100
    assert later.files["other"] == tables.files["other"]
    with pytest.raises(VersionConflict):
        tables.publish({"t": files})
    assert later.rewrite("t", keys, "id", lambda rows: rows) == files


def test_merging_follows_every_reference(spark, tmp_out):
    people = [(1, "House", "Account"), (2, " ana ", "Lee"), (3, "Ana", "LEE "), (4, "Ana", "Lee"), (5, "Bo", None), (6, "Bo", None), (7, "House", "account"), (8, "Ana", "Lee")]
    emails = [(1, "shop@x.example"), (2, "A@x.example"), (3, "a@x.example "), (4, "b@x.example"), (5, "c@x.example"), (6, "c@x.example"), (7, " shop@x.example"), (8, "")]
    orders = [(i, 7 if i % 3 else 3) for i in range(90)] + [(100, None), (101, 999)]
    frames = {
        "customers": spark.createDataFrame(people, "id long, first_name string, last_name string"),
        "contact_details": spark.createDataFrame(emails, "id long, email string"),
        "order_groups": spark.createDataFrame(orders, "id long, customer long"),
        "invoices": spark.createDataFrame([(1, 2), (2, 3)], "id long, customer long"),
        "sent_emails": spark.createDataFrame([], "tstamp timestamp, customer long"),
    }
    tables = TableFolder(spark, tmp_out)
    tables = tables.publish({name: tables.write(name, split_by_id(df, 3)) for name, df in frames.items()})
    assert sorted(tuple(row) for row in merge_duplicate_customers(tables).collect()) == [(3, 2, 30, 1, 0), (7, 1, 60, 0, 0)]
    after = TableFolder(spark, tmp_out)
    assert after.version == tables.version + 1
    assert {row.id for row in after.read("customers").collect()} == {row.id for row in after.read("contact_details").collect()} == {1, 2, 4, 5, 6, 8}
    moved = {row.id: row.customer for row in after.read("order_groups").collect()}
    assert moved == {i: {7: 1, 3: 2}.get(customer, customer) for i, customer in orders}
    assert merge_duplicate_customers(after).count() == 0
    assert TableFolder(spark, tmp_out).files == after.files


def test_wrong_flags_are_reversed(spark, tmp_out):
    def money(x):
        return Decimal(x)

    invoices = [(1, money(10), True), (2, money(10), True), (3, money(10), False), (4, money(0), False), (5, money(-5), False), (6, money(0), True), (7, money(9), False)]
    invoices += [(i, money(1), False) for i in range(100, 200)]
    paid = [(1, money(6)), (1, money(4)), (2, money(12)), (2, money(-3)), (3, money(10)), (5, money(-5)), (7, money(8)), (None, money(50)), (999, money(1))]
    payments = spark.createDataFrame(paid, "invoice long, amount decimal(20,6)")
    tables = TableFolder(spark, tmp_out)
    frame = spark.createDataFrame(invoices, "id long, amount decimal(20,6), paid boolean")
    tables = tables.publish({"invoices": tables.write("invoices", split_by_id(frame, 6))})
    fixed = correct_paid_flags(tables, payments)
    assert sorted((row.id, row.total_paid, row.paid) for row in fixed.collect()) == [(2, 9, False), (3, 10, True), (5, -5, True)]
    after = TableFolder(spark, tmp_out)
    assert {row.id: row.paid for row in after.read("invoices").collect()} == {row[0]: {2: False, 3: True, 5: True}.get(row[0], row[2]) for row in invoices}
    assert len(set(after.files["invoices"]) & set(tables.files["invoices"])) == 5
    assert correct_paid_flags(after, payments).count() == 0
