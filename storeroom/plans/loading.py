"""Loading tables: declared schema, defaults, generated ids, validation and quarantine."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.functions.time import DEFAULT_AS_OF, run_time, to_instant, utc_date
from storeroom.operators.identity import max_id
from storeroom.operators.integrity import apply_defaults, bad_row_flag, default_value
from storeroom.session import checkpoint_root, prepare_session, scratch_path, table_path
from storeroom.sources.literals import values_table
from storeroom.sources.specs import spec

READINGS_WITH_DATE = "branch_id int, reading_time timestamp, reading decimal(20,6), unit string, reading_date date"


def read_declared(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read stored rows against the declared schema of table ``name``.

    Declared columns that the files lack come back as NULL.
    """
    prepare_session(spark)
    return spark.read.schema(spec(name).schema).parquet(path)


def files_without(spark: SparkSession, files: Sequence[str], column: str) -> list[str]:
    """Those of ``files`` that lack ``column``. Halves that agree are decided at once, so few file heads are read one by one."""
    if column not in spark.read.option("mergeSchema", True).parquet(*files).columns:
        return list(files)
    half = len(files) // 2
    return files_without(spark, files[:half], column) + files_without(spark, files[half:], column) if half else []


def fill_omitted(rows: DataFrame, name: str, as_of: datetime | None = None) -> DataFrame:
    """Give the rows of each file the defaults of the columns that this file omits.

    ``rows`` has the declared columns of table ``name`` and each row's ``_file``. A file that has a column keeps its NULLs.
    """
    s = spec(name)
    columns = [c for c in s.defaults if c in rows.columns]
    unset = rows.groupBy("_file").agg(*[(F.count(c) == 0).alias(c) for c in columns])
    unset = unset.where(F.greatest(*[F.col(c).cast("int") for c in columns], F.lit(0)) == 1).collect()
    for c in columns:
        suspects = [row["_file"] for row in unset if row[c]]
        omitted = files_without(rows.sparkSession, suspects, c) if suspects else []
        if omitted:
            # Names of files, which the driver lists anyway.
            known = F.broadcast(rows.sparkSession.createDataFrame([(file, True) for file in omitted], "_file string, _omits boolean"))
            value = F.when(F.col("_omits"), default_value(s, c, run_time(as_of))).otherwise(F.col(c)).alias(c)
            rows = rows.join(known, "_file", "left").select(*[value if other == c else F.col(other) for other in rows.columns])
    return rows


def read_supplied(spark: SparkSession, path: str, name: str, as_of: datetime | None = None) -> DataFrame:
    """The declared columns of table ``name``, with defaults where a file omits a column but not where it holds NULL."""
    return fill_omitted(read_declared(spark, path, name).select("*", F.col("_metadata.file_path").alias("_file")), name, as_of).drop("_file")


def readings_flagged(raw: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Readings in declared shape with defaults for omitted columns and a ``reason``
    (NULL for good rows) naming the NOT NULL columns that are missing."""
    s = spec("energy_usage")
    filled = apply_defaults(raw, s, run_time(as_of))
    missing = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in s.not_null_all]))
    reason = F.when(F.size(missing) > 0, F.concat(F.lit("null "), F.array_join(missing, ", ")))
    return filled.withColumn("reason", reason)


def load_energy_readings(raw: DataFrame, target: str, quarantine: str, as_of: datetime | None = None) -> DataFrame:
    """Load meter readings: good rows to ``target`` partitioned by UTC reading date,
    rows with a NULL required value to ``quarantine`` with the reason.

    Rows are range-partitioned on (date, time) before writing, so each task
    writes few date folders and one busy day is still split across tasks.
    Returns the good rows as written.
    """
    spark = raw.sparkSession
    flagged = readings_flagged(raw, as_of)
    good = flagged.where(F.col("reason").isNull()).drop("reason").withColumn("reading_date", utc_date("reading_time"))
    (
        good.repartitionByRange("reading_date", "reading_time")
        .sortWithinPartitions("reading_date", "reading_time")
        .write.mode("errorifexists")
        .partitionBy("reading_date")
        .parquet(target)
    )
    flagged.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(quarantine)
    return spark.read.schema(READINGS_WITH_DATE).parquet(target)


ORDER_TABLES = ("order_groups", "shop_orders", "invoices", "payments")


def load_order_tables(spark: SparkSession, root: str, target_root: str,
                      tables: Sequence[str] = ORDER_TABLES) -> DataFrame:
    """Load order groups, orders, invoices and payments with every integrity check.

    A row is bad when it breaks a rule of its own table: NULL or repeated key
    (every row sharing it), NULL in a NOT NULL column, a label outside its
    set, or a reference to an id absent from the parent's input. Parents are
    judged against their whole input, so the child of a quarantined parent is
    still good. Good rows go to ``<target_root>/<table>``, bad rows to
    ``<target_root>/quarantine`` with table name and reasons. Returns
    per-table counts read back from what was written.
    """
    inputs = {name: read_declared(spark, table_path(root, name), name)
              for name in {"customers", *tables, *[p for t in tables for _, p in spec(t).references]}}
    counts = []
    quarantine = f"{target_root}/quarantine"
    for name in tables:
        s = spec(name)
        parents = {p: inputs[p] for _, p in s.references}
        # Kept on the executors' disks while both sides are written, so that the joins run once.
        flagged = bad_row_flag(inputs[name], s, parents).persist(StorageLevel.DISK_ONLY)
        good_path = f"{target_root}/{name}"
        flagged.where(F.size("reasons") == 0).select(*s.names).write.mode("errorifexists").parquet(good_path)
        bad = flagged.where(F.size("reasons") > 0)
        bad.select(
            F.lit(name).alias("table_name"),
            F.col(s.key).cast("bigint").alias("row_key"),
            F.array_join("reasons", "; ").alias("reason"),
            F.to_json(F.struct(*[F.col(c) for c in s.names if c != "content"])).alias("row"),
        ).write.mode("append").parquet(quarantine)
        flagged.unpersist()
        counts.append(name)
    written = [
        spark.read.parquet(f"{target_root}/{name}").agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), "n") for name in counts
    ]
    quarantined = spark.read.parquet(quarantine).groupBy("table_name").agg(F.count(F.lit(1)).alias("q"))
    inputs_n = [inputs[name].agg(F.count(F.lit(1)).alias("i")).select(F.lit(name).alias("table_name"), "i")
                for name in counts]
    w = written[0]
    for x in written[1:]:
        w = w.unionByName(x)
    i = inputs_n[0]
    for x in inputs_n[1:]:
        i = i.unionByName(x)
    return i.join(w, "table_name").join(quarantined, "table_name", "left").select(
        "table_name",
        F.col("i").cast("bigint").alias("n_input"),
        F.col("n").cast("bigint").alias("n_written"),
        F.coalesce("q", F.lit(0)).cast("bigint").alias("n_quarantined"),
    )


def load_suppliers(spark: SparkSession, rows: Sequence[tuple], target: str) -> DataFrame:
    """Append suppliers given as literal (company_name, state, country, email) rows.

    Ids follow the table's largest id in list order; the omitted phone_no is
    NULL. Returns the appended rows.
    """
    s = spec("suppliers")
    checkpoint_root(spark)
    batch = values_table(spark, rows, "company_name string, state string, country string, email string", "pos")
    start = max_id(spark.read.parquet(target))
    appended = apply_defaults(
        batch.withColumn("id", (F.lit(start) + F.col("pos")).cast("bigint")).drop("pos"), s
    ).checkpoint(eager=True)
    appended.write.mode("append").parquet(target)
    return appended


# ---------------------------------------------------------------------------
# Jobs over a table root.


def load_energy_readings_job(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Load meter readings: good rows to ``target`` partitioned by UTC reading date, rows with a NULL
    required value to ``quarantine`` with the reason.

    Reads the tables under ``root``.
    """
    raw = read_supplied(spark, table_path(root, "energy_usage"), "energy_usage", to_instant(as_of))
    return load_energy_readings(raw, scratch_path(spark, "readings"), scratch_path(spark, "readings-quarantine"),
                                to_instant(as_of))


def load_order_tables_job(spark: SparkSession, root: str) -> DataFrame:
    """Load order groups, orders, invoices and payments with every integrity check.

    Reads the tables under ``root``.
    """
    return load_order_tables(spark, root, scratch_path(spark, "order-tables"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

LOAD_ENERGY_READINGS_SQL = """
SELECT branch_id, reading_time, reading, unit, CAST(timezone('UTC', reading_time) AS DATE) AS reading_date
FROM energy_usage
WHERE branch_id IS NOT NULL AND reading_time IS NOT NULL AND reading IS NOT NULL AND unit IS NOT NULL
"""


def _bad_row_sql(name: str) -> str:
    s = spec(name)
    tests = [f"{s.key} IS NULL", "_key_rows > 1"]
    tests += [f"{c} IS NULL" for c in s.not_null_all if c != s.key]
    for c, labels in s.labels.items():
        tests.append(f"({c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in labels)}))")
    for c, parent in s.references:
        tests.append(f"({c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.id = t.{c}))")
    return (
        f"SELECT '{name}' AS table_name, count(*) AS n_input, count(*) FILTER (WHERE NOT bad) AS n_written, "
        f"count(*) FILTER (WHERE bad) AS n_quarantined FROM (SELECT ({' OR '.join(tests)}) AS bad FROM "
        f"(SELECT *, count(*) OVER (PARTITION BY {s.key}) AS _key_rows FROM {name}) t)"
    )


LOAD_ORDER_TABLES_SQL = " UNION ALL ".join(_bad_row_sql(name) for name in ORDER_TABLES)
