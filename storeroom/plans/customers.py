"""Customers, their contact details, e-mail history and audit activity.

E-mail addresses are compared after trimming surrounding white space and
lower-casing; an empty result is no address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.functions.text import normalise_email, trim_space
from storeroom.functions.time import month_start, utc_date
from storeroom.operators.components import connected_components, star_edges
from storeroom.session import scratch_path
from storeroom.sources.sinks import write_clustered
from storeroom.sources.tables import read_table


def _with_email(contacts: DataFrame) -> DataFrame:
    return contacts.withColumn("email_norm", normalise_email("email"))


def duplicate_contact_emails(contacts: DataFrame) -> DataFrame:
    """Normalised e-mail addresses held by two or more contact rows, with the ids sharing each."""
    usable = _with_email(contacts).where(F.col("email_norm") != "")
    return (
        usable.groupBy(F.col("email_norm").alias("email"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_customers"), F.collect_list("id").alias("ids"))
        .where(F.col("n_customers") >= 2)
        .select("email", "n_customers", F.array_sort("ids").alias("customer_ids"))
    )


def customer_email_clusters(contacts: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers who are probably one person, linked transitively through a shared
    normalised e-mail or an identical (first name, last name, street, city).

    Each group of equal keys links its members to its smallest id (never all
    pairs); clusters are the connected components, identified by their
    smallest id. Only customers in clusters of two or more are returned.
    """
    people = contacts.join(customers.select("id", "first_name", "last_name"), "id")

    def norm(c):
        return F.lower(trim_space(c))

    name_address = F.when(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
        & F.col("street_address").isNotNull() & F.col("city").isNotNull(),
        F.struct(norm("first_name"), norm("last_name"), norm("street_address"), norm("city")),
    )
    email = normalise_email("email")
    by_email = star_edges(people, "id", F.when(email != "", email))
    by_name = star_edges(people, "id", name_address)
    labels = connected_components(by_email.unionByName(by_name))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("id"), F.col("component").alias("cluster_id"), "cluster_size"
    )


def write_contacts_by_email(contacts: DataFrame, target: str) -> str:
    """Write contact details laid out by normalised e-mail, so an equality lookup reads one
    file's matching row groups, and none for an address that nobody has."""
    return write_clustered(_with_email(contacts), target, by=["email_norm"], lookup=["email_norm"])


def customers_by_email(spark: SparkSession, contacts_by_email: str, customers: DataFrame, email: str) -> DataFrame:
    """Contact rows whose normalised e-mail equals the normalised ``email``, with the customer's names."""
    wanted = (email or "").strip(" \t\n\x0b\f\r").lower()
    hits = spark.read.parquet(contacts_by_email).where((F.col("email_norm") == wanted) & (F.col("email_norm") != ""))
    # The few customers found come first, so that Spark can send their ids to the tasks that read customers.
    names = customers.select("id", "first_name", "last_name").join(hits.select("id"), "id", "left_semi")
    return hits.join(names, "id", "left").select("id", "email", "first_name", "last_name")


def marketing_audience(customers: DataFrame, contacts: DataFrame) -> DataFrame:
    """Consenting customers with a usable e-mail: normalised address and trimmed first name."""
    usable = _with_email(contacts).where(F.col("email_norm") != "").select("id", "email_norm")
    return (
        customers.where(F.col("marketing_consent"))
        .join(usable, "id")
        .select("id", trim_space("first_name").alias("first_name"), F.col("email_norm").alias("email"))
    )


def email_activity_by_month(sent_emails: DataFrame) -> DataFrame:
    """E-mails per UTC month and type as stored, with distinct customers reached."""
    return sent_emails.groupBy(month_start("tstamp").alias("month"), "type").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_emails"),
        F.count_distinct("customer").cast("bigint").alias("n_customers"),
    )


def audit_activity_by_day(audit_log: DataFrame) -> DataFrame:
    """Audit entries per UTC day and actor as stored; entries without a time are left out."""
    return (
        audit_log.where(F.col("tstamp").isNotNull())
        .groupBy(utc_date("tstamp").alias("day"), "who")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_entries"))
    )


# ---------------------------------------------------------------------------
# Jobs over a table root.


def duplicate_contact_emails_job(spark: SparkSession, root: str) -> DataFrame:
    """Normalised e-mail addresses held by two or more contact rows, with the ids sharing each.

    Reads the tables under ``root``.
    """
    return duplicate_contact_emails(read_table(spark, root, "contact_details"))


def customer_email_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Customers who are probably one person, linked transitively through a shared normalised e-mail or
    an identical (first name, last name, street, city).

    Reads the tables under ``root``.
    """
    return customer_email_clusters(read_table(spark, root, "contact_details"), read_table(spark, root, "customers"))


def customers_by_email_job(spark: SparkSession, root: str, email: str | None = None) -> DataFrame:
    """Lay contact details out by e-mail and look one address up.

    Without an ``email`` the job looks up the address of the lowest contact id
    that has one, so the lookup always exercises real data.
    """
    contacts = read_table(spark, root, "contact_details")
    if email is None:
        row = _with_email(contacts).where(F.col("email_norm") != "").orderBy("id").select("email").first()
        email = row[0] if row else ""
    path = write_contacts_by_email(contacts, scratch_path(spark, "contacts-by-email"))
    return customers_by_email(spark, path, read_table(spark, root, "customers"), email)


def marketing_audience_job(spark: SparkSession, root: str) -> DataFrame:
    """Consenting customers with a usable e-mail: normalised address and trimmed first name.

    Reads the tables under ``root``.
    """
    return marketing_audience(read_table(spark, root, "customers"), read_table(spark, root, "contact_details"))


def email_activity_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """E-mails per UTC month and type as stored, with distinct customers reached. Reads the tables
    under ``root``.
    """
    return email_activity_by_month(read_table(spark, root, "sent_emails"))


def audit_activity_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Audit entries per UTC day and actor as stored; entries without a time are left out.

    Reads the tables under ``root``.
    """
    return audit_activity_by_day(read_table(spark, root, "audit_log"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

_NORM_EMAIL = "lower(regexp_replace(email, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g'))"

DUPLICATE_CONTACT_EMAILS_SQL = f"""
SELECT {_NORM_EMAIL} AS email, count(*) AS n_customers, list_sort(list(id)) AS customer_ids
FROM contact_details WHERE {_NORM_EMAIL} <> ''
GROUP BY 1 HAVING count(*) >= 2
"""

MARKETING_AUDIENCE_SQL = f"""
SELECT c.id, regexp_replace(c.first_name, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS first_name,
       {_NORM_EMAIL} AS email
FROM customers c JOIN contact_details d ON d.id = c.id
WHERE c.marketing_consent AND {_NORM_EMAIL} <> ''
"""

EMAIL_ACTIVITY_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', tstamp)) AS DATE) AS month, type,
       count(*) AS n_emails, count(DISTINCT customer) AS n_customers
FROM sent_emails GROUP BY 1, 2
"""

AUDIT_ACTIVITY_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', tstamp) AS DATE) AS day, who, count(*) AS n_entries
FROM audit_log WHERE tstamp IS NOT NULL GROUP BY 1, 2
"""

CUSTOMERS_BY_EMAIL_SQL = f"""
WITH wanted AS (
    SELECT {_NORM_EMAIL} AS e FROM contact_details WHERE {_NORM_EMAIL} <> '' ORDER BY id LIMIT 1
)
SELECT d.id, d.email, c.first_name, c.last_name
FROM contact_details d LEFT JOIN customers c ON c.id = d.id
WHERE {_NORM_EMAIL.replace("email", "d.email")} = (SELECT e FROM wanted)
"""
