"""Declared shape of the eleven operational tables.

Each spec holds the column names, order and Spark types, the NOT NULL
columns, the key, the generated-id column, column defaults, references to
other tables and label sets. Loading, conforming and integrity checks all
read these specs, so a table's rules live in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Label sets of the two enumerated columns, in declared order.
ORDER_STATUS = ("Placed", "Fulfilled", "Cancelled")
EMAIL_TYPE = ("Invoice reminder", "Welcome", "Account closed", "Happy birthday")

# Sentinel used in ``defaults`` for "the job's run instant".
NOW = "now"

MONEY = T.DecimalType(20, 6)


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    not_null: tuple[str, ...] = ()
    key: str | None = None
    identity: str | None = None
    defaults: dict = field(default_factory=dict)
    references: tuple[tuple[str, str], ...] = ()  # (column, parent table); parent key is id
    labels: dict = field(default_factory=dict)

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, t, c not in self.not_null_all) for c, t in self.columns]
        )

    @property
    def not_null_all(self) -> tuple[str, ...]:
        """NOT NULL columns with the key first, as the key is never NULL."""
        cols = [self.key] if self.key else []
        return tuple(cols + [c for c in self.not_null if c != self.key])

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]


S, L, I, SH, B, BIN, TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.ShortType(),
    T.BooleanType(),
    T.BinaryType(),
    T.TimestampType(),
)

SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in [
        TableSpec(
            "customers",
            (("id", L), ("first_name", S), ("middle_name", S), ("last_name", S),
             ("marketing_consent", B)),
            not_null=("first_name", "marketing_consent"),
            key="id", identity="id",
            defaults={"marketing_consent": False},
        ),
        TableSpec(
            "contact_details",
            (("id", L), ("email", S), ("street_address", S), ("city", S), ("state", S),
             ("country", S), ("phone_no", S)),
            not_null=("email",),
            key="id",
            defaults={"email": ""},
            references=(("id", "customers"),),
        ),
        TableSpec(
            "order_groups",
            (("id", L), ("status", S), ("placed_at", TS), ("updated_at", TS), ("customer", L)),
            key="id", identity="id",
            references=(("customer", "customers"),),
            labels={"status": ORDER_STATUS},
        ),
        TableSpec(
            "shop_orders",
            (("id", L), ("order_group", L), ("status", S), ("placed_at", TS),
             ("updated_at", TS), ("item", I), ("service", I)),
            key="id", identity="id",
            references=(("order_group", "order_groups"),),
            labels={"status": ORDER_STATUS},
        ),
        TableSpec(
            "invoices",
            (("id", L), ("amount", MONEY), ("customer", L), ("paid", B), ("order_group", L),
             ("updated_at", TS), ("created_at", TS)),
            not_null=("amount", "paid"),
            key="id", identity="id",
            defaults={"paid": False, "updated_at": NOW, "created_at": NOW},
            references=(("customer", "customers"), ("order_group", "order_groups")),
        ),
        TableSpec(
            "payments",
            (("id", L), ("tstamp", TS), ("amount", MONEY), ("invoice", L)),
            not_null=("tstamp", "amount"),
            key="id", identity="id",
            references=(("invoice", "invoices"),),
        ),
        TableSpec(
            "sent_emails",
            (("tstamp", TS), ("customer", L), ("type", S), ("invoice", L)),
            key="tstamp",
            defaults={"tstamp": NOW},
            references=(("customer", "customers"), ("invoice", "invoices")),
            labels={"type": EMAIL_TYPE},
        ),
        TableSpec(
            "energy_usage",
            (("branch_id", I), ("reading_time", TS), ("reading", MONEY), ("unit", S)),
            not_null=("branch_id", "reading_time", "reading", "unit"),
            defaults={"reading_time": NOW, "unit": "kWh"},
        ),
        TableSpec(
            "tickets",
            (("id", L), ("content", BIN), ("status", SH), ("opened_at", TS), ("closed_at", TS)),
            not_null=("opened_at",),
            key="id", identity="id",
            defaults={"opened_at": NOW},
        ),
        TableSpec(
            "suppliers",
            (("id", L), ("company_name", S), ("state", S), ("country", S), ("phone_no", S),
             ("email", S)),
            key="id", identity="id",
        ),
        TableSpec(
            "audit_log",
            (("id", L), ("what", S), ("who", S), ("tstamp", TS)),
            key="id", identity="id",
        ),
    ]
}

TABLES = tuple(SPECS)


def spec(name: str) -> TableSpec:
    try:
        return SPECS[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known: {', '.join(TABLES)}") from None


def type_name(dt: T.DataType) -> str:
    """Type as written in the table descriptions: bigint, int, decimal(20,6), ..."""
    return dt.simpleString()
