"""Declared table specs: one place for schemas, keys and source constraints.

Ingestion reads every landed table with its declared schema, and every check
takes its keys, required columns, length limits and references from here, so
a rule changes in one place only.  All columns are nullable in Spark: the
loader enforces none of the source constraints, and bad rows must load so
they can be reported.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T

LANDED_EXTRACTED_AT = "_extracted_at"

_SIMPLE_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "date": T.DateType(), "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(), "boolean": T.BooleanType(),
}


def spark_type(ddl: str) -> T.DataType:
    """The Spark type for a declared type name such as ``decimal(7,2)``."""
    text = ddl.strip().lower()
    if text in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[text]
    match = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", text)
    if match:
        return T.DecimalType(int(match.group(1)), int(match.group(2)))
    raise ValueError(f"unsupported declared type {ddl!r}")


@dataclass(frozen=True)
class TableSpec:
    name: str
    source: str                      # 'films_src' or 'tickets_src'; '' for pipeline tables
    columns: tuple[tuple[str, str], ...]   # (column, Spark type as DDL text)
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()   # NOT NULL columns declared at the source
    max_length: tuple[tuple[str, int], ...] = ()
    references: tuple[tuple[str, str, str], ...] = field(default=())  # (column, parent, parent column)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, spark_type(t), True) for c, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def domain_columns(self) -> list[str]:
        return [c for c, _ in self.columns if c != LANDED_EXTRACTED_AT]


_TS = "timestamp_ntz"      # business times: no zone
_AT = "timestamp"          # extraction instants: UTC

USERS = TableSpec(
    "users", "films_src",
    (("id", "bigint"), ("first_name", "string"), ("last_name", "string"),
     ("email", "string"), ("date_of_birth", "date"), ("created_at", _TS),
     ("_extracted_at", _AT)),
    key=("id",),
    max_length=(("first_name", 50), ("last_name", 50), ("email", 100)),
)
FILMS = TableSpec(
    "films", "films_src",
    (("film_id", "bigint"), ("title", "string"), ("release_date", "date"),
     ("price", "decimal(5,2)"), ("rating", "string"), ("user_rating", "decimal(2,1)"),
     ("created_at", _TS), ("_extracted_at", _AT)),
    key=("film_id",), not_null=("title",),
    max_length=(("title", 255), ("rating", 10)),
)
FILM_CATEGORY = TableSpec(
    "film_category", "films_src",
    (("category_id", "bigint"), ("film_id", "bigint"), ("category_name", "string"),
     ("created_at", _TS), ("_extracted_at", _AT)),
    key=("category_id",), not_null=("category_name",),
    max_length=(("category_name", 50),),
    references=(("film_id", "films", "film_id"),),
)
ACTORS = TableSpec(
    "actors", "films_src",
    (("actor_id", "bigint"), ("actor_name", "string"), ("created_at", _TS),
     ("_extracted_at", _AT)),
    key=("actor_id",), not_null=("actor_name",),
    max_length=(("actor_name", 255),),
)
FILM_ACTORS = TableSpec(
    "film_actors", "films_src",
    (("film_id", "bigint"), ("actor_id", "bigint"), ("created_at", _TS),
     ("_extracted_at", _AT)),
    key=("film_id", "actor_id"),
    references=(("film_id", "films", "film_id"), ("actor_id", "actors", "actor_id")),
)
CUSTOMERS = TableSpec(
    "customers", "tickets_src",
    (("customer_id", "bigint"), ("full_name", "string"), ("email", "string"),
     ("phone_number", "string"), ("created_at", _TS), ("_extracted_at", _AT)),
    key=("customer_id",),
    max_length=(("full_name", 100), ("email", 100), ("phone_number", 15)),
)
CINEMAS = TableSpec(
    "cinemas", "tickets_src",
    (("cinema_id", "bigint"), ("name", "string"), ("location", "string"),
     ("created_at", _TS), ("_extracted_at", _AT)),
    key=("cinema_id",),
    max_length=(("name", 100), ("location", 255)),
)
SHOWTIMES = TableSpec(
    "showtimes", "tickets_src",
    (("showtime_id", "bigint"), ("film_id", "bigint"), ("cinema_id", "bigint"),
     ("show_time", _TS), ("created_at", _TS), ("_extracted_at", _AT)),
    key=("showtime_id",), not_null=("show_time",),
    # The film link crosses the two source databases and is not enforced there.
    references=(("cinema_id", "cinemas", "cinema_id"), ("film_id", "films", "film_id")),
)
TICKET_ORDERS = TableSpec(
    "ticket_orders", "tickets_src",
    (("order_id", "bigint"), ("customer_id", "bigint"), ("showtime_id", "bigint"),
     ("number_of_tickets", "int"), ("total_price", "decimal(7,2)"),
     ("order_time", _TS), ("payment_status", "string"), ("created_at", _TS),
     ("_extracted_at", _AT)),
    key=("order_id",), not_null=("number_of_tickets", "total_price"),
    max_length=(("payment_status", 20),),
    references=(("customer_id", "customers", "customer_id"),
                ("showtime_id", "showtimes", "showtime_id")),
)


def change_log_of(table: TableSpec) -> TableSpec:
    """The change log of a table: its columns, then each change's operation and commit position."""
    return TableSpec(f"{table.name}_log", table.source, table.columns + (("_op", "string"), ("_position", "bigint")))


LOGGED_TABLES: tuple[TableSpec, ...] = (USERS, FILMS, FILM_CATEGORY, ACTORS, FILM_ACTORS, TICKET_ORDERS)
TICKET_ORDERS_LOG = change_log_of(TICKET_ORDERS)
HEARTBEATS = TableSpec(
    "heartbeats", "",
    (("heartbeat_id", "bigint"), ("source", "string"), ("beat_text", "string"),
     ("_extracted_at", _AT)),
    key=("heartbeat_id",),
)

SNAPSHOT_TABLES: tuple[TableSpec, ...] = (
    USERS, FILMS, FILM_CATEGORY, ACTORS, FILM_ACTORS,
    CUSTOMERS, CINEMAS, SHOWTIMES, TICKET_ORDERS,
)
ALL_TABLES: tuple[TableSpec, ...] = SNAPSHOT_TABLES + (TICKET_ORDERS_LOG, HEARTBEATS)
SPECS: dict[str, TableSpec] = {s.name: s for s in (*ALL_TABLES, *map(change_log_of, LOGGED_TABLES))}

# Accepted payment statuses, as declared by the ticket source's CHECK constraint.
PAYMENT_STATUSES = ("PAID", "PENDING", "CANCELLED")
PAID = "PAID"

# Change-record operations carried in ``_op``.
OP_SNAPSHOT, OP_INSERT, OP_UPDATE, OP_DELETE = "snapshot", "insert", "update", "delete"

# Source databases and the snapshot tables each one feeds.
SOURCE_TABLES: dict[str, tuple[str, ...]] = {
    "films_src": tuple(s.name for s in SNAPSHOT_TABLES if s.source == "films_src"),
    "tickets_src": tuple(s.name for s in SNAPSHOT_TABLES if s.source == "tickets_src"),
}


def spec(name: str) -> TableSpec:
    return SPECS[name]
