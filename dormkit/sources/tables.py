"""Stored tables and their declared schemas.

``rooms(id, name)`` is the parent table and ``students(id, birthday, name, room, sex)`` the child;
``room_docs`` and ``student_docs`` hold landed JSON records, one row per record of a landed file.
A data directory holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ROOMS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("name", T.StringType(), True),
])

STUDENTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("birthday", T.TimestampNTZType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("room", T.LongType(), False),
    T.StructField("sex", T.StringType(), False),
])

DOCS_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), False),
    T.StructField("line_no", T.IntegerType(), False),
    T.StructField("arrived_at", T.TimestampNTZType(), False),
    T.StructField("doc", T.StringType(), False),
])

# Longest name a VARCHAR(50) column stores, in characters.
NAME_MAX_CHARS = 50


@dataclass(frozen=True)
class TableSpec:
    """A target table: its schema and declared constraints."""

    name: str
    schema: T.StructType
    primary_key: str | None = "id"
    required: tuple[str, ...] = ()
    length_limits: dict[str, int] = field(default_factory=dict)
    serial_column: str | None = "id"
    references: dict[str, str] = field(default_factory=dict)
    integer_fields: tuple[str, ...] = ()
    timestamp_fields: tuple[str, ...] = ()
    text_fields: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


ROOMS = TableSpec(
    name="rooms",
    schema=ROOMS_SCHEMA,
    required=("id",),
    length_limits={"name": NAME_MAX_CHARS},
    integer_fields=("id",),
    text_fields=("name",),
)

STUDENTS = TableSpec(
    name="students",
    schema=STUDENTS_SCHEMA,
    required=("id", "birthday", "name", "room", "sex"),
    length_limits={"name": NAME_MAX_CHARS},
    references={"room": "rooms"},
    integer_fields=("id", "room"),
    timestamp_fields=("birthday",),
    text_fields=("name", "sex"),
)

SPECS = {"rooms": ROOMS, "students": STUDENTS}

# Which landed feed carries records for which target table.
FEEDS = {"rooms": "room_docs", "students": "student_docs"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table of a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def read_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rooms").select("id", "name")


def read_students(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "students").select("id", "birthday", "name", "room", "sex")


def read_docs(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    """The landed records of one target's feed."""
    return read_table(spark, data_dir, FEEDS[target]).select("file_path", "line_no", "arrived_at", "doc")


def empty_table(spark: SparkSession, spec: TableSpec) -> DataFrame:
    return spark.createDataFrame([], spec.schema)
