"""Tables that bring their own columns: Parquet folders named after the files that first filled them.

Nothing about these tables is declared in code. Each load writes what it adds as a numbered unit and then, as its
last step, a registry entry with the columns and the rows added. Readers follow the registry, so a load
that broke off is not visible, and its retry takes the same number and replaces what it left.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REGISTRY_SCHEMA = "table_name string, columns array<struct<column_name: string, type: string>>, rows_added long, unit long"
TYPES = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType(), "boolean": T.BooleanType()}


@contextmanager
def exact_names(spark: SparkSession) -> Iterator[None]:
    """Tell columns apart by case, as JSON keys are, while tables are written."""
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


class NamedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _unit_path(self, name: str, unit: int) -> str:
        return f"{self.root}/table-{quote(name, safe='')}/unit-{unit}"

    def registry(self) -> DataFrame:
        """One row for each table and load that added to it."""
        if self._next_unit == 1:
            return self.spark.createDataFrame([], REGISTRY_SCHEMA)
        return self.spark.read.schema(REGISTRY_SCHEMA).parquet(*[f"{self.root}/_registry/unit-{u}" for u in range(1, self._next_unit)])

    @property
    def _next_unit(self) -> int:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        unit, conf = 1, self.spark.sparkContext._jsc.hadoopConfiguration()
        files = path(self.root).getFileSystem(conf)
        while files.exists(path(f"{self.root}/_registry/unit-{unit}/_SUCCESS")):
            unit += 1
        return unit

    def tables(self) -> DataFrame:
        """``(table_name, columns, rows)`` of every table."""
        return self.registry().groupBy("table_name").agg(F.first("columns").alias("columns"), F.sum("rows_added").alias("rows"))

    def append(self, added: list[tuple[str, list[tuple[str, str]], int, DataFrame]]) -> None:
        """Write one load: for each table its name, (column, type) list, number of new rows and the rows."""
        unit = self._next_unit
        with exact_names(self.spark):
            for name, _, _, rows in added:
                rows.write.mode("overwrite").parquet(self._unit_path(name, unit))
        lines = [(name, columns, count, unit) for name, columns, count, _ in added]
        self.spark.createDataFrame(lines, REGISTRY_SCHEMA).write.mode("overwrite").parquet(f"{self.root}/_registry/unit-{unit}")

    def read(self, name: str) -> DataFrame:
        """One table. If columns differ by case alone, ``spark.sql.caseSensitive`` must be on to use them."""
        entries = self.registry().filter(F.col("table_name") == name).orderBy("unit").collect()  # one for each load
        if not entries:
            raise ValueError(f"no table {name!r}")
        schema = T.StructType([T.StructField(c["column_name"], TYPES[c["type"]]) for c in entries[0]["columns"]])
        return self.spark.read.schema(schema).parquet(*[self._unit_path(name, e["unit"]) for e in entries])
