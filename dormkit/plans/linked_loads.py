"""Loading tables that refer to one another: parents first, each table accepted or rejected as a whole.

The order comes from the references that the tables' specifications declare, in whatever order these are given.
References are checked against what was loaded, not against what was delivered, so a rejected parent leaves
the rows that refer to it without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormkit.sources.tables import TableSpec

RESULT = "table_name string, level int, rows long, missing long, repeated long, orphans long, accepted boolean"


def reference_levels(specs: list[TableSpec]) -> dict[str, int]:
    """Each table's level: 1 without references, else one above the highest table it refers to.

    A table may refer to itself, which does not count. Other circles and unknown tables are errors.
    """
    parents = {spec.name: set(spec.references.values()) - {spec.name} for spec in specs}
    unknown = set().union(*parents.values()) - parents.keys()
    if unknown:
        raise ValueError(f"references to undeclared tables: {sorted(unknown)}")
    levels: dict[str, int] = {}
    while len(levels) < len(parents):
        ready = {name: 1 + max((levels[p] for p in above), default=0) for name, above in parents.items()
                 if name not in levels and above <= levels.keys()}
        if not ready:
            raise ValueError(f"tables refer to one another in a circle: {sorted(parents.keys() - levels.keys())}")
        levels |= ready
    return levels


def repeated_rows(table: DataFrame, key: str) -> int:
    """Rows whose key another row shares. Rows without a key share none."""
    sizes = table.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return sizes.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))).first()[0]


def orphaned_rows(table: DataFrame, parents: dict[str, DataFrame | None]) -> int:
    """Rows with a reference that is set but absent from its parent; ``parents`` maps columns to keys.

    The distinct values are looked up, so a parent that many rows share costs one line. Only if some are
    absent are the rows themselves looked at again. ``None`` stands for a parent without rows.
    """
    orphan, rows = F.lit(False), table.select(*parents)
    for n, (column, keys) in enumerate(parents.items()):
        if keys is None:
            orphan = orphan | F.col(column).isNotNull()
            continue
        absent = (table.select(F.col(column).alias(f"_absent{n}")).filter(F.col(f"_absent{n}").isNotNull()).distinct()
                  .join(keys.toDF("_key"), F.col(f"_absent{n}") == F.col("_key"), "left_anti")).checkpoint(eager=True)
        if not absent.isEmpty():
            rows = rows.join(absent, F.col(column) == F.col(f"_absent{n}"), "left")
            orphan = orphan | F.col(f"_absent{n}").isNotNull()
    return rows.filter(orphan).count()


def load_linked_tables(spark: SparkSession, tables: dict[str, DataFrame], specs: list[TableSpec], root: str) -> DataFrame:
    """Write each of ``tables`` that keeps its specification to ``root``/<name>; one row for each table.

    ``missing`` counts rows with a null in a required column, ``repeated`` those that share their primary key and
    ``orphans`` those that refer to a row the parent lacks; one row can count in several. Any of them rejects the
    table, which is then written without rows.
    """
    levels = reference_levels(specs)
    loaded: dict[str, bool] = {}
    lines = []
    for spec in sorted(specs, key=lambda s: (levels[s.name], s.name)):
        table = tables[spec.name]
        incomplete = F.lit(False)
        for column in spec.required:
            incomplete = incomplete | F.col(column).isNull()
        rows, missing = table.agg(F.count(F.lit(1)), F.count_if(incomplete)).first()
        repeated = repeated_rows(table, spec.primary_key) if spec.primary_key else 0
        keys = {s.name: s.primary_key for s in specs}
        parents = {}
        for column, parent in spec.references.items():
            source = table if parent == spec.name else spark.read.parquet(f"{root}/{parent}") if loaded[parent] else None
            parents[column] = None if source is None else source.select(keys[parent])
        orphans = orphaned_rows(table, parents) if parents else 0
        accepted = not (missing or repeated or orphans)
        (table if accepted else table.limit(0)).write.mode("overwrite").parquet(f"{root}/{spec.name}")
        loaded[spec.name] = accepted
        lines.append((spec.name, levels[spec.name], rows, missing, repeated, orphans, accepted))
    return spark.createDataFrame(lines, RESULT)
