"""JSON files of records as typed tables, without any declared column.

``discover_tables`` reads all files of one name as one table and finds its columns and their types from every
record. ``load_named_files`` takes files one after another, as they landed: the first good file of a name creates the
table with the columns found in it, and each later one is appended by column name or refused whole.

Both read each record once and keep its keys and values beside the name of its table. Types come from counts that
are folded before they are shuffled. What the driver holds is one line for each column and table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dormkit.functions.records import DECIMAL_TEXT, integer_value, members
from dormkit.operators.ordering import running_max_plus
from dormkit.operators.validation import distinct_records, file_stem
from dormkit.session import scratch_dir
from dormkit.sources.named_tables import NamedTables

FILE = ["feed", "file_path", "arrived_at"]
RECORD_SCHEMA = ("feed string, file_path string, arrived_at timestamp_ntz, table_name string, "
                 "members array<struct<key: string, kind: string, text: string, whole: long>>, part string")


def _part(name: Column) -> Column:
    """The folder of a table's records; the letter keeps names of digits from being taken for numbers."""
    return F.concat(F.lit("t"), F.hex(name))


def read_records(spark: SparkSession, feeds: dict[str, DataFrame]) -> DataFrame:
    """Every distinct landed record of ``feeds`` with its table's name and its ``members``, laid out by table."""
    read = [distinct_records(docs).select(F.lit(feed).alias("feed"), "file_path", "arrived_at", file_stem(F.col("file_path")).alias("table_name"),
                                          members(F.col("doc")).alias("members")) for feed, docs in feeds.items()]
    path = scratch_dir(spark, "record-members")
    reduce(DataFrame.unionByName, read).withColumn("part", _part(F.col("table_name"))).write.partitionBy("part").parquet(path)
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def column_types(values: DataFrame, *by: str) -> DataFrame:
    """``(*by, column_name, type, filled)`` for ``values`` (``*by``, ``m`` with one member of a record).

    The type is boolean, bigint or double if all values that are not null are, and otherwise string. Whole
    numbers within 64 bits are bigint, 7.0 included; quoted digits are text.
    """
    kind, is_set = F.col("m.kind"), F.col("m.kind") != "null"
    counts = values.groupBy(*by, F.col("m.key").alias("column_name")).agg(
        F.count_if(is_set).alias("filled"), F.count_if(kind == "boolean").alias("booleans"),
        F.count("m.whole").alias("whole"), F.count_if(kind == "number").alias("numbers"))
    filled = F.col("filled")
    found = (F.when(filled == 0, "string").when(filled == F.col("booleans"), "boolean").when(filled == F.col("whole"), "bigint")
             .when(filled == F.col("numbers"), "double").otherwise("string"))
    return counts.select(*by, "column_name", found.alias("type"), "filled")


def with_columns_found(values: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    """``values`` (``table_name``, ``m``) with what ``found`` (one line for each table and column) says of their column.

    The short list is sent to the values. Dealt by column, all values of one column would meet in one task.
    """
    return values.withColumn("column_name", F.col("m.key")).join(F.broadcast(found), ["table_name", "column_name"], how)


def typed_value(member: Column, kind: str) -> Column:
    """A member's value as one of the four column types; null if absent, null or not of the type.

    Strings stay untouched and other values become their text as written in a string column. Numbers in
    quotes are taken for numbers. Fractions are rounded half away from zero in a bigint column.
    """
    text, is_kind = member["text"], member["kind"]
    if kind == "bigint":
        return integer_value(text, is_kind)
    if kind == "double":
        return F.when((is_kind == "number") | ((is_kind == "string") & text.rlike(DECIMAL_TEXT)), text.try_cast("double"))
    if kind == "boolean":
        return F.when(is_kind == "boolean", text == "true")
    return text


def _rows(records: DataFrame, name: str, columns: list[tuple[str, str]]) -> DataFrame:
    """The records of one table with its typed columns."""
    own = records.filter(F.col("part") == "t" + name.encode().hex().upper())
    by_key = own.select(F.map_from_entries(F.transform("members", lambda m: F.struct(m["key"], m))).alias("by_key"))
    return by_key.select(*[typed_value(F.try_element_at("by_key", F.lit(c)), kind).alias(c) for c, kind in columns])


def discover_tables(spark: SparkSession, tables: NamedTables, feeds: dict[str, DataFrame]) -> DataFrame:
    """Write the files of each name as one typed table; one row for each table and column.

    Columns are ``table_name``, ``column_name``, ``type``, the table's ``rows``, those ``filled`` here and the
    number of ``distinct_values`` after conversion. Records that are not one JSON object are left out. A file name
    whose records have no key gives no table. Names of tables and columns are compared exactly.
    """
    records = read_records(spark, feeds).filter(F.col("members").isNotNull())
    values = records.select("table_name", F.explode("members").alias("m"))
    rows = records.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"))
    found = column_types(values, "table_name").join(rows, "table_name").checkpoint(eager=True)
    m = F.col("m")
    as_text = F.coalesce(F.when(F.col("type") == "bigint", typed_value(m, "bigint").cast("string")),
                         F.when(F.col("type") == "double", (typed_value(m, "double") + 0.0).cast("string")),  # -0.0 equals 0.0
                         m["text"])
    typed = with_columns_found(values, found)
    distinct = typed.groupBy("table_name", "column_name").agg(F.count_distinct(as_text).alias("distinct_values"))
    described = found.join(distinct, ["table_name", "column_name"]).select(
        "table_name", "column_name", "type", "rows", "filled", "distinct_values").checkpoint(eager=True)
    columns: dict[str, list] = {}
    sizes = {}
    for r in described.orderBy("table_name", "column_name").collect():  # one line for each column
        columns.setdefault(r["table_name"], []).append((r["column_name"], r["type"]))
        sizes[r["table_name"]] = r["rows"]
    tables.append([(name, cols, sizes[name], _rows(records, name, cols)) for name, cols in columns.items()])
    return described


def load_named_files(spark: SparkSession, tables: NamedTables, feeds: dict[str, DataFrame]) -> DataFrame:
    """Append each landed file to the table its name gives; one row for each file with its fate.

    Files go by arrival, feed and path. A file is refused whole if a record is not one JSON object, no record has a
    key, or its table exists and lacks one of its keys or cannot hold one of its values. Only the file that
    creates a table decides on its columns, so all later ones are judged at once, each by itself.
    ``columns`` (sorted ``name:type``) and ``table_rows`` show the table after the file, null and 0 without one.
    """
    records = read_records(spark, feeds)
    place = F.struct("arrived_at", "feed", "file_path")
    files = records.groupBy("table_name", *FILE).agg(
        F.count(F.lit(1)).alias("records"),
        (F.count_if(F.col("members").isNull()) == 0).alias("sound"),
        F.coalesce(F.max(F.size("members")) > 0, F.lit(False)).alias("keyed")).withColumn("place", place).checkpoint(eager=True)
    stored = tables.tables().select("table_name", "columns", F.col("rows").alias("stored_rows"))
    first = (files.filter("sound AND keyed").join(stored, "table_name", "left_anti")
             .groupBy("table_name").agg(F.min("place").alias("creator")))
    creators = first.select("table_name", "creator.*")
    new = column_types(records.join(creators, ["table_name", *FILE]).select("table_name", F.explode("members").alias("m")), "table_name")
    known = (new.select("table_name", "column_name", "type").unionByName(
        stored.select("table_name", F.explode("columns").alias("c")).select("table_name", "c.column_name", "c.type"))).checkpoint(eager=True)

    m, kind = F.col("m"), F.col("type")
    fits = ((F.col("m.kind") == "null") | (kind == "string")
            | F.when(kind == "bigint", typed_value(m, "bigint").isNotNull()).when(kind == "double", typed_value(m, "double").isNotNull())
            .otherwise(F.col("m.kind") == "boolean"))
    values = records.select("table_name", *FILE, F.explode("members").alias("m"))
    misfits = (with_columns_found(values, known, "left").filter(kind.isNull() | ~fits)
               .select("table_name", *FILE).distinct().withColumn("misfit", F.lit(True)))
    shown = known.groupBy("table_name").agg(F.array_sort(F.collect_list(F.concat_ws(":", "column_name", "type"))).alias("shown"))
    judged = (files.join(first, "table_name", "left").join(misfits, ["table_name", *FILE], "left").join(shown, "table_name", "left")
              .join(stored.select("table_name", "stored_rows"), "table_name", "left"))
    exists = F.col("stored_rows").isNotNull() | F.coalesce(F.col("place") >= F.col("creator"), F.lit(False))
    judged = (judged.withColumn("exists", exists).withColumn("accepted", F.col("sound") & F.col("keyed") & exists & F.col("misfit").isNull())
              .withColumn("created", F.coalesce(F.col("place") == F.col("creator"), F.lit(False)))
              .withColumn("added", F.when(F.col("accepted"), F.col("records")).otherwise(0))
              .withColumn("order", F.struct("table_name", "place")).withColumn("_none", F.lit(None).cast("long")))
    # Rows added up to each file, over all tables in turn; what earlier tables added is taken off again.
    summed = running_max_plus(judged, "order", "added", "_none", 0, "before").checkpoint(eager=True)
    start = summed.groupBy("table_name").agg(F.min("before").alias("start"), F.sum("added").alias("total"))
    verdicts = summed.join(start, "table_name").withColumn(
        "table_rows", F.when(F.col("exists"), F.coalesce("stored_rows", F.lit(0)) + F.col("before") - F.col("start") + F.col("added")).otherwise(0))

    growing = start.filter("total > 0").select("table_name", "total").join(known, "table_name")
    columns: dict[str, list] = {}
    totals = {}
    for r in growing.orderBy("table_name", "column_name").collect():  # one line for each column
        columns.setdefault(r["table_name"], []).append((r["column_name"], r["type"]))
        totals[r["table_name"]] = r["total"]
    good = records.join(summed.filter("accepted").select("table_name", *FILE), ["table_name", *FILE], "left_semi")
    tables.append([(name, cols, totals[name], _rows(good, name, cols)) for name, cols in columns.items()])
    return verdicts.select(*FILE, "table_name", "accepted", "created", F.when(F.col("exists"), F.col("shown")).alias("columns"),
                           F.col("table_rows").cast("long"))
