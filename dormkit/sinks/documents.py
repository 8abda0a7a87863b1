"""Write a report as JSON-array or XML documents, one valid document per output part.

Each row is rendered by built-in Spark expressions (``to_json`` keeping nulls, or string
functions escaping ``&``, ``<`` and ``>``). Rows are range-partitioned on the report order and
sorted within partitions; a small Arrow function then frames every partition as one document
(``[ ... ]`` or ``<data> ... </data>``), so the parts, read in name order, give the report in
order. An empty report is still written as one valid, empty document.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dormkit.operators.ordering import with_position

XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'


def _frame(header: str, footer: str, separator: str, empty: str):
    """Arrow function joining a partition's rendered rows into one document's lines."""

    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        started = False
        for batch in batches:
            col = batch.column(0)
            if len(col) == 0:
                continue
            if not started:
                yield pa.RecordBatch.from_pydict({"value": [header]})
                started = True
            if held is not None:
                yield pa.RecordBatch.from_pydict({"value": [held + separator]})
            if len(col) > 1:
                body = pc.binary_join_element_wise(col.slice(0, len(col) - 1), separator, "")
                yield pa.RecordBatch.from_arrays([body.cast(pa.string())], names=["value"])
            held = col[len(col) - 1].as_py()
        if started:
            yield pa.RecordBatch.from_pydict({"value": [held, footer]})
        else:
            yield pa.RecordBatch.from_pydict({"value": [empty]})

    return frame


def _write_framed(rendered: DataFrame, order: list[Column], path: str, header: str, footer: str,
                  separator: str, empty: str, single_part: bool) -> None:
    if rendered.isEmpty():
        # An empty plan may be optimised away before any framing runs: write the empty document.
        rendered.sparkSession.createDataFrame([(empty,)], "value string").coalesce(1).write.mode("overwrite").text(path)
        return
    parts = 1 if single_part else None
    n = parts or max(1, int(rendered.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    ordered = rendered.repartitionByRange(n, *order).sortWithinPartitions(*order).select("_line")
    framed = ordered.mapInArrow(_frame(header, footer, separator, empty), "value string")
    framed.write.mode("overwrite").text(path)


def write_json_array(df: DataFrame, columns: list[str], order: list[Column], path: str,
                     single_part: bool = False) -> None:
    """Write ``columns`` of ``df`` as JSON arrays of objects in ``order``; nulls are kept."""
    line = F.concat(F.lit("  "), F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"}))
    _write_framed(df.withColumn("_line", line), order, path, "[", "]", ",", "[]", single_part)


def xml_text(c: Column) -> Column:
    """Text escaped for an XML element. Characters that XML 1.0 forbids become the replacement character."""
    c = F.regexp_replace(c.cast("string"), r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]", "\ufffd")
    return F.replace(F.replace(F.replace(F.replace(c.cast("string"), F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")),
                     F.lit(">"), F.lit("&gt;")), F.lit("\r"), F.lit("&#13;"))


def write_xml(df: DataFrame, columns: list[str], order: list[Column], path: str, root: str = "data",
              row: str = "row", single_part: bool = False) -> None:
    """Write ``columns`` as ``<root><row><col>..</col></row></root>``; null is an empty element."""
    cells = [F.concat(F.lit(f"    <{c}>"), F.coalesce(xml_text(F.col(c)), F.lit("")), F.lit(f"</{c}>")) for c in columns]
    line = F.concat_ws("\n", F.lit(f"  <{row}>"), *cells, F.lit(f"  </{row}>"))
    _write_framed(df.withColumn("_line", line), order, path, f"{XML_DECLARATION}\n<{root}>", f"</{root}>", "",
                  f"{XML_DECLARATION}\n<{root}/>", single_part)


def _with_document_position(df: DataFrame) -> DataFrame:
    tagged = df.withColumn("_file", F.input_file_name()).withColumn("_seq", F.monotonically_increasing_id())
    return with_position(tagged, [F.col("_file"), F.col("_seq")], "position").drop("_file", "_seq")


def read_json_array(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows of JSON-array documents with ``position`` from 1 in part and array order."""
    df = spark.read.schema(schema).option("multiLine", True).json(path)
    return _with_document_position(df)


def read_xml(spark: SparkSession, path: str, schema: str, row: str = "row") -> DataFrame:
    """Rows of XML documents with ``position`` from 1 in document order; empty elements are ''."""
    df = (spark.read.format("xml").option("rowTag", row).option("ignoreSurroundingSpaces", False)
          .schema(schema).load(path))
    return _with_document_position(df)
