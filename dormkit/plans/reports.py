"""Export the four reports as documents, and the whole report run.

A report run resets the tables, loads the landed files, computes ``query1``..``query4`` over the
loaded tables from one shared aggregate and writes each to
``<out>/results/<report>/<report>_results.<format>``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormkit.operators.reports import REPORT_NAMES, four_reports, reports_by_room
from dormkit.plans import loads
from dormkit.sinks.documents import read_json_array, read_xml, write_json_array, write_xml
from dormkit.sources.json_files import read_json_file
from dormkit.sources.store import TableStore

FORMATS = ("json", "xml")
# Columns each report writes, as the report SQL selects them.
REPORT_COLUMNS = {"query1": ["name", "students_amount"], "query2": ["name"], "query3": ["name"], "query4": ["name"]}


def report_path(out_dir: str, report: str, fmt: str) -> str:
    return f"{out_dir.rstrip('/')}/results/{report}/{report}_results.{fmt}"


def write_reports(reports: DataFrame, out_dir: str, fmt: str = "json") -> list[tuple[str, str]]:
    """Write each report of a ``reports_by_room`` result; returns (report, path) pairs."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")
    written = []
    for report in REPORT_NAMES:
        rows = reports.filter(F.col("report") == report)
        # query4 has no positions. Room ids are distinct, so equal and null names spread over all parts.
        order = [F.col("position" if report != "query4" else "room_id")]
        single = report in ("query2", "query3")  # top-k: at most k rows
        path = report_path(out_dir, report, fmt)
        writer = write_json_array if fmt == "json" else write_xml
        writer(rows, REPORT_COLUMNS[report], order, path, single_part=single)
        written.append((report, path))
    return written


def read_reports(spark: SparkSession, written: list[tuple[str, str]], fmt: str) -> DataFrame:
    """The written documents read back: report, position, name, students_amount."""
    out = None
    for report, path in written:
        schema = "name string, students_amount long" if report == "query1" else "name string"
        df = (read_json_array if fmt == "json" else read_xml)(spark, path, schema)
        if report != "query1":
            df = df.withColumn("students_amount", F.lit(None).cast("long"))
        df = df.select(F.lit(report).alias("report"), F.col("position").cast("long"), "name", "students_amount")
        out = df if out is None else out.unionByName(df)
    return out


def export_reports(spark: SparkSession, rooms: DataFrame, students: DataFrame, out_dir: str, fmt: str,
                   k: int = 5, as_of=None) -> DataFrame:
    reports = reports_by_room(rooms, students, k, as_of).checkpoint(eager=True)
    return read_reports(spark, write_reports(reports, out_dir, fmt), fmt)


def report_run(spark: SparkSession, store: TableStore, room_docs: DataFrame, student_docs: DataFrame,
               out_dir: str, fmt: str = "json", k: int = 5, as_of=None) -> DataFrame:
    """Load the landed files into fresh tables, then write the four reports; one row per report."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; use one of {FORMATS}")
    _, result = loads.full_refresh_load(spark, store, room_docs, student_docs)
    reports = reports_by_room(store.read("rooms"), store.read("students"), k, as_of).checkpoint(eager=True)
    written = write_reports(reports, out_dir, fmt)
    counts = {r["report"]: r["n"] for r in reports.groupBy("report").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = [(report, path, int(counts.get(report, 0))) for report, path in written]
    return spark.createDataFrame(rows, "report string, path string, rows long")


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What differs between two versions of the reports, each a ``reports_by_room`` result.

    Rooms are matched by id. The value compared is the number of students in ``query1`` and the position in
    ``query2`` and ``query3``; ``query4`` has none, so its rooms only enter or leave.
    """
    def valued(reports: DataFrame, name: str) -> DataFrame:
        value = F.when(F.col("report") == "query1", F.col("students_amount")).otherwise(F.col("position"))
        return reports.select("report", "room_id", F.struct("name", value.alias("value")).alias(name))

    both = valued(before, "old").join(valued(after, "new"), ["report", "room_id"], "full")
    change = (F.when(F.col("old").isNull(), "entered").when(F.col("new").isNull(), "left")
              .when(~F.col("new.value").eqNullSafe(F.col("old.value")), "changed"))
    return both.withColumn("change", change).filter(F.col("change").isNotNull()).select(
        "report", "room_id", F.coalesce("new.name", "old.name").alias("name"), "change", F.col("new.value").alias("value"),
        F.col("old.value").alias("old_value"))


def weekly_report_changes(spark: SparkSession, store: TableStore, room_docs: DataFrame, student_docs: DataFrame, out_dir: str,
                          k: int = 5) -> DataFrame:
    """Load week by week and report after each; what changed in every report since the week before.

    Ages are taken at the end of each week. Applied in order to empty reports, the changes give each week's
    reports. Each week's reports and changes are written below ``out_dir`` before the next week is loaded.
    """
    before, paths = None, []
    for start, _ in loads.each_week(spark, store, room_docs, student_docs):
        path = f"{out_dir.rstrip('/')}/week-{start}"
        reports_by_room(store.read("rooms"), store.read("students"), k, start + dt.timedelta(days=7)).write.parquet(f"{path}/reports")
        after = spark.read.parquet(f"{path}/reports")
        report_changes(after.limit(0) if before is None else before, after).select(
            F.lit(start).alias("week_start"), "*").write.parquet(f"{path}/changes")
        before = after
        paths.append(f"{path}/changes")
    schema = "week_start date, report string, room_id long, name string, change string, value long, old_value long"
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def reports_from_files(spark: SparkSession, store: TableStore, rooms_path: str, students_path: str, layout: str,
                       k: int = 5, as_of=None) -> DataFrame:
    """Load ``rooms`` and then ``students`` from one JSON file each into fresh tables; the four reports over them.

    ``layout`` is ``array`` or ``lines`` (see ``read_json_file``). No rows if either file is rejected.
    """
    files, _ = loads.full_refresh_load(spark, store, read_json_file(spark, rooms_path, "rooms", layout),
                                       read_json_file(spark, students_path, "students", layout))
    reports = four_reports(store.read("rooms"), store.read("students"), k, as_of)
    return reports if files.filter(~F.col("accepted")).isEmpty() else reports.limit(0)
