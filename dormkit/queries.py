"""Jobs bound to a data directory: each reads the tables it needs and returns a DataFrame.

A data directory holds ``rooms``, ``students``, ``room_docs`` and ``student_docs`` as Parquet
datasets named ``<table>.parquet``. These functions are the entry points a scheduler or notebook
calls; the operators they wrap take DataFrames and can be used on any source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dormkit.operators import constraints, quantiles, reports
from dormkit.operators import validation as v
from dormkit.plans import corrections, linked_loads, named_loads
from dormkit.plans import reports as report_plans
from dormkit.session import scratch_dir
from dormkit.sources.named_tables import NamedTables
from dormkit.sources.tables import FEEDS, ROOMS, STUDENTS, TableSpec, read_docs, read_rooms, read_students, read_table, table_path
from dormkit.sql import runner as sql_runner


def student_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.student_ages(read_students(spark, data_dir))


def room_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.room_occupancy(read_rooms(spark, data_dir), read_students(spark, data_dir))


def youngest_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.youngest_rooms(read_rooms(spark, data_dir), read_students(spark, data_dir))


def widest_age_spread_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.widest_age_spread_rooms(read_rooms(spark, data_dir), read_students(spark, data_dir))


def mixed_sex_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mixed_sex_rooms(read_rooms(spark, data_dir), read_students(spark, data_dir))


def room_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.room_age_stats(read_rooms(spark, data_dir), read_students(spark, data_dir))


def room_sex_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.room_sex_mix(read_rooms(spark, data_dir), read_students(spark, data_dir))


def students_with_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.students_with_rooms(read_rooms(spark, data_dir), read_students(spark, data_dir))


def empty_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.empty_rooms(read_rooms(spark, data_dir), read_students(spark, data_dir))


def four_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.four_reports(read_rooms(spark, data_dir), read_students(spark, data_dir))


def stored_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return constraints.stored_constraint_violations(read_rooms(spark, data_dir), read_students(spark, data_dir))


def approx_occupancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantiles.approx_occupancy_quantiles(read_rooms(spark, data_dir), read_students(spark, data_dir))


def approx_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantiles.approx_age_quantiles(read_students(spark, data_dir))


# --- landed records ---------------------------------------------------------------------------

def _parsed(spark: SparkSession, data_dir: str, spec, reuse: bool = False) -> DataFrame:
    parsed = v.parse_records(read_docs(spark, data_dir, spec.name), spec)
    # Jobs that read the parsed records in several branches materialise them once, so the
    # tokenizer runs a single time per record.
    return parsed.checkpoint(eager=True) if reuse else parsed


def _both(spark, data_dir, fn, reuse=False) -> DataFrame:
    return fn(_parsed(spark, data_dir, ROOMS, reuse), ROOMS).unionByName(
        fn(_parsed(spark, data_dir, STUDENTS, reuse), STUDENTS))


def scan_student_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return v.scan_records(read_docs(spark, data_dir, "students"), STUDENTS)


def scan_room_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return v.scan_records(read_docs(spark, data_dir, "rooms"), ROOMS)


def typed_student_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return v.typed_records(_parsed(spark, data_dir, STUDENTS), STUDENTS)


def typed_room_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return v.typed_records(_parsed(spark, data_dir, ROOMS), ROOMS)


def malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _both(spark, data_dir, lambda p, s: v.malformed_records(p, s.name))


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _both(spark, data_dir, v.type_violations)


def required_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _both(spark, data_dir, v.required_field_violations, reuse=True)


def unknown_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _both(spark, data_dir, v.unknown_key_violations)


def name_length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return _both(spark, data_dir, v.name_length_violations)


def duplicate_id_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return v.duplicate_id_violations(_parsed(spark, data_dir, ROOMS, True), read_rooms(spark, data_dir), "rooms").unionByName(
        v.duplicate_id_violations(_parsed(spark, data_dir, STUDENTS, True), read_students(spark, data_dir), "students"))


def orphan_room_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return v.orphan_room_violations(_parsed(spark, data_dir, STUDENTS, True), read_rooms(spark, data_dir),
                                    _parsed(spark, data_dir, ROOMS, reuse=True))


def serial_id_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return v.serial_id_assignment(_parsed(spark, data_dir, ROOMS, True), read_rooms(spark, data_dir), "rooms").unionByName(
        v.serial_id_assignment(_parsed(spark, data_dir, STUDENTS, True), read_students(spark, data_dir), "students"))


def _reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return v.record_reasons(_parsed(spark, data_dir, ROOMS, True), _parsed(spark, data_dir, STUDENTS, True),
                            read_rooms(spark, data_dir), read_students(spark, data_dir))


def record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return v.write_quarantine(_reasons(spark, data_dir), scratch_dir(spark, "quarantine"))


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return v.validation_summary(_reasons(spark, data_dir))


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return v.landing_file_inventory(read_docs(spark, data_dir, "rooms"), "rooms").unionByName(
        v.landing_file_inventory(read_docs(spark, data_dir, "students"), "students"))


def record_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    return v.record_layouts(read_docs(spark, data_dir, "rooms"), "rooms").unionByName(
        v.record_layouts(read_docs(spark, data_dir, "students"), "students"))


def student_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return corrections.student_corrections(
        read_rooms(spark, data_dir), read_students(spark, data_dir), _parsed(spark, data_dir, ROOMS, True),
        _parsed(spark, data_dir, STUDENTS, True), scratch_dir(spark, "unsound-records"))


# --- loads ------------------------------------------------------------------------------------


def _feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {feed: read_docs(spark, data_dir, target) for target, feed in FEEDS.items()}


def json_table_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return named_loads.discover_tables(spark, NamedTables(spark, scratch_dir(spark, "discovered")), _feeds(spark, data_dir))


def named_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return named_loads.load_named_files(spark, NamedTables(spark, scratch_dir(spark, "named")), _feeds(spark, data_dir))


# Tables that refer to one another, in no order: primary key and references of each.
LINKED = {
    "lineitem": (None, {"l_orderkey": "orders", "l_partkey": "part", "l_suppkey": "supplier"}),
    "students": ("id", {"room": "rooms"}),
    "orders": ("o_orderkey", {"o_custkey": "customer"}),
    "customer": ("c_custkey", {"c_nationkey": "nation"}),
    "supplier": ("s_suppkey", {"s_nationkey": "nation"}),
    "nation": ("n_nationkey", {"n_regionkey": "region"}),
    "region": ("r_regionkey", {}),
    "part": ("p_partkey", {}),
    "events": ("event_id", {}),
    "rooms": ("id", {}),
}


def linked_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = {name: read_table(spark, data_dir, name) for name in LINKED}
    specs = [TableSpec(name, tables[name].schema, primary_key=key, required=(*([key] if key else []), *references), references=references)
             for name, (key, references) in LINKED.items()]
    return linked_loads.load_linked_tables(spark, tables, specs, scratch_dir(spark, "linked"))


# --- exports and the whole run ----------------------------------------------------------------



def report_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_plans.export_reports(spark, read_rooms(spark, data_dir), read_students(spark, data_dir),
                                       scratch_dir(spark, "json-export"), "json")


def report_xml_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_plans.export_reports(spark, read_rooms(spark, data_dir), read_students(spark, data_dir),
                                       scratch_dir(spark, "xml-export"), "xml")


# --- SQL files --------------------------------------------------------------------------------



def sql_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sql_runner.sql_file_reports(spark, read_rooms(spark, data_dir), read_students(spark, data_dir))


def arbitrary_sql_file(spark: SparkSession, data_dir: str,
                       path: str = f"{sql_runner.SQL_DIR}/students_per_room_and_sex.sql") -> DataFrame:
    return sql_runner.run_sql_file(spark, path, read_rooms(spark, data_dir), read_students(spark, data_dir))


# --- streaming --------------------------------------------------------------------------------
