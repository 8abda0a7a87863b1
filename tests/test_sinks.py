import glob
import json
import os
import xml.etree.ElementTree as ET

from pyspark.sql import functions as F

from dormkit.operators.reports import reports_by_room
from dormkit.plans.reports import read_reports, write_reports
from dormkit.sinks.documents import write_json_array, write_xml
from tests import golden


def _parts(path):
    return sorted(glob.glob(os.path.join(path, "part-*")))


def test_json_and_xml_round_trip(spark, tmp_dir):
    rooms, students = golden.frames(spark)
    reports = reports_by_room(rooms, students, 5, golden.AS_OF).checkpoint(eager=True)
    expected = {(r["report"], r["position"], r["name"], r["students_amount"]) for r in reports.collect()
                if r["report"] != "query4"}
    for fmt in ("json", "xml"):
        written = write_reports(reports, os.path.join(tmp_dir, fmt), fmt)
        back = read_reports(spark, written, fmt).collect()
        got = {(r["report"], r["position"], r["name"], r["students_amount"]) for r in back if r["report"] != "query4"}
        if fmt == "xml":  # a null name is written as an empty element and reads back as ''
            expected_fmt = {(a, b, "" if c is None else c, d) for a, b, c, d in expected}
        else:
            expected_fmt = expected
        assert got == expected_fmt
        q4 = sorted(r["name"] for r in back if r["report"] == "query4")
        assert q4 == sorted(["Room #1", "Room #3", "Café <7> & Co"])
        for _, path in written:
            for part in _parts(path):
                text = open(part, encoding="utf-8").read()
                if fmt == "json":
                    assert isinstance(json.loads(text), list)
                else:
                    assert ET.fromstring(text.encode("utf-8")).tag == "data"


def test_nulls_escaping_and_empty(spark, tmp_dir):
    df = spark.createDataFrame([(1, None, 3), (2, " a <b> & 'c' \t", None)], "position long, name string, students_amount long")
    write_json_array(df, ["name", "students_amount"], [F.col("position")], os.path.join(tmp_dir, "j"), single_part=True)
    doc = json.loads(open(_parts(os.path.join(tmp_dir, "j"))[0], encoding="utf-8").read())
    assert doc == [{"name": None, "students_amount": 3}, {"name": " a <b> & 'c' \t", "students_amount": None}]
    write_xml(df, ["name", "students_amount"], [F.col("position")], os.path.join(tmp_dir, "x"), single_part=True)
    text = open(_parts(os.path.join(tmp_dir, "x"))[0], encoding="utf-8").read()
    assert "&gt;" in text and "&lt;" in text and "&amp;" in text
    root = ET.fromstring(text.encode("utf-8"))
    rows = root.findall("row")
    assert rows[0].find("name").text is None and rows[1].find("name").text == " a <b> & 'c' \t"
    empty = df.filter("position > 10")
    write_json_array(empty, ["name"], [F.col("position")], os.path.join(tmp_dir, "je"), single_part=True)
    assert json.loads(open(_parts(os.path.join(tmp_dir, "je"))[0]).read()) == []
    write_xml(empty, ["name"], [F.col("position")], os.path.join(tmp_dir, "xe"), single_part=True)
    assert ET.fromstring(open(_parts(os.path.join(tmp_dir, "xe"))[0], "rb").read()).tag == "data"


def test_multi_part_documents_keep_order(spark, tmp_dir):
    df = spark.range(1, 200).select(F.col("id").alias("position"), F.col("id").cast("string").alias("name"))
    path = os.path.join(tmp_dir, "multi")
    write_json_array(df, ["name"], [F.col("position")], path)
    names = [o["name"] for p in _parts(path) for o in json.loads(open(p).read())]
    assert names == [str(i) for i in range(1, 200)]
