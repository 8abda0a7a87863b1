from dormkit.operators.reports import four_reports
from dormkit.sql.runner import sql_file_reports
from dormkit.sources.tables import read_rooms, read_students
from tests import golden


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_sql_files_equal_reports_golden(spark):
    rooms, students = golden.frames(spark)
    assert _rows(sql_file_reports(spark, rooms, students, "2024-03-01 00:00:00")) == _rows(
        four_reports(rooms, students, 5, golden.AS_OF))


def test_sql_files_equal_reports(spark, sf001):
    rooms, students = read_rooms(spark, sf001), read_students(spark, sf001)
    assert _rows(sql_file_reports(spark, rooms, students)) == _rows(four_reports(rooms, students))
