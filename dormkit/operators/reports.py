"""The dormitory reports over stored ``rooms`` and ``students``.

Every report groups students by room id (names may repeat or be null, so rooms are never merged
by name), and only occupied rooms appear: the join from rooms to students is an inner join.

Students are aggregated *before* the join. Room ids are unique, so aggregating first gives the
same result as join-then-group, but the join then sees one row per room instead of one per
student; a hot room holding a large share of all students is folded by the map-side partial
aggregate instead of landing whole in one join task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dormkit.functions.age import age_fields, age_key, as_of_literal
from dormkit.operators.ordering import top_k, with_position

AsOf = str | _dt.date | _dt.datetime | None

# The four reports of a report run, by the name their result documents carry.
REPORT_NAMES = ("query1", "query2", "query3", "query4")


def student_ages(students: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Calendar age of each student: months, days, microseconds and the comparison key."""
    months, days, micros, key = age_fields(F.col("birthday"), as_of_literal(as_of))
    return students.select(F.col("id").cast("long").alias("id"), months.alias("age_months"),
                           days.alias("age_days"), micros.alias("age_micros"), key.alias("age_key"))


def students_with_rooms(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Each student with the room it lives in (inner join; unknown rooms drop out)."""
    r = rooms.select(F.col("id").alias("room_id"), F.col("name").alias("room_name"))
    s = students.select(F.col("id").alias("student_id"), "birthday", F.col("name").alias("student_name"),
                        "sex", F.col("room").alias("room_id"))
    return (s.join(r, "room_id", "inner")
            .select("student_id", "birthday", "student_name", "sex", "room_id", "room_name"))


def empty_rooms(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Rooms no student lives in."""
    occupied = students.select(F.col("room").alias("id")).distinct()
    return rooms.join(occupied, "id", "left_anti").select(F.col("id").alias("room_id"), "name")


def _named(per_room: DataFrame, rooms: DataFrame) -> DataFrame:
    """Attach room names to a per-room aggregate keyed by ``room_id``; drops unknown rooms."""
    return per_room.join(rooms.select(F.col("id").alias("room_id"), "name"), "room_id", "inner")


def room_counts(students: DataFrame) -> DataFrame:
    return students.groupBy(F.col("room").alias("room_id")).agg(F.count("id").alias("students_amount"))


def room_occupancy(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Students per occupied room, numbered in ascending room id order."""
    named = _named(room_counts(students), rooms)
    ranked = with_position(named, [F.col("room_id")])
    return ranked.select("position", "name", "students_amount")


def _mean_key(sum_key: Column, count: Column) -> Column:
    """Mean of age keys from an exact decimal sum (a long sum overflows on large rooms)."""
    return sum_key.cast("double") / count.cast("double")


def room_age_stats(rooms: DataFrame, students: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Per occupied room: count, mean, min, max and spread of the students' age keys."""
    keyed = students.select(F.col("room").alias("room_id"), age_key(F.col("birthday"), as_of_literal(as_of)).alias("k"))
    agg = keyed.groupBy("room_id").agg(
        F.count(F.lit(1)).alias("students"),
        F.sum(F.col("k").cast("decimal(20,0)")).alias("sum_key"),
        F.min("k").alias("min_age_key"),
        F.max("k").alias("max_age_key"))
    return (_named(agg, rooms)
            .select("room_id", "name", "students", _mean_key(F.col("sum_key"), F.col("students")).alias("mean_age_key"),
                    "min_age_key", "max_age_key", (F.col("max_age_key") - F.col("min_age_key")).alias("spread_key")))


def youngest_rooms(rooms: DataFrame, students: DataFrame, k: int = 5, as_of: AsOf = None) -> DataFrame:
    """The k occupied rooms with the lowest mean age key, youngest first; ties by room id."""
    stats = room_age_stats(rooms, students, as_of).select("room_id", "name", "mean_age_key")
    return (top_k(stats, [F.col("mean_age_key").asc(), F.col("room_id").asc()], k)
            .select("position", "room_id", "name", "mean_age_key"))


def widest_age_spread_rooms(rooms: DataFrame, students: DataFrame, k: int = 5, as_of: AsOf = None) -> DataFrame:
    """The k occupied rooms with the largest age-key spread; ties by room id."""
    stats = room_age_stats(rooms, students, as_of).select("room_id", "name", "spread_key")
    return (top_k(stats, [F.col("spread_key").desc(), F.col("room_id").asc()], k)
            .select("position", "room_id", "name", "spread_key"))


def _sex_mix_per_room(students: DataFrame) -> DataFrame:
    """(room_id, students, distinct_sex) per referenced room.

    Grouping by (room, sex) first folds a hot room into a few rows per value on the map side;
    the second grouping by room then sees at most one row per distinct value.
    """
    by_value = students.groupBy(F.col("room").alias("room_id"), "sex").agg(F.count(F.lit(1)).alias("n"))
    return by_value.groupBy("room_id").agg(F.sum("n").alias("students"), F.count("sex").alias("distinct_sex"))


def room_sex_mix(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Per occupied room: student count and exact count of distinct ``sex`` strings."""
    per_room = _sex_mix_per_room(students).join(rooms.select(F.col("id").alias("room_id")), "room_id", "left_semi")
    return per_room.select("room_id", "students", "distinct_sex")


def mixed_sex_rooms(rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Rooms whose students carry exactly two distinct ``sex`` strings (compared exactly)."""
    mixed = _sex_mix_per_room(students).filter(F.col("distinct_sex") == 2).select("room_id")
    return _named(mixed, rooms).select("room_id", "name")


def shared_room_aggregate(rooms: DataFrame, students: DataFrame, as_of: AsOf = None) -> DataFrame:
    """One per-room aggregate carrying everything the four reports need.

    Students are grouped by (room, sex) and then by room, so a single two-step aggregate yields the
    count, exact key sum, minimum and maximum key and the distinct ``sex`` count.
    """
    keyed = students.select(F.col("room").alias("room_id"), "sex",
                            age_key(F.col("birthday"), as_of_literal(as_of)).alias("k"))
    by_value = keyed.groupBy("room_id", "sex").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("k").cast("decimal(20,0)")).alias("s"),
        F.min("k").alias("lo"), F.max("k").alias("hi"))
    per_room = by_value.groupBy("room_id").agg(
        F.sum("n").alias("students"), F.sum("s").alias("sum_key"), F.min("lo").alias("min_age_key"),
        F.max("hi").alias("max_age_key"), F.count("sex").alias("distinct_sex"))
    return (_named(per_room, rooms)
            .withColumn("mean_age_key", _mean_key(F.col("sum_key"), F.col("students")))
            .withColumn("spread_key", F.col("max_age_key") - F.col("min_age_key")))


def four_reports(rooms: DataFrame, students: DataFrame, k: int = 5, as_of: AsOf = None) -> DataFrame:
    """The four reports in one result, tagged by report (see ``reports_by_room``)."""
    return reports_by_room(rooms, students, k, as_of).drop("room_id")


def reports_by_room(rooms: DataFrame, students: DataFrame, k: int = 5, as_of: AsOf = None) -> DataFrame:
    """The four reports from one shared, checkpointed per-room aggregate, each line with its ``room_id``.

    ``query1`` is occupancy, ``query2`` the youngest rooms, ``query3`` the widest age spread and
    ``query4`` the mixed-sex rooms.
    """
    agg = shared_room_aggregate(rooms, students, as_of).checkpoint(eager=True)
    q1 = with_position(agg.select("room_id", "name", F.col("students").alias("students_amount")),
                       [F.col("room_id")])
    q2 = top_k(agg.select("room_id", "name", "mean_age_key"),
               [F.col("mean_age_key").asc(), F.col("room_id").asc()], k)
    q3 = top_k(agg.select("room_id", "name", "spread_key"),
               [F.col("spread_key").desc(), F.col("room_id").asc()], k)
    q4 = agg.filter(F.col("distinct_sex") == 2)
    null_long = F.lit(None).cast("long")
    lines = [
        q1.select(F.lit("query1").alias("report"), "room_id", "position", "name", "students_amount"),
        q2.select(F.lit("query2").alias("report"), "room_id", "position", "name", null_long.alias("students_amount")),
        q3.select(F.lit("query3").alias("report"), "room_id", "position", "name", null_long.alias("students_amount")),
        q4.select(F.lit("query4").alias("report"), "room_id", null_long.alias("position"), "name",
                  null_long.alias("students_amount")),
    ]
    whole = lines[0].unionByName(lines[1]).unionByName(lines[2]).unionByName(lines[3])
    return whole.select("report", "room_id", F.col("position").cast("long").alias("position"), "name",
                        F.col("students_amount").cast("long").alias("students_amount"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each report returns, over tables registered under
# their own names with the reference instant 2024-03-01. Tests compare the Spark jobs with these.
# ---------------------------------------------------------------------------------------------

STUDENT_AGES_SQL = """
WITH p AS (
    SELECT id, birthday AS b, TIMESTAMP '2024-03-01 00:00:00' AS a,
           least(birthday, TIMESTAMP '2024-03-01 00:00:00') AS lo,
           greatest(birthday, TIMESTAMP '2024-03-01 00:00:00') AS hi
    FROM students
), r AS (
    SELECT id, b, a, lo,
           12 * (year(hi) - year(lo)) + month(hi) - month(lo) AS m0,
           ((day(hi) - 1) * 86400000000 + epoch_us(hi) - epoch_us(date_trunc('day', hi)))
         - ((day(lo) - 1) * 86400000000 + epoch_us(lo) - epoch_us(date_trunc('day', lo))) AS r0
    FROM p
), s AS (
    SELECT id, CASE WHEN b > a THEN -1 ELSE 1 END AS sg,
           CASE WHEN r0 < 0 THEN m0 - 1 ELSE m0 END AS m,
           CASE WHEN r0 < 0 THEN r0 + day(last_day(lo)) * 86400000000 ELSE r0 END AS rest
    FROM r
)
SELECT CAST(id AS BIGINT) AS id,
       CAST(sg * m AS BIGINT) AS age_months,
       CAST(sg * (rest // 86400000000) AS BIGINT) AS age_days,
       CAST(sg * (rest % 86400000000) AS BIGINT) AS age_micros,
       CAST(sg * (m * 30 * 86400000000 + rest) AS BIGINT) AS age_key
FROM s
"""

_AGES_CTE = "WITH ages AS (" + STUDENT_AGES_SQL + ")"

ROOM_AGE_STATS_SQL = _AGES_CTE + """
SELECT r.id AS room_id, r.name, count(*) AS students,
       CAST(sum(CAST(a.age_key AS HUGEINT)) AS DOUBLE) / count(*) AS mean_age_key,
       min(a.age_key) AS min_age_key, max(a.age_key) AS max_age_key,
       max(a.age_key) - min(a.age_key) AS spread_key
FROM students s JOIN ages a ON a.id = s.id JOIN rooms r ON r.id = s.room
GROUP BY r.id, r.name
"""

ROOM_OCCUPANCY_SQL = """
SELECT row_number() OVER (ORDER BY r.id) AS position, r.name, count(s.id) AS students_amount
FROM rooms r JOIN students s ON s.room = r.id
GROUP BY r.id, r.name
"""

YOUNGEST_ROOMS_SQL = _AGES_CTE + """, stats AS (
    SELECT r.id AS room_id, r.name,
           CAST(sum(CAST(a.age_key AS HUGEINT)) AS DOUBLE) / count(*) AS mean_age_key
    FROM students s JOIN ages a ON a.id = s.id JOIN rooms r ON r.id = s.room
    GROUP BY r.id, r.name
)
SELECT CAST(row_number() OVER (ORDER BY mean_age_key, room_id) AS INTEGER) AS position, room_id, name, mean_age_key
FROM stats ORDER BY mean_age_key, room_id LIMIT 5
"""

WIDEST_AGE_SPREAD_ROOMS_SQL = _AGES_CTE + """, stats AS (
    SELECT r.id AS room_id, r.name, max(a.age_key) - min(a.age_key) AS spread_key
    FROM students s JOIN ages a ON a.id = s.id JOIN rooms r ON r.id = s.room
    GROUP BY r.id, r.name
)
SELECT CAST(row_number() OVER (ORDER BY spread_key DESC, room_id) AS INTEGER) AS position, room_id, name, spread_key
FROM stats ORDER BY spread_key DESC, room_id LIMIT 5
"""

MIXED_SEX_ROOMS_SQL = """
SELECT r.id AS room_id, r.name
FROM rooms r JOIN students s ON s.room = r.id
GROUP BY r.id, r.name
HAVING count(DISTINCT s.sex) = 2
"""

ROOM_SEX_MIX_SQL = """
SELECT r.id AS room_id, count(*) AS students, count(DISTINCT s.sex) AS distinct_sex
FROM rooms r JOIN students s ON s.room = r.id
GROUP BY r.id
"""

STUDENTS_WITH_ROOMS_SQL = """
SELECT s.id AS student_id, s.birthday, s.name AS student_name, s.sex, r.id AS room_id, r.name AS room_name
FROM students s JOIN rooms r ON r.id = s.room
"""

EMPTY_ROOMS_SQL = """
SELECT r.id AS room_id, r.name FROM rooms r
WHERE NOT EXISTS (SELECT 1 FROM students s WHERE s.room = r.id)
"""

FOUR_REPORTS_SQL = """
WITH q1 AS (""" + ROOM_OCCUPANCY_SQL + """), q2 AS (""" + YOUNGEST_ROOMS_SQL + """),
q3 AS (""" + WIDEST_AGE_SPREAD_ROOMS_SQL + """), q4 AS (""" + MIXED_SEX_ROOMS_SQL + """)
SELECT 'query1' AS report, CAST(position AS BIGINT) AS position, name, CAST(students_amount AS BIGINT) AS students_amount FROM q1
UNION ALL SELECT 'query2', CAST(position AS BIGINT), name, CAST(NULL AS BIGINT) FROM q2
UNION ALL SELECT 'query3', CAST(position AS BIGINT), name, CAST(NULL AS BIGINT) FROM q3
UNION ALL SELECT 'query4', CAST(NULL AS BIGINT), name, CAST(NULL AS BIGINT) FROM q4
"""
