"""A small hand-made dormitory: eight rooms and fourteen students covering every report rule.

Rooms 2 and 4 share a name, room 5 has a null name, room 6 is empty, room 7 mixes 'M' and 'm'
and has XML-special characters in its name, and room 10 holds one student born in the future.
"""

import datetime as dt

AS_OF = "2024-03-01"

ROOMS = [
    (1, "Room #1"), (2, "Twin"), (3, "Room #3"), (4, "Twin"), (5, None), (6, "Empty"),
    (7, "Café <7> & Co"), (10, "Room #10"),
]


def _ts(text):
    return dt.datetime.fromisoformat(text)


STUDENTS = [
    (1, _ts("2000-01-01T00:00:00"), "S01", 1, "M"),
    (2, _ts("2004-01-01T00:00:00"), "S02", 1, "F"),
    (3, _ts("2010-01-01T00:00:00"), "S03", 2, "M"),
    (4, _ts("2010-01-02T00:00:00"), "S04", 2, "M"),
    (5, _ts("2010-02-01T00:00:00"), "S05", 3, "F"),
    (6, _ts("2010-02-02T00:00:00"), "S06", 3, "M"),
    (7, _ts("2010-04-10T00:00:00"), "S07", 4, "F"),
    (8, _ts("2010-04-12T00:00:00"), "S08", 4, "F"),
    (9, _ts("1990-06-15T00:00:00"), "S09", 5, "M"),
    (10, _ts("1996-02-29T00:00:00"), "S10", 5, "F"),
    (11, _ts("2002-12-31T00:00:00"), "S11", 5, "X"),
    (12, _ts("2005-07-01T00:00:00"), "S12", 7, "M"),
    (13, _ts("2005-07-01T12:00:00"), "S13", 7, "m"),
    (14, _ts("2025-05-20T00:00:00"), "S14", 10, "F"),
]

# Expected per-room values; ages in days of the comparison key (a month counts 30 days).
EXPECTED_MEAN_DAYS = {1: 7980, 2: 5100, 3: 5068.5, 4: 5000, 5: 9946, 7: 6720.25, 10: -439}
EXPECTED_SPREAD_DAYS = {1: 1440, 2: 0, 3: 3, 4: 2, 5: 4515, 7: 0.5, 10: 0}

EXPECTED_REPORTS = {
    "query1": [1, 2, 3, 4, 5, 7, 10],
    "query2": [10, 4, 3, 2, 7],
    "query3": [5, 1, 3, 4, 7],
    "query4": [1, 3, 7],
}


def frames(spark):
    from dormkit.sources.tables import ROOMS_SCHEMA, STUDENTS_SCHEMA
    return (spark.createDataFrame(ROOMS, ROOMS_SCHEMA), spark.createDataFrame(STUDENTS, STUDENTS_SCHEMA))
