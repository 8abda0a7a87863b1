"""Validation of landed JSON records against the target tables' declared rules.

A landed record is one distinct ``(file_path, arrived_at, line_no)`` of a feed; exact repeated
rows are one record. A file is the set of records sharing ``(file_path, arrived_at)``.

Rule names, used in quarantine reasons and summaries:

- ``malformed``: the text is not exactly one JSON object;
- ``type``: a value cannot become its column's type;
- ``required``: a required value is absent or null;
- ``unknown_key``: the record has a key the table lacks;
- ``length``: a name exceeds 50 characters once trailing spaces are ignored;
- ``duplicate``: the id is already stored or used by another record of the same feed;
- ``orphan``: a student's room is neither stored nor a sound landed room;
- ``stem``: the file's name (without ``.json``) is not the target table's name.

All rules are column expressions, joins and aggregations; the only Python is the tokenizer.
Per-file facts are aggregated with ``groupBy`` (partial aggregation, so a huge file is folded on
the map side) and joined back.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dormkit.functions.records import cut_name, integer_value, layout, text_value, timestamp_value, tokenize
from dormkit.operators.constraints import name_too_long
from dormkit.operators.ordering import with_position
from dormkit.sources.tables import NAME_MAX_CHARS, ROOMS, STUDENTS, TableSpec

RULES = ("malformed", "type", "required", "unknown_key", "length", "duplicate", "orphan", "stem")
RECORD_KEY = ["file_path", "arrived_at", "line_no"]
FILE_KEY = ["file_path", "arrived_at"]
# The first path segment that is a calendar date, as landing folders are named.
PATH_DATE = r"(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)"


def distinct_records(docs: DataFrame) -> DataFrame:
    """One row per record: exact repeated deliveries of a row count once."""
    return docs.dropDuplicates(RECORD_KEY)


def file_stem(path: Column) -> Column:
    """Last path segment without a final ``.json``."""
    last = F.element_at(F.split(path, "/"), -1)
    return F.regexp_replace(last, r"\.json$", "")


def _has_stem(path: Column, stem: str) -> Column:
    """Whether ``file_stem(path)`` is ``stem``, told from the end of the path, since it is asked of every record."""
    return path.isin(stem, f"{stem}.json") | path.endswith(f"/{stem}") | path.endswith(f"/{stem}.json")


def _typed(spec: TableSpec, field: str) -> Column:
    text, kind = F.col(field), F.col(f"{field}__kind")
    if field in spec.integer_fields:
        return integer_value(text, kind)
    if field in spec.timestamp_fields:
        return timestamp_value(text, kind)
    return text_value(text, kind)


def _present(field: str) -> Column:
    kind = F.col(f"{field}__kind")
    return kind.isNotNull() & (kind != "null")


def _names_where(found: dict[str, Column]) -> Column:
    """The names whose condition holds. Nearly all records have none, and are spared the building of the list."""
    none = F.array().cast("array<string>")
    if not found:
        return none
    return F.when(reduce(or_, found.values()), F.array_compact(F.array(*[F.when(c, F.lit(n)) for n, c in found.items()]))).otherwise(none)


def _other_keys(others: str) -> Column:
    return F.when(F.size(others) > 0, F.array_sort(F.array_distinct(others))).otherwise(F.col(others))


def _missing_keys(fields: Iterable[str], prefix: str = "") -> Column:
    return _names_where({f: F.col(f"{prefix}{f}__kind").isNull() for f in sorted(fields)})


def parse_records(docs: DataFrame, spec: TableSpec) -> DataFrame:
    """Tokenized, typed and rule-checked records of one feed (rules needing joins excluded).

    Columns: the record key, ``doc``, ``parsed``, the text and kind of every expected key,
    ``missing_keys``, ``extra_keys``, typed values ``<field>_value``, ``type_cols``,
    ``required_cols``, ``name_length`` (when over the limit), ``stem_ok``, ``has_id_key`` and ``no_id``.
    Whether a record without an id breaks a rule depends on its file; see ``with_file_ids``.

    One pass over the records. Callers that read the result more than once should checkpoint it.
    """
    fields = tuple(spec.columns)
    recs = distinct_records(docs).withColumn("_tok", tokenize(F.col("doc"), fields))
    base = recs.select(*RECORD_KEY, "doc", "_tok.*")
    parsed = F.col("parsed")
    base = (base
            .withColumn("missing_keys", F.when(parsed, _missing_keys(fields)))
            .withColumn("extra_keys", _other_keys("others"))
            .withColumn("has_id_key", parsed & F.col(f"{spec.primary_key}__kind").isNotNull()))
    for f in fields:
        base = base.withColumn(f"{f}_value", _typed(spec, f))
    for f, limit in spec.length_limits.items():
        base = base.withColumn(f"{f}_value", cut_name(F.col(f"{f}_value"), limit))
    base = base.withColumn("type_cols", F.when(parsed, _names_where({f: _present(f) & F.col(f"{f}_value").isNull() for f in fields})))
    missing = {f: ~_present(f) for f in spec.required if f != spec.primary_key}
    base = (base.withColumn("required_cols", F.when(parsed, _names_where(missing)))
            .withColumn("no_id", parsed & ~_present(spec.primary_key)))
    name_len = F.length(F.rtrim(F.col("name")))
    base = base.withColumn(
        "name_length",
        F.when(parsed & (F.col("name__kind") == "string") & name_too_long(F.col("name"), NAME_MAX_CHARS),
               name_len.cast("int")))
    return base.withColumn("stem_ok", _has_stem(F.col("file_path"), spec.name))


def with_file_ids(parsed: DataFrame, key: str = "id") -> DataFrame:
    """``parsed`` with ``file_has_id``, and with ``key`` among ``required_cols`` where it is missing.

    Files where no parsed record has an id key are numbered serially, so no id is required there.
    """
    per_file = parsed.groupBy(*FILE_KEY).agg(F.coalesce(F.bool_or("has_id_key"), F.lit(False)).alias("file_has_id"))
    needed = F.when(F.col("no_id") & F.col("file_has_id"), F.array_append("required_cols", F.lit(key))).otherwise(F.col("required_cols"))
    return parsed.join(per_file, FILE_KEY).withColumn("required_cols", needed)


def scan_records(docs: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per record with every expected key's value as text and the absent/extra keys."""
    fields = spec.columns
    recs = distinct_records(docs).withColumn("_tok", tokenize(F.col("doc"), tuple(fields)))
    parsed = F.col("_tok.parsed")
    return recs.select(
        *RECORD_KEY, parsed.alias("parsed"), *[F.col(f"_tok.{f}").alias(f) for f in fields],
        F.when(parsed, _missing_keys(fields, "_tok.")).alias("missing_keys"),
        _other_keys("_tok.others").alias("extra_keys"))


def typed_records(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """Parsed records with values converted to the table's types (null when impossible)."""
    return (parsed.filter("parsed")
            .select(*RECORD_KEY, *[F.col(f"{f}_value").alias(f) for f in spec.columns]))


def _tagged(df: DataFrame, target: str, *cols: Column | str) -> DataFrame:
    return df.select(F.lit(target).alias("target"), "file_path", "arrived_at", "line_no", *cols)


def malformed_records(parsed: DataFrame, target: str) -> DataFrame:
    return _tagged(parsed.filter(~F.col("parsed")), target)


def type_violations(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per record and column whose value cannot become the column's type."""
    text_by_col = F.map_from_arrays(F.array(*[F.lit(f) for f in spec.columns]),
                                    F.array(*[F.col(f) for f in spec.columns]))
    exploded = (parsed.filter("parsed").select(*RECORD_KEY, F.explode("type_cols").alias("column"), text_by_col.alias("_m")))
    return _tagged(exploded, spec.name, "column", F.element_at("_m", F.col("column")).alias("value"))


def required_field_violations(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    exploded = with_file_ids(parsed).filter("parsed").select(*RECORD_KEY, F.explode("required_cols").alias("column"))
    return _tagged(exploded, spec.name, "column")


def unknown_key_violations(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    exploded = parsed.filter("parsed").select(*RECORD_KEY, F.explode("extra_keys").alias("key_name"))
    return _tagged(exploded, spec.name, "key_name")


def name_length_violations(parsed: DataFrame, spec: TableSpec) -> DataFrame:
    return _tagged(parsed.filter(F.col("name_length").isNotNull()), spec.name, "name_length").withColumnRenamed(
        "name_length", "length")


def duplicate_flags(parsed: DataFrame, stored: DataFrame | None) -> DataFrame:
    """``(record key, id, stored, repeated)`` for records whose valid id collides.

    ``repeated``: another distinct record of the feed has the same id. ``stored``: the id is in
    the stored table. Ids are counted with a partial aggregate, so a hot id is folded map-side.
    """
    with_id = parsed.filter(F.col("parsed") & F.col("id_value").isNotNull()).select(*RECORD_KEY, F.col("id_value").alias("id"))
    repeated = with_id.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("id", F.lit(True).alias("repeated"))
    flagged = with_id.join(repeated, "id", "left")
    if stored is not None:
        stored_ids = stored.select(F.col("id").cast("long").alias("id")).distinct().withColumn("stored", F.lit(True))
        flagged = flagged.join(stored_ids, "id", "left")
    else:
        flagged = flagged.withColumn("stored", F.lit(None).cast("boolean"))
    flagged = flagged.withColumn("stored", F.coalesce("stored", F.lit(False))).withColumn(
        "repeated", F.coalesce("repeated", F.lit(False)))
    return flagged.filter(F.col("stored") | F.col("repeated"))


def duplicate_id_violations(parsed: DataFrame, stored: DataFrame, target: str) -> DataFrame:
    return _tagged(duplicate_flags(parsed, stored), target, F.col("id").cast("long").alias("id"), "stored")


def _sound(parsed: DataFrame, dup: DataFrame) -> DataFrame:
    """Records with no malformed, type, required, unknown-key, length or duplicate violation."""
    clean = parsed.filter(F.col("parsed") & (F.size("type_cols") == 0) & (F.size("required_cols") == 0)
                          & (F.size("extra_keys") == 0) & F.col("name_length").isNull())
    return clean.join(dup.select(*RECORD_KEY), RECORD_KEY, "left_anti")


def orphan_flags(student_parsed: DataFrame, known_room_ids: DataFrame) -> DataFrame:
    """Student records whose valid room is not a known room id.

    Distinct ``room`` values are checked first, so the hot room costs one row; only the missing
    rooms are joined back to the records.
    """
    with_room = student_parsed.filter(F.col("parsed") & F.col("room_value").isNotNull()).select(
        *RECORD_KEY, F.col("room_value").alias("room"))
    rooms_used = with_room.select("room").distinct()
    missing = rooms_used.join(known_room_ids.select(F.col("id").alias("room")), "room", "left_anti")
    return with_room.join(missing, "room", "left_semi")


def known_rooms(stored_rooms: DataFrame, room_parsed: DataFrame) -> DataFrame:
    room_dup = duplicate_flags(room_parsed, stored_rooms)
    sound_ids = _sound(with_file_ids(room_parsed), room_dup).select(F.col("id_value").alias("id"))
    return stored_rooms.select(F.col("id").cast("long").alias("id")).unionByName(sound_ids).distinct()


def orphan_room_violations(student_parsed: DataFrame, stored_rooms: DataFrame, room_parsed: DataFrame) -> DataFrame:
    orphans = orphan_flags(student_parsed, known_rooms(stored_rooms, room_parsed))
    return orphans.select(*RECORD_KEY, F.col("room").cast("long").alias("room"))


def serial_id_assignment(parsed: DataFrame, stored: DataFrame, target: str) -> DataFrame:
    """Ids for the records of files with no id key, continuing after the largest id in use.

    The numbering order is (arrived_at, file_path, line_no) across all such files; positions are
    assigned with a distributed prefix count rather than a single-partition window.
    """
    pending = with_file_ids(parsed).filter(~F.col("file_has_id")).select(*RECORD_KEY)
    largest = (stored.select(F.col("id").cast("long").alias("m"))
               .unionByName(parsed.filter("parsed").select(F.col("id_value").alias("m")))
               .agg(F.coalesce(F.max("m"), F.lit(0)).alias("base")))
    numbered = with_position(pending, [F.col("arrived_at"), F.col("file_path"), F.col("line_no")], "_pos")
    return (numbered.crossJoin(F.broadcast(largest))  # one-row table
            .select(F.lit(target).alias("target"), *RECORD_KEY, (F.col("base") + F.col("_pos")).alias("id")))


def own_faults() -> list[Column]:
    """The rules that a parsed record breaks whatever else is stored or landed, each null when kept."""
    return [
        F.when(~F.col("parsed"), F.lit("malformed")),
        F.when(F.size("type_cols") > 0, F.lit("type")),
        F.when(F.size("required_cols") > 0, F.lit("required")),
        F.when(F.size("extra_keys") > 0, F.lit("unknown_key")),
        F.when(F.col("name_length").isNotNull(), F.lit("length")),
        F.when(~F.col("stem_ok"), F.lit("stem")),
    ]


def record_reasons(room_parsed: DataFrame, student_parsed: DataFrame, stored_rooms: DataFrame,
                   stored_students: DataFrame) -> DataFrame:
    """Every distinct record of both feeds with its sorted list of broken rules."""
    room_parsed, student_parsed = with_file_ids(room_parsed), with_file_ids(student_parsed)
    room_dup = duplicate_flags(room_parsed, stored_rooms)
    student_dup = duplicate_flags(student_parsed, stored_students)
    sound_room_ids = _sound(room_parsed, room_dup).select(F.col("id_value").alias("id"))
    known = stored_rooms.select(F.col("id").cast("long").alias("id")).unionByName(sound_room_ids).distinct()
    orphans = orphan_flags(student_parsed, known).select(*RECORD_KEY).withColumn("_orphan", F.lit(True))

    def reasons(parsed: DataFrame, dup: DataFrame, target: str, orphan: DataFrame | None) -> DataFrame:
        df = parsed.join(dup.select(*RECORD_KEY).withColumn("_dup", F.lit(True)), RECORD_KEY, "left")
        if orphan is not None:
            df = df.join(orphan, RECORD_KEY, "left")
        else:
            df = df.withColumn("_orphan", F.lit(None).cast("boolean"))
        flags = [*own_faults(), F.when(F.col("_dup"), F.lit("duplicate")), F.when(F.col("_orphan"), F.lit("orphan"))]
        rs = F.array_sort(F.array_distinct(F.array_compact(F.array(*flags))))
        return df.select(F.lit(target).alias("target"), *RECORD_KEY, "doc", (F.size(rs) == 0).alias("valid"),
                         rs.alias("reasons"))

    return reasons(room_parsed, room_dup, ROOMS.name, None).unionByName(
        reasons(student_parsed, student_dup, STUDENTS.name, orphans))


def validation_summary(reasons: DataFrame) -> DataFrame:
    """Records breaking each rule per target, with the target's total; zeros included, also for an empty feed."""
    lines = [(t, r) for t in (ROOMS.name, STUDENTS.name) for r in RULES if (t, r) != (ROOMS.name, "orphan")]
    broken = reasons.select("target", F.explode("reasons").alias("rule")).groupBy("target", "rule").agg(
        F.count(F.lit(1)).alias("records"))
    totals = reasons.groupBy("target").agg(F.count(F.lit(1)).alias("total"))
    return (reasons.sparkSession.createDataFrame(lines, "target string, rule string")
            .join(broken, ["target", "rule"], "left").join(totals, "target", "left")
            .select("target", "rule", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
                    F.coalesce("total", F.lit(0)).cast("long").alias("total")))


def write_quarantine(reasons: DataFrame, path: str) -> DataFrame:
    """Write valid records to ``path``/valid=true and quarantined ones to ``path``/valid=false; returns both."""
    reasons.write.partitionBy("valid").parquet(path)
    both = reasons.sparkSession.read.parquet(path).withColumn("valid", F.col("valid").cast("boolean"))
    return both.select(reasons.columns)


def landing_file_inventory(docs: DataFrame, target: str) -> DataFrame:
    """One line per landed file: stem, rows, distinct records, repeats, delivery number and lag."""
    per_file = docs.groupBy(*FILE_KEY).agg(F.count(F.lit(1)).alias("rows"),
                                           F.count_distinct("line_no").alias("records"))
    # Deliveries of one path are few (each is a whole landed file), so this partitioned window is small.
    delivery = F.row_number().over(Window.partitionBy("file_path").orderBy("arrived_at"))
    date_text = F.regexp_extract("file_path", PATH_DATE, 1)
    path_date = F.when(date_text != "", date_text.try_cast("date"))
    return per_file.select(
        F.lit(target).alias("target"), "file_path", "arrived_at", file_stem(F.col("file_path")).alias("stem"),
        F.col("rows").cast("long").alias("rows"), F.col("records").cast("long").alias("records"),
        (F.col("rows") - F.col("records")).cast("long").alias("repeated_rows"),
        delivery.cast("int").alias("delivery"), path_date.alias("path_date"),
        F.datediff(F.to_date("arrived_at"), path_date).cast("int").alias("lag_days"))


def record_layouts(docs: DataFrame, target: str) -> DataFrame:
    """How many records and files of a feed use each layout (keys and kinds of value), and from when to when.

    Malformed records share the null layout. Records are counted per file first, so that the layout
    most senders use is folded before it is shuffled.
    """
    records = distinct_records(docs).select(*FILE_KEY, layout(F.col("doc")).alias("layout"))
    per_file = records.groupBy("layout", *FILE_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("layout").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("files"), F.min("arrived_at").alias("first_arrived"),
        F.max("arrived_at").alias("last_arrived")).select(
        F.lit(target).alias("target"), "layout", "records", "files", "first_arrived", "last_arrived")
