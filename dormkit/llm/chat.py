"""Chat formatting with rotating perspectives: each dialogue once for every participant.

In a participant's rendering their own turns are the assistant's, all others speak as named users,
and the spans to train on cover exactly the participant's words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dormkit.llm.common import join_split, staged, table
from dormkit.operators.ordering import with_position

START, END = "<|im_start|>", "<|im_end|>"
# Speakers that set the scene and take no perspective.
NARRATORS = ("system",)
UNNAMED = "unknown"
# A rendering longer than this many turns continues in the next row of the same perspective, which repeats the
# system turn that opened the conversation.
TURNS_PER_ROW = 256


def _plain(text: Column) -> Column:
    """Text in which no one can forge a turn: the markers' opening is broken up."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|im_"), F.lit("<| im_"))


def _speaker_names(placed: DataFrame) -> DataFrame:
    """``(conv_id, names)``: every named speaker's ``role`` with the ``name`` shown to others, unique in its conversation."""
    people = (placed.filter(~F.col("role").isin(*NARRATORS)).select("conv_id", "role").distinct()
              .withColumn("name", F.regexp_replace("role", r"[\s#]+|<\|im_", "_")))
    # The plain name for unnamed users is theirs alone.
    alike = F.row_number().over(Window.partitionBy("conv_id", "name").orderBy("role")) + (F.col("name") == UNNAMED).cast("int")
    unique = F.when(alike > 1, F.concat("name", F.lit("#"), alike)).otherwise(F.col("name"))
    return people.withColumn("name", unique).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("role", "name"))).alias("names"))


def rotate_perspectives(turns: DataFrame, turns_per_row: int = TURNS_PER_ROW) -> DataFrame:
    """One row per conversation, participant and stretch of ``turns_per_row`` turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``; other columns are
    ignored. Result: ``conv_id``, ``speaker``, ``part`` (from 0), ``n_turns`` (without a repeated system
    turn), ``text`` and ``train``, the spans (start, end) of the speaker's own words in ``text``, in code points.

    Turns are ordered by ``turn``, nulls first, ties by role and text; a row repeated exactly is one
    turn. A null role is an unnamed user; it and the system take no perspective, so a conversation of
    only those gives no row. Speakers whose names look alike once white space is replaced are numbered. A null text is an empty turn. Turn numbers may have gaps. A conversation
    of any length stays spread over tasks, since its stretches are rendered apart.
    """
    rows = turns.select("conv_id", "turn", F.col("role").cast("string"), F.col("text").cast("string")).distinct()
    placed = staged(with_position(rows, [F.col(c) for c in ("conv_id", "turn", "role", "text")], "place"), "chat-turns")
    opening = F.min_by(F.struct("place", "role", _plain(F.col("text")).alias("text")), "place")
    talks = join_split(placed.groupBy("conv_id").agg(F.min("place").alias("first"), opening.alias("opening")),
                       _speaker_names(placed), "conv_id", "inner")
    parts = (join_split(placed, talks, "conv_id", "inner")
             .withColumn("part", F.floor((F.col("place") - F.col("first")) / turns_per_row).cast("int"))
             .groupBy("conv_id", "part")
             .agg(F.array_sort(F.collect_list(F.struct("place", "role", _plain(F.col("text")).alias("text")))).alias("turns"),
                  F.first("names").alias("names"), F.first("opening").alias("opening"))
             .withColumn("n_turns", F.size("turns"))
             .withColumn("turns", F.when((F.col("part") > 0) & F.col("opening.role").isin(*NARRATORS),
                                         F.concat(F.array("opening"), "turns")).otherwise(F.col("turns"))))
    each = (parts.withColumn("name_of", F.map_from_entries("names"))
            .select("conv_id", "part", "n_turns", "turns", "name_of", F.explode("names.role").alias("speaker")))

    def own(t: Column) -> Column:
        return F.coalesce(t["role"] == F.col("speaker"), F.lit(False))

    def head(t: Column) -> Column:
        name = F.coalesce(F.try_element_at("name_of", F.coalesce(t["role"], F.lit(""))), F.lit(UNNAMED))
        who = (F.when(own(t), F.lit("assistant")).when(t["role"].isin(*NARRATORS), t["role"])
               .otherwise(F.concat(F.lit("user name="), name)))
        return F.concat(F.lit(START), who, F.lit("\n"))

    tail = f"{END}\n"
    rendered = F.array_join(F.transform("turns", lambda t: F.concat(head(t), t["text"], F.lit(tail))), "")
    spans = F.aggregate(
        "turns", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans")),
        lambda acc, t: F.struct(
            (acc["at"] + F.length(head(t)) + F.length(t["text"]) + len(tail)).alias("at"),
            F.when(own(t), F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.length(head(t))).alias("start"),
                (acc["at"] + F.length(head(t)) + F.length(t["text"])).alias("end"))))).otherwise(acc["spans"]).alias("spans")),
        lambda acc: acc["spans"])
    return each.select("conv_id", "speaker", "part", "n_turns", rendered.alias("text"),
                       spans.alias("train"))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the perspective of each of its participants."""
    return rotate_perspectives(table(spark, data_dir, "conversations"))
