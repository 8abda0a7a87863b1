"""Reading JSON files into landed records, the text of each record kept exactly as written."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dormkit.operators.ordering import running_max_plus
from dormkit.session import staged

LAYOUTS = ("array", "lines")


def _array_items(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The source text of every item of each file's JSON array.

    Where an array breaks off or its items are not parted by one comma each, the text from the last good item
    on is one last item, which no reader takes for a record.
    """
    decoder, spaces = json.JSONDecoder(), re.compile(r"[ \t\r\n]*")

    def items_of(text: str) -> list[str]:
        if not text.startswith("["):
            return [text]
        items, at = [], spaces.match(text, 1).end()
        if text[at:at + 1] == "]" and at == len(text) - 1:
            return items
        while True:
            try:
                end = decoder.raw_decode(text, at)[1]
            except (ValueError, RecursionError):
                return [*items, text[at:]]
            after = spaces.match(text, end).end()
            if text[after:after + 1] == "]" and after == len(text) - 1:
                return [*items, text[at:end]]
            following = spaces.match(text, after + 1).end()
            if text[after:after + 1] != "," or text[following:following + 1] in ("]", ""):
                return [*items, text[at:] if after < len(text) else text[at:] + ","]
            items.append(text[at:end])
            at = following

    for frame in frames:
        for name, text in zip(frame["part"], frame["value"]):
            items = items_of(text.lstrip("\ufeff").strip(" \t\r\n"))
            if items:
                yield pd.DataFrame({"part": name, "row": range(len(items)), "doc": items})


def read_json_file(spark: SparkSession, path: str, target: str, layout: str = "array") -> DataFrame:
    """One JSON file as landed records (``file_path``, ``line_no``, ``arrived_at``, ``doc``) for ``target``.

    ``layout`` is ``array``, one array of objects, or ``lines``, one object per line. ``path`` may also be a folder
    of such files, which together are one landed file. Files of lines are split over tasks; an array is
    read by one task, so large tables should come as lines or in several files.

    Each piece that a task reads is numbered by itself and shifted by the pieces before it, so records are neither
    sorted nor moved.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"unknown layout {layout!r}; use one of {LAYOUTS}")
    source = F.col("_metadata.file_path").alias("part")
    if layout == "array":
        items = spark.read.text(path, wholetext=True).select(source, "value").mapInPandas(
            _array_items, "part string, row long, doc string").withColumn("block", F.lit(0).cast("long"))
    else:
        items = spark.read.text(path).filter(F.trim("value") != "").select(
            source, F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("doc"),
            F.monotonically_increasing_id().alias("row"))
    items = items.checkpoint(eager=True)  # counted and numbered as read once
    pieces = items.groupBy("part", "block").agg(F.count(F.lit(1)).alias("records"), F.min("row").alias("first")).select(
        "*", F.struct("part", "block").alias("piece"), F.lit(None).cast("long").alias("floor"))
    before = running_max_plus(pieces, "piece", "records", "floor", 0).select("part", "block", "first", "before")
    placed = items.join(staged(before, "json-pieces"), ["part", "block"])
    return placed.select(F.lit(f"{target}.json").alias("file_path"), (F.col("before") + F.col("row") - F.col("first")).cast("int").alias("line_no"),
                         F.lit(dt.datetime.now()).cast("timestamp_ntz").alias("arrived_at"), "doc")
