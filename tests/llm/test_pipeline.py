import os

import pytest
from pyspark.sql import functions as F

from dormkit.llm import mixing, secrets, simhash

# Names that the operators use for columns of their own.
CLASHING = ("rate", "size", "source_size", "target", "copies", "_copy", "secrets", "_row", "fp", "component", "_others", "n", "a.b")


def _docs(spark):
    key = "AKIA" + "Q7RT2XW9" * 2  # made up for this test
    texts = [None, "", f"see {key} here", "one two three four five six", "one two three four five six", "word " * 9]
    docs = spark.createDataFrame([(i, t, "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, source string, n_chars int")
    for name in CLASHING:
        docs = docs.withColumn(name, F.concat(F.lit(f"{name} "), F.col("doc_id")))
    return docs


@pytest.mark.parametrize("stage", [simhash.keep_first_of_group, secrets.redact_secrets, mixing.mix_sources])
def test_stages_keep_all_columns_whatever_their_names(spark, stage):
    docs = _docs(spark)
    kept = stage(docs)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert rows and all(r[name] == f"{name} {r.doc_id}" for r in rows for name in CLASHING)
    assert stage(docs.limit(0)).columns == docs.columns and stage(docs.limit(0)).count() == 0
    if stage is secrets.redact_secrets:
        assert {r.doc_id: (r.text, r.n_chars) for r in rows}[2] == ("see [access] here", 17)
