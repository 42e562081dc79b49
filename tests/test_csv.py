"""CSV keeps every text, also those that look like its own marks."""

from __future__ import annotations

import tempfile

from omspark.sources.csv import csv_export, csv_ingest


def test_texts_come_back_as_they_were(spark):
    texts = [None, "", " ", "a\nb", "a\r\nb", 'say "x"', '"', "\\", "\\N", "\\\\N", "a,b", "N", "null", "é\t"]
    df = spark.createDataFrame([(i, t, t) for i, t in enumerate(texts)], "id long, text string, more string")
    path = csv_export(df, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv")
    got = {r["id"]: (r["text"], r["more"]) for r in csv_ingest(spark, path, df.schema).collect()}
    assert got == {i: (t, t) for i, t in enumerate(texts)}
