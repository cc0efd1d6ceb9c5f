import datetime as dt

import pytest
from pyspark.sql import functions as F

from contractlens.functions.expressions import word_array
from contractlens.sources import files


@pytest.mark.parametrize("sink, scan", [(files.csv_sink, files.csv_scan), (files.json_sink, files.json_scan)])
def test_exports_keep_microseconds(spark, tmp_path, sink, scan):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 2, 3, 4, 5, 123456),)], "at timestamp_ntz")
    sink(df, str(tmp_path / "out"))
    assert scan(spark, str(tmp_path / "out"), df.schema).collect() == df.collect()


def test_words_with_a_dotted_capital(spark):
    df = spark.createDataFrame([("İstanbul depot",)], "title string")
    assert df.select(F.array_contains(word_array("title"), F.lower(F.lit("İstanbul"))).alias("x")).first().x
