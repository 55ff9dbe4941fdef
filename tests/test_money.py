import pytest
from pyspark.sql import functions as F

from landtake.functions import money


def test_half_even_and_operation_order(spark):
    df = spark.createDataFrame([(5, 610.0), (5, 50.0), (5, 70.0)], "members int, value double")
    got = [r[0] for r in df.select(money.allowance(F.col("members"), F.col("value"))).collect()]
    assert got == [30, 2, 4]


def test_null_propagates(spark):
    df = spark.createDataFrame([(None, 500.0), (3, None)], "members int, value double")
    got = df.select(money.allowance(F.col("members"), F.col("value")).alias("a"),
                    money.total(F.col("value"), money.allowance(F.col("members"), F.col("value"))).alias("t")).collect()
    assert [(r["a"], r["t"]) for r in got] == [(None, None), (None, None)]


def test_overflow_raises(spark):
    df = spark.createDataFrame([(100, 1e12)], "members int, value double")
    with pytest.raises(Exception):
        df.select(money.allowance(F.col("members"), F.col("value"))).collect()
