import os

import pytest
from pyspark.sql import functions as F

from landtake.sources import catalogue
from landtake.sources.catalogue import Publication, current, read_table, replace_table, superseded


def test_replace_table_keeps_newest(spark, scratch_dir):
    assert read_table(spark, scratch_dir, "t") is None
    replace_table(spark, spark.range(2), scratch_dir, "t")
    replace_table(spark, spark.range(7), scratch_dir, "t")
    assert read_table(spark, scratch_dir, "t").count() == 7
    assert current(spark, scratch_dir)["t"].rows == 7


def test_empty_table_is_stored(spark, scratch_dir):
    replace_table(spark, spark.range(5).filter("id > 9"), scratch_dir, "t")
    assert read_table(spark, scratch_dir, "t").count() == current(spark, scratch_dir)["t"].rows == 0


def test_tables_change_together_or_not_at_all(spark, scratch_dir):
    with Publication(spark, scratch_dir) as new:
        new.write("ledger", spark.range(3))
        assert read_table(spark, scratch_dir, "ledger") is None
        new.write("faults", spark.range(1))
    before = current(spark, scratch_dir)
    with pytest.raises(RuntimeError):
        with Publication(spark, scratch_dir) as stopped:
            stopped.write("ledger", spark.range(8))
            raise RuntimeError("stopped between two tables")
    assert current(spark, scratch_dir) == before


def test_writers_that_finish_together_keep_each_others_tables(spark, scratch_dir):
    with Publication(spark, scratch_dir) as one:
        one.write("a", spark.range(1))
        with Publication(spark, scratch_dir) as other:
            other.write("b", spark.range(2))
    assert {name: v.rows for name, v in current(spark, scratch_dir).items()} == {"a": 1, "b": 2}


def test_half_written_record_is_passed_over(spark, scratch_dir):
    replace_table(spark, spark.range(4), scratch_dir, "t")
    half = os.path.join(scratch_dir, catalogue.RECORDS, f"{2:012d}.json")
    with open(half, "w") as file:
        file.write('{"t": {"path"')
    assert read_table(spark, scratch_dir, "t").count() == 4
    replace_table(spark, spark.range(5), scratch_dir, "t")
    assert read_table(spark, scratch_dir, "t").count() == 5


def test_superseded_versions_are_listed_and_stay_readable(spark, scratch_dir):
    first = replace_table(spark, spark.range(4), scratch_dir, "t")
    replace_table(spark, spark.range(5), scratch_dir, "t")
    (old,) = superseded(spark, scratch_dir)
    assert spark.read.parquet(old).count() == first.agg(F.count("*")).first()[0] == 4
