from landtake.sources import store


def test_only_complete_runs_are_visible(spark, scratch_dir):
    stopped = store.new_run(spark, scratch_dir)
    spark.range(3).write.parquet(stopped.path("field_ledger"))
    assert store.complete_runs(spark, scratch_dir) == []
    assert store.incomplete_runs(spark, scratch_dir) == [stopped.run_id]
    done = store.new_run(spark, scratch_dir)
    spark.range(5).write.parquet(done.path("field_ledger"))
    store.mark_complete(spark, done, {"field_ledger": 5})
    assert store.latest_complete(spark, scratch_dir).run_id == done.run_id
    assert {r["output"]: r["rows"] for r in store.manifest(spark, done).collect()} == {"field_ledger": 5}
