from wardstar.sources.store import open_store
from wardstar.streaming.sink import run_stream


def test_stateful_stream_micro_batch_join_uses_adaptive_execution(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "arrivals"))
    counts_df = (
        spark.readStream.schema("id bigint")
        .parquet(str(tmp_path / "arrivals"))
        .groupBy("id")
        .count()
    )
    batch_results = []

    def process_batch(draft, batch):
        joined_df = batch.join(spark.range(5), "id")
        batch_results.append(
            (
                len(joined_df.collect()),
                joined_df._jdf.queryExecution().executedPlan().nodeName(),
            )
        )

    run_stream(
        counts_df,
        open_store(spark, str(tmp_path / "store")),
        "counts",
        process_batch,
        None,
    )
    assert batch_results == [(5, "AdaptiveSparkPlan")]
    assert not spark.sql("SHOW VIEWS IN global_temp LIKE 'batch_*'").collect()
