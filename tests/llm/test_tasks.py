import pyarrow as pa

from crewledger.llm.tasks import prepare_executors


def test_workers_use_system_memory_pool(spark):
    def get_pool_name(batches):
        for _ in batches:
            yield pa.record_batch({"pool": [pa.default_memory_pool().backend_name]})

    prepare_executors(spark)
    assert (
        spark.range(0, 1, 1, 1).mapInArrow(get_pool_name, "pool string").first().pool
        == "system"
    )


def test_preserves_configured_memory_pool(spark, monkeypatch):
    environment = spark.sparkContext.environment
    monkeypatch.setitem(environment, "ARROW_DEFAULT_MEMORY_POOL", "mimalloc")
    prepare_executors(spark)
    assert environment["ARROW_DEFAULT_MEMORY_POOL"] == "mimalloc"
