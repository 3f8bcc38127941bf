import pytest

from fieldtoll.llm.bpe import Vocabulary


@pytest.fixture
def small_tasks(spark):
    """Configure Spark to split even small DataFrames into many partitions and Arrow batches."""
    settings = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()
