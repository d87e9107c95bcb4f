import pytest

from tillhouse.session import overridden


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    """Reduce shuffle partitions, as task startup and file creation dominate these operators' many small jobs."""
    with overridden(spark, {"spark.sql.shuffle.partitions": "4"}):
        yield
