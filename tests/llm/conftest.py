import pytest


@pytest.fixture
def documents(frame):
    """Build a DataFrame of documents from `(doc_id, text)` rows."""
    return lambda *rows: frame("doc_id bigint, text string", *rows)


@pytest.fixture(autouse=True)
def few_partitions(setting) -> None:
    """Exercise cross-partition logic without starting a Python worker per core and stage."""
    setting("spark.sql.shuffle.partitions", "3")
    setting("spark.sql.leafNodeDefaultParallelism", "2")
