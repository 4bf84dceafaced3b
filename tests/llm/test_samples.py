import pytest
from pyspark.sql import functions as F

from tillstar.llm.samples import sample_bottom_k


@pytest.mark.parametrize(
    ("rows", "size"), [(100_000, 300), (100_000, 1), (20, 300), (0, 5)]
)
def test_sample_returns_rows_with_smallest_hashes(spark, rows, size):
    df, hash_col = spark.range(rows), F.xxhash64("id")
    assert (
        sample_bottom_k(df, hash_col, size).collect()
        == df.orderBy(hash_col).limit(size).collect()
    )
