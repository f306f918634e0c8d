"""Keep joins eligible for skew join optimization in adaptive query execution (AQE)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prepare_skew_join(df: DataFrame, join_key: str) -> DataFrame:
    """Force a new shuffle when joining on a key that `df` was just grouped or joined by.

    Spark would otherwise reuse the existing partitioning. AQE splits a skewed partition only when
    both join sides come directly from a shuffle, so the other side's rows for a hot key would all
    go to one task. Wrapping the key in an identity expression forces that shuffle without changing
    the data.
    """
    return df.withColumn(join_key, F.greatest(join_key, join_key))
