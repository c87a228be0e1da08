"""Per-key transformations with bounded task sizes, for high-cardinality keys.

Spark partially aggregates each input split in a hash table. When keys rarely repeat, this saves nothing and holds
the whole split in memory. It is better to repartition such data first, with a partition count based on its size.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from starloom.functions.syntax import quoted
from starloom.operators.checkpoints import row_bytes

TASK_BYTES_SETTING = "spark.starloom.taskBytes"
_DEFAULT_TASK_BYTES = 128 * 1024 * 1024

_BUCKETS = 16384
# A bucket is skewed if it exceeds both this fraction of all rows and this row count.
_CROWD_SHARE, _CROWD_ROWS = 0.001, 1000

Transform = Callable[[DataFrame], DataFrame]


def apply_per_key(
    df: DataFrame,
    key_columns: Sequence[str],
    transform: Transform,
    skew_transform: Transform | None = None,
    fan_out: int = 1,
) -> DataFrame:
    """Repartition by key and apply ``transform``, which must process each key independently.

    Aggregations and windows that include ``key_columns`` need no further shuffle. Each task handles about
    ``spark.starloom.taskBytes``, allowing for the ``fan_out`` rows the transform produces per input row.

    Hot keys skip the repartition to avoid overloading one task. Their rows go to ``skew_transform`` (by default
    ``transform``), which should aggregate them map-side. The input is read up to three times and must be deterministic.
    """
    spark = df.sparkSession
    quoted_keys = [quoted(name) for name in key_columns]
    bucket_sql = f"pmod(xxhash64({', '.join(quoted_keys)}), {_BUCKETS})"
    bucket_stats = (
        df.groupBy(expr(bucket_sql))
        .agg(F.count("*"), expr(f"sum({row_bytes(df)})"))
        .collect()
    )
    skew_threshold = max(
        _CROWD_ROWS, _CROWD_SHARE * sum(count for _, count, _ in bucket_stats)
    )
    skewed_buckets = [
        str(bucket_id) for bucket_id, count, _ in bucket_stats if count > skew_threshold
    ]
    is_skewed = (
        f"{bucket_sql} IN ({', '.join(skewed_buckets)})" if skewed_buckets else "false"
    )

    unskewed_bytes = fan_out * sum(
        size for _, count, size in bucket_stats if count <= skew_threshold
    )
    task_bytes = int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(unskewed_bytes / task_bytes)
    )
    result_df = transform(
        df.filter(f"NOT ({is_skewed})").repartition(num_partitions, *quoted_keys)
    )
    return (
        result_df.unionByName((skew_transform or transform)(df.filter(is_skewed)))
        if skewed_buckets
        else result_df
    )
