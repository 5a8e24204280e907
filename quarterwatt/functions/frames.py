"""DataFrame helpers shared across the library."""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.columns import ColumnOrName

# Rows take about 30 times as much space in a hash table or sort buffer as in Parquet.
FILE_BYTES_PER_TASK = 4 * 1024 * 1024


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Estimate a partition count that bounds the source bytes per task, without running a job."""
    sizes = []
    for df in dfs:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        unknown_size = df.sparkSession._jconf.defaultSizeInBytes()
        leaf_sizes = (
            int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size())
        )
        sizes += [size for size in leaf_sizes if size < unknown_size]
    return math.ceil(sum(sizes) / FILE_BYTES_PER_TASK)


def repartition_by_keys(df: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Repartition by keys into enough ``tasks`` for a step that holds nearly all rows in memory.

    Without this, an aggregation buffers a whole input split and then a fixed fraction of all rows,
    since adaptive query execution coalesces its partitions but never splits them.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    is_small = tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism)
    return df.repartition(*keys) if is_small else df.repartition(tasks, *keys)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream filters reuse their values.

    The optimizer inlines a projected expression into every filter that references it. A parser
    would then run several times per row, in generated code too large for the JVM to compile.
    Wrapping the expressions in a generator prevents this inlining.
    """
    passthrough_cols = (name for name in df.columns if name not in columns)
    fields = (column.alias(name) for name, column in columns.items())
    return df.select(*passthrough_cols, F.inline(F.array(F.struct(*fields))))


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    values: Sequence[str],
) -> DataFrame:
    """Return, for each key, the ``values`` of the row with the greatest ``order_by``.

    Uses an aggregation instead of a window, so a hot key is reduced to one row per task before the
    shuffle.
    """
    latest = F.max_by(F.struct(*values), F.struct(*order_by)).alias("newest")
    return df.groupBy(*keys).agg(latest).select(*keys, "newest.*")


def rank_top_n(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows by ascending ``order_by``, ranked from 1 in ``rank_col``.

    Each task keeps only its local top ``n`` rows, which avoids a global sort.
    """
    entry = F.struct(
        F.struct(*order_by).alias("sort_key"), F.struct(*df.columns).alias("row")
    )
    return (
        df.orderBy(*order_by)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("ranking"))
        .select(F.posexplode("ranking.row").alias("place", "row"))
        .select((F.col("place") + 1).alias(rank_col), "row.*")
    )
