"""Data layout before a write: file counts, ordering and skew-aware clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import new_work_dir, shared_root


def compact_sorted(df: DataFrame, files: int, order: Sequence[Column]) -> DataFrame:
    """Range-partition into ``files`` partitions and sort within each.

    One shuffle gives files over disjoint key ranges that, read in order,
    give the rows in ``order``. A sort before a repartition would be
    shuffled away; this keeps it.
    """
    return df.repartitionByRange(files, *order).sortWithinPartitions(*order)


def spread_evenly(df: DataFrame, partitions: int) -> DataFrame:
    """Deal rows in turn over exactly ``partitions`` partitions (one file each when written).

    Row numbers follow from the number of rows in each task, so no partition
    stays empty while there are rows for it. The rows are stored once to keep
    their places.
    """
    path = new_work_dir(df.sparkSession, "numbered-rows")
    place = F.monotonically_increasing_id()  # the task's number and, in the lower 33 bits, the row's
    df.withColumn("_place", place).write.parquet(path)
    rows = df.sparkSession.read.parquet(path)
    task = F.shiftright("_place", 33)
    earlier = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_rows"))
    starts = counts.select("_task", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))  # one row per task
    number = F.col("_start") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = rows.withColumn("_task", task).join(starts, "_task")
    return numbered.repartitionById(partitions, (number % partitions).cast("int")).select(*df.columns)


def narrow_to(df: DataFrame, partitions: int) -> DataFrame:
    """Merge into at most ``partitions`` partitions without a shuffle.

    The rows are stored first: the steps that make them keep their own, larger number of tasks.
    """
    path = new_work_dir(df.sparkSession, "rows-to-merge")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).coalesce(partitions)


def with_write_bucket(df: DataFrame, keys: Sequence[str], max_rows: int, name: str = "_bucket") -> DataFrame:
    """Append a bucket number that cuts each key tuple into pieces of exactly ``max_rows`` rows and a rest.

    ``keys`` must be calendar columns such as Year and Month. Rows are numbered within their key tuple: a hash
    deals them into slices of about ``max_rows`` rows, each slice is numbered by
    itself, and starts where the slices before it end. The numbers of rows per
    slice, one list per output folder, are broadcast.
    """
    spark = df.sparkSession
    shared_root(spark)  # for the checkpoints of the small tables below
    code = F.xxhash64(*[F.col(c) for c in df.columns])
    counts = df.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / F.lit(max_rows)).cast("int").alias("_slices"))

    def joined(table: DataFrame) -> DataFrame:
        own = F.broadcast(table.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], *table.columns[len(keys) :]))
        return df.join(own, [df[k].eqNullSafe(own[f"_k{i}"]) for i, k in enumerate(keys)])

    sliced = joined(counts.checkpoint(eager=True)).withColumn("_slice", F.pmod(code, F.col("_slices")).cast("int"))
    sizes = sliced.groupBy(*keys, "_slices", "_slice").agg(F.count(F.lit(1)).alias("_rows"))
    lists = sizes.groupBy(*keys, "_slices").agg(F.map_from_entries(F.collect_list(F.struct("_slice", "_rows"))).alias("_sizes"))
    before = F.transform(
        F.sequence(F.lit(0), F.col("_slices") - 1),
        lambda i: F.coalesce(F.try_element_at("_sizes", i), F.lit(0)),
    )
    running = F.aggregate(
        before,
        F.array(F.lit(0).cast("long")),
        lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)),
    )
    starts = lists.select(*keys, "_slices", running.alias("_starts")).checkpoint(eager=True)
    numbered = joined(starts).withColumn("_slice", F.pmod(code, F.col("_slices")).cast("int"))
    numbered = numbered.withColumn("_start", F.get("_starts", F.col("_slice"))).select(*df.columns, "_slice", "_start")
    own = Window.partitionBy(*keys, "_slice").orderBy(code)
    row = F.col("_start") + F.row_number().over(own) - 1
    return numbered.select(*df.columns, F.floor(row / F.lit(max_rows)).cast("int").alias(name))


def cluster_for_write(df: DataFrame, keys: Sequence[str], max_rows: int) -> DataFrame:
    """Cluster rows by ``keys`` for a partitioned write, splitting hot keys.

    Rows are hash-partitioned by the keys and the bucket of
    :func:`with_write_bucket`, so a hot month is written by several tasks
    and each of its buckets is one file. Write with ``maxRecordsPerFile = max_rows``:
    a task that gets two buckets of a month then writes two files.
    """
    bucketed = with_write_bucket(df, keys, max_rows)
    return bucketed.repartition(*[F.col(k) for k in keys], F.col("_bucket")).drop("_bucket")


def rows_per_hash_partition(df: DataFrame, partitions: int, keys: Sequence[str], label: str | None = None):
    """Rows each task would receive if ``df`` were hash-partitioned by ``keys`` into ``partitions``.

    Uses the same hash as Spark's shuffle partitioning, but only counts:
    no row moves, so even a key holding most rows is profiled safely.
    """
    target = F.pmod(F.hash(*[F.col(k) for k in keys]), F.lit(partitions)).alias("partition_id")
    counts = df.groupBy(target).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    out = counts.withColumn("share", F.col("rows") / total)
    if label is not None:
        out = out.select(F.lit(label).alias("stage"), *out.columns)
    return out


def rows_per_partition(df: DataFrame, label: str | None = None) -> DataFrame:
    """Rows held by each non-empty in-memory partition, with its share of all rows."""
    counts = df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    out = counts.withColumn("share", F.col("rows") / total)
    if label is not None:
        out = out.select(F.lit(label).alias("stage"), *out.columns)
    return out
