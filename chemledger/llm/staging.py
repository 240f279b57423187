"""Helpers the text operators share: staged tables, checked broadcasts, running totals."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chemledger.session import new_work_dir

#: Rows of a few dozen bytes that may be broadcast: some tens of MB at most.
BROADCAST_ROWS = 500_000

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

#: Rows that one window partition of :func:`running_total` holds on average.
ROWS_PER_CELL = 4_000


def staged(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` once to the cluster's shared folder and read it from there.

    Later steps start from the written table, so it is computed once, keeps the
    row numbers it was given and survives the loss of an executor.
    """
    path = new_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def numbered(frame: DataFrame) -> DataFrame:
    """Add ``_row``: a number of its own for every row, the same whenever it is read.

    Rows of Parquet files are numbered by file and place, which writes nothing;
    other tables are staged with their numbers.
    """
    try:
        files = frame.select("_metadata.file_path").distinct().collect()
    except AnalysisException:
        return staged(frame.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")
    names = frame.sparkSession.createDataFrame(
        [(name, number) for number, (name,) in enumerate(sorted(files))], "_file string, _number long"
    )
    placed = frame.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    return placed.join(F.broadcast(names), "_file").withColumn(
        "_row", F.shiftleft("_number", 40) + F.col("_place")
    ).drop("_file", "_number", "_place")


def small_text_batches(spark: SparkSession) -> None:
    """Hand Python workers some 8 MB of text at a time, unless the session has its own limit.

    A batch exists several times over in a worker: as Arrow, as strings, as words.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(8 << 20))


def small_side(frame: DataFrame) -> DataFrame:
    """Hint a broadcast of narrow, staged rows if their counted number allows it.

    Larger tables come back as they are and take part in a shuffled join.
    """
    return F.broadcast(frame) if frame.count() <= BROADCAST_ROWS else frame


def running_total(frame: DataFrame, group: str, order: Column, value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same group.

    Rows are ordered by ``order``, a long from 0 to 2**62 - 1 spread evenly and
    unique within the group. Each group is cut into cells of nearby values, the
    cells are summed first, and a window then runs inside one cell only, so a
    group holding most of the rows is still spread over many tasks. ``frame``
    must give the same rows whenever it is read; ``group`` is never null.
    """
    cells = max(1, frame.count() // ROWS_PER_CELL)
    width = 2**62 // cells + 1
    rows = frame.withColumn("_order", order).withColumn("_value", value).withColumn(
        "_cell", F.floor(F.col("_order") / F.lit(width)).cast("long")
    )
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(group, "_cell").agg(F.sum("_value").alias("_sum"))
    totals = totals.select(group, "_cell", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    inside = (
        Window.partitionBy(group, "_cell").orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.join(totals, [group, "_cell"])
        .withColumn(name, F.col("_base") + F.coalesce(F.sum("_value").over(inside), F.lit(0)))
        .drop("_order", "_value", "_cell", "_base")
    )


def shuffled_order(row: Column, seed: int) -> Column:
    """A pseudo-random long from 0 to 2**62 - 1 for a row number, fixed by the seed."""
    return F.shiftrightunsigned(F.xxhash64(row, F.lit(seed)), 2)
