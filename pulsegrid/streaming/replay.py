"""Replays of stored tables as streams: arrival in steps, and an end.

A stream only reports what later rows prove final.  A finite replay
therefore ends with a marker, a row far in the future, which moves the
watermark beyond everything that is still open.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.session import scratch_path

# Far past any event: moves the watermark beyond every open interval.
END_OF_STREAM = "2999-01-01 00:00:00"
# Longer than any log: no message of a replay is late.
WHOLE_REPLAY = "36500 days"
# State on disk with one memory limit for all stores of an executor; each batch saves its changes only.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# State in memory, several times faster, for streams that soon forget; only the newest version stays there.
STATE_IN_MEMORY = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider",
    "spark.sql.streaming.maxBatchesToRetainInMemory": "1",
}
# Rows that arrive in one step of a replay by time.
STEP_ROWS = 1_000_000


def feed_in_steps(log: DataFrame, step: Column, folder: str, run: Callable[[], None]) -> None:
    """Let a table arrive in a growing folder, one value of `step` after the other.

    `run` is called once the rows of a step are there.  The table is read
    once and cut by step on disk.
    """
    feed_together([(log, step, folder)], run)


def feed_together(logs: Sequence[tuple[DataFrame, Column, str]], run: Callable[[], None]) -> None:
    """Let several tables arrive side by side, each as in `feed_in_steps`."""
    staged, numbers = [], set()
    for log, step, folder in logs:
        spark, path = log.sparkSession, scratch_path(log.sparkSession, "steps")
        log.withColumn("_step", step.cast("int")).write.partitionBy("_step").parquet(path)
        parts = spark.read.schema(T.StructType([*log.schema, T.StructField("_step", T.IntegerType())])).parquet(path)
        numbers |= {number for (number,) in parts.select("_step").distinct().collect()}
        staged.append((parts, folder))
    for number in sorted(numbers, key=lambda n: (n is not None, n)):
        for parts, folder in staged:
            parts.where(F.col("_step").eqNullSafe(number)).drop("_step").write.mode("append").parquet(folder)
        run()


def steps_of_time(log: DataFrame, time_col: str, step_rows: int = STEP_ROWS) -> Callable[[Column], Column]:
    """Cut time into stretches that hold about `step_rows` rows of a table each; returns what numbers a time's stretch."""
    n = 1 + log.count() // step_rows
    micros = F.unix_micros(time_col)
    borders = log.select(F.percentile_approx(micros, [k / n for k in range(1, n)], 10_000)).first()[0] if n > 1 else None
    return lambda time: sum(((F.unix_micros(time) >= b).cast("int") for b in borders or []), F.lit(0))


def ended(spark: SparkSession, rows: DataFrame, time_col: str, control: str) -> DataFrame:
    """A stream of rows joined by the markers of a control folder.

    A marker has null in every column but the time, and `_marker` tells the two apart.
    """
    spark.createDataFrame([], "at timestamp").write.mode("ignore").parquet(f"{control}/none")
    markers = spark.readStream.schema("at timestamp").option("recursiveFileLookup", "true").parquet(control)
    return rows.withColumn("_marker", F.lit(False)).unionByName(
        markers.select(F.col("at").alias(time_col), F.lit(True).alias("_marker")), allowMissingColumns=True)


def mark_end(spark: SparkSession, control: str) -> None:
    """Write the marker once; nothing happens when it is there."""
    (spark.createDataFrame([(END_OF_STREAM,)], "at string").select(F.to_timestamp("at").alias("at"))
     .write.mode("ignore").parquet(f"{control}/end"))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Streams that start inside have these settings, whatever the session's are."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def replay_whole(rows: DataFrame, folder: str, checkpoint: str, control: str,
                 feed: Callable[[Callable[[], None]], None] | None = None) -> None:
    """Write all that a finite stream reports to a folder, including what its end makes final.

    The stream reads its marker from `control`, see `ended`.  Its state can
    hold every row until the end, so it is kept on disk, not in the heap.
    With `feed`, which calls what it is given after each step that it lets
    arrive, the state holds little more than a step and stays in memory.
    """
    def run() -> None:
        (rows.writeStream.format("parquet").outputMode("append").option("path", folder)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())

    with settings(rows.sparkSession, STATE_IN_MEMORY if feed else STATE_ON_DISK):
        feed(run) if feed else run()
        mark_end(rows.sparkSession, control)
        run()
