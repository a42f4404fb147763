"""Input of the streaming jobs: the files of growing folders, repeated deliveries removed, and the
mark that ends them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import DataStreamWriter

from trafficlens.schema import TABLES
from trafficlens.streaming.outputs import exists, write_output

STATE_STORE = {
    # Keys and their state are kept on the executors' disks.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A micro-batch saves what it changed, not all keys.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the keys would look up each one again before it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def file_rows(spark: SparkSession, table: str, folder: str, files_per_batch: int) -> DataFrame:
    """The rows of ``table`` files under ``folder`` as a stream, repeated deliveries included."""
    return spark.readStream.schema(TABLES[table]).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def new_rows(spark: SparkSession, table: str, folder: str, key: str, files_per_batch: int) -> DataFrame:
    """The rows of ``table`` files under ``folder`` as a stream, the first one for each ``key``.

    The engine keeps the keys in its state store and adds those of each micro-batch, so the cost
    of a micro-batch follows its own rows, and a copy is known however late it arrives.
    """
    return file_rows(spark, table, folder, files_per_batch).dropDuplicates([key])


def run_writer(spark: SparkSession, writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything that is available now, from where ``checkpoint`` stands.

    The first run fixes how many parts the state has. Each costs time in every micro-batch, so
    there are no more than the cluster has cores.
    """
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", min(int(parts), spark.sparkContext.defaultParallelism))
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    query.awaitTermination()


def run_available(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run ``step`` on every micro-batch that is available now, from where ``checkpoint`` stands.

    A step uses its rows several times; they are persisted meanwhile, so that the state behind
    them is read and written once.
    """
    def once(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            step(batch, batch_id)
        finally:
            batch.unpersist()

    run_writer(stream.sparkSession, stream.writeStream.foreachBatch(once), checkpoint)


class EndMark:
    """Tells the stateful jobs that write under ``out_dir`` that their input has ended for good.

    The engine judges a time to be complete when newer rows have come. At the end none do, so a
    mark with a time after all others (year 2200) stands in for them. Set it once every file has
    been read: rows that come after it are late.
    """

    TIME_US = 7_258_118_400_000_000

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.path = f"{out_dir.rstrip('/')}/end"

    def set(self) -> None:
        write_output(self.spark.range(1).select(F.lit(self.TIME_US).alias("ts_us")), self.path, 1)

    def timed(self, rows: DataFrame, ts_us: str, behind_us: int = 1_000_000, only: str = "true") -> DataFrame:
        """``rows`` with their time ``at`` and a watermark that stays ``behind_us`` behind the newest
        of them, until the mark is set. Rows that don't meet the condition ``only`` move the
        watermark, too, but are left out."""
        if not exists(self.spark, self.path):
            write_output(self.spark.createDataFrame([], "ts_us long"), self.path, 0)
        marks = self.spark.readStream.schema("ts_us long").parquet(self.path).select(F.col("ts_us").alias(ts_us))
        at = F.timestamp_micros(ts_us)
        return (rows.unionByName(marks, allowMissingColumns=True).withColumn("at", at)
                .withWatermark("at", f"{behind_us // 1000} milliseconds")
                # One expression with the time in it, as others would be applied before the watermark.
                .where(F.when(F.col("at") < F.timestamp_micros(F.lit(self.TIME_US)), F.expr(only))))
