"""Continuous scoring of upload requests and online answers to result reads.

Uploads and model replies are two streams that meet at the request id. The engine's state store
keeps an accepted upload and its replies until the watermark of both streams has left them behind by
the time a reply may take; then one write goes to the result log, and the state is cleared. Replies to requests that were turned down are cleared the same way.

A read waits until both the reads and the log have moved past its time, so it sees exactly the
writes at or before it, however the two streams interleave.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from trafficlens.operators import results as R, uploads as U
from trafficlens.plans.results import classify_reads
from trafficlens.schema import TABLES
from trafficlens.sources.tables import prepare
from trafficlens.streaming.outputs import read_output
from trafficlens.streaming.source import EndMark, new_rows, run_writer
from trafficlens.streaming.waiting import SPAN_US, Chunks, Waiting, complete_until

#: How long after an upload its last reply may come. The model is given 30 s.
REPLY_WAIT_US = 120_000_000
#: Accounts, and requests, share so many keys of the state store, as each key costs time whatever it holds.
SPREAD = 256
#: Reads and writes in the state store; a write has its request's id in place of a read's.
KEPT_READ = pa.schema([("account", pa.string()), ("ts_us", pa.int64()), ("read_id", pa.int64())])
KEPT_WRITE = KEPT_READ.append(pa.field("output", pa.string()))
#: Uploads and replies in the state store; an upload's reply_id is -1.
KEPT_ANSWER = pa.schema([("request_id", pa.int64()), ("ts_us", pa.int64()), ("reply_id", pa.int64()), ("email", pa.string()),
                         ("outcome", pa.string()), ("http_status", pa.int32()), ("output", pa.string())])
STATUSES = "request_id long, received_us long, api_key string, status string, user_row_id long, email string"
WRITES = "request_id long, email string, write_us long, outcome string, http_status int, output string"
ANSWERS = "read_id long, email string, status string, output string, ttl_seconds long"


def names(ddl: str) -> list[str]:
    return [field.split()[0] for field in ddl.split(", ")]


class LastReply(StatefulProcessor):
    """One write for every accepted upload that was answered, with the last of its replies."""

    def __init__(self, wait_us: int = REPLY_WAIT_US):
        self.wait = wait_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.kept = Chunks(handle, "kept", KEPT_ANSWER)

    def keep(self, rows: pd.DataFrame) -> None:
        """Keep rows, and look at them again when the first of their requests may be over."""
        if len(rows):
            self.kept.add(rows)
            over = int(rows.groupby("request_id")["ts_us"].max().min()) + self.wait
            self.handle.registerTimer((over // SPAN_US + 1) * SPAN_US // 1000)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for part in rows:
            self.keep(part.dropna(subset=["request_id"]))
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        end = complete_until(timerValues, expiredTimerInfo)
        rows = self.kept.take()
        # A request is over when neither its upload nor a reply is young enough for another reply.
        over = rows.groupby("request_id")["ts_us"].transform("max") + self.wait < end
        self.keep(rows[~over])
        rows = rows[over].sort_values(["ts_us", "reply_id"])
        sent = rows.loc[rows["reply_id"] < 0, ["request_id", "email"]]
        last = rows[rows["reply_id"] >= 0].drop_duplicates("request_id", keep="last").drop(columns="email")
        yield last.merge(sent, on="request_id").rename(columns={"ts_us": "write_us"})[names(WRITES)]


class NewestWrite(StatefulProcessor):
    """Keeps each account's newest write in the state store, which can be read as a table."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.newest = handle.getValueState("newest", WRITES)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        found = [self.newest.get(), *(row for part in rows for row in part[names(WRITES)].itertuples(index=False, name=None))]
        self.newest.update(max((row for row in found if row), key=lambda row: (row[2], row[0])))
        return iter(())


class UploadScoringStream:
    """The continuous scoring job. It writes ``statuses/`` (of every request) and ``writes/`` (the
    result log) under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str, checkpoint: str, accounts: DataFrame,
                 wait_us: int = REPLY_WAIT_US):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.checkpoint = checkpoint.rstrip("/")
        self.accounts = accounts
        self.wait = wait_us
        self.end = EndMark(spark, out_dir)

    def check(self, uploads_dir: str, files_per_batch: int) -> None:
        """Record the status of every new upload request."""
        prepare(self.spark)
        uploads = new_rows(self.spark, "uploads", uploads_dir, "request_id", files_per_batch)
        self._write(U.check_uploads(uploads, self.accounts).select(*names(STATUSES)), "statuses")

    def score(self, replies_dir: str, files_per_batch: int) -> None:
        """Write the result of every accepted upload whose last reply must have come, and keep the
        newest one of each account."""
        statuses = self.spark.readStream.schema(STATUSES).parquet(f"{self.out}/statuses")
        sent = self.end.timed(statuses, "received_us", only="status = 'accepted'").select(
            "request_id", F.col("received_us").alias("ts_us"), F.lit(-1).cast("long").alias("reply_id"), "email", "at")
        replies = new_rows(self.spark, "model_replies", replies_dir, "reply_id", files_per_batch)
        answered = self.end.timed(U.envelope(replies), "replied_us").select(
            "request_id", F.col("replied_us").alias("ts_us"), "reply_id", "outcome", "http_status", "output", "at")
        both = sent.unionByName(answered, allowMissingColumns=True)
        part = F.pmod(F.xxhash64("request_id"), F.lit(SPREAD)).alias("part")
        self._write(both.select("*", part).groupBy("part").transformWithStateInPandas(
            LastReply(self.wait), WRITES, "append", "eventTime"), "writes")
        log = self.spark.readStream.schema(WRITES).parquet(f"{self.out}/writes").where(F.col("email").isNotNull())
        newest = log.groupBy("email").transformWithStateInPandas(
            NewestWrite(), WRITES, "update", "none")
        run_writer(self.spark, newest.writeStream.format("noop").outputMode("update"), f"{self.checkpoint}/latest")

    def _write(self, rows: DataFrame, name: str) -> None:
        run_writer(self.spark, rows.writeStream.format("parquet").option("path", f"{self.out}/{name}"),
                   f"{self.checkpoint}/{name}")

    def statuses(self) -> DataFrame:
        return read_output(self.spark, f"{self.out}/statuses", STATUSES)

    def writes(self) -> DataFrame:
        return read_output(self.spark, f"{self.out}/writes", WRITES)

    def latest(self) -> DataFrame:
        """The newest write of each account as of the last commit, straight from the state store."""
        state = self.spark.read.format("statestore").option("stateVarName", "newest").load(f"{self.checkpoint}/latest")
        return state.select("value.*")


def run_upload_scoring_stream(spark: SparkSession, uploads_dir: str, replies_dir: str, accounts: DataFrame,
                              out_dir: str, checkpoint: str, files_per_batch: int = 1, ended: bool = False,
                              wait_us: int = REPLY_WAIT_US) -> UploadScoringStream:
    """Score every available upload and reply file; rerun to resume. Say that both inputs have
    ``ended`` to have the last results written without waiting for more replies."""
    job = UploadScoringStream(spark, out_dir, checkpoint, accounts, wait_us)
    job.check(uploads_dir, files_per_batch)
    job.score(replies_dir, files_per_batch)
    if ended:
        job.end.set()
        job.score(replies_dir, files_per_batch)
    return job


class LiveResults(StatefulProcessor):
    """Answers the accounts' reads from their writes of the last 90 seconds."""

    def __init__(self, ttl_us: int = R.RESULT_TTL_US):
        self.ttl = ttl_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.reads = Waiting(handle, KEPT_READ)
        self.writes = Chunks(handle, "writes", KEPT_WRITE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for part in rows:
            failed = part["error"].notna()
            if failed.any():
                yield self.answers(part[failed].assign(account=None, status=part["error"], output=None, left=None))
            self.reads.add(part[part["is_read"] & ~failed])
            self.keep(part[~part["is_read"]])

    def keep(self, writes: pd.DataFrame) -> None:
        """Keep writes until the time to live of the last one has passed."""
        if len(writes):
            self.writes.add(writes)
            self.handle.registerTimer(((int(writes["ts_us"].max()) + self.ttl) // SPAN_US + 1) * SPAN_US // 1000)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        end = complete_until(timerValues, expiredTimerInfo)
        writes, reads = self.writes.take(), self.reads.take(end)
        self.keep(writes[writes["ts_us"] + self.ttl > end])
        if reads.empty:
            return
        writes = writes.assign(write_us=writes["ts_us"]).sort_values(["ts_us", "read_id"]).drop(columns="read_id")
        found = pd.merge_asof(reads.sort_values("ts_us"), writes, on="ts_us", by="account")
        left = found["write_us"] + self.ttl - found["ts_us"]
        live = left > 0
        yield self.answers(found.assign(status=live.map({True: "found", False: "not_found"}),
                                        output=found["output"].astype(object).where(live, None),
                                        left=(left // 1_000_000).where(live)))

    @staticmethod
    def answers(found: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"read_id": found["read_id"], "email": found["account"], "status": found["status"],
                             "output": found["output"], "ttl_seconds": found["left"].astype("Int64")})


class ResultCacheStream:
    """The continuous lookup. It writes ``answers/`` under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str, ttl_us: int = R.RESULT_TTL_US):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.ttl = ttl_us
        self.end = EndMark(spark, out_dir)

    def answer(self, reads_dir: str, writes_dir: str, checkpoint: str, files_per_batch: int, wait_us: int) -> None:
        """Answer all reads whose time both the reads and the log have passed."""
        prepare(self.spark)
        reads = classify_reads(new_rows(self.spark, "result_reads", reads_dir, "read_id", files_per_batch))
        part = F.pmod(F.xxhash64("account"), F.lit(SPREAD))
        asked = self.end.timed(reads, "ts_us").select(
            F.when(F.col("error").isNull(), F.col("email")).alias("account"), F.lit(True).alias("is_read"), "ts_us", "read_id",
            "error", "at").withColumn("part", F.when(F.col("error").isNull(), part).otherwise(F.pmod("read_id", F.lit(SPREAD))))
        # Writes leave the scoring job together, in several files, and in the order of their uploads,
        # not of their replies.
        log = self.spark.readStream.schema(WRITES).parquet(writes_dir)
        written = self.end.timed(log, "write_us", wait_us + 1_000_000, only="email IS NOT NULL").select(
            F.col("email").alias("account"), F.lit(False).alias("is_read"), F.col("write_us").alias("ts_us"),
            F.col("request_id").alias("read_id"), "output", "at").withColumn("part", part)
        answers = asked.unionByName(written, allowMissingColumns=True).groupBy("part") \
            .transformWithStateInPandas(LiveResults(self.ttl), ANSWERS, "append", "eventTime")
        run_writer(self.spark, answers.writeStream.format("parquet").option("path", f"{self.out}/answers"), checkpoint)

    def answers(self) -> DataFrame:
        return read_output(self.spark, f"{self.out}/answers", ANSWERS)


def run_result_cache_stream(spark: SparkSession, reads_dir: str, writes_dir: str, out_dir: str, checkpoint: str,
                            files_per_batch: int = 1, ended: bool = False,
                            wait_us: int = REPLY_WAIT_US) -> ResultCacheStream:
    """Answer every available read from the result log that a scoring job with the same ``wait_us``
    writes; rerun to resume. Say that both inputs have ``ended`` to have the last reads answered."""
    job = ResultCacheStream(spark, out_dir)
    job.answer(reads_dir, writes_dir, checkpoint, files_per_batch, wait_us)
    if ended:
        job.end.set()
        job.answer(reads_dir, writes_dir, checkpoint, files_per_batch, wait_us)
    return job
