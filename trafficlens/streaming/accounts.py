"""One-time codes per email over the account request stream.

Requests arrive in (ts_us, auth_id) order and none is dropped. The engine's state store keeps each
email's live code; a timer removes it once it has expired. Statuses are those of the batch job.
Verified requests append users, each once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from trafficlens.operators import accounts as A
from trafficlens.sources.tables import prepare
from trafficlens.streaming.outputs import read_output, write_output
from trafficlens.streaming.source import new_rows, run_available

STATUSES = "auth_id long, route string, email string, status string, time_left long"
REPLAYED = f"{STATUSES}, ts_us long, password_text string"
USERS = "user_row_id long, email string, password string, api string, created_us long, source_auth_id long"
#: Requests that change nothing are spread over so many keys for each route.
SPREAD = 1024


class LiveCodes(StatefulProcessor):
    """The status of every request, given each email's live code."""

    def __init__(self, ttl_us: int = A.CODE_TTL_US):
        self.ttl = ttl_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.code = handle.getValueState("code", "code string, expires_us long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        requests = pd.concat(rows, ignore_index=True).sort_values(["ts_us", "auth_id"], ignore_index=True)
        if key[1] >= 0:  # failed their checks
            yield requests.assign(status=requests["error"], time_left=None)[self.columns()]
            return
        code, expires = before = self.code.get() or (None, None)
        statuses, left = [], []
        for route, ts, sent, issued in requests[["route", "ts_us", "otp_code", "issued_code"]].itertuples(index=False):
            status, code, expires, seconds = A.answer(route, ts, sent, issued, code, expires, self.ttl)
            statuses.append(status)
            left.append(seconds)
        if expires is None:
            self.code.clear()
        elif (code, expires) != before:
            self.code.update((code, expires))
            self.handle.registerTimer(expires // 1000 + 1)
        yield requests.assign(status=statuses, time_left=pd.array(left, "Int64"))[self.columns()]

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        kept = self.code.get()
        if kept and kept[1] <= expiredTimerInfo.getExpiryTimeInMs() * 1000:
            self.code.clear()
        return iter(())

    @staticmethod
    def columns() -> list[str]:
        return [field.split()[0] for field in REPLAYED.split(", ")]


class CodeLifecycleStream:
    """The continuous replay. It writes ``statuses/`` and ``users/`` under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str, accounts: DataFrame, ttl_us: int = A.CODE_TTL_US):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.accounts = accounts
        self.ttl = ttl_us

    def replay(self, requests: DataFrame) -> DataFrame:
        prepare(self.spark)
        checked = A.classify_requests(requests).where(F.col("route").isin("signup", "verify_otp"))
        # Keys hold no nulls: -1 marks requests that passed their checks.
        failed = F.when(F.col("error").isNull(), -1).otherwise(F.col("auth_id") % SPREAD).cast("long")
        # Requests come in order, so the watermark need not wait for late ones; an hour is for
        # deliveries whose files were mixed up.
        timed = checked.select(
            F.when(F.col("error").isNull(), F.col("email")).otherwise("").alias("owner"), failed.alias("failed"),
            "auth_id", "route", "email", "ts_us", "error", "otp_code", "issued_code", "password_text",
            F.timestamp_micros("ts_us").alias("at")).withWatermark("at", "1 hour")
        return timed.groupBy("owner", "failed").transformWithStateInPandas(
            LiveCodes(self.ttl), REPLAYED, "append", "eventTime")

    def step(self, batch: DataFrame, batch_id: int) -> None:
        write_output(batch.select(*[f.split()[0] for f in STATUSES.split(", ")]), f"{self.out}/statuses", batch_id)
        # Numbers go on from the largest that an account or an earlier micro-batch's user has.
        earlier = read_output(self.spark, f"{self.out}/users", USERS, before=batch_id)
        last = self.accounts.select("user_row_id").unionByName(earlier.select("user_row_id")).agg(
            F.coalesce(F.max("user_row_id"), F.lit(0))).first()[0]
        verified = A.global_rank(batch.where(F.col("status") == "verified"), "ts_us", "auth_id")
        write_output(verified.select(
            (F.col("rank") + last).alias("user_row_id"), "email", F.col("password_text").alias("password"),
            F.lit(None).cast("string").alias("api"), F.col("ts_us").alias("created_us"),
            F.col("auth_id").alias("source_auth_id")), f"{self.out}/users", batch_id)

    def statuses(self) -> DataFrame:
        return read_output(self.spark, f"{self.out}/statuses", STATUSES)

    def appended_users(self) -> DataFrame:
        return read_output(self.spark, f"{self.out}/users", USERS)


def run_code_lifecycle_stream(spark: SparkSession, source_dir: str, accounts: DataFrame, out_dir: str,
                              checkpoint: str, files_per_batch: int = 1) -> CodeLifecycleStream:
    """Replay every available request file under ``source_dir``; rerun to resume."""
    job = CodeLifecycleStream(spark, out_dir, accounts)
    requests = new_rows(spark, "auth_requests", source_dir, "auth_id", files_per_batch)
    run_available(job.replay(requests), job.step, checkpoint)
    return job
