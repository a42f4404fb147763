"""Streaming jobs on small made-up rows: however the input is cut into files, and wherever a job
stops and is called again, the result is that of the batch job, each row once."""

from __future__ import annotations

import json
import random

import pandas as pd
import pytest
from helpers import packet_rows, table
from pyspark.sql import functions as F

from trafficlens.operators import  detect as D, uploads as U
from trafficlens.streaming import accounts, detect, ingest, uploads

SECOND = 1_000_000
START = 1_772_900_000 * SECOND


def deliver(rows, folder) -> None:
    """One more file for a stream to read."""
    rows.coalesce(1).write.mode("append").parquet(str(folder))


def rows_of(df, *columns) -> list[str]:
    return sorted(str(tuple(r)) for r in df.select(*columns).collect())


def made_up_packets() -> list[dict]:
    """Five minutes of two sensors in arrival order: a port scan, a SYN flood, ties, null fields,
    packets that come late, some of them too late, and some twice."""
    rng = random.Random(7)
    rows = []
    for i in range(1500):
        ts = START + rng.randrange(300) * SECOND + rng.randrange(0, SECOND, 50_000)
        rows.append({"sensor_id": f"sn-{i % 3 % 2}", "src_ip": "198.51.100.1", "ts_us": ts, "dst_port": i % 90 or None})
    for i in range(400):
        ts = START + (100 + i % 2 * 185) * SECOND + i * 20_000
        rows.append({"sensor_id": "sn-0", "src_ip": "203.0.113.9", "ts_us": ts, "dst_port": i % 50, "tcp_flags": 2})
    for i, row in enumerate(rows):
        delay = rng.choice([0, 0, 0, 5, 40, 200]) * SECOND if i % 10 == 0 else 0
        row |= {"packet_id": i, "sent_us": row["ts_us"] + delay, "timestamp": "2026-03-07 16:13:20", "dst_ip": "192.0.2.1",
                "src_port": 4000, "packet_size": 60, "seq": 4_000_000_000, "ack": None, "window": 512}
    return sorted(rows + rows[:50], key=lambda r: (r["sent_us"], r["packet_id"]))


def on_time(packets: list[dict]) -> list[dict]:
    newest, seen, kept = 0, set(), []
    for row in packets:
        if row["packet_id"] not in seen and row["ts_us"] >= newest - 120 * SECOND:
            kept.append(row)
        seen.add(row["packet_id"])
        newest = max(newest, row["ts_us"])
    return kept


@pytest.fixture(scope="module")
def packets():
    rows = made_up_packets()
    assert 5 < len(rows) - 50 - len(on_time(rows)) < 100
    return rows


@pytest.fixture(scope="module")
def detected(spark, packets, tmp_path_factory):
    """The detection job, stopped and called again after each file."""
    base = tmp_path_factory.mktemp("detect")
    for at in (0, 600, 1400):
        deliver(packet_rows(spark, packets[at:{0: 600, 600: 1400}.get(at)]), base / "in")
        job = detect.run_detect_stream(spark, str(base / "in"), str(base / "out"), str(base / "checkpoint"))
    before = job.alerts().count()
    job.finish()
    return job, before


def test_detection_equals_the_batch_job(spark, packets, detected):
    job, before = detected
    want = D.alerts(D.detection_counters(packet_rows(spark, on_time(packets))))
    columns = ["packet_id", "rule", "anchor_us", "value", "line"]
    assert rows_of(job.alerts(), *columns) == rows_of(want, *columns)
    assert 0 < before < want.count()
    late = len(packets) - 50 - len(on_time(packets))
    assert job.late_counts().agg(F.sum("late_rows")).first()[0] == late


def test_packets_delivered_again_are_found_without_remembering_all(spark, packets, tmp_path):
    for part in (packets[:900], packets[:300], packets[900:], packets):
        deliver(packet_rows(spark, part), tmp_path / "in")
        job = detect.run_detect_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "c"))
    job.finish()
    want = D.alerts(D.detection_counters(packet_rows(spark, on_time(packets))))
    assert rows_of(job.alerts(), "packet_id", "rule", "value") == rows_of(want, "packet_id", "rule", "value")
    assert job.late_counts().agg(F.sum("late_rows")).first()[0] == len(packets) - 50 - len(on_time(packets))
    assert not (tmp_path / "c" / "arrivals" / "state").exists()


def test_minutes_are_counted_once(spark, detected, tmp_path):
    job, _ = detected
    for ended in (False, True, True):
        minutes = ingest.run_alert_counts_stream(spark, f"{job.out}/alerts", str(tmp_path / "out"), str(tmp_path / "c"), ended)
    minute = (F.floor(F.col("ts_us") / (60 * SECOND)) * 60 * SECOND).alias("minute_us")
    want = job.alerts().groupBy("sensor_id", "rule", minute).agg(
        F.count(F.lit(1)).alias("alerts"), F.count_distinct("src_ip").alias("sources"), F.max("value").alias("max_value"))
    assert rows_of(minutes, *want.columns) == rows_of(want, *want.columns)


def test_the_last_reply_wins_and_reads_see_it(spark, tmp_path):
    users = table(spark, "accounts", [{"user_row_id": 1, "email": "a@example.org", "api": "tk_1"}])
    sent = [{"request_id": i, "received_us": START + i * 30 * SECOND, "content_type": "application/json",
             "auth_header": "Bearer tk_1" if i % 4 else "Bearer none", "body": '{"file": []}'} for i in range(20)]
    replies = [{"reply_id": 100 * n + i, "request_id": i, "replied_us": START + (i * 30 + 5 + 10 * n) * SECOND, "status_code": 200,
                "reply_body": json.dumps({"n": n})} for i in range(19) for n in range(1 + i % 3)]
    replies.sort(key=lambda r: r["replied_us"])
    reads = [{"read_id": i, "ts_us": START + i * 7 * SECOND, "route_path": "/debug/result/a@example.org" if i % 5 else "/x"}
             for i in range(120)]
    up, rep, ask = (str(tmp_path / name) for name in ("uploads", "replies", "reads"))
    for part in range(2):
        deliver(table(spark, "uploads", sent[part * 11:part * 11 + 11]), up)
        deliver(table(spark, "model_replies", replies[part * 20:part * 20 + 20 + part * 99]), rep)
        deliver(table(spark, "result_reads", reads[part * 60:part * 60 + 60]), ask)
        scoring = uploads.run_upload_scoring_stream(spark, up, rep, users, str(tmp_path / "out"), str(tmp_path / "c"), ended=part == 1)
        cache = uploads.run_result_cache_stream(spark, ask, f"{scoring.out}/writes", str(tmp_path / "answers"),
                                                str(tmp_path / "c2"), ended=part == 1)
    want = U.result_log(U.validate_uploads(table(spark, "uploads", sent), users), table(spark, "model_replies", replies))
    assert rows_of(scoring.writes(), *want.columns) == rows_of(want, *want.columns)
    assert scoring.statuses().count() == 20
    log = sorted((r.write_us, r.output) for r in want.collect())
    assert [(r.write_us, r.output) for r in scoring.latest().collect()] == log[-1:]
    got = {r.read_id: (r.status, r.output, r.ttl_seconds) for r in cache.answers().collect()}
    assert len(got) == cache.answers().count() == 120
    for read in reads:
        live = [w for w in log if w[0] <= read["ts_us"] < w[0] + 90 * SECOND]
        found = ("found", live[-1][1], (live[-1][0] + 90 * SECOND - read["ts_us"]) // SECOND) if live else ("not_found", None, None)
        assert got[read["read_id"]] == (found if read["route_path"] != "/x" else ("unknown_route", None, None))


def test_requests_share_their_state():
    class Handle:
        """Stands in for the engine and counts what it is asked to keep."""

        def __init__(self):
            self.timers, self.rows = set(), []

        getListState = getValueState = lambda self, name, schema: self
        appendValue = lambda self, value: self.rows.append(value)
        registerTimer = lambda self, at: self.timers.add(at)

    job, handle = uploads.LastReply(), Handle()
    job.init(handle)
    sent = pd.DataFrame({"request_id": range(600), "ts_us": [START + i * SECOND for i in range(600)], "reply_id": -1,
                         "email": "a@example.org", "outcome": None, "http_status": None, "output": None})
    list(job.handleInputRows((0,), iter([sent]), None))
    assert len(handle.rows) == len(handle.timers) == 1
