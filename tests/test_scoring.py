"""Supplied scorers that reply, fail, can't connect or hang, and reruns of appending writers."""

from __future__ import annotations

import json
import time
from helpers import packet_rows
from pyspark.sql import functions as F

from trafficlens.operators.scoring import score_batches


def test_every_kind_of_failure_is_recorded(spark):
    def moody_scorer(packets):
        kind = packets["dst_port"].iloc[0]
        if kind == 1:
            raise ValueError("bad input")
        if kind == 2:
            raise ConnectionRefusedError("refused")
        if kind == 3:
            time.sleep(60)
        return {"packets": len(packets)}

    rows = packet_rows(spark, [{"packet_id": i, "sensor_id": "s", "ts_us": i, "dst_port": i} for i in range(4)])
    batched = rows.withColumn("batch_id", F.col("packet_id")).withColumn("closed", F.lit(True))
    found = {r.batch_id: (r.outcome, json.loads(r.reply)) for r in score_batches(batched, moody_scorer, 1.0).collect()}
    assert found[0] == ("model_ok", {"packets": 1})
    assert found[1][0] == "internal_error" and "bad input" in found[1][1]["error"]
    assert found[2][0] == "connect_failure" and "refused" in found[2][1]["error"]
    assert found[3][0] == "connect_failure" and "within 1 s" in found[3][1]["error"]
