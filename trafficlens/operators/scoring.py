"""Apply a caller-supplied model to every closed upload batch.

The scorer is any Python callable taking one batch's packets (a pandas DataFrame of
the ten packet fields in arrival order) and returning a JSON-serializable reply.
Spark groups the packets by batch and runs the scorer on each group in a Python
worker (Arrow batches in and out); a batch is one group by definition. A scorer
that raises, can't reach its service or takes too long is recorded per batch as an
error value, as the scoring route stores failures, and never stops the job.
"""

from __future__ import annotations

import json
import signal
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from trafficlens.schema import PACKET_FIELDS

REPLY_SCHEMA = "sensor_id string, batch_id long, packets long, outcome string, reply string"
#: Time that a scorer may take for one batch.
LIMIT_SECONDS = 30.0


@contextmanager
def time_limit(seconds: float) -> Iterator[None]:
    """Raise TimeoutError in the block once it has run for ``seconds``. Works in a process's
    main thread, where Python workers run their functions."""
    def expire(*_):
        raise TimeoutError(f"no reply within {seconds:g} s")

    before = signal.signal(signal.SIGALRM, expire)
    signal.setitimer(signal.ITIMER_REAL, seconds)
    try:
        yield
    finally:
        signal.setitimer(signal.ITIMER_REAL, 0)
        signal.signal(signal.SIGALRM, before)


def score_batches(batched: DataFrame, scorer: Callable[[pd.DataFrame], object],
                  limit_seconds: float = LIMIT_SECONDS) -> DataFrame:
    """One row per closed batch: packets, ``outcome`` and ``reply`` (the scorer's JSON reply, or
    an error value). The outcome is model_ok; connect_failure for a scorer that runs longer than
    ``limit_seconds`` or raises an OSError, as network libraries do; internal_error for any other
    failure, a reply that isn't JSON included."""
    cols = ["sensor_id", "batch_id", "ts_us", "packet_id"] + PACKET_FIELDS

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["ts_us", "packet_id"])
        try:
            with time_limit(limit_seconds):
                reply = json.dumps(scorer(pdf[PACKET_FIELDS].reset_index(drop=True)))
            outcome = "model_ok"
        except OSError as exc:
            reply = json.dumps({"error": f"Failed to connect to model service: {exc}"})
            outcome = "connect_failure"
        except Exception as exc:  # the scorer is caller code: record, do not fail the job
            reply = json.dumps({"error": f"Internal server error: {exc}"})
            outcome = "internal_error"
        return pd.DataFrame({"sensor_id": [pdf["sensor_id"].iloc[0]], "batch_id": [int(pdf["batch_id"].iloc[0])],
                             "packets": [len(pdf)], "outcome": [outcome], "reply": [reply]})

    closed = batched.where(F.col("closed")).select(*cols)
    return closed.groupBy("sensor_id", "batch_id").applyInPandas(run, REPLY_SCHEMA)


def syn_share_scorer(packets: pd.DataFrame, limit: float = 0.5) -> dict:
    """An example scorer: Anomaly when more than ``limit`` of the batch's packets are
    SYN-flagged. Replace it with a trained model for real use."""
    flags = packets["tcp_flags"].fillna(0).astype("int64")
    share = float(((flags & 2) != 0).mean()) if len(packets) else 0.0
    return {"success": True, "output": "Anomaly" if share > limit else "Normal", "syn_share": round(share, 6)}
