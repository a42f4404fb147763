"""Continuous per-source detection over the packet stream.

The engine's state store keeps the packets that the watermark has not passed yet and those of open
windows. A timer takes the packets whose time is complete, puts each source's in (ts_us, packet_id)
order and counts them on from its open window. A micro-batch costs what its own packets cost. The
final alerts equal the batch alerts over the on-time rows, whatever the micro-batch boundaries and
restarts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from trafficlens.operators import detect
from trafficlens.streaming.arrivals import DELAY_US, Arrivals
from trafficlens.streaming.outputs import read_output
from trafficlens.streaming.source import run_writer
from trafficlens.streaming.waiting import Chunks, Waiting, complete_until

ROW_COLUMNS = ["packet_id", "sensor_id", "src_ip", "ts_us", "sent_us", "dst_port", "tcp_flags"]
#: Sources share so many keys of the state store, as each key costs time whatever it holds.
SPREAD = 256
#: A packet in the state store.
PACKET = pa.schema([("sensor_id", pa.string()), ("src_ip", pa.string()), ("ts_us", pa.int64()), ("packet_id", pa.int64()),
                    ("port", pa.int32()), ("syn", pa.bool_())])
NO_PORT = -1 << 31
COUNTERS = ("sensor_id string, src_ip string, packet_id long, ts_us long, anchor_us long, packet_count long, "
            "unique_ports long, syn_count long")
COLUMNS = [field.split()[0] for field in COUNTERS.split(", ")]
ALERTS = ("sensor_id string, packet_id long, src_ip string, ts_us long, anchor_us long, rule string, metric string, "
          "value long, line string")


class SourceWindows(StatefulProcessor):
    """Running counters of the sources' windows, for every packet once its time is complete."""

    def __init__(self, width_us: int = detect.WINDOW_US):
        self.width = width_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.waiting = Waiting(handle, PACKET)
        self.open = Chunks(handle, "open", PACKET)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for part in rows:
            self.waiting.add(part)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        end = complete_until(timerValues, expiredTimerInfo)
        packets = self.waiting.take(end)
        if packets.empty:
            return
        # A window that may go on keeps its packets. They are counted again, but not handed on again.
        before = self.open.take()
        packets = pd.concat([before.assign(counted=True), packets.assign(counted=False)], ignore_index=True)
        counted = count_windows(packets, self.width)
        self.open.add(counted[counted["anchor_us"] + self.width > end])
        yield counted.loc[~counted["counted"], COLUMNS]


def count_windows(packets: pd.DataFrame, width_us: int) -> pd.DataFrame:
    """The packets of any number of sources in order, each once, with their windows and counters.
    Each source's first packet opens a window."""
    source = packets.groupby(["sensor_id", "src_ip"], dropna=False, sort=False).ngroup()
    packets = packets.assign(source=source).sort_values(["source", "ts_us", "packet_id"], kind="stable", ignore_index=True)
    # A packet that was handed over twice after a stop is one packet.
    packets = packets[~packets.duplicated(["source", "ts_us", "packet_id"])].reset_index(drop=True)
    n, source = len(packets), packets["source"].to_numpy()
    # All sources in one line of time: a gap as long as a window, or longer, ends the window before it.
    gaps = np.minimum(np.diff(packets["ts_us"].to_numpy()), width_us)
    line = np.concatenate([[0], np.cumsum(np.where(np.diff(source) != 0, width_us, gaps))])
    following = np.searchsorted(line, line + width_us).tolist()
    first, at = [], 0
    while at < n:
        first.append(at)
        at = following[at]
    lengths = np.diff([*first, n])
    window, first = np.repeat(np.arange(len(first)), lengths), np.repeat(first, lengths)

    def so_far(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[1:] - total[first]

    port = packets["port"].to_numpy()
    new_port = (port != NO_PORT) & ~pd.DataFrame({"window": window, "port": port}).duplicated().to_numpy()
    return packets.assign(anchor_us=packets["ts_us"].to_numpy()[first], packet_count=np.arange(n) - first + 1,
                          unique_ports=so_far(new_port), syn_count=so_far(packets["syn"].to_numpy()))


class DetectStream:
    """The continuous detection job. It writes ``alerts/`` under ``out_dir``, each alert once, and
    what :class:`Arrivals` writes."""

    def __init__(self, spark: SparkSession, out_dir: str, checkpoint: str, delay_us: int = DELAY_US):
        self.spark = spark
        self.out = out_dir.rstrip("/")
        self.checkpoint = checkpoint.rstrip("/")
        self.arrivals = Arrivals(spark, out_dir, ROW_COLUMNS, delay_us)

    def judge(self) -> None:
        """Raise the alerts of all packets whose time is complete."""
        packets = self.arrivals.on_time().select(
            "sensor_id", "src_ip", "ts_us", "packet_id", F.coalesce("dst_port", F.lit(NO_PORT)).alias("port"),
            detect.is_syn().alias("syn"), "at", F.pmod(F.xxhash64("sensor_id", "src_ip"), F.lit(SPREAD)).alias("part"))
        counters = packets.groupBy("part").transformWithStateInPandas(
            SourceWindows(), COUNTERS, "append", "eventTime")
        run_writer(self.spark, detect.alerts(counters).writeStream.format("parquet").option("path", f"{self.out}/alerts"),
                   f"{self.checkpoint}/alerts")

    def finish(self) -> None:
        """Judge every packet still waiting once the input has ended for good."""
        self.arrivals.end.set()
        self.judge()

    def alerts(self) -> DataFrame:
        return read_output(self.spark, f"{self.out}/alerts", ALERTS)

    def late_counts(self) -> DataFrame:
        return self.arrivals.late_counts()


def run_detect_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                      files_per_batch: int = 1, delay_us: int = DELAY_US) -> DetectStream:
    """Run the detection stream over the packet files under ``source_dir`` until all
    available input is processed. Rerunning with the same ``checkpoint`` resumes where it
    stopped. Call ``finish`` on the returned job once the input has ended for good: it
    judges the last rows, which until then wait for late ones."""
    job = DetectStream(spark, out_dir, checkpoint, delay_us)
    job.arrivals.run(source_dir, f"{job.checkpoint}/arrivals", files_per_batch)
    job.judge()
    return job
