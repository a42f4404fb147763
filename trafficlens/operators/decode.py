"""Raw Ethernet frames to packet rows.

``tcp_filter`` is the capture agent's own test (protocol byte 23 equals 6, nothing
else). ``decode_frames`` is stricter: only well-formed first-fragment IPv4 TCP frames
decode; every other frame gets a reject reason, the first failing check in this
order: null_frame, not_ipv4, bad_header, not_tcp, fragment, short. A check that needs
a byte past the end of the frame fails as ``short``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from trafficlens.functions.binary import byte_len, dotted_quad, frame_hex, uint_at

REJECT_REASONS = ["null_frame", "not_ipv4", "bad_header", "not_tcp", "fragment", "short"]

DECODED_COLUMNS = ["frame_id", "sensor_id", "ts_us", "src_ip", "src_port", "dst_ip",
                   "dst_port", "packet_size", "tcp_flags", "seq", "ack", "window"]


def agent_keeps(frame_col: str = "frame"):
    """The agent's TCP test: non-null, at least 24 bytes, byte 23 equals 6. IPv6,
    tagged or ARP frames whose byte 23 happens to be 6 pass, fragments too."""
    f = F.col(frame_col)
    return F.coalesce(f.isNotNull() & (byte_len(f) >= 24)
                      & (uint_at(frame_hex(f), 23, 1) == 6), F.lit(False))


def tcp_filter(frames: DataFrame) -> DataFrame:
    """Frames the agent treats as TCP."""
    return frames.where(agent_keeps())


def classify_frames(frames: DataFrame) -> DataFrame:
    """Add ``reason`` (null when the frame decodes) and the decoded packet fields."""
    h = F.col("_hex")
    n = F.col("_len")
    ihl = uint_at(h, 14, 1).bitwiseAND(F.lit(15))
    version = F.shiftright(uint_at(h, 14, 1), 4)
    ethertype = uint_at(h, 12, 2)
    frag = uint_at(h, 20, 2).bitwiseAND(F.lit(0x1FFF))
    t = F.lit(14) + F.col("_ihl") * F.lit(4)
    reason = (F.when(F.col("frame").isNull(), "null_frame")
              .when(n < 15, "short")
              .when((ethertype != 0x0800) | (version != 4), "not_ipv4")
              .when(F.col("_ihl") < 5, "bad_header")
              .when(n < 24, "short")
              .when(uint_at(h, 23, 1) != 6, "not_tcp")
              .when(frag != 0, "fragment")
              .when(n < t + F.lit(20), "short"))
    staged = (frames.withColumn("_hex", frame_hex(F.col("frame")))
              .withColumn("_len", byte_len(F.col("frame")))
              .withColumn("_ihl", ihl)
              .withColumn("reason", reason))
    ok = F.col("reason").isNull()
    tt = F.lit(14) + F.col("_ihl") * F.lit(4)

    def when_ok(c):
        return F.when(ok, c)

    return (staged.select(
        "*",
        when_ok(dotted_quad(h, 26)).alias("src_ip"),
        when_ok(uint_at(h, tt, 2).cast("int")).alias("src_port"),
        when_ok(dotted_quad(h, 30)).alias("dst_ip"),
        when_ok(uint_at(h, tt + F.lit(2), 2).cast("int")).alias("dst_port"),
        when_ok(F.col("wire_len")).alias("packet_size"),
        when_ok(uint_at(h, tt + F.lit(13), 1).cast("int")).alias("tcp_flags"),
        when_ok(uint_at(h, tt + F.lit(4), 4)).alias("seq"),
        when_ok(uint_at(h, tt + F.lit(8), 4)).alias("ack"),
        when_ok(uint_at(h, tt + F.lit(14), 2).cast("int")).alias("window"))
        .drop("_hex", "_len", "_ihl"))


def decode_frames(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split frames into (packets, rejects). Packets carry ``DECODED_COLUMNS``;
    rejects carry frame_id, sensor_id, capture_file (when present) and reason."""
    c = classify_frames(frames)
    good = c.where(F.col("reason").isNull()).select(*DECODED_COLUMNS)
    keep = [x for x in ("frame_id", "sensor_id", "capture_file", "record_no") if x in frames.columns]
    bad = c.where(F.col("reason").isNotNull()).select(*keep, "reason")
    return good, bad
