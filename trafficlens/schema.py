"""Declared schemas of every input table. Tables are always read with these; types
are never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten packet fields the capture agent exports, in its export order.
PACKET_FIELDS = ["timestamp", "src_ip", "src_port", "dst_ip", "dst_port",
                 "packet_size", "tcp_flags", "seq", "ack", "window"]

PACKET_FIELD_TYPES = {
    "timestamp": T.StringType(), "src_ip": T.StringType(), "src_port": T.IntegerType(),
    "dst_ip": T.StringType(), "dst_port": T.IntegerType(), "packet_size": T.IntegerType(),
    "tcp_flags": T.IntegerType(), "seq": T.LongType(), "ack": T.LongType(),
    "window": T.IntegerType(),
}

PACKET_STRUCT = T.StructType([T.StructField(n, PACKET_FIELD_TYPES[n]) for n in PACKET_FIELDS])


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, I, B = T.StringType(), T.LongType(), T.IntegerType(), T.BinaryType()

TABLES: dict[str, T.StructType] = {
    "sensors": _s(("sensor_id", S), ("site", S), ("tz", S), ("iface", S),
                  ("sensor_ip", S), ("installed_us", L)),
    "packet_log": _s(("packet_id", L), ("sensor_id", S), ("ts_us", L), ("timestamp", S),
                     ("src_ip", S), ("src_port", I), ("dst_ip", S), ("dst_port", I),
                     ("packet_size", I), ("tcp_flags", I), ("seq", L), ("ack", L),
                     ("window", I), ("sent_us", L), ("label", S)),
    "frames": _s(("frame_id", L), ("sensor_id", S), ("capture_file", S), ("record_no", I),
                 ("ts_us", L), ("wire_len", I), ("cap_len", I), ("frame", B)),
    "accounts": _s(("user_row_id", L), ("email", S), ("password", S), ("api", S),
                   ("created_us", L)),
    "uploads": _s(("request_id", L), ("received_us", L), ("content_type", S),
                  ("auth_header", S), ("body", S)),
    "model_replies": _s(("reply_id", L), ("request_id", L), ("replied_us", L),
                        ("status_code", I), ("reply_body", S), ("failure", S), ("detail", S)),
    "result_reads": _s(("read_id", L), ("ts_us", L), ("route_path", S),
                       ("content_type", S), ("body", S)),
    "auth_requests": _s(("auth_id", L), ("ts_us", L), ("route", S), ("content_type", S),
                        ("body", S), ("issued_code", S)),
}

# Output schema shared by every alert producer.
ALERT_COLUMNS = ["sensor_id", "packet_id", "src_ip", "ts_us", "anchor_us", "rule",
                 "metric", "value", "line"]
