"""File readers on small made-up files, whose names hold characters that URLs would encode."""

from __future__ import annotations

import struct

import pytest

from trafficlens.sources import capture, console, csvlogs
from trafficlens.sources.tables import numbered_lines

NAMES = ["s#1", "s#2", "50% off", "a b+c", "ü%20", "plain"]


def pcap(records: list[tuple[int, int, bytes]], order: str = "<", magic: int = capture.MAGIC_US) -> bytes:
    head = struct.pack(order + "IHHiIII", magic, 2, 4, 0, 0, 96, 1)
    return head + b"".join(struct.pack(order + "IIII", s, f, len(b), 99) + b for s, f, b in records)


@pytest.fixture(params=["folder", "odd #1 % +folder"])
def folder(tmp_path, request):
    (tmp_path / request.param).mkdir()
    return tmp_path / request.param


def test_capture_files_keep_their_names(spark, folder):
    (folder / "day 1#").mkdir()
    for i, name in enumerate(NAMES):
        (folder / "day 1#" / f"{name}.pcap").write_bytes(pcap([(i, 7, b"ab"), (i, 8, b"")]))
    got = capture.capture_records(spark, str(folder)).collect()
    assert sorted((r.capture_file, r.record_no, r.ts_us, bytes(r.frame)) for r in got) == sorted(
        (f"day 1#/{name}.pcap", n, i * 10 ** 6 + 7 + n, frame) for i, name in enumerate(NAMES) for n, frame in enumerate((b"ab", b"")))


def test_byte_orders_and_broken_captures(spark, folder):
    (folder / "nano").write_bytes(pcap([(1, 5000, b"x")], ">", capture.MAGIC_NS))
    (folder / "cut").write_bytes(pcap([(1, 5, b"x"), (2, 5, b"yyyy")])[:-2])
    (folder / "short").write_bytes(b"made up")
    (folder / "other").write_bytes(b"made up text that is long enough for a header")
    assert {(r.capture_file, r.record_no, r.ts_us) for r in capture.capture_records(spark, str(folder)).collect()} == {
        ("nano", 0, 1_000_005), ("cut", 0, 1_000_005)}
    assert {(r.capture_file, r.error) for r in capture.capture_rejects(spark, str(folder)).collect()} == {
        ("cut", "truncated_record"), ("short", "short_header"), ("other", "bad_magic")}


def test_csv_logs_keep_their_names(spark, folder):
    line = "2026-03-07 00:00:00,1.1.1.1,1,2.2.2.2,2,60,2,4000000000,0,512"
    for name in NAMES:
        (folder / name).mkdir()
        (folder / name / f"log {name}.csv").write_text(f"{csvlogs.HEADER}\n{line}\n{line}x\n", encoding="utf-8")
    (folder / "plain" / "bad.csv").write_text("no header\n")
    rows, quarantine, rejected = csvlogs.scan_csv_logs(spark, str(folder))
    assert sorted((r.sensor_id, r.batch_name, r.line_no, r.seq) for r in rows.collect()) == sorted(
        (name, f"log {name}", 2, 4_000_000_000) for name in NAMES)
    assert {(r.file, r.line_no) for r in quarantine.collect()} == {(f"{name}/log {name}.csv", 3) for name in NAMES}
    assert [tuple(r) for r in rejected.collect()] == [("plain", "bad", "bad_header")]


def test_consoles_keep_their_names(spark, folder):
    text = "[t1] 1.1.1.1:1 -> 2.2.2.2:2\nALERT HighSynRate Source=1.1.1.1 SynCount=51\n-----\n[t2] x\n"
    for name in NAMES:
        (folder / f"{name}.log").write_text(text, encoding="utf-8")
    got = console.parse_consoles(spark, str(folder)).collect()
    assert sorted(tuple(r) for r in got) == sorted(
        (name, 2, 1, "t1", "1.1.1.1", "HighSynRate", "SynCount", 51) for name in NAMES)


def test_a_large_console_is_read_in_parts(spark, folder):
    lines = []
    for i in range(300):
        lines += [f"[t{i}] 1.1.1.1:1 -> 2.2.2.2:2", "-----"] if i % 40 == 0 else [f"ALERT HighSynRate Source=1.1.1.1 SynCount={i}"]
    (folder / "a.log").write_text("\n".join(lines) + "\n")
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert numbered_lines(spark, str(folder)).select("text").rdd.getNumPartitions() > 5
        got = console.parse_consoles(spark, str(folder)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
    want, trace = [], None
    for n, line in enumerate(lines, 1):
        if line.startswith("["):
            trace = (n, line[1:line.index("]")])
        elif line.startswith("ALERT"):
            want.append((n, *trace, int(line.rpartition("=")[2])))
    assert sorted((r.line_no, r.trace_line_no, r.timestamp, r.value) for r in got) == want
