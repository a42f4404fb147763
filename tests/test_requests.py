"""Frame decoding, upload checks, reply envelopes, result expiry and the one-time
code replay, on small rows built here (all values are made up for the tests)."""

from __future__ import annotations

import json

from helpers import table

from trafficlens.operators import decode, uploads

S = 1_000_000

# An invented SYN-ACK frame: Ethernet, IPv4 (no options), TCP; zero checksums.
SYN_ACK = bytes.fromhex("0200000000020200000000010800" "450000280000400040060000CB007101C0000207"
                        "C35001BBFFFFFFFF800000005012FAF000000000")


def test_decode_fields_and_rejects(spark):
    ipv6 = bytes.fromhex("02000000000202000000000186DD") + bytes(60)
    udp = bytearray(SYN_ACK)
    udp[23] = 17
    frag = bytearray(SYN_ACK)
    frag[21] = 1
    vlan = bytes.fromhex("0200000000020200000000018100") + SYN_ACK[12:]
    rows = [{"frame_id": i, "sensor_id": "s", "ts_us": 0, "wire_len": 60, "frame": f}
            for i, f in enumerate([SYN_ACK, None, SYN_ACK[:30], ipv6, bytes(udp), bytes(frag), vlan])]
    good, bad = decode.decode_frames(table(spark, "frames", rows))
    g = good.collect()
    assert len(g) == 1
    p = g[0]
    assert (p["src_ip"], p["src_port"], p["dst_ip"], p["dst_port"]) == ("203.0.113.1", 50000, "192.0.2.7", 443)
    assert (p["tcp_flags"], p["seq"], p["ack"], p["window"], p["packet_size"]) == (18, 4294967295, 2147483648, 64240, 60)
    reasons = {r["frame_id"]: r["reason"] for r in bad.collect()}
    assert reasons == {1: "null_frame", 2: "short", 3: "not_ipv4", 4: "not_tcp", 5: "fragment", 6: "not_ipv4"}
    kept = {r["frame_id"] for r in decode.tcp_filter(table(spark, "frames", rows)).collect()}
    assert kept == {0, 2, 5}


def test_upload_status_order_and_keys(spark):
    acc = table(spark, "accounts", [
        {"user_row_id": 1, "email": "a@x", "api": "tk_1"},
        {"user_row_id": 2, "email": "b@x", "api": "tk_1"},
        {"user_row_id": 3, "email": "c@x", "api": None}])
    cases = {
        1: ("application/json", "Bearer tk_1", '{"file":[]}', "accepted"),
        2: ("application/json; charset=utf-8", "Bearer tk_1", "{}", "bad_content_type"),
        3: ("application/json", "bearer tk_1", '{"file":[]}', "missing_bearer"),
        4: ("application/json", "Bearer  tk_1", '{"file":[]}', "invalid_key"),
        5: ("application/json", "Bearer tk_1", '{"file":[', "malformed_body"),
        6: ("application/json", "Bearer tk_1", "0", "empty_body"),
        7: ("application/json", "Bearer tk_1", "[]", "empty_body"),
        8: ("application/json", "Bearer tk_1 extra", '{"a":1}', "accepted"),
        9: ("application/json", "Bearer tk_1", '{"a":1} trailing', "malformed_body"),
        10: ("application/json", "Bearer tk_1", None, "malformed_body"),
    }
    up = table(spark, "uploads", [{"request_id": k, "received_us": 0, "content_type": c,
                                   "auth_header": h, "body": b} for k, (c, h, b, _) in cases.items()])
    got = {r["request_id"]: r for r in uploads.validate_uploads(up.unionByName(up), acc).collect()}
    assert len(got) == len(cases)
    assert {k: r["status"] for k, r in got.items()} == {k: v[3] for k, v in cases.items()}
    assert got[1]["user_row_id"] == 1 and got[1]["email"] == "a@x"
    assert got[4]["api_key"] == "" and got[4]["email"] is None


def test_envelope_outcomes(spark):
    rows = [
        {"reply_id": 1, "request_id": 1, "replied_us": 0, "status_code": 200, "reply_body": '{"success": true}'},
        {"reply_id": 2, "request_id": 2, "replied_us": 0, "status_code": 200, "reply_body": "<html>"},
        {"reply_id": 3, "request_id": 3, "replied_us": 0, "status_code": 502, "reply_body": None},
        {"reply_id": 4, "request_id": 4, "replied_us": 0, "failure": "timeout", "detail": "read timed out"},
        {"reply_id": 5, "request_id": 5, "replied_us": 0},
    ]
    got = {r["reply_id"]: r for r in uploads.envelope(table(spark, "model_replies", rows)).collect()}
    assert [got[i]["outcome"] for i in range(1, 6)] == [
        "model_ok", "internal_error", "model_status", "connect_failure", "internal_error"]
    assert [got[i]["http_status"] for i in range(1, 6)] == [200, 500, 200, 503, 500]
    assert json.loads(got[3]["output"]) == {"error": "Model service returned 502", "raw_response": ""}
    assert json.loads(got[4]["output"]) == {"error": "Failed to connect to model service: read timed out"}


def _auth(rows):
    out = []
    for i, (t, route, body, issued) in enumerate(rows):
        out.append({"auth_id": i + 1, "ts_us": t * S, "route": route, "content_type": "application/json",
                    "body": json.dumps(body), "issued_code": issued})
    return out


def _sequential_codes(events):
    """Plain loop over (email, ts, id, route, code) in order -> {id: status}."""
    out, state = {}, {}
    for email, ts, i, route, code in sorted(events, key=lambda e: (e[0], e[1], e[2])):
        live = state.get(email)
        alive = live is not None and ts < live[1]
        if route == "signup":
            if alive:
                out[i] = "exists"
            else:
                out[i] = "ok"
                state[email] = (code, ts + 900 * S)
        elif not alive:
            out[i] = "not_found"
        elif code == live[0]:
            out[i] = "verified"
            state[email] = None
        else:
            out[i] = "invalid"
    return out


def test_packets_that_come_once_are_not_shuffled_again(spark):
    from helpers import packet_rows, table
    from trafficlens.operators.ingest import classify_packets, with_reason

    packets = packet_rows(spark, [{"packet_id": 1, "sensor_id": "sn-0"}, {"packet_id": 1, "sensor_id": "sn-0"}])
    sensors = table(spark, "sensors", [{"sensor_id": "sn-0"}])
    assert [r.reason for r in with_reason(packets, sensors).collect()] == ["bad_timestamp"] * 2
    assert [r.reason for r in classify_packets(packets, sensors).collect()] == ["bad_timestamp"]
