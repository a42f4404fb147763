"""Scoring-route jobs: request status, key attribution, reply envelopes, the result
log, packets inside uploads and their profiles, and daily outcome counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from trafficlens.functions import jsonfn
from trafficlens.operators import detect, uploads as U
from trafficlens.schema import PACKET_FIELDS
from trafficlens.sources.tables import append_new, read_table


def validated(spark: SparkSession, root: str) -> DataFrame:
    return U.validate_uploads(read_table(spark, root, "uploads"),
                              read_table(spark, root, "accounts"))


def upload_validate(spark: SparkSession, root: str) -> DataFrame:
    """The scoring route's status for every upload request."""
    return validated(spark, root).select("request_id", "received_us", "api_key", "status")


def upload_attribute(spark: SparkSession, root: str) -> DataFrame:
    """The account that owns each upload's bearer key (first account on a shared key)."""
    return validated(spark, root).select("request_id", "api_key", "user_row_id", "email")


def score_envelope(spark: SparkSession, root: str) -> DataFrame:
    """The stored result value and HTTP status of every model reply."""
    return U.envelope(read_table(spark, root, "model_replies")).select(
        "reply_id", "request_id", "replied_us", "outcome", "http_status", "output")


def upload_scoring(spark: SparkSession, root: str) -> DataFrame:
    """The result log: one write per accepted request with a reply."""
    return U.result_log(validated(spark, root), read_table(spark, root, "model_replies"))


def write_result_log(log: DataFrame, path: str) -> None:
    """Append writes to a durable result log partitioned by UTC day."""
    day = F.date_from_unix_date(F.floor(F.col("write_us") / F.lit(86_400_000_000)).cast("int"))
    log.withColumn("day", day).write.mode("append").partitionBy("day").parquet(path)


def write_upload_statuses(spark: SparkSession, root: str, path: str) -> None:
    """Append the status of every upload, rejected ones included, to the table at ``path``.
    Uploads written before are left as they are."""
    append_new(upload_validate(spark, root), path, "request_id")


def _payload(spark: SparkSession, root: str) -> DataFrame:
    return U.payload_packets(read_table(spark, root, "uploads").dropDuplicates(["request_id"]))


def payload_scan(spark: SparkSession, root: str) -> DataFrame:
    """Packets inside upload bodies, one row per element of the file array."""
    p = _payload(spark, root).where(F.col("reject").isNull())
    return p.select("request_id", F.posexplode("items").alias("pos", "it")).select(
        "request_id", F.col("pos").cast("int").alias("pos"), *[F.col(f"it.{c}").alias(c) for c in PACKET_FIELDS])


def payload_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Bodies that yield no packet rows, counted by reason."""
    return _payload(spark, root).where(F.col("reject").isNotNull()).groupBy("reject").count()


def _accepted_payload(spark: SparkSession, root: str) -> DataFrame:
    return U.payload_packets(validated(spark, root).where(F.col("status") == "accepted"))


def upload_batch_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted request: elements, distinct sources, first and last timestamp
    text, SYN packets, bytes and elements with a missing field. Array functions over
    each body; accepted bodies without a file array count as zero elements."""
    p = _accepted_payload(spark, root)
    items = F.coalesce(F.col("items"), F.array().cast(p.schema["items"].dataType))
    src = F.filter(F.transform(items, lambda e: e["src_ip"]), lambda x: x.isNotNull())
    ts = F.filter(F.transform(items, lambda e: e["timestamp"]), lambda x: x.isNotNull())
    syn = F.filter(items, lambda e: F.coalesce(e["tcp_flags"].bitwiseAND(2) != 0, F.lit(False)))
    incomplete = F.filter(items, lambda e: F.exists(
        F.array(*[e[c].isNull() for c in PACKET_FIELDS]), lambda b: b))
    total = F.aggregate(items, F.lit(0).cast("long"),
                        lambda acc, e: acc + F.coalesce(e["packet_size"].cast("long"), F.lit(0).cast("long")))
    return p.select("request_id", F.size(items).cast("long").alias("packets"),
                    F.size(F.array_distinct(src)).cast("long").alias("sources"),
                    F.array_min(ts).alias("first_ts"), F.array_max(ts).alias("last_ts"),
                    F.size(syn).cast("long").alias("syn_packets"), total.alias("bytes"),
                    F.size(incomplete).cast("long").alias("incomplete"))


def payload_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The three per-source rules re-run on the packets of each accepted upload, with
    the document's wall-clock text (read as UTC, whole seconds) as time and array
    position as tie-breaker. With whole-second times a one-second anchored window is
    exactly the set of packets sharing a second, so windows are (request, source,
    second) groups."""
    p = _accepted_payload(spark, root).where(F.col("reject").isNull())
    rows = p.select("request_id", F.posexplode("items").alias("pos", "it")).select(
        "request_id", F.col("pos").cast("int").alias("pos"), "it.*")
    t = F.unix_seconds(F.try_to_timestamp(F.col("timestamp"), F.lit("yyyy-MM-dd HH:mm:ss")))
    rows = rows.where(F.col("src_ip").isNotNull()
                      & F.col("timestamp").rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"))
    rows = rows.withColumn("t", t).where(F.col("t").isNotNull())
    keys = ["request_id", "src_ip", "t"]
    w = Window.partitionBy(*keys).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    first_port = Window.partitionBy(*keys, "dst_port").orderBy("pos")
    new_port = F.when(F.col("dst_port").isNotNull() & (F.row_number().over(first_port) == 1), 1).otherwise(0)
    c = (rows.withColumn("_np", new_port)
         .withColumn("packet_count", F.count(F.lit(1)).over(w))
         .withColumn("unique_ports", F.sum("_np").over(w).cast("long"))
         .withColumn("syn_count", F.sum(detect.is_syn().cast("long")).over(w)))
    entries = [F.when(F.col(counter) > F.lit(limit), F.struct(F.lit(rule).alias("rule"),
                      F.lit(metric).alias("metric"), F.col(counter).cast("long").alias("value")))
               for rule, metric, counter, limit in detect.RULES]
    return c.select("request_id", "pos", "src_ip",
                    F.inline(F.filter(F.array(*entries), lambda x: x.isNotNull())))


VERDICTS = ("Anomaly", "Normal")


def verdict_review(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted upload with the model's verdict and the alert rules its packets raise, to find
    attacks that either of them misses. Uploads without a verdict keep their rules.

    The verdict is the text ``Anomaly`` or ``Normal`` under ``prediction`` of the model's reply, else
    under ``output``; anything else is no verdict.
    """
    rules = payload_alerts(spark, root).groupBy("request_id").agg(F.sort_array(F.collect_set("rule")).alias("rules"))
    replies = U.envelope(U.latest_reply(read_table(spark, root, "model_replies"))).select("request_id", "outcome", "output")
    replies = jsonfn.with_parsed(replies, "output", "_reply")

    def verdict_at(name):
        value = jsonfn.field(F.col("_reply"), name)
        word = F.when(jsonfn.kind(value) == "string", F.try_variant_get(value, "$", "string"))
        return F.when(word.isin(*VERDICTS), word)

    replies = replies.select("request_id", "outcome", F.when(F.col("outcome") == "model_ok", F.coalesce(
        verdict_at("prediction"), verdict_at("output"))).alias("verdict"))
    accepted = validated(spark, root).where(F.col("status") == "accepted").select("request_id", "email")
    alerted, verdict = F.size("rules") > 0, F.col("verdict")
    review = (F.when(verdict.isNull(), "no_verdict").when((verdict == "Anomaly") & alerted, "both")
              .when(verdict == "Anomaly", "model_only").when(alerted, "rules_only").otherwise("neither"))
    return accepted.join(replies, "request_id", "left").join(rules, "request_id", "left").select(
        "request_id", "email", F.coalesce("outcome", F.lit("no_reply")).alias("outcome"), "verdict",
        F.coalesce("rules", F.array().cast("array<string>")).alias("rules")).withColumn("review", review)


def upload_outcomes_daily(spark: SparkSession, root: str) -> DataFrame:
    """Upload requests per account email and UTC day, by status and scoring outcome."""
    v = validated(spark, root).select("request_id", "received_us", "status", "email")
    rep = U.envelope(U.latest_reply(read_table(spark, root, "model_replies"))).select(
        "request_id", "outcome")
    j = v.join(rep, "request_id", "left")
    outcome = F.when(F.col("status") == "accepted", F.coalesce(F.col("outcome"), F.lit("no_reply")))
    day = F.date_from_unix_date(F.floor(F.col("received_us") / F.lit(86_400_000_000)).cast("int"))
    j = j.withColumn("_outcome", outcome).withColumn("day", day)
    aggs = [F.count(F.lit(1)).alias("requests")]
    aggs += [F.count_if(F.col("status") == s).alias(s) for s in U.UPLOAD_STATUSES]
    aggs += [F.count_if(F.col("_outcome") == o).alias(o) for o in U.OUTCOMES + ["no_reply"]]
    return j.groupBy("email", "day").agg(*aggs)


_UPLOAD_CTE = r"""
WITH u AS (SELECT DISTINCT ON (request_id) * FROM uploads),
k AS (SELECT api, arg_min(user_row_id, user_row_id) AS user_row_id,
             arg_min(email, user_row_id) AS email
      FROM accounts WHERE api IS NOT NULL GROUP BY api),
h AS (
  SELECT u.*, CASE WHEN starts_with(auth_header, 'Bearer ')
                   THEN coalesce(string_split(auth_header, ' ')[2], '') END AS api_key
  FROM u),
v AS (
  SELECT h.*, k.user_row_id AS kid, k.email AS kemail,
    CASE WHEN content_type IS DISTINCT FROM 'application/json' THEN 'bad_content_type'
         WHEN api_key IS NULL THEN 'missing_bearer'
         WHEN k.api IS NULL THEN 'invalid_key'
         WHEN body IS NULL OR NOT json_valid(body) THEN 'malformed_body'
         WHEN json_type(body) = 'NULL'
              OR (json_type(body) = 'BOOLEAN' AND NOT CAST(body AS BOOLEAN))
              OR (json_type(body) = 'VARCHAR' AND json_extract_string(body, '$') = '')
              OR (json_type(body) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND CAST(body AS DOUBLE) = 0)
              OR (json_type(body) = 'ARRAY' AND json_array_length(body) = 0)
              OR (json_type(body) = 'OBJECT' AND len(json_keys(body)) = 0) THEN 'empty_body'
         ELSE 'accepted' END AS status
  FROM h LEFT JOIN k ON k.api = h.api_key)
"""

UPLOAD_VALIDATE_SQL = _UPLOAD_CTE + """
SELECT request_id, received_us, api_key, status FROM v
"""

UPLOAD_ATTRIBUTE_SQL = _UPLOAD_CTE + """
SELECT request_id, api_key, CASE WHEN api_key <> '' THEN kid END AS user_row_id,
       CASE WHEN api_key <> '' THEN kemail END AS email FROM v
"""

_ENVELOPE_SELECT = """
  CASE WHEN status_code = 200 AND json_valid(reply_body) THEN 'model_ok'
       WHEN status_code = 200 THEN 'internal_error'
       WHEN status_code IS NOT NULL THEN 'model_status'
       WHEN failure IN ('connect', 'timeout') THEN 'connect_failure'
       ELSE 'internal_error' END AS outcome,
  CASE WHEN status_code = 200 AND json_valid(reply_body) THEN 200
       WHEN status_code = 200 THEN 500
       WHEN status_code IS NOT NULL THEN 200
       WHEN failure IN ('connect', 'timeout') THEN 503
       ELSE 500 END AS http_status,
  CASE WHEN status_code = 200 AND json_valid(reply_body) THEN reply_body
       WHEN status_code = 200
         THEN json_object('error', 'Internal server error: reply is not valid JSON')::VARCHAR
       WHEN status_code IS NOT NULL
         THEN json_object('error', 'Model service returned ' || status_code,
                          'raw_response', coalesce(reply_body, ''))::VARCHAR
       WHEN failure IN ('connect', 'timeout')
         THEN json_object('error', 'Failed to connect to model service: '
                          || coalesce(detail, ''))::VARCHAR
       ELSE json_object('error', 'Internal server error: no reply')::VARCHAR END AS output
"""

SCORE_ENVELOPE_SQL = f"""
SELECT reply_id, request_id, replied_us, {_ENVELOPE_SELECT} FROM model_replies
"""

UPLOAD_SCORING_SQL = _UPLOAD_CTE + f"""
, r AS (SELECT * FROM model_replies
        QUALIFY row_number() OVER (PARTITION BY request_id
                                   ORDER BY replied_us DESC, reply_id DESC) = 1),
e AS (SELECT request_id, replied_us, {_ENVELOPE_SELECT} FROM r)
SELECT v.request_id, v.kemail AS email, e.replied_us AS write_us, e.outcome,
       CAST(e.http_status AS INTEGER) AS http_status, e.output
FROM v JOIN e ON e.request_id = v.request_id WHERE v.status = 'accepted'
"""


def _json_field_sql(name: str, kind: str) -> str:
    path = f"'$.{name}'"
    if kind == "string":
        return (f"CASE WHEN json_type(el, {path}) = 'VARCHAR' "
                f"THEN json_extract_string(el, {path}) END AS {name}")
    lo, hi, cast = {"int": (-2147483648, 2147483647, "INTEGER"),
                    "bigint": (-9223372036854775808, 9223372036854775807, "BIGINT")}[kind]
    return (f"CASE WHEN json_type(el, {path}) IN ('BIGINT', 'UBIGINT') AND "
            f"CAST(json_extract(el, {path}) AS HUGEINT) BETWEEN {lo} AND {hi} "
            f"THEN CAST(json_extract(el, {path}) AS {cast}) END AS \"{name}\"")


_PAYLOAD_CTE = """
WITH u AS (SELECT DISTINCT ON (request_id) * FROM uploads),
b AS (SELECT request_id, body FROM u
      WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
        AND json_type(body, '$.file') = 'ARRAY'),
e AS (SELECT request_id, unnest(range(CAST(json_array_length(body, '$.file') AS BIGINT))) AS pos, body FROM b),
x AS (SELECT request_id, pos, json_extract(body, '$.file[' || pos || ']') AS el FROM e),
ps AS (SELECT request_id, CAST(pos AS INTEGER) AS pos, """ + ",\n  ".join(
    _json_field_sql(n, k) for n, k in [
        ("timestamp", "string"), ("src_ip", "string"), ("src_port", "int"), ("dst_ip", "string"),
        ("dst_port", "int"), ("packet_size", "int"), ("tcp_flags", "int"), ("seq", "bigint"),
        ("ack", "bigint"), ("window", "int")]) + """ FROM x)
"""

PAYLOAD_SCAN_SQL = _PAYLOAD_CTE + """
SELECT * FROM ps
"""

UPLOAD_BATCH_PROFILE_SQL = _PAYLOAD_CTE + _UPLOAD_CTE.replace(
    "WITH u AS (SELECT DISTINCT ON (request_id) * FROM uploads),", ",", 1) + """
SELECT v.request_id, count(ps.pos) AS packets, count(DISTINCT ps.src_ip) AS sources,
       min(ps.timestamp) AS first_ts, max(ps.timestamp) AS last_ts,
       count(*) FILTER (WHERE (ps.tcp_flags & 2) <> 0) AS syn_packets,
       coalesce(sum(ps.packet_size), 0) AS bytes,
       count(*) FILTER (WHERE ps.pos IS NOT NULL AND (ps.timestamp IS NULL OR ps.src_ip IS NULL
         OR ps.src_port IS NULL OR ps.dst_ip IS NULL OR ps.dst_port IS NULL
         OR ps.packet_size IS NULL OR ps.tcp_flags IS NULL OR ps.seq IS NULL OR ps.ack IS NULL
         OR ps."window" IS NULL)) AS incomplete
FROM v LEFT JOIN ps ON ps.request_id = v.request_id
WHERE v.status = 'accepted' GROUP BY v.request_id
"""

UPLOAD_OUTCOMES_DAILY_SQL = _UPLOAD_CTE + f"""
, r AS (SELECT * FROM model_replies
        QUALIFY row_number() OVER (PARTITION BY request_id
                                   ORDER BY replied_us DESC, reply_id DESC) = 1),
e AS (SELECT request_id, {_ENVELOPE_SELECT} FROM r),
j AS (SELECT v.*, CASE WHEN api_key <> '' THEN kemail END AS em,
             CASE WHEN status = 'accepted' THEN coalesce(e.outcome, 'no_reply') END AS oc
      FROM v LEFT JOIN e ON e.request_id = v.request_id)
SELECT em AS email, CAST(to_timestamp(CAST(floor(received_us / 86400000000) AS BIGINT) * 86400) AS DATE) AS day,
       count(*) AS requests,
       count(*) FILTER (WHERE status = 'accepted') AS accepted,
       count(*) FILTER (WHERE status = 'bad_content_type') AS bad_content_type,
       count(*) FILTER (WHERE status = 'missing_bearer') AS missing_bearer,
       count(*) FILTER (WHERE status = 'invalid_key') AS invalid_key,
       count(*) FILTER (WHERE status = 'malformed_body') AS malformed_body,
       count(*) FILTER (WHERE status = 'empty_body') AS empty_body,
       count(*) FILTER (WHERE oc = 'model_ok') AS model_ok,
       count(*) FILTER (WHERE oc = 'model_status') AS model_status,
       count(*) FILTER (WHERE oc = 'connect_failure') AS connect_failure,
       count(*) FILTER (WHERE oc = 'internal_error') AS internal_error,
       count(*) FILTER (WHERE oc = 'no_reply') AS no_reply
FROM j GROUP BY ALL
"""

PAYLOAD_ALERTS_SQL = _PAYLOAD_CTE + _UPLOAD_CTE.replace(
    "WITH u AS (SELECT DISTINCT ON (request_id) * FROM uploads),", ",", 1) + r"""
, pk AS (
  SELECT ps.*, epoch(strptime(ps.timestamp, '%Y-%m-%d %H:%M:%S')) AS t
  FROM ps JOIN v ON v.request_id = ps.request_id AND v.status = 'accepted'
  WHERE ps.src_ip IS NOT NULL AND regexp_full_match(ps.timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(ps.timestamp, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
c AS (
  SELECT *, count(*) OVER w AS packet_count, count(DISTINCT dst_port) OVER w AS unique_ports,
         count(*) FILTER (WHERE (tcp_flags & 2) <> 0) OVER w AS syn_count
  FROM pk WINDOW w AS (PARTITION BY request_id, src_ip, t ORDER BY pos ROWS UNBOUNDED PRECEDING))
SELECT request_id, pos, src_ip, 'FloodSuspected' AS rule, 'PacketsPerSecond' AS metric,
       packet_count AS value FROM c WHERE packet_count > 200
UNION ALL
SELECT request_id, pos, src_ip, 'PortScanSuspected', 'UniquePorts', unique_ports FROM c WHERE unique_ports > 20
UNION ALL
SELECT request_id, pos, src_ip, 'HighSynRate', 'SynCount', syn_count FROM c WHERE syn_count > 50
"""

PAYLOAD_REJECTS_SQL = """
WITH u AS (SELECT DISTINCT ON (request_id) *, CASE WHEN json_valid(body) THEN body END AS jb FROM uploads)
SELECT reject, count(*) AS count FROM (
  SELECT CASE WHEN body IS NULL THEN 'null_body'
              WHEN jb IS NULL THEN 'malformed_body'
              WHEN json_type(jb) <> 'OBJECT' THEN 'not_object'
              WHEN json_type(jb, '$.file') IS DISTINCT FROM 'ARRAY' THEN 'no_file_array' END AS reject
  FROM u) WHERE reject IS NOT NULL GROUP BY reject
"""

VERDICT_REVIEW_SQL = "WITH al AS (" + PAYLOAD_ALERTS_SQL + ")" + _UPLOAD_CTE.replace("WITH u AS", ", u AS", 1) + f"""
, r AS (SELECT * FROM model_replies
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY replied_us DESC, reply_id DESC) = 1),
e AS (SELECT request_id, {_ENVELOPE_SELECT} FROM r),
o AS (SELECT *, CASE WHEN outcome = 'model_ok' AND json_type(output) = 'OBJECT' THEN output END AS j FROM e),
w AS (SELECT request_id, outcome, coalesce(
        CASE WHEN json_extract(j, '$.prediction')::VARCHAR IN ('"Anomaly"', '"Normal"') THEN j ->> '$.prediction' END,
        CASE WHEN json_extract(j, '$.output')::VARCHAR IN ('"Anomaly"', '"Normal"') THEN j ->> '$.output' END) AS verdict
      FROM o),
g AS (SELECT request_id, list_sort(list(DISTINCT rule)) AS rules FROM al GROUP BY 1)
SELECT v.request_id, CASE WHEN api_key <> '' THEN kemail END AS email, coalesce(w.outcome, 'no_reply') AS outcome, verdict,
       coalesce(rules, []) AS rules,
       CASE WHEN verdict IS NULL THEN 'no_verdict' WHEN verdict = 'Anomaly' AND rules IS NOT NULL THEN 'both'
            WHEN verdict = 'Anomaly' THEN 'model_only' WHEN rules IS NOT NULL THEN 'rules_only' ELSE 'neither' END AS review
FROM v LEFT JOIN w USING (request_id) LEFT JOIN g USING (request_id) WHERE v.status = 'accepted'
"""
