"""Traffic jobs that look beyond one source's alerts: TCP connections, the services and regular
contacts they show, flooded hosts and sweeps of one port over many hosts."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from trafficlens.operators import detect
from trafficlens.operators.anchors import assign_anchor, slot_anchors
from trafficlens.operators.quantiles import exact_quantiles
from trafficlens.operators.sessions import sessionize, with_previous
from trafficlens.plans import detection
from trafficlens.session import checkpoint_dir

FIN, SYN, RST, ACK = 1, 2, 4, 16
IDLE_US = 60_000_000
HOUR_US = 3_600_000_000
#: What tells connections apart: the sensor, both endpoints and the connection's number between them.
CONNECTION = ["sensor_id", "low", "high", "session_no"]


def has_flags(bits: int) -> Column:
    """Whether a packet carries all of these flag bits."""
    return F.col("flags").bitwiseAND(F.lit(bits)) == bits


def connection_packets(spark: SparkSession, root: str, idle_us: int = IDLE_US) -> DataFrame:
    """Every packet with both endpoints, once, with the number of its connection (``CONNECTION``).
    The packets between two endpoints are one connection until a pause of more than ``idle_us``."""
    p = detection.packets(spark, root, ["packet_id", "sensor_id", "ts_us", "src_ip", "src_port", "dst_ip",
                                        "dst_port", "packet_size", "tcp_flags"])
    p = p.where(F.col("dst_ip").isNotNull() & F.col("src_port").isNotNull() & F.col("dst_port").isNotNull())
    sender = F.struct(F.col("src_ip").alias("ip"), F.col("src_port").alias("port"))
    receiver = F.struct(F.col("dst_ip").alias("ip"), F.col("dst_port").alias("port"))
    p = p.dropDuplicates(["packet_id"]).select(
        "packet_id", "sensor_id", "ts_us", F.coalesce("packet_size", F.lit(0)).alias("size"),
        F.coalesce("tcp_flags", F.lit(0)).alias("flags"), F.least(sender, receiver).alias("low"),
        F.greatest(sender, receiver).alias("high"), (sender <= receiver).alias("from_low"))
    return sessionize(p, CONNECTION[:-1], "ts_us", idle_us)


def summed_connections(packets: DataFrame) -> DataFrame:
    """One row per connection of :func:`connection_packets`: the columns of :func:`tcp_connections`,
    its key, and ``opened``, the first packet with SYN and without ACK (null if it has none).

    Everything is summed up for the lower and the higher endpoint first, so each connection is
    aggregated where its packets are read, and the sides are named afterwards.
    """
    def first(where):
        return F.min(F.when(where, F.struct("ts_us", "packet_id", "from_low")))

    def sides(name, agg, value):
        return [agg(F.when(F.col("from_low") == low, value)).alias(f"{side}_{name}")
                for side, low in (("low", True), ("high", False))]

    one, opening = F.lit(1), first(has_flags(SYN) & ~has_flags(ACK))
    c = packets.groupBy(*CONNECTION).agg(
        F.min("ts_us").alias("start_us"), F.max("ts_us").alias("end_us"), opening.alias("opened"),
        F.coalesce(opening["from_low"], ~first(has_flags(SYN | ACK))["from_low"],
                   first(F.lit(True))["from_low"]).alias("low_opened"),
        *sides("packets", F.count, one), *sides("bytes", F.sum, F.col("size")),
        *sides("syn", F.count, F.when(has_flags(SYN), one)),
        *sides("answer", F.count, F.when(has_flags(SYN | ACK), one)),
        *sides("reset", F.count, F.when(has_flags(RST), one)), F.max(has_flags(FIN) | has_flags(RST)).alias("finished"))

    def client(name):
        return F.when(F.col("low_opened"), F.col(f"low{name}")).otherwise(F.col(f"high{name}"))

    def server(name):
        return F.when(F.col("low_opened"), F.col(f"high{name}")).otherwise(F.col(f"low{name}"))

    outcome = (F.when(server("_answer") > 0, "answered").when(server("_reset") > 0, "refused")
               .when(client("_syn") > 0, "unanswered").otherwise("midstream"))
    return c.select(
        *CONNECTION, "opened", client("")["ip"].alias("client_ip"), client("")["port"].alias("client_port"),
        server("")["ip"].alias("server_ip"), server("")["port"].alias("server_port"), "start_us", "end_us",
        client("_packets").alias("client_packets"), server("_packets").alias("server_packets"),
        F.coalesce(client("_bytes"), F.lit(0)).cast("long").alias("client_bytes"),
        F.coalesce(server("_bytes"), F.lit(0)).cast("long").alias("server_bytes"),
        outcome.alias("outcome"), "finished")


def tcp_connections(spark: SparkSession, root: str, idle_us: int = IDLE_US) -> DataFrame:
    """Connections rebuilt from single packets: the client and server, what each side sent, and
    whether the server answered.

    The client is whoever sent the first SYN without ACK; without one, whoever got the first
    SYN-ACK, else the sender of the first packet. Packets without both endpoints are left out.
    """
    return summed_connections(connection_packets(spark, root, idle_us)).drop("low", "high", "session_no", "opened")


def service_health(spark: SparkSession, root: str) -> DataFrame:
    """Connection attempts per service and UTC hour: how many were answered, refused or ignored, and
    how long the answers took (median and 95th percentile, exact).

    An attempt is a connection that holds a SYN without ACK. Its response time runs from the first
    of them to the server's first SYN-ACK after it; a repeated SYN doesn't restart the clock.
    """
    checkpoint_dir(spark)
    service = ["sensor_id", "server_ip", "server_port", "hour_us"]
    packets = connection_packets(spark, root)
    attempts = summed_connections(packets).where(F.col("opened").isNotNull()).select(
        *CONNECTION, "opened", "server_ip", "server_port", "outcome",
        (F.floor(F.col("start_us") / HOUR_US) * HOUR_US).alias("hour_us"))
    answers = packets.where(has_flags(SYN | ACK)).select(
        *CONNECTION, F.struct("ts_us", "packet_id").alias("answer"), "from_low")
    follows = (F.col("from_low") != F.col("opened.from_low")) & (
        F.col("answer") > F.struct("opened.ts_us", "opened.packet_id"))
    timed = attempts.join(answers, CONNECTION, "left").groupBy(*CONNECTION, *service[1:], "outcome", "opened").agg(
        F.min(F.when(follows, F.col("answer.ts_us"))).alias("answer_us"))
    # Attempts with equal response times are counted together before the rest is worked out.
    counts = timed.groupBy(*service, "outcome", (F.col("answer_us") - F.col("opened.ts_us")).alias("value")).agg(
        F.count(F.lit(1)).alias("n")).checkpoint()

    def attempts_with(outcome):
        return F.coalesce(F.sum(F.when(F.col("outcome") == outcome, F.col("n"))), F.lit(0)).cast("long").alias(outcome)

    times = exact_quantiles(counts, service, {"median_us": 50, "p95_us": 95})
    return counts.groupBy(*service).agg(
        F.sum("n").alias("attempts"), *map(attempts_with, ("answered", "refused", "unanswered"))).join(
        times, service, "left")


def beacon_contacts(spark: SparkSession, root: str, min_contacts: int = 3) -> DataFrame:
    """How regularly each host contacts the same service: the median gap between the starts of its
    connection attempts, and the median distance of the gaps from it. Malware that calls home shows
    as many contacts with a small deviation.

    Channels with fewer than ``min_contacts`` attempts are left out. Attempts that start at the same
    time have a gap of 0. A median is the smaller of the two middle values where there are two.
    """
    checkpoint_dir(spark)
    channel = ["sensor_id", "client_ip", "server_ip", "server_port"]
    starts = summed_connections(connection_packets(spark, root)).where(F.col("opened").isNotNull()).groupBy(
        *channel, "start_us").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("outcome") == "answered").alias("answered"))
    starts = starts.checkpoint()
    channels = starts.groupBy(*channel).agg(
        F.sum("n").alias("contacts"), F.sum("answered").alias("answered"), F.min("start_us").alias("first_us"),
        F.max("start_us").alias("last_us")).where(F.col("contacts") >= min_contacts)
    gap = F.col("start_us") - F.col("previous_us")
    gaps = with_previous(starts, channel, "start_us", HOUR_US, "previous_us").select(*channel, F.inline(F.array(
        F.struct(gap.alias("value"), F.lit(1).cast("long").alias("n")),
        F.struct(F.lit(0).cast("long").alias("value"), (F.col("n") - 1).alias("n"))))).where(
        F.col("value").isNotNull() & (F.col("n") > 0))
    gaps = gaps.join(channels.select(*channel), channel, "left_semi").groupBy(*channel, "value").agg(
        F.sum("n").alias("n")).checkpoint()
    usual = exact_quantiles(gaps, channel, {"gap_us": 50})
    off = gaps.join(usual, channel).select(*channel, F.abs(F.col("value") - F.col("gap_us")).alias("value"), "n")
    return channels.join(usual, channel).join(exact_quantiles(off, channel, {"deviation_us": 50}), channel)


def victim_floods(spark: SparkSession, root: str) -> DataFrame:
    """Seconds in which one host got more packets or SYN packets than the agent's limits allow a
    single source, whoever sent them. ``caught`` tells whether a source rule saw any of it.

    Windows follow the detection windows but are anchored per receiving host. Packets are summed
    up per source first, so a host under a heavy flood is spread over its senders.
    """
    keys = ["sensor_id", "dst_ip"]
    alerted = reduce(or_, [F.col(counter) > limit for _, _, counter, limit in detect.RULES])
    sent = detection.counters(spark, root).where(F.col("dst_ip").isNotNull()).select(
        *keys, "src_ip", "ts_us", detect.is_syn().alias("syn"), alerted.alias("alerted"))
    anchors = slot_anchors(detection.packets(spark, root, [*keys, "ts_us"]), keys, "ts_us", detect.WINDOW_US)
    per_source = assign_anchor(sent, anchors, keys, "ts_us", detect.WINDOW_US).groupBy(
        *keys, "anchor_us", "src_ip").agg(
        F.count(F.lit(1)).alias("packets"), F.count_if("syn").alias("syn_packets"), F.max("ts_us").alias("last_us"),
        F.max("alerted").alias("caught"))
    flood, syn = detect.FLOOD[3], detect.SYN_RATE[3]
    return per_source.groupBy(*keys, "anchor_us").agg(
        F.max("last_us").alias("last_us"), F.sum("packets").alias("packets"),
        F.sum("syn_packets").alias("syn_packets"), F.count(F.lit(1)).alias("sources"),
        F.max("packets").alias("top_source_packets"), F.max("caught").alias("caught")).where(
        (F.col("packets") > flood) | (F.col("syn_packets") > syn))


def host_sweeps(spark: SparkSession, root: str) -> DataFrame:
    """Sources that try one port on more than 20 hosts within a detection window. The port-scan
    rule counts ports only; ``caught`` tells whether it fired on one of these packets anyway."""
    scan = detect.PORT_SCAN[3]
    return detection.counters(spark, root).where(F.col("dst_port").isNotNull()).groupBy(
        "sensor_id", "src_ip", "anchor_us", "dst_port").agg(
        F.count_distinct("dst_ip").alias("hosts"), F.count(F.lit(1)).alias("packets"),
        F.min("ts_us").alias("first_us"), F.max("ts_us").alias("last_us"),
        F.max(F.col("unique_ports") > scan).alias("caught")).where(F.col("hosts") > scan)


_CONNECTIONS_CTE = """
WITH p AS (
  SELECT DISTINCT ON (packet_id) packet_id, sensor_id, ts_us, coalesce(packet_size, 0) AS size,
         coalesce(tcp_flags, 0) AS f, {'ip': src_ip, 'port': src_port} AS s, {'ip': dst_ip, 'port': dst_port} AS d
  FROM packet_log WHERE dst_ip IS NOT NULL AND src_port IS NOT NULL AND dst_port IS NOT NULL),
q AS (SELECT *, CASE WHEN s < d THEN [s, d] ELSE [d, s] END AS ends FROM p),
g AS (SELECT *, ts_us - lag(ts_us) OVER (PARTITION BY sensor_id, ends ORDER BY ts_us, packet_id) > 60000000 AS cut
      FROM q),
n AS (SELECT *, count(*) FILTER (WHERE cut) OVER (PARTITION BY sensor_id, ends ORDER BY ts_us, packet_id
                                                   ROWS UNBOUNDED PRECEDING) AS no FROM g),
o AS (SELECT sensor_id, ends, no, coalesce(
        arg_min(s, (ts_us, packet_id)) FILTER (WHERE f & 18 = 2),
        arg_min(d, (ts_us, packet_id)) FILTER (WHERE f & 18 = 18), arg_min(s, (ts_us, packet_id))) AS client
      FROM n GROUP BY ALL),
m AS (SELECT n.*, client, CASE WHEN ends[1] = client THEN ends[2] ELSE ends[1] END AS server
      FROM n JOIN o USING (sensor_id, ends, no))
"""

TCP_CONNECTIONS_SQL = _CONNECTIONS_CTE + """
SELECT sensor_id, client.ip AS client_ip, client.port AS client_port, server.ip AS server_ip,
       server.port AS server_port, min(ts_us) AS start_us, max(ts_us) AS end_us,
       count(*) FILTER (WHERE s = client) AS client_packets, count(*) FILTER (WHERE s <> client) AS server_packets,
       coalesce(sum(size) FILTER (WHERE s = client), 0) AS client_bytes,
       coalesce(sum(size) FILTER (WHERE s <> client), 0) AS server_bytes,
       CASE WHEN bool_or(s <> client AND f & 18 = 18) THEN 'answered'
            WHEN bool_or(s <> client AND f & 4 = 4) THEN 'refused'
            WHEN bool_or(s = client AND f & 2 = 2) THEN 'unanswered' ELSE 'midstream' END AS outcome,
       bool_or(f & 5 <> 0) AS finished
FROM m GROUP BY sensor_id, client, server, no
"""

# Attempts: connections with a SYN that has no ACK, and the server's first SYN-ACK after it.
_ATTEMPTS_CTE = _CONNECTIONS_CTE + """
, f AS (SELECT *, min((ts_us, packet_id)) FILTER (WHERE f & 18 = 2) OVER (PARTITION BY sensor_id, ends, no) AS syn
        FROM m),
a AS (SELECT sensor_id, client.ip AS client_ip, server.ip AS server_ip, server.port AS server_port,
             min(ts_us) AS start_us,
             min(ts_us) FILTER (WHERE s <> client AND f & 18 = 18 AND (ts_us, packet_id) > syn) - any_value(syn[1]) AS took,
             CASE WHEN bool_or(s <> client AND f & 18 = 18) THEN 'answered'
                  WHEN bool_or(s <> client AND f & 4 = 4) THEN 'refused' ELSE 'unanswered' END AS outcome
      FROM f WHERE syn IS NOT NULL GROUP BY sensor_id, ends, no, client, server)
"""

SERVICE_HEALTH_SQL = _ATTEMPTS_CTE + """
SELECT sensor_id, server_ip, server_port, start_us // 3600000000 * 3600000000 AS hour_us, count(*) AS attempts,
       count(*) FILTER (WHERE outcome = 'answered') AS answered, count(*) FILTER (WHERE outcome = 'refused') AS refused,
       count(*) FILTER (WHERE outcome = 'unanswered') AS unanswered, quantile_disc(took, 0.5) AS median_us,
       quantile_disc(took, 0.95) AS p95_us
FROM a GROUP BY ALL
"""

BEACON_CONTACTS_SQL = _ATTEMPTS_CTE + """
, h AS (SELECT *, start_us - lag(start_us) OVER (PARTITION BY sensor_id, client_ip, server_ip, server_port
                                                ORDER BY start_us) AS gap FROM a),
b AS (SELECT sensor_id, client_ip, server_ip, server_port, count(*) AS contacts,
             count(*) FILTER (WHERE outcome = 'answered') AS answered, min(start_us) AS first_us, max(start_us) AS last_us,
             list_sort(list(gap) FILTER (WHERE gap IS NOT NULL)) AS gaps
      FROM h GROUP BY ALL HAVING count(*) >= 3),
i AS (SELECT *, gaps[(len(gaps) + 1) // 2] AS gap_us FROM b)
SELECT * EXCLUDE (gaps), list_sort(list_transform(gaps, lambda x: abs(x - gap_us)))[(len(gaps) + 1) // 2] AS deviation_us
FROM i
"""

# The detection windows with the receiving host in the place of the source.
_RECEIVED = """(SELECT * EXCLUDE (src_ip, dst_ip), dst_ip AS src_ip, src_ip AS sender FROM packet_log
                WHERE dst_ip IS NOT NULL)"""

VICTIM_FLOODS_SQL = f"""
WITH alerted AS (SELECT DISTINCT packet_id FROM ({detection.SOURCE_ALERTS_SQL})),
v AS ({detection.detection_counters_sql(_RECEIVED)} SELECT * FROM c),
per AS (SELECT sensor_id, src_ip AS dst_ip, anchor_us, sender, count(*) AS n, max(ts_us) AS last_us,
               count(*) FILTER (WHERE tcp_flags & 2 <> 0) AS syn, bool_or(a.packet_id IS NOT NULL) AS caught
        FROM v LEFT JOIN alerted a USING (packet_id) GROUP BY ALL)
SELECT sensor_id, dst_ip, anchor_us, max(last_us) AS last_us, sum(n) AS packets, sum(syn) AS syn_packets,
       count(*) AS sources, max(n) AS top_source_packets, bool_or(caught) AS caught
FROM per GROUP BY ALL HAVING sum(n) > 200 OR sum(syn) > 50
"""

HOST_SWEEPS_SQL = detection.DETECTION_COUNTERS_SQL + """
SELECT sensor_id, src_ip, anchor_us, dst_port, count(DISTINCT dst_ip) AS hosts, count(*) AS packets,
       min(ts_us) AS first_us, max(ts_us) AS last_us, bool_or(unique_ports > 20) AS caught
FROM c WHERE dst_port IS NOT NULL GROUP BY ALL HAVING count(DISTINCT dst_ip) > 20
"""
