"""Which request bodies count as exactly one JSON value."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trafficlens.functions import jsonfn
from trafficlens.operators.uploads import payload_packets
from trafficlens.sources.tables import prepare

VALID = ['{"a":1}\n', '\t[1, 2]\r\n', ' "x" ', "12", "null", "true", '{"a":"}"}', "[]"]
INVALID = ['{"a":1} {"b":2}', '{"a":1}x}', "1 2", '"a" "b"', "[1],[2]", "1,2", "", " ", "{", None, '{"a":1},']


@pytest.mark.parametrize("source", ["rows", "table"])
def test_one_whole_value(spark, source, tmp_path):
    df = spark.createDataFrame([(x, True) for x in VALID] + [(x, False) for x in INVALID], "body string, valid boolean")
    if source == "table":
        df.write.parquet(str(tmp_path / "bodies"))
        df = spark.read.parquet(str(tmp_path / "bodies"))
    wrong = [r.body for r in jsonfn.with_parsed(df, "body", "v").collect() if (r.v is not None) != r.valid]
    assert wrong == []
    document = jsonfn.as_document(F.col("body"), "file").isNotNull()
    assert [r.body for r in df.where(document != F.col("valid")).collect()] == []


def test_elements_of_documents(spark):
    bodies = {'{"file":[{"seq":1},"x",null,{"seq":2,"seq":3}]}': [1, None, None, 3], '{"file":[1],"file":[]}': [],
              '{"file":{"0":1}}': "no_file_array", '{"file":null}': "no_file_array", '[{"file":[1]}]': "not_object",
              '"{}"': "not_object", '{"file":[1]} {}': "malformed_body", '{"x":{"file":[1]}}': "no_file_array"}
    prepare(spark)
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r.body: r.reject or [x["seq"] for x in r["items"]] for r in payload_packets(df).collect()}
    assert got == bodies


def test_a_body_of_150_mb_gives_all_its_packets(spark):
    """Larger than a VARIANT can be. The text is made up inside the engine."""
    element = F.concat(F.lit('{"src_ip":"' + "x" * 1000 + '","seq":'), F.col("id") + 7, F.lit("}"))
    body = F.concat(F.lit('{"file":['), F.concat_ws(",", F.array_repeat(element, 150_000)), F.lit("]}"))
    row = payload_packets(spark.range(1).select(body.alias("body"))).select(
        F.octet_length("body"), "reject", F.size("items"), F.col("items")[149_999]["seq"]).first()
    assert row[0] > 150_000_000 and tuple(row[1:]) == (None, 150_000, 7)
