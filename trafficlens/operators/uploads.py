"""The scoring route as table operators: bearer keys, request checks, key lookup,
reply envelopes, and the packets carried inside upload bodies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from trafficlens.functions import jsonfn
from trafficlens.schema import PACKET_FIELD_TYPES, PACKET_FIELDS

UPLOAD_STATUSES = ["accepted", "bad_content_type", "missing_bearer", "invalid_key",
                   "malformed_body", "empty_body"]
OUTCOMES = ["model_ok", "model_status", "connect_failure", "internal_error"]
JSON_CONTENT_TYPE = "application/json"


def bearer_key(header: Column) -> Column:
    """Second single-space-separated field of an ``Authorization`` header that starts
    with the case-sensitive ``Bearer `` prefix ('' if absent); null otherwise. A
    doubled space therefore gives ''."""
    second = F.try_element_at(F.split(header, " ", -1), F.lit(2))
    return F.when(header.startswith("Bearer "), F.coalesce(second, F.lit("")))


def key_owners(accounts: DataFrame) -> DataFrame:
    """One row per API key: the account a key lookup returns (smallest user_row_id)."""
    first = F.min_by(F.struct("user_row_id", "email"), F.col("user_row_id"))
    return (accounts.where(F.col("api").isNotNull())
            .groupBy("api").agg(first.alias("_o"))
            .select(F.col("api").alias("_api"), F.col("_o.user_row_id").alias("user_row_id"),
                    F.col("_o.email").alias("email")))


def validate_uploads(uploads: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per request_id, checked as in :func:`check_uploads`."""
    return check_uploads(uploads.dropDuplicates(["request_id"]), accounts)


def check_uploads(uploads: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``api_key``, ``status`` and the attributed account
    (``user_row_id``, ``email``). Checks in order: content type, bearer header, key,
    body JSON, body emptiness."""
    reqs = uploads.withColumn("api_key", bearer_key(F.col("auth_header")))
    owners = key_owners(accounts)
    j = reqs.join(owners, reqs["api_key"] == owners["_api"], "left")
    body = F.col("body")
    status = (F.when(~F.coalesce(F.col("content_type") == JSON_CONTENT_TYPE, F.lit(False)),
                     "bad_content_type")
              .when(F.col("api_key").isNull(), "missing_bearer")
              .when(F.col("_api").isNull(), "invalid_key")
              .when(jsonfn.as_document(body, "file").isNull(), "malformed_body")
              .when(jsonfn.is_falsy_text(body), "empty_body")
              .otherwise("accepted"))
    known = F.col("_api").isNotNull() & (F.col("api_key") != "")
    return j.select("*", status.alias("status"),
                    F.when(known, F.col("user_row_id")).alias("_uid"),
                    F.when(known, F.col("email")).alias("_email")) \
        .drop("_api", "user_row_id", "email") \
        .withColumnRenamed("_uid", "user_row_id").withColumnRenamed("_email", "email")


def envelope(replies: DataFrame) -> DataFrame:
    """Add ``outcome``, ``http_status`` and ``output``, the JSON value stored as the
    account's result for a model reply."""
    code = F.col("status_code")
    replies = jsonfn.with_parsed(replies, "reply_body", "_reply")
    ok_json = F.col("_reply").isNotNull()

    def err(message):
        return F.to_json(F.struct(message.alias("error")))

    outcome = (F.when((code == 200) & ok_json, "model_ok")
               .when(code == 200, "internal_error")
               .when(code.isNotNull(), "model_status")
               .when(F.col("failure").isin("connect", "timeout"), "connect_failure")
               .otherwise("internal_error"))
    output = (F.when((code == 200) & ok_json, F.col("reply_body"))
              .when(code == 200, err(F.lit("Internal server error: reply is not valid JSON")))
              .when(code.isNotNull(), F.to_json(F.struct(
                  F.concat(F.lit("Model service returned "), code.cast("string")).alias("error"),
                  F.coalesce(F.col("reply_body"), F.lit("")).alias("raw_response"))))
              .when(F.col("failure").isin("connect", "timeout"),
                    err(F.concat(F.lit("Failed to connect to model service: "),
                                 F.coalesce(F.col("detail"), F.lit("")))))
              .otherwise(err(F.lit("Internal server error: no reply"))))
    status = (F.when(F.col("_o") == "model_ok", 200).when(F.col("_o") == "model_status", 200)
              .when(F.col("_o") == "connect_failure", 503).otherwise(500))
    return (replies.withColumn("_o", outcome).withColumn("output", output)
            .withColumn("http_status", status.cast("int"))
            .withColumnRenamed("_o", "outcome").drop("_reply"))


def latest_reply(replies: DataFrame) -> DataFrame:
    """The reply that counts for each request: largest replied_us, then reply_id."""
    cols = replies.columns
    best = F.max_by(F.struct(*cols), F.struct("replied_us", "reply_id"))
    return replies.groupBy("request_id").agg(best.alias("_r")).select("_r.*")


def result_log(validated: DataFrame, replies: DataFrame) -> DataFrame:
    """Writes of the result store: one per accepted request with a reply, keyed by
    the attributed email, at the reply time."""
    acc = validated.where(F.col("status") == "accepted").select("request_id", "email")
    rep = envelope(latest_reply(replies))
    return acc.join(rep, "request_id", "inner").select(
        "request_id", "email", F.col("replied_us").alias("write_us"), "outcome",
        "http_status", "output")


def _typed_field(elem: Column, name: str) -> Column:
    """Typed read of one field of an upload element: strings must be JSON strings,
    numbers JSON integers within the column type's range; anything else is null."""
    x = jsonfn.field(elem, name)
    t = PACKET_FIELD_TYPES[name].simpleString()
    if t == "string":
        return F.when(jsonfn.kind(x) == "string", F.try_variant_get(x, "$", "string"))
    return F.when(jsonfn.is_int(x), F.try_variant_get(x, "$", t))


def payload_packets(uploads: DataFrame) -> DataFrame:
    """Per request: ``file_ok`` (body is an object whose ``file`` is an array),
    ``reject`` (why not) and ``items``, the array of typed ten-field packet structs in
    array order. Non-object elements give all-null structs. Computed per row with
    higher-order functions, so no shuffle is needed."""
    staged = uploads.withColumn("_document", jsonfn.as_document(F.col("body"), "file"))
    file = F.col("_document.d.file")
    reject = (F.when(F.col("body").isNull(), "null_body")
              .when(F.col("_document").isNull(), "malformed_body")
              .when(~F.col("body").rlike(r"^\s*\{"), "not_object")
              .when(file.isNull(), "no_file_array"))
    items = F.transform(file, lambda e: F.struct(*[_typed_field(e, n).alias(n) for n in PACKET_FIELDS]))
    return staged.withColumn("reject", reject).withColumn("items", items).drop("_document")
