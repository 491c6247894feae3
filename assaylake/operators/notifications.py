"""Parse storage event notifications: JSON messages that each list zero or more new objects.

A message may be redelivered, be truncated, or contain records without a bucket or key. None of these cases
fails the job, and an invalid record does not affect the other records in its message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    format_string,
    from_json,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    sha2,
    to_json,
    when,
)

from assaylake.functions.object_keys import decode_key, in_landing
from assaylake.operators.joins import lookup_join, with_columns_evaluated_once

# Records are parsed individually, so that a schema mismatch in one does not affect the others.
PAYLOAD_SCHEMA = "Records array<variant>"
RECORD_SCHEMA = "s3 struct<bucket: struct<name: string>, object: struct<key: string>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Sentinel record_index for a row that represents a whole message.
WHOLE_MESSAGE_INDEX = -1


def _is_json_object(payload: Column) -> Column:
    """Check that the payload is a single JSON object with no trailing text.

    Spark's parser stops after the first value, so a sentinel is appended to detect trailing text. The sentinel
    is the payload's own hash, which the payload cannot contain.
    """
    sentinel = sha2(payload, 256)
    values = from_json(
        format_string('[%s,"%s"]', payload, sentinel),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    has_no_trailing_text = F.slice(values, 2, 2).eqNullSafe(array(sentinel))
    return payload.rlike(r"\A\s*\{") & has_no_trailing_text


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and count their ``deliveries``. A redelivery is an exact duplicate row."""
    return messages.groupBy("message_id", "sent_at", "payload").agg(
        count("*").alias("deliveries")
    )


def explode_message_records(messages: DataFrame) -> DataFrame:
    """Return one row per element of each message's ``Records``, or a single row if there are none.

    Adds ``well_formed``, ``record_index``, ``bucket`` and the decoded ``object_key``.
    """
    payload = col("payload")
    validated = with_columns_evaluated_once(
        messages, well_formed=_is_json_object(payload)
    )
    records_array = when(
        col("well_formed"),
        from_json(payload, PAYLOAD_SCHEMA, _STRICT_JSON_OPTIONS)["Records"],
    )
    records = validated.select(
        "*", posexplode_outer(records_array).alias("record_index", "record")
    )
    parsed = with_columns_evaluated_once(
        records, s3=from_json(to_json("record"), RECORD_SCHEMA)["s3"]
    )
    return parsed.withColumns(
        {
            "record_index": coalesce("record_index", lit(WHOLE_MESSAGE_INDEX)),
            "bucket": col("s3.bucket.name"),
            "object_key": decode_key(col("s3.object.key")),
        }
    ).drop("record", "s3")


def _has_bucket_and_key() -> Column:
    return isnotnull("bucket") & isnotnull("object_key")


def extract_valid_records(messages: DataFrame) -> DataFrame:
    """Return one row per record that has both a bucket and a key. Also supports streaming DataFrames."""
    return explode_message_records(messages).where(_has_bucket_and_key())


def extract_run_requests(messages: DataFrame) -> DataFrame:
    """Return one run request per distinct message and valid record, flagging the files under ``landing/``."""
    requests = extract_valid_records(deduplicate_messages(messages)).withColumn(
        "in_landing", in_landing(col("object_key"))
    )
    return requests.select(
        "message_id", "record_index", "bucket", "object_key", "in_landing", "deliveries"
    )


def find_dead_letters(messages: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the messages and records that cannot be processed, with the ``reason`` and the raw payload."""
    stored_keys = (
        uploads.select("object_key").distinct().withColumn("stored", lit(True))
    )
    records = lookup_join(
        explode_message_records(deduplicate_messages(messages)),
        stored_keys,
        ["object_key"],
    )
    reason = (
        when(~col("well_formed"), "malformed")
        .when(col("record_index") == WHOLE_MESSAGE_INDEX, "no_records")
        .when(~_has_bucket_and_key(), "incomplete")
        .when(in_landing(col("object_key")) & isnull("stored"), "unknown_object")
    )
    dead_letters = records.withColumn("reason", reason).where(isnotnull("reason"))
    unknown_key = when(col("reason") == "unknown_object", col("object_key")).alias(
        "object_key"
    )
    return dead_letters.select(
        "message_id",
        "record_index",
        "reason",
        unknown_key,
        "deliveries",
        "sent_at",
        "payload",
    )
