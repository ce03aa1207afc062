"""Decoding of topic messages into typed post rows, with rejects.

A message is valid when its value is UTF-8 text holding a JSON object whose ``text`` is a
JSON string. Each value is parsed once; every field is read by name and kept only if its
JSON type is the declared one (a follower count written as a string becomes null). Invalid messages are not errors: they carry a reason and go to a
rejects output, so a stream never stops on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicpulse.schemas import POST, POST_COLUMNS

MALFORMED = "malformed"
NO_TEXT = "no_text"


def _parse_schema() -> T.StructType:
    """The post fields as parsed: 64-bit counts and ids as longs (a JSON string or float there
    parses as null), strings and entities as variants so that their JSON type can be checked."""
    return T.StructType([T.StructField(f.name, f.dataType if isinstance(f.dataType, T.LongType) else T.VariantType())
                         for f in POST.fields])


def _string(x: Column) -> Column:
    """A variant's value if it is a JSON string, else null."""
    return F.when(F.schema_of_variant(x) == "STRING", F.try_variant_get(x, "$", "string"))


def _hashtag_entities(ent: Column) -> Column:
    tags = F.try_variant_get(ent, "$.hashtags", "array<variant>")
    entries = F.transform(tags, lambda h: F.struct(_string(F.try_variant_get(h, "$.text", "variant")).alias("text")))
    return F.when(F.schema_of_variant(ent).startswith("OBJECT"), F.struct(entries.alias("hashtags")))


def parse_iso_instant(col: Column) -> Column:
    return F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))


def decode_messages(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Messages with their typed post fields and a ``reason`` (null when the message is valid).

    Keeps the message's own columns (``topic``, ``timestamp``...) and adds ``value_text``,
    the value as text with invalid UTF-8 bytes replaced by U+FFFD. Each value is parsed once, as the first
    of a list of two objects: text behind it or a second value makes another list, and so is malformed,
    as are single quotes and NaN. A key may come twice; its last value counts.
    """
    raw = F.col(value_col).cast("string")
    listed = F.from_json(F.concat(F.lit("["), raw, F.lit(",{}]")), T.ArrayType(_parse_schema()),
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    keep = [c for c in messages.columns if c not in POST_COLUMNS]
    own = F.when(F.is_valid_utf8("_raw") & (F.array_size("_listed") == 2), F.get("_listed", F.lit(0)))
    staged = messages.select(*keep, raw.alias("_raw"), listed.alias("_listed")).select(*keep, "_raw", own.alias("_j"))
    fields = []
    for f in POST.fields:
        x = F.col(f"_j.{f.name}")
        if f.name == "entities":
            fields.append(_hashtag_entities(x).alias(f.name))
        elif f.name == "ingest_ts":
            fields.append(parse_iso_instant(_string(x)).alias(f.name))
        elif isinstance(f.dataType, T.LongType):
            fields.append(x.alias(f.name))
        else:
            fields.append(_string(x).alias(f.name))
    text_ok = F.coalesce(F.schema_of_variant(F.col("_j.text")) == "STRING", F.lit(False))
    reason = F.when(F.col("_j").isNull(), F.lit(MALFORMED)).when(~text_ok, F.lit(NO_TEXT))
    return staged.select(*keep, F.make_valid_utf8(F.col("_raw")).alias("value_text"), reason.alias("reason"), *fields)


def valid_posts(decoded: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The valid messages as post rows (in the post column order), plus ``extra`` columns."""
    return decoded.where(F.col("reason").isNull()).select(*(extra or []), *POST_COLUMNS)


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """The invalid messages with their reason: topic, timestamp, value as text, reason."""
    return decoded.where(F.col("reason").isNotNull()) \
        .select("topic", "timestamp", F.col("value_text").alias("value"), "reason")
