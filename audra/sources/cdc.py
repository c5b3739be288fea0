"""Change-topic messages: parsing, row images and typed decoding.

Messages have the shape a Kafka source returns (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``).  Values are JSON change envelopes
``{"before", "after", "source", "op", "ts_ms"}``, sometimes wrapped as
``{"payload": {...}}``; a tombstone has a NULL value.  Row images encode dates
as days since 1970-01-01 and amounts as base64 of the big-endian two's
complement unscaled value.  Everything here is a column expression, so the
same code serves batch reads and streams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audra.sources.tables import BRONZE_DDL

# Topic suffix of each source table and the bronze table it feeds.
TOPIC_TABLES = {
    "individu": "bronze_person",
    "dossier": "bronze_membership",
    "permis": "bronze_permit",
    "prestation": "bronze_payment",
}
TOPIC_PREFIX = "cdc.src."

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def _json_null_to_null(v: Column) -> Column:
    return F.when(~F.is_variant_null(v), v)


def parse(messages: DataFrame) -> DataFrame:
    """Adds ``_json`` (the value as VARIANT when it is one complete JSON object, else NULL)."""
    text = F.col("value").cast("string")
    # The parser ignores what follows a complete value; inside brackets and inside an object it cannot.
    alone = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull() & F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    is_object = text.rlike(r"^\s*\{") & alone
    return messages.withColumn("_json", F.when(is_object, F.try_parse_json(text)))


def person_in_text() -> Column:
    """The person key that a message's text names, also where the text is cut off behind it; empty without one."""
    return F.regexp_extract(F.col("value").cast("string"), r'"numero_individu"\s*:\s*"([^"]*)', 1)


def unparsable(messages: DataFrame) -> DataFrame:
    """Messages whose non-NULL value is not a complete JSON object (truncated, heartbeats)."""
    return parse(messages).where(F.col("value").isNotNull() & F.col("_json").isNull()).select(
        "topic", "partition", "offset", "timestamp", "value"
    )


def envelope(parsed: DataFrame) -> DataFrame:
    """Adds ``_op``, ``_after``, ``_before`` and ``_source_ts`` from a parsed envelope.

    The row image is ``after``, else ``payload.after``; a JSON null counts as
    absent.  ``_source_ts`` is ``source.ts_ms`` as a timestamp.
    """
    v = F.col("_json")

    def field(path: str, kind: str) -> Column:
        return F.coalesce(F.try_variant_get(v, f"$.{path}", kind), F.try_variant_get(v, f"$.payload.{path}", kind))

    after = F.coalesce(_json_null_to_null(F.try_variant_get(v, "$.after", "variant")), _json_null_to_null(F.try_variant_get(v, "$.payload.after", "variant")))
    before = F.coalesce(
        _json_null_to_null(F.try_variant_get(v, "$.before", "variant")), _json_null_to_null(F.try_variant_get(v, "$.payload.before", "variant"))
    )
    after = F.when(F.schema_of_variant(after).startswith("OBJECT"), after)
    return parsed.select(
        "*",
        field("op", "string").alias("_op"),
        after.alias("_after"),
        before.alias("_before"),
        F.timestamp_millis(field("source.ts_ms", "bigint")).alias("_source_ts"),
    )


def decode_decimal(b64: Column, scale: int = 2, precision: int = 12) -> Column:
    """Base64 big-endian two's-complement unscaled bytes to DECIMAL(precision, scale).

    Values of more than eight bytes fit no such column and give NULL.
    """
    raw = F.try_to_binary(b64, F.lit("base64"))
    raw = F.when(F.octet_length(raw) <= 8, raw)
    hexs = F.hex(raw)
    unsigned = F.conv(hexs, 16, 10).try_cast("decimal(38,0)")
    negative = F.conv(F.substring(hexs, 1, 2), 16, 10).cast("int") >= 128
    offset = F.pow(F.lit(2.0), F.octet_length(raw) * 8).try_cast("decimal(38,0)")
    signed = F.when(negative, unsigned - offset).otherwise(unsigned)
    return (signed * F.lit(10.0 ** -scale).cast(f"decimal({scale + 1},{scale})")).try_cast(f"decimal({precision},{scale})")


def _typed(image: Column, name: str, kind: str) -> Column:
    kind = kind.upper()
    if kind == "DATE":
        return F.date_from_unix_date(F.try_variant_get(image, f"$.{name}", "int"))
    if kind.startswith("DECIMAL"):
        p, s = (int(x) for x in kind[kind.index("(") + 1 : -1].split(","))
        return decode_decimal(F.try_variant_get(image, f"$.{name}", "string"), s, p)
    return F.try_variant_get(image, f"$.{name}", kind.lower())


def image_columns(table: str, image: str = "_after") -> list[Column]:
    """Typed source columns of ``table`` read from a row image; absent fields give NULL."""
    cols = []
    for part in BRONZE_DDL[table].split(", "):
        name, kind = part.split(" ", 1)
        cols.append(_typed(F.col(image), name, kind).alias(name))
    return cols


def topic_of(table: str) -> str:
    suffix = {v: k for k, v in TOPIC_TABLES.items()}[table]
    return TOPIC_PREFIX + suffix


def row_images(messages: DataFrame, table: str) -> DataFrame:
    """Messages of ``table``'s topic that carry a row image, with the typed image columns."""
    env = envelope(parse(messages.where(F.col("topic") == topic_of(table))))
    return env.where(F.col("_after").isNotNull()).select("topic", "partition", "offset", "timestamp", *image_columns(table))


def decode_payment_changes(messages: DataFrame) -> DataFrame:
    """One typed change row per parsable payment message holding an envelope with an op.

    Deletes keep their id (from ``before``) and NULL image columns.
    """
    env = envelope(parse(messages.where(F.col("topic") == topic_of("bronze_payment"))))
    env = env.where(F.col("_json").isNotNull() & F.col("_op").isNotNull())
    cols = image_columns("bronze_payment")
    ident = F.coalesce(F.try_variant_get(F.col("_after"), "$.id", "string"), F.when(F.col("_after").isNull(), F.try_variant_get(F.col("_before"), "$.id", "string")))
    return env.select(
        "partition",
        "offset",
        F.col("_op").alias("op"),
        F.col("_source_ts").alias("source_ts"),
        ident.alias("id"),
        *cols[1:],
    )
