"""Messages: reports encoded as broker records, and broker records decoded.

A report row becomes one record: ``key`` is a SQL expression rendered as
text and ``value`` is the whole row as a JSON object (null fields left out).
Records go to a :class:`MessageSink`, which is a broker (Spark's Kafka
connector) in production or a folder of Parquet files per topic when no
broker is configured.  Both receive the same ``key, value`` frame, so the
encoding is identical either way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of a record as a broker delivers it.
BROKER_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Keep microseconds when timestamps are written into JSON.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def encode_json(df: DataFrame, key: str | Column) -> DataFrame:
    """``key, value`` records: the key as text, the whole row as JSON.

    ``key`` is a column name or a SQL expression over the row.  The value
    holds every column under its own name, key column included; null fields
    are left out, nested structs become objects and arrays stay arrays.
    """
    key_col = key if isinstance(key, Column) else F.expr(key)
    quoted = [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]
    return df.select(
        key_col.cast("string").alias("key"),
        F.to_json(F.struct(*quoted), JSON_OPTIONS).alias("value"),
    )


def decode_json(
    records: DataFrame,
    schema: T.StructType,
    keep_timestamp: bool = True,
    timestamp_name: str = "timestamp",
) -> DataFrame:
    """Decode each record's UTF-8 JSON ``value`` with ``schema`` and flatten it.

    A missing or JSON-null field is null, undeclared fields are dropped, and
    text that is not a JSON object gives nulls in every field.  The record's
    broker timestamp is kept; if the payload has a field of the same name the
    broker's column is called ``record_timestamp``.
    """
    parsed = F.from_json(F.col("value").cast("string"), schema, {"mode": "PERMISSIVE"})
    out = records.select(parsed.alias("__data"), F.col("timestamp").alias("__ts"))
    fields = [F.col("__data").getField(f.name).alias(f.name) for f in schema.fields]
    if keep_timestamp:
        ts_name = "record_timestamp" if timestamp_name in schema.fieldNames() else timestamp_name
        fields.append(F.col("__ts").alias(ts_name))
    return out.select(*fields)


@dataclass
class MessageSink:
    """Where published records go.

    ``fmt="kafka"`` writes to a broker with ``options`` such as
    ``kafka.bootstrap.servers``; any file format writes one folder per topic
    under ``root``, appending, with ``key, value, topic`` columns.
    """

    fmt: str = "parquet"
    root: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def publish(self, records: DataFrame, topic: str) -> None:
        """Send ``key, value`` records to ``topic`` in one batch write."""
        if self.fmt == "kafka":
            records.select("key", "value").write.format("kafka").options(**self.options).option(
                "topic", topic
            ).save()
            return
        if self.root is None:
            raise ValueError("a file message sink needs a root folder")
        records.select("key", "value", F.lit(topic).alias("topic")).write.mode("append").format(self.fmt).options(
            **self.options
        ).save(f"{self.root}/{topic}")

    def read(self, spark: SparkSession, topic: str) -> DataFrame:
        """Read back what was published to ``topic`` (file sinks only)."""
        return spark.read.format(self.fmt).load(f"{self.root}/{topic}")


def publish_json(df: DataFrame, sink: MessageSink, topic: str, key: str | Column) -> DataFrame:
    """Encode ``df`` as JSON records keyed by ``key`` and publish them.

    Returns the encoded records.
    """
    records = encode_json(df, key)
    sink.publish(records, topic)
    return records
