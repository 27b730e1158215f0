"""Declared schemas of the stored tables and of the streams read from them.

Nothing is inferred: readers and streams always pass one of these.
"""

from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

READINGS = StructType(
    [
        StructField("sensor_id", LongType()),
        StructField("ts", TimestampType()),
        StructField("uuid", StringType()),
        StructField("temp", FloatType()),
    ]
)

MESSAGES = StructType(
    [
        StructField("message_id", LongType()),
        StructField("topic", StringType()),
        StructField("arrival_ts", TimestampType()),
        StructField("payload", StringType()),
    ]
)

SOCKET_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("received_ts", TimestampType()),
        StructField("line", StringType()),
    ]
)

SENSORS = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
    ]
)

SENSOR_REGISTRATIONS = StructType(
    [
        StructField("reg_id", LongType()),
        StructField("sensor_id", LongType()),
        StructField("name", StringType()),
        StructField("latitude", DoubleType()),
        StructField("longitude", DoubleType()),
        StructField("registered_ts", TimestampType()),
    ]
)

QUARANTINE = StructType(
    [
        StructField("source", StringType()),
        StructField("source_id", LongType()),
        StructField("payload", StringType()),
        StructField("reason", StringType()),
    ]
)

ARCHIVE = StructType(
    [
        StructField("message_id", LongType()),
        StructField("topic", StringType()),
        StructField("arrival_ts", TimestampType()),
        StructField("doc", StringType()),
    ]
)

ARCHIVE_RUNS = StructType([StructField("run", IntegerType())] + ARCHIVE.fields)

# A day of readings in the micro-batches that landed them, and readings that
# gateways held back while their link was down.
BATCHED_READINGS = StructType(READINGS.fields + [StructField("batch_id", LongType())])
BUFFERED_READINGS = StructType([StructField("seq", LongType())] + READINGS.fields)

TABLES = {
    "readings": READINGS,
    "messages": MESSAGES,
    "socket_lines": SOCKET_LINES,
    "sensors": SENSORS,
    "sensor_registrations": SENSOR_REGISTRATIONS,
    "landed_readings": BATCHED_READINGS,
    "buffered_readings": BUFFERED_READINGS,
}

READING_COLUMNS = [f.name for f in READINGS.fields]

# Landed readings carry their source row as lineage.
LANDED_READINGS = StructType(
    READINGS.fields
    + [StructField("source", StringType()), StructField("source_id", LongType())]
)

# The upsert log: stamped readings with the sequence that ranks them.
UPSERT_LOG = StructType(READINGS.fields + [StructField("seq", LongType())])

LANDED_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("received_ts", TimestampType()),
        StructField("value", StringType()),
    ]
)

ENRICHED_EVENTS = StructType(
    [
        StructField("message_id", LongType()),
        StructField("arrival_ts", TimestampType()),
        StructField("sensor_id", LongType()),
        StructField("temp", FloatType()),
        StructField("event_topic", StringType()),
        StructField("event_ms", LongType()),
        StructField("bucket_ms", LongType()),
        StructField("bucket_end_ms", LongType()),
        StructField("record_key", StringType()),
        StructField("group_key", StringType()),
        StructField("doc", StringType()),
    ]
)

BAND_COUNTS = StructType([StructField("sensor_id", LongType()), StructField("n", LongType())])
SENSOR_STATS = StructType(
    [
        StructField("sensor_id", LongType()),
        StructField("max_temp", FloatType()),
        StructField("min_temp", FloatType()),
        StructField("n", LongType()),
    ]
)
SENSOR_MAXIMA = StructType(
    [StructField("sensor_id", LongType()), StructField("max_temp", FloatType())]
)
MONITOR_REPORT = StructType(BAND_COUNTS.fields + [StructField("total", LongType())])
ROW_COUNT = StructType([StructField("n", LongType())])
