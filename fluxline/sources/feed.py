"""The landed telemetry topic: replay removal, decoding and quarantine.

A landed topic table has the columns a topic reader gives (``kafka_offset``,
``kafka_partition``, ``topic``, ``msg_key``, ``msg_value``, ``broker_ts``,
``timestamp_type``).  ``msg_value`` holds one nested JSON reading.  The same
topic message can land more than once; such rows are exact copies and are
identified by (topic, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StructField,
    StructType,
    VariantType,
)

from fluxline.functions.json import field, is_json_object, number_as_sent, parse_object, text_or_null
from fluxline.functions.time import epoch_to_second

# Identity of one topic message.
MESSAGE_ID = ["topic", "kafka_partition", "kafka_offset"]
# Arrival order of messages: broker time, then partition and offset.
ARRIVAL_ORDER = ["broker_ts", "kafka_partition", "kafka_offset"]

# The reading's groups and their fields, in message order.
READING_GROUPS = {
    "metadata": [
        ("timestamp", DoubleType()),
        ("sensor_group", VariantType()),
        ("reactor_id", VariantType()),
        ("status", VariantType()),
    ],
    "core": [
        ("neutron_flux_pct", DoubleType()),
        ("control_rods_out_pct", DoubleType()),
        ("boron_ppm", IntegerType()),
    ],
    "primary_loop": [
        ("temp_hot_c", DoubleType()),
        ("temp_cold_c", DoubleType()),
        ("pressure_mpa", DoubleType()),
        ("flow_pct", DoubleType()),
    ],
    "secondary_loop": [
        ("steam_pressure_mpa", DoubleType()),
        ("steam_temp_c", DoubleType()),
        ("feedwater_flow_kgs", DoubleType()),
        ("turbine_rpm", DoubleType()),
    ],
    "output": [
        ("power_mwe", DoubleType()),
        ("grid_freq_hz", DoubleType()),
    ],
    "safety": [
        ("containment_press_mpa", DoubleType()),
        ("radiation_usvh", DoubleType()),
        ("ambient_temp_c", DoubleType()),
    ],
}

# The sixteen measures, in message order, with the group holding each.
MEASURE_GROUP = {
    name: group
    for group, fields in READING_GROUPS.items()
    if group != "metadata"
    for name, _ in fields
}
MEASURES = list(MEASURE_GROUP)
MEASURE_TYPES = {name: dtype for group, fields in READING_GROUPS.items() for name, dtype in fields}

FLAT_COLUMNS = [
    "kafka_partition",
    "kafka_offset",
    "broker_ts",
    "event_time",
    "ts_epoch",
    "reactor_id",
    "status",
    *MEASURES,
]


def reading_schema(measures: list[str] | None = None, metadata: list[str] | None = None) -> StructType:
    """Nested reading schema, optionally narrowed to some measures and metadata fields.

    Parsing with a narrow schema keeps the decoded rows small; the JSON text
    is still read in full, so object detection is unaffected.
    """
    keep_measures = set(MEASURES if measures is None else measures)
    keep_meta = set(
        ["timestamp", "sensor_group", "reactor_id", "status"] if metadata is None else metadata
    )
    groups = []
    for group, fields in READING_GROUPS.items():
        wanted = keep_meta if group == "metadata" else keep_measures
        chosen = [StructField(n, t) for n, t in fields if n in wanted]
        if chosen:
            groups.append(StructField(group, StructType(chosen)))
    if not groups:
        groups.append(StructField("metadata", StructType([StructField("timestamp", DoubleType())])))
    return StructType(groups)


def read_feed(spark: SparkSession, data_dir: str, table: str = "plant_feed") -> DataFrame:
    """The landed topic table stored as Parquet under ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def dedup_replays(feed: DataFrame) -> DataFrame:
    """One row per topic message: replayed deliveries of (topic, partition, offset) dropped.

    Copies are exact, so any one may stand.  Equal payloads at different
    offsets are different messages and all stay.
    """
    return feed.dropDuplicates(MESSAGE_ID)


def distinct_messages(rows: DataFrame) -> DataFrame:
    """Drop repeated deliveries from rows derived deterministically from the feed.

    The rows must carry the message identity.  Copies of one message decode
    to identical rows, so a plain ``distinct`` is exact; it runs as a hash
    aggregation with map-side pre-deduplication, unlike a keyed
    ``dropDuplicates`` whose string payload forces a sort-based plan.
    """
    return rows.distinct()


def parse_feed(
    feed: DataFrame,
    measures: list[str] | None = None,
    metadata: list[str] | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Decode ``msg_value`` with the fixed schema into flat columns.

    Adds ``is_object`` (the value is a JSON object), ``ts_epoch``,
    ``event_time``, ``reactor_id``, ``status`` and the chosen measures.  Rows
    that are not objects keep null reading columns.  ``keep`` names the feed
    columns carried along (default: identity and broker time).
    """
    schema = reading_schema(measures, metadata)
    parsed = parse_object(F.col("msg_value").cast("string"), schema)
    groups = [f.name for f in schema.fields]
    carried = keep if keep is not None else ["topic", "kafka_partition", "kafka_offset", "broker_ts"]
    # The parse is produced by a generator so that later filters on its
    # fields cannot be pushed below it and re-run the JSON parser.
    raw_value = [] if "msg_value" in carried else ["msg_value"]
    staged = feed.select(*carried, *raw_value, F.inline(F.array(F.struct(parsed.alias("_msg")))))
    meta_fields = {f.name for f in schema["metadata"].dataType.fields} if "metadata" in groups else set()
    cols: list[Column] = [F.col(c) for c in carried]
    text = F.col("msg_value").cast("string")
    cols.append(is_json_object(F.col("_msg"), text).alias("is_object"))
    if "timestamp" in meta_fields:
        ts = number_as_sent(F.col("_msg"), text, "metadata.timestamp")
        cols += [ts.alias("ts_epoch"), epoch_to_second(ts).alias("event_time")]
    for name in ("reactor_id", "status", "sensor_group"):
        if name in meta_fields:
            cols.append(text_or_null(field(F.col("_msg"), f"metadata.{name}")).alias(name))
    wanted = MEASURES if measures is None else [m for m in MEASURES if m in set(measures)]
    for m in wanted:
        path = f"{MEASURE_GROUP[m]}.{m}"
        read = field(F.col("_msg"), path) if MEASURE_TYPES[m] == IntegerType() else number_as_sent(F.col("_msg"), text, path)
        cols.append(read.alias(m))
    return staged.select(*cols)


def decode_messages(feed: DataFrame) -> DataFrame:
    """Flat typed readings: one row per distinct message whose value is a JSON object.

    Fields absent, null or of the wrong JSON type are null; NaN stays NaN;
    ``reactor_id`` and ``status`` are the text as sent.  Parsing uses the
    fixed schema only; nothing is inferred.
    """
    parsed = parse_feed(feed, metadata=["timestamp", "reactor_id", "status"])
    readable = parsed.filter("is_object").select("topic", *FLAT_COLUMNS)
    return distinct_messages(readable).select(*FLAT_COLUMNS)


def quarantine_malformed(feed: DataFrame) -> DataFrame:
    """Messages whose value is null, empty, not JSON, or JSON but not an object.

    Together with :func:`decode_messages` every distinct message appears once.
    Key and value are returned as UTF-8 text for inspection.
    """
    parsed = parse_feed(
        feed,
        measures=[],
        metadata=[],
        keep=["topic", "kafka_partition", "kafka_offset", "broker_ts", "msg_key", "msg_value"],
    )
    bad = parsed.filter(~F.col("is_object")).select(
        "topic",
        "kafka_partition",
        "kafka_offset",
        "broker_ts",
        F.col("msg_key").cast("string").alias("msg_key"),
        F.col("msg_value").cast("string").alias("raw_value"),
    )
    return distinct_messages(bad).drop("topic")


def feed_readings(
    feed: DataFrame,
    measures: list[str],
    metadata: list[str] | None = None,
    require: list[str] | None = None,
    numeric: list[str] | None = None,
) -> DataFrame:
    """Distinct readable messages narrowed to what a job needs.

    ``require`` columns must be non-null; ``numeric`` columns must also be
    non-NaN.  Output: message identity, broker_ts and the decoded columns.
    """
    meta = metadata if metadata is not None else ["timestamp", "reactor_id"]
    parsed = parse_feed(feed, measures=measures, metadata=meta).filter("is_object")
    cond = F.lit(True)
    for c in require or []:
        cond = cond & F.col(c).isNotNull()
    for c in numeric or []:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    cols = [c for c in parsed.columns if c != "is_object"]
    return distinct_messages(parsed.filter(cond).select(*cols))
