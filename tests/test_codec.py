"""Encoding readings and decoding them again gives the rounded readings back."""

from __future__ import annotations

from pyspark.sql import functions as F

from fluxline.config import PUBLISH_PLACES
from fluxline.sources import feed as fd
from fluxline.sources.encode import encode_readings


def test_round_trip(spark, small_tables):
    decoded = fd.decode_messages(fd.read_feed(spark, small_tables)).filter(F.col("reactor_id").isNotNull())
    encoded = encode_readings(decoded)
    as_feed = encoded.select(
        "kafka_partition", "kafka_offset", F.lit("t").alias("topic"),
        F.col("msg_value").cast("binary").alias("msg_value"), F.current_timestamp().alias("broker_ts"),
    )
    again = fd.decode_messages(as_feed)
    expected = decoded.select(
        "kafka_partition", "kafka_offset", "reactor_id", "ts_epoch", "boron_ppm",
        *[F.when(~F.isnan(m), F.bround(m, p)).alias(m) for m, p in PUBLISH_PLACES.items()],
    )
    got = again.select("kafka_partition", "kafka_offset", "reactor_id", "ts_epoch", "boron_ppm", *PUBLISH_PLACES)
    diff = expected.exceptAll(got).filter(~F.isnan(F.coalesce("ts_epoch", F.lit(0.0))))
    assert diff.count() == 0


def test_malformed_values_are_quarantined(spark):
    # Made-up topic rows: one good object and the usual kinds of bad value.
    values = ['{"metadata": {"timestamp": 1.5, "reactor_id": "U"}}', "{}", "", "null", "[1]", "not json", '{"a": 1', None]
    rows = [(i, 0, "t", None if v is None else v.encode()) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "kafka_offset long, kafka_partition int, topic string, msg_value binary")
    df = df.withColumn("broker_ts", F.current_timestamp()).withColumn("msg_key", F.lit(b"U"))
    good = {r.kafka_offset for r in fd.decode_messages(df).collect()}
    bad = {r.kafka_offset for r in fd.quarantine_malformed(df).collect()}
    assert good == {0, 1}
    assert bad == {2, 3, 4, 5, 6, 7}
