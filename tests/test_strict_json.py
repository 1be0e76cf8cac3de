"""What counts as a JSON object, as text and as a number.  All messages here are made up for the test."""

from __future__ import annotations

import json
import math
from fluxline.sources.feed import decode_messages, quarantine_malformed

MESSAGE = json.dumps({
    "metadata": {"timestamp": 1.5, "reactor_id": "U1", "status": "ok"},
    "core": {"neutron_flux_pct": 99.5, "boron_ppm": "many"},
    "primary_loop": {"pressure_mpa": 15.5},
})


def feed_of(spark, values):
    rows = [("t", 0, i, x if isinstance(x, bytes) else x.encode()) for i, x in enumerate(values)]
    feed = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, msg_value binary")
    return feed.selectExpr("*", "timestamp_seconds(0) as broker_ts", "cast('k' as binary) as msg_key")


def test_message_cut_anywhere_is_in_quarantine_only(spark):
    clean = MESSAGE.replace('"many"', "7")
    feed = feed_of(spark, [m[:i] for m in (MESSAGE, clean) for i in range(len(m))] + [MESSAGE, clean])
    assert [r.kafka_offset for r in decode_messages(feed).orderBy("kafka_offset").collect()] == [len(MESSAGE) + len(clean), len(MESSAGE) + len(clean) + 1]
    assert quarantine_malformed(feed).count() == len(MESSAGE) + len(clean)


def test_broken_text_is_no_object(spark):
    broken = ["{'metadata': {}}", MESSAGE + " more", MESSAGE.encode().replace(b"ok", b"\xff\xfe"), "[{}]", "null", ""]
    feed = feed_of(spark, [*broken, " {} \n"])
    assert [r.kafka_offset for r in decode_messages(feed).collect()] == [len(broken)]
    assert quarantine_malformed(feed).count() == len(broken)


def test_fields_of_another_type_are_null(spark):
    odd = '{"metadata": {"timestamp": "NaN", "reactor_id": 123, "status": {"a": 1}}, "primary_loop": {"pressure_mpa": %s, "flow_pct": true}}'
    text, number = decode_messages(feed_of(spark, [odd % '"NaN"', odd % "NaN"])).orderBy("kafka_offset").collect()
    for row in (text, number):
        assert (row.ts_epoch, row.reactor_id, row.status, row.flow_pct) == (None,) * 4
    assert text.pressure_mpa is None and math.isnan(number.pressure_mpa)


def test_text_behind_an_object_is_no_object(spark):
    behind = [" garbage}", '{"b": 2}', ', {"b": 2}', ', "b": 2', "]", "], [{}", "}", ","]
    object_ = '{"metadata": {"timestamp": 5}}'
    found = decode_messages(feed_of(spark, [object_ + x for x in behind] + [object_])).collect()
    assert [r.kafka_offset for r in found] == [len(behind)]


def test_numbers_are_looked_up_in_their_own_group(spark):
    values = [
        '{"metadata": {"timestamp": NaN}, "extra": {"timestamp": "x"}}', '{"metadata": {"timestamp": "NaN"}, "extra": {"timestamp": NaN}}',
        '{"metadata": {"timestamp": -1.5}}', '{"metadata": {"timestamp": -0.5}}',
    ]
    nan, text, before, just_before = decode_messages(feed_of(spark, values)).selectExpr("*", "unix_seconds(event_time) AS s").orderBy("kafka_offset").collect()
    assert math.isnan(nan.ts_epoch) and text.ts_epoch is None
    # Fractions are cut off, also before 1970.
    assert (before.s, just_before.s) == (-1, 0)
