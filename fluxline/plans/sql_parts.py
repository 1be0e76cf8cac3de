"""Building blocks of the DuckDB reference SQL that states what several jobs return.

The pieces decode the landed feed with DuckDB's own JSON functions: a
message counts when its value is a JSON object, a measure only when it is a
JSON number (NaN included), and repeated deliveries count once.
"""

from __future__ import annotations


def json_number(doc: str, path: str) -> str:
    """SQL for a JSON number at ``path`` of ``doc`` as DOUBLE; null for any other JSON type."""
    return (
        f"CASE WHEN json_type({doc}, '{path}') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') "
        f"THEN CAST(json_extract({doc}, '{path}') AS DOUBLE) END"
    )


# Where each measure sits in a telemetry message.
MEASURE_PATHS = {
    "neutron_flux_pct": "$.core.neutron_flux_pct",
    "temp_hot_c": "$.primary_loop.temp_hot_c",
    "pressure_mpa": "$.primary_loop.pressure_mpa",
    "flow_pct": "$.primary_loop.flow_pct",
    "power_mwe": "$.output.power_mwe",
    "radiation_usvh": "$.safety.radiation_usvh",
}
SCORED_MEASURES = ["neutron_flux_pct", "pressure_mpa", "temp_hot_c", "flow_pct", "radiation_usvh", "power_mwe"]

# Distinct feed messages whose value is a JSON object, as text ``v``.
FEED_OBJECTS = """
msgs AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, broker_ts, decode(msg_value) AS v
  FROM plant_feed
),
objs AS (
  SELECT * FROM msgs WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END
)"""

FEED_READINGS = FEED_OBJECTS + """,
readings AS (
  SELECT kafka_partition, kafka_offset, broker_ts,
         json_extract_string(v, '$.metadata.reactor_id') AS unit,
         {ts} AS ts_epoch,
         {measures}
  FROM objs
)""".format(
    ts=json_number("v", "$.metadata.timestamp"),
    measures=",\n         ".join(f"{json_number('v', p)} AS {m}" for m, p in MEASURE_PATHS.items()),
)


def scored(source: str, key: list[str]) -> str:
    """CTEs ``fired`` and ``scored`` scoring ``source`` with the rule catalogue ``risk_rules``."""
    k = ", ".join(key)
    on = " AND ".join(f"s.{c} IS NOT DISTINCT FROM f.{c}" for c in key)
    measures = ", ".join(SCORED_MEASURES)
    return f"""
long AS (
  UNPIVOT (SELECT {k}, {measures} FROM {source}) ON {measures} INTO NAME measure VALUE val
),
fired AS (
  SELECT l.{key[0]}, {", ".join("l." + c for c in key[1:]) + ", " if key[1:] else ""}r.rule_id, r.rule_order, r.points
  FROM long l JOIN risk_rules r ON r.measure = l.measure
  WHERE NOT isnan(l.val)
    AND (r.lower_bound IS NULL OR CASE WHEN r.lower_inclusive THEN l.val >= r.lower_bound ELSE l.val > r.lower_bound END)
    AND (r.upper_bound IS NULL OR CASE WHEN r.upper_inclusive THEN l.val <= r.upper_bound ELSE l.val < r.upper_bound END)
),
points AS (
  SELECT s.*, CAST(coalesce((SELECT sum(f.points) FROM fired f WHERE {on}), 0) AS INTEGER) AS score
  FROM {source} s
),
scored AS (
  SELECT *, CASE WHEN score <= 20 THEN 'LOW' WHEN score <= 40 THEN 'MEDIUM'
                 WHEN score <= 70 THEN 'HIGH' ELSE 'CRITICAL' END AS risk_level
  FROM points
)"""


LEVELS = "(VALUES ('LOW', 1), ('MEDIUM', 2), ('HIGH', 3), ('CRITICAL', 4)) AS lv(risk_level, pos)"

# Accepted scoring-service requests with their decoded measures.
SERVICE_REQUESTS = """
req AS (
  SELECT request_id, received_at, body,
         lower(trim(split_part(content_type, ';', 1))) AS media
  FROM score_requests
),
classified AS (
  SELECT *, (media = 'application/json' OR media LIKE '%+json') AS media_ok,
         coalesce(json_valid(body), false) AS valid,
         CASE WHEN json_valid(body) THEN json_type(body) END AS jtype
  FROM req
),
history AS (
  SELECT request_id, received_at,
         {measures}
  FROM classified WHERE media_ok AND valid AND jtype = 'OBJECT'
)""".format(
    measures=",\n         ".join(f"{json_number('body', '$.' + m)} AS {m}" for m in SCORED_MEASURES)
)
