"""Per-unit state carried across micro-batches for the controller and the trend analyser.

Streams allow no ``lag`` and one grouped state function per query, so each
analysis keeps its short history (the last readings), flags and clocks in
group state keyed by unit.  Within a micro-batch a unit's rows are sorted by
arrival order before they are folded, so results do not depend on how the
stream is split into batches.  The fold itself is a small per-row Python
helper over at most one unit's rows of one micro-batch.
"""

from __future__ import annotations

import math
from dataclasses import asdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

from fluxline.config import SafetyPolicy, TrendLimits
from fluxline.session import ship_library
from fluxline.sources.feed import ARRIVAL_ORDER

CONTROLLER_STATE = "ts array<double>, p array<double>, t array<double>, rows bigint, state string"
CONTROLLER_OUTPUT = (
    "reactor_id string, kafka_partition int, kafka_offset bigint, ts_epoch double, "
    "previous string, state string, reason string"
)

TREND_STATE = (
    "ts array<double>, p array<double>, t array<double>, p_in boolean, t_in boolean, "
    "clocks array<double>"
)
TREND_OUTPUT = (
    "reactor_id string, kafka_partition int, kafka_offset bigint, ts_epoch double, signal string, "
    "kind string, value double, slope double, limit_value double, eta_s double, breaches array<string>"
)
# Throttle channels of the trend analyser, in the order kept in state.
CHANNELS = ("BREACH", "PRESS_WARN", "TEMP_WARN", "PRESS_OK", "TEMP_OK")


def controller_state_fn(policy: SafetyPolicy = SafetyPolicy()):
    """Grouped-state function running the protective controller for one unit."""
    cfg = asdict(policy)

    def step(key, batches, state):
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(ARRIVAL_ORDER, kind="mergesort")
        if state.exists:
            ts, ps, tt, rows, current = state.get
            ts, ps, tt = list(ts), list(ps), list(tt)
        else:
            ts, ps, tt, rows, current = [], [], [], 0, "NONE"
        out = []
        keep = cfg["window_rows"] - 1
        for r in pdf.itertuples(index=False):
            rows += 1
            ts.append(float(r.ts_epoch))
            ps.append(float(r.pressure_mpa))
            tt.append(float(r.temp_hot_c))
            full = len(ts) > keep
            slope = 0.0
            if full:
                dt = ts[-1] - ts[-1 - keep]
                if dt >= cfg["min_dt_s"]:
                    slope = (ps[-1] - ps[-1 - keep]) / dt
            ts, ps, tt = ts[-keep:], ps[-keep:], tt[-keep:]
            if rows <= cfg["warmup_rows"]:
                continue
            p, t, f, x, rad = r.pressure_mpa, r.temp_hot_c, r.flow_pct, r.neutron_flux_pct, r.radiation_usvh
            new, reason = current, None
            if f < cfg["scram_flow_below"] or t > cfg["scram_temp_above"]:
                new, reason = "SCRAM", f"flow {f:.2f}% or hot leg {t:.2f} C out of bounds"
            elif (p > cfg["dump_pressure_above"] or slope > cfg["dump_slope_above"]) and rad < cfg["dump_radiation_below"]:
                new, reason = "STEAM_DUMP", f"pressure {p:.3f} MPa rising at {slope:+.4f} MPa/s, radiation {rad:.4f}"
            elif (slope <= cfg["boron_slope_at_most"] and rad >= cfg["boron_radiation_at_least"]) or p < cfg["boron_pressure_below"]:
                new, reason = "EMERGENCY_BORON", f"pressure {p:.3f} MPa falling at {slope:+.4f} MPa/s, radiation {rad:.4f}"
            elif current == "STEAM_DUMP" and p <= cfg["dump_release_pressure_at_most"]:
                new, reason = "NONE", f"pressure back to {p:.3f} MPa"
            elif current == "EMERGENCY_BORON" and x <= cfg["boron_release_flux_at_most"]:
                new, reason = "NONE", f"flux back to {x:.3f} %"
            if new != current:
                out.append((key[0], int(r.kafka_partition), int(r.kafka_offset), float(r.ts_epoch), current, new, reason))
                current = new
        state.update((ts, ps, tt, rows, current))
        yield pd.DataFrame(
            out, columns=["reactor_id", "kafka_partition", "kafka_offset", "ts_epoch", "previous", "state", "reason"]
        )

    return step


def run_controller(readings: DataFrame, policy: SafetyPolicy = SafetyPolicy()) -> DataFrame:
    """Streaming controller: one row per change of the active action, per unit."""
    ship_library()
    return readings.groupBy("reactor_id").applyInPandasWithState(
        controller_state_fn(policy), CONTROLLER_OUTPUT, CONTROLLER_STATE, "append", GroupStateTimeout.NoTimeout
    )


def trend_state_fn(lim: TrendLimits = TrendLimits()):
    """Grouped-state function running the whole trend analyser for one unit."""
    cfg = asdict(lim)
    interval = {
        "BREACH": cfg["breach_interval_s"],
        "PRESS_WARN": cfg["forecast_interval_s"],
        "TEMP_WARN": cfg["forecast_interval_s"],
        "PRESS_OK": cfg["recovery_interval_s"],
        "TEMP_OK": cfg["recovery_interval_s"],
    }

    def grade(eta, rapid, creeping):
        if 0 < eta < cfg["rapid_horizon_s"] and rapid:
            return "RAPID"
        if 0 < eta < cfg["creeping_horizon_s"] and creeping:
            return "CREEPING"
        return None

    def step(key, batches, state):
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(ARRIVAL_ORDER, kind="mergesort")
        if state.exists:
            ts, ps, tt, p_in, t_in, clocks = state.get
            ts, ps, tt, clocks = list(ts), list(ps), list(tt), list(clocks)
        else:
            ts, ps, tt, p_in, t_in, clocks = [], [], [], False, False, [math.nan] * len(CHANNELS)
        out = []
        keep = cfg["window_rows"] - 1

        def fire(channel, now):
            i = CHANNELS.index(channel)
            last = clocks[i]
            if math.isnan(last) or now - last >= interval[channel]:
                clocks[i] = now
                return True
            return False

        for r in pdf.itertuples(index=False):
            now, p, t = float(r.ts_epoch), float(r.pressure_mpa), float(r.temp_hot_c)
            ident = (key[0], int(r.kafka_partition), int(r.kafka_offset), now)
            ts.append(now)
            ps.append(p)
            tt.append(t)
            full = len(ts) > keep
            dt = ts[-1] - ts[-1 - keep] if full else None
            sp = (ps[-1] - ps[-1 - keep]) / dt if full and dt > 0 else None
            st = (tt[-1] - tt[-1 - keep]) / dt if full and dt > 0 else None
            ts, ps, tt = ts[-keep:], ps[-keep:], tt[-keep:]
            hit = []
            if p <= cfg["pressure_low"]:
                hit.append("PRESSURE_LOW")
            if p >= cfg["pressure_high"]:
                hit.append("PRESSURE_HIGH")
            if t >= cfg["temp_high"]:
                hit.append("TEMP_HIGH")
            if hit:
                if fire("BREACH", now):
                    out.append((*ident, "any", "BREACH", None, None, None, None, hit))
                continue
            if sp is None or st is None:
                continue
            dev = p - cfg["pressure_setpoint"]
            inside = abs(dev) <= cfg["pressure_zone"]
            if inside and not p_in:
                out.append((*ident, "pressure", "ZONE_ENTERED", p, None, None, None, None))
            p_in = inside
            if not inside:
                m, rb = cfg["pressure_moving_slope"], cfg["pressure_rebound_slope"]
                if (dev > 0 and sp > m) or (dev < 0 and sp < -m):
                    limit = cfg["pressure_low"] if sp < 0 else cfg["pressure_high"]
                    eta = (limit - p) / sp
                    rs, cs = cfg["pressure_rapid_slope"], cfg["pressure_creeping_slope"]
                    kind = grade(eta, sp <= -rs or sp >= rs, (-rs < sp <= -cs) or (cs <= sp < rs))
                    if kind and fire("PRESS_WARN", now):
                        out.append((*ident, "pressure", kind, p, sp, limit, eta, None))
                elif (dev > 0 and sp < -m) or (dev < 0 and sp > rb):
                    if fire("PRESS_OK", now):
                        out.append((*ident, "pressure", "RECOVERING", p, sp, None, None, None))
            dev = t - cfg["temp_setpoint"]
            inside = abs(dev) <= cfg["temp_zone"]
            if inside and not t_in:
                out.append((*ident, "temperature", "ZONE_ENTERED", t, None, None, None, None))
            t_in = inside
            if not inside:
                m, fall = cfg["temp_moving_slope"], cfg["temp_falling_slope"]
                if (dev > 0 and st > m) or (dev < 0 and st < -fall):
                    if st > 0:
                        limit = cfg["temp_high"]
                        eta = (limit - t) / st
                        rs, cs = cfg["temp_rapid_slope"], cfg["temp_creeping_slope"]
                        kind = grade(eta, st >= rs, cs <= st < rs)
                        if kind and fire("TEMP_WARN", now):
                            out.append((*ident, "temperature", kind, t, st, limit, eta, None))
                elif (dev > 0 and st < -m) or (dev < 0 and st > m):
                    if fire("TEMP_OK", now):
                        out.append((*ident, "temperature", "RECOVERING", t, st, None, None, None))
        state.update((ts, ps, tt, p_in, t_in, clocks))
        yield pd.DataFrame(
            out,
            columns=[
                "reactor_id", "kafka_partition", "kafka_offset", "ts_epoch", "signal", "kind", "value",
                "slope", "limit_value", "eta_s", "breaches",
            ],
        )

    return step


def run_trend(readings: DataFrame, lim: TrendLimits = TrendLimits()) -> DataFrame:
    """Streaming trend analyser: throttled breach, forecast, recovery and zone-entry alerts."""
    ship_library()
    return readings.groupBy("reactor_id").applyInPandasWithState(
        trend_state_fn(lim), TREND_OUTPUT, TREND_STATE, "append", GroupStateTimeout.NoTimeout
    )
