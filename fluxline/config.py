"""Thresholds, setpoints and intervals used by the monitoring operators.

The values are the plant's operating rules.  They are grouped in frozen
dataclasses so that callers can override any of them per call while the
defaults stay in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Risk levels and the highest score each level admits (CRITICAL is above 70).
RISK_LEVELS = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
RISK_LEVEL_CEILINGS = (20, 40, 70)
ALERT_LEVELS = ("HIGH", "CRITICAL")

# Protective actions of the safety controller, and the command enumerations.
SAFETY_STATES = ("NONE", "STEAM_DUMP", "EMERGENCY_BORON", "SCRAM")
FAULT_MODES = ("NONE", "LEAK", "PUMP_FAIL", "TURBINE_TRIP", "TOTAL_BLACKOUT")


@dataclass(frozen=True)
class TrendLimits:
    """Setpoints, stable zones, hard limits and alert rules of the trend analyser."""

    # Setpoints and the half-width of the stable zone around them.
    pressure_setpoint: float = 15.07
    pressure_zone: float = 0.05
    temp_setpoint: float = 305.40
    temp_zone: float = 0.5
    # Hard limits; reaching one (inclusive) is a breach.
    pressure_low: float = 13.0
    pressure_high: float = 17.0
    temp_high: float = 320.0
    # Readings spanned by the end-to-end slope.
    window_rows: int = 5
    # Minimum spacing of emitted alerts per channel, in event-time seconds.
    breach_interval_s: float = 3.0
    forecast_interval_s: float = 5.0
    recovery_interval_s: float = 10.0
    # Forecast horizons: RAPID below the first, CREEPING below the second.
    rapid_horizon_s: float = 30.0
    creeping_horizon_s: float = 90.0
    # Pressure slope thresholds (MPa/s).
    pressure_rapid_slope: float = 0.05
    pressure_creeping_slope: float = 0.01
    pressure_moving_slope: float = 0.001
    pressure_rebound_slope: float = 0.1
    # Temperature slope thresholds (degC/s).
    temp_rapid_slope: float = 0.4
    temp_creeping_slope: float = 0.05
    temp_moving_slope: float = 0.005
    temp_falling_slope: float = 0.1


@dataclass(frozen=True)
class SafetyPolicy:
    """Trigger and release conditions of the four-state protective controller."""

    warmup_rows: int = 15
    window_rows: int = 5
    min_dt_s: float = 2.0
    # SCRAM
    scram_flow_below: float = 40.0
    scram_temp_above: float = 340.0
    # STEAM_DUMP
    dump_pressure_above: float = 15.5
    dump_slope_above: float = 0.06
    dump_radiation_below: float = 0.13
    # EMERGENCY_BORON
    boron_slope_at_most: float = -0.02
    boron_radiation_at_least: float = 0.13
    boron_pressure_below: float = 13.0
    # Releases back to NONE
    dump_release_pressure_at_most: float = 14.8
    boron_release_flux_at_most: float = 20.0


@dataclass(frozen=True)
class InitialSettings:
    """Commanded settings of a unit before its first command."""

    rods_out: float = 55.0
    boron: float = 700.0
    fault: str = "NONE"
    safety_system: str = "NONE"


@dataclass(frozen=True)
class WindowSpec:
    """Event-time window aggregation of readings."""

    duration: str = "30 seconds"
    lateness: str = "5 seconds"
    # Decimal places of each rounded aggregate.
    places: dict = field(
        default_factory=lambda: {
            "avg_flux": 2,
            "avg_pressure": 3,
            "max_pressure": 3,
            "min_pressure": 3,
            "avg_temp_hot": 2,
            "max_temp_hot": 2,
            "avg_radiation": 4,
            "max_radiation": 4,
            "avg_power_mwe": 2,
        }
    )


# Decimal places the producer rounds each measure to when it publishes a reading.
PUBLISH_PLACES = {
    "neutron_flux_pct": 3,
    "control_rods_out_pct": 2,
    "temp_hot_c": 2,
    "temp_cold_c": 2,
    "pressure_mpa": 3,
    "flow_pct": 2,
    "steam_pressure_mpa": 2,
    "steam_temp_c": 2,
    "feedwater_flow_kgs": 2,
    "turbine_rpm": 2,
    "power_mwe": 2,
    "grid_freq_hz": 3,
    "containment_press_mpa": 4,
    "radiation_usvh": 4,
    "ambient_temp_c": 1,
}

# Lateness allowance (seconds) used by the arrival-delay reports.
LATENESS_ALLOWANCE_S = 5.0
# Silence (seconds of event time) that counts as a reporting gap.
GAP_THRESHOLD_S = 10.0
