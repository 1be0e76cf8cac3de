"""Column-level helpers built only from Spark's built-in functions."""

from fluxline.functions.numeric import (
    number_or_null,
    rounded_mean,
    round_half_away,
)
from fluxline.functions.json import field, is_json_object, number_as_sent, parse_object, text_or_null
from fluxline.functions.time import epoch_seconds, epoch_to_second

__all__ = [
    "epoch_seconds",
    "epoch_to_second",
    "field",
    "number_as_sent",
    "number_or_null",
    "is_json_object",
    "parse_object",
    "rounded_mean",
    "round_half_away",
    "text_or_null",
]
