"""Column expressions shared by the operators. All are built-in Spark expressions."""

from neurolap.functions.numeric import fatigue_ratio, round_half_even
from neurolap.functions.signal import consistency_label, is_signal_valid, signal_status
from neurolap.functions.json import is_json_object

__all__ = [
    "consistency_label",
    "fatigue_ratio",
    "is_json_object",
    "is_signal_valid",
    "round_half_even",
    "signal_status",
]
