"""Column expressions shared by the operators: strict parsing, text forms, time columns."""

from gaugeflow.functions.parsing import parse_reading_line, strict_integer
from gaugeflow.functions.text import is_topic_name, split_on_space, water_sensor_text
from gaugeflow.functions.timecols import epoch_micros, window_start_ms

__all__ = [
    "epoch_micros",
    "is_topic_name",
    "parse_reading_line",
    "split_on_space",
    "strict_integer",
    "water_sensor_text",
    "window_start_ms",
]
