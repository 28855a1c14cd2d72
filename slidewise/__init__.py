"""slidewise: sliding-window analytics for numeric time series on Spark.

The core is :func:`weighted_moving_average` (and :func:`weighted_average`
beneath it), a weighted moving average over epoch-aligned sliding
event-time windows for tables, optionally with the late-data rule, and
:func:`start_window_stream` for Structured Streaming with the exact
late-data rule.  Around it: conforming landed readings, the binary topic
record codec, JSON-line landing, the emitter registry, repeatable noise and
random-walk columns, text/console/table sinks and topic publishing.
"""

from slidewise.functions.noise import gaussian, standard_normal
from slidewise.functions.payload import decode_reading, encode_reading
from slidewise.operators.late import late_window_stats, windows_dropped, with_prior_max
from slidewise.operators.moving import weighted_moving_average
from slidewise.operators.ordered import with_order_stats
from slidewise.operators.windows import (DECAY, SHIPPED_DECAY, UNIT, Weight, pane_stats, weighted_average,
                                         window_positions)
from slidewise.session import build_session
from slidewise.streaming.windowed import ClosedWindowWriter, WindowSpec, start_window_stream

__all__ = [
    "DECAY", "SHIPPED_DECAY", "UNIT", "Weight", "weighted_moving_average", "weighted_average", "window_positions",
    "pane_stats",
    "with_order_stats", "with_prior_max", "windows_dropped", "late_window_stats",
    "encode_reading", "decode_reading", "gaussian", "standard_normal",
    "WindowSpec", "ClosedWindowWriter", "start_window_stream", "build_session",
]
