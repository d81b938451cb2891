"""Structured Streaming jobs that incrementally update stored tables.

No job drops late data, and each produces the same final table regardless of input order, batch
boundaries or restarts.
"""

from soilbreath.streaming.feed import (
    ConcentrationWindows,
    MeasuringSessions,
    StandardizedReadings,
)
from soilbreath.streaming.job import StreamJob
from soilbreath.streaming.logs import FinishedLogs, GrowingLogs
from soilbreath.streaming.schedule import LiveSlotStatistics, RunStatusBoard

__all__ = [
    "ConcentrationWindows",
    "FinishedLogs",
    "GrowingLogs",
    "LiveSlotStatistics",
    "MeasuringSessions",
    "RunStatusBoard",
    "StandardizedReadings",
    "StreamJob",
]
