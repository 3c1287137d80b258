"""Structured Streaming jobs that incrementally update stored tables without dropping late data."""

from millwright.streaming.compressors import (
    CompressorIngest,
    CompressorWindows,
    IncidentMatches,
    LowPressureAlarms,
)
from millwright.streaming.history import SourceSummary
from millwright.streaming.pumps import PumpFileIngest, PumpStatus
from millwright.streaming.trucks import TruckSnapshot

STREAM_JOBS = {
    "compressor-readings": CompressorIngest,
    "compressor-windows": CompressorWindows,
    "low-pressure-alarms": LowPressureAlarms,
    "incident-matches": IncidentMatches,
    "pump-files": PumpFileIngest,
    "pump-status": PumpStatus,
    "truck-snapshot": TruckSnapshot,
    "source-summary": SourceSummary,
}
