"""Structured Streaming jobs. Each can process the available data and exit, or run continuously."""

from hangarcast.streaming.answers import RequestScorer, stream_request_scoring
from hangarcast.streaming.daily_means import (
    ClosedDays,
    FlightFileWatcher,
    stream_closed_days,
    stream_sensor_files,
)
from hangarcast.streaming.job import StreamJob, run_together
from hangarcast.streaming.matrix import LiveMatrix, stream_labelled_matrix
from hangarcast.streaming.retraining import (
    ChampionScorer,
    Retrainer,
    RetrainingPolicy,
    stream_retraining,
)
from hangarcast.streaming.risk_board import RiskBoard, stream_aircraft_risk
from hangarcast.streaming.sessions import FlightSessions, stream_flight_sessions

__all__ = [
    "ChampionScorer",
    "ClosedDays",
    "FlightFileWatcher",
    "FlightSessions",
    "LiveMatrix",
    "RequestScorer",
    "Retrainer",
    "RetrainingPolicy",
    "RiskBoard",
    "StreamJob",
    "run_together",
    "stream_aircraft_risk",
    "stream_closed_days",
    "stream_flight_sessions",
    "stream_labelled_matrix",
    "stream_request_scoring",
    "stream_retraining",
    "stream_sensor_files",
]
