"""Usage, cost and reliability analytics for coding-assistant telemetry, on Spark."""

from meterlake.session import build_session
from meterlake.tables import Tables, open_tables

__all__ = ["Tables", "build_session", "open_tables"]
