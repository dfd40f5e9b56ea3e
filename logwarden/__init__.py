"""Traffic, security and telemetry analytics for a web service, on Apache Spark."""

from logwarden.session import build_session, configure

__all__ = ["build_session", "configure"]
