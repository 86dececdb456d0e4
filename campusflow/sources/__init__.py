"""Sources and sinks: declared-schema scans, landed files and idempotent writes."""

from campusflow.sources.tables import TableSource

__all__ = ["TableSource"]
