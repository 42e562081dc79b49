"""Sources and sinks: declared schemas, raw scans, tables, CSV and checkpoints."""

from omspark.sources.raw import RawTables, source_scan
from omspark.sources.schemas import SCHEMAS

__all__ = ["RawTables", "SCHEMAS", "source_scan"]
