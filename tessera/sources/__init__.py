"""Table sources and sinks: Parquet tables, text formats, file streams."""

from tessera.sources.tables import SCHEMAS, load

__all__ = ["SCHEMAS", "load"]
