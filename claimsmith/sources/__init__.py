"""Table schemas, scans and writes."""

from claimsmith.sources import schemas
from claimsmith.sources.sinks import append, read_if_exists, read_table, write_snapshot, write_state
from claimsmith.sources.tables import Tables, load, table_path

__all__ = ["schemas", "Tables", "load", "table_path", "write_snapshot", "read_table",
           "read_if_exists", "append", "write_state"]
