"""Table schemas, checked readers, and sinks (append-only logs, versioned tables)."""

from ledgerlens.sources.schemas import TABLE_SCHEMAS
from ledgerlens.sources.sinks import append_partitioned, publish, read_published
from ledgerlens.sources.tables import SchemaMismatchError, load, read_table, table_path
from ledgerlens.sources.workspace import fresh_dir, materialize, shared_dir

__all__ = [
    "TABLE_SCHEMAS",
    "SchemaMismatchError",
    "append_partitioned",
    "fresh_dir",
    "load",
    "materialize",
    "publish",
    "read_published",
    "read_table",
    "shared_dir",
    "table_path",
]
