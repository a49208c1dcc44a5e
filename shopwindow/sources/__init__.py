"""Table schemas, readers and the versioned table store."""

from shopwindow.sources.schemas import SCHEMAS, schema_of
from shopwindow.sources.tables import Tables, read_table, read_table_stream
from shopwindow.sources.store import TableStore

__all__ = ["SCHEMAS", "schema_of", "Tables", "read_table", "read_table_stream", "TableStore"]
