"""Table schemas, readers and writers."""

from mallpulse.sources.batches import add_together, added_rows, finished_batches, with_added_rows
from mallpulse.sources.schemas import (CODE_SETS, FOREIGN_KEYS, KEY_COLUMN, LIMITS, REQUIRED,
                                       SCHEMAS, TABLES)
from mallpulse.sources.tables import Tables, append, load_tables, materialize, read_table, work_dir

__all__ = ["CODE_SETS", "FOREIGN_KEYS", "KEY_COLUMN", "LIMITS", "REQUIRED", "SCHEMAS", "TABLES",
           "Tables", "add_together", "added_rows", "append", "finished_batches", "load_tables", "materialize", "read_table", "with_added_rows", "work_dir"]
