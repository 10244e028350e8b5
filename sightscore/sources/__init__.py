"""Reading and writing the workload's tables."""

from sightscore.sources.delimited import (
    read_raw_tsv,
    read_typed_csv,
    write_csv,
    write_ordered,
    write_tsv,
)
from sightscore.sources.tables import (
    EXPORT_NEEDED_COLUMNS,
    FEATURE_SCHEMA,
    read_table,
    table_path,
)
from sightscore.sources.workspace import materialize, shared_folder

__all__ = [
    "EXPORT_NEEDED_COLUMNS",
    "FEATURE_SCHEMA",
    "materialize",
    "read_raw_tsv",
    "read_table",
    "read_typed_csv",
    "shared_folder",
    "table_path",
    "write_csv",
    "write_ordered",
    "write_tsv",
]
