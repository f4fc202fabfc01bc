"""Input tables: declared schemas, checked loading and view publishing."""

from valorem.sources.schemas import SCHEMAS, TABLE_NAMES
from valorem.sources.tables import (
    load_reference_tables,
    publish_views,
    read_table,
    read_tables,
)

__all__ = [
    "SCHEMAS",
    "TABLE_NAMES",
    "publish_views",
    "read_table",
    "read_tables",
]
