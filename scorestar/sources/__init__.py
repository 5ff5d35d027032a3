"""Reading the raw extracts and publishing tables and documents."""

from scorestar.sources.extracts import Extracts, FrameExtracts, read_extract, read_csv_extract
from scorestar.sources.sinks import (
    write_csv_tables,
    write_json_document,
    write_tables,
    register_views,
)

__all__ = [
    "Extracts",
    "FrameExtracts",
    "read_extract",
    "read_csv_extract",
    "write_csv_tables",
    "write_json_document",
    "write_tables",
    "register_views",
]
