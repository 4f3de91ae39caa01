"""Readers and writers of the catalog's inputs and layers."""

from quakelake.sources.inputs import (
    read_catalog_files,
    read_catalog_lines,
    read_dashboard_filters,
    source_path,
)
from quakelake.sources.layers import (
    read_layer,
    register_tables,
    register_views,
    write_json,
    write_partitioned,
    write_table,
)

__all__ = [
    "read_catalog_files", "read_catalog_lines", "read_dashboard_filters", "source_path",
    "read_layer", "register_tables", "register_views", "write_json", "write_partitioned",
    "write_table",
]
