"""Sources: fixed-schema readers for log lines, API captures and dimensions."""

from edgewatch.sources.tables import (
    access_lines,
    api_requests,
    ban_lines,
    firewall_lines,
    geo_networks,
    log_files,
    read_table,
    table_path,
)

__all__ = [
    "access_lines",
    "api_requests",
    "ban_lines",
    "firewall_lines",
    "geo_networks",
    "log_files",
    "read_table",
    "table_path",
]
