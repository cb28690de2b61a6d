"""Sources, catalog tables and sinks."""

from staycast.sources.io import (
    append_table,
    create_table_if_absent,
    ensure_namespace,
    export_parquet,
    replace_table,
    scan_avro,
    scan_parquet,
    scan_source,
    scan_table,
    write_avro,
)
from staycast.sources.tables import (
    STAY_COLUMNS,
    WEATHER_COLUMNS,
    fresh_dir,
    read_redelivery,
    read_stays,
    read_weather,
    shared_dir,
    table_path,
)

__all__ = [
    "STAY_COLUMNS",
    "WEATHER_COLUMNS",
    "append_table",
    "create_table_if_absent",
    "ensure_namespace",
    "export_parquet",
    "fresh_dir",
    "read_redelivery",
    "read_stays",
    "read_weather",
    "replace_table",
    "scan_avro",
    "scan_parquet",
    "scan_source",
    "scan_table",
    "shared_dir",
    "table_path",
    "write_avro",
]
