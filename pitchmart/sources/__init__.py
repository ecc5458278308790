"""Sources and sinks: source tables, landing JSON, seed CSV."""
from pitchmart.sources.seeds_csv import load_seed, write_csv
from pitchmart.sources.tables import (
    BATCH_COLUMN,
    ID_COLUMN,
    SOURCES,
    batches_between,
    batches_through,
    extract_full,
    extract_incremental,
    item_schema,
    read_source,
    without_batch,
)

__all__ = [
    "BATCH_COLUMN",
    "ID_COLUMN",
    "SOURCES",
    "batches_between",
    "batches_through",
    "extract_full",
    "extract_incremental",
    "item_schema",
    "load_seed",
    "read_source",
    "without_batch",
    "write_csv",
]
