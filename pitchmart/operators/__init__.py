"""DataFrame operators: cleansing, write modes, type-2 history, checks, storage."""

from pitchmart.operators.catalog import Warehouse, raw_table_name, work_dir
from pitchmart.operators.checks import (
    check_completeness,
    check_not_null,
    check_unique,
    null_key_counts,
    row_count,
    union_all,
)
from pitchmart.operators.cleanse import (
    EXCLUDED_COLUMNS,
    align_schema,
    drop_excluded,
    identified_users,
    mask_email,
    skip_empty,
    with_audit,
)
from pitchmart.operators.incremental import (
    append_new,
    current_version,
    new_keys,
    newest_per_key,
    scd2_apply,
    upsert,
    upsert_partitions,
)

__all__ = [
    "EXCLUDED_COLUMNS",
    "Warehouse",
    "align_schema",
    "append_new",
    "check_completeness",
    "check_not_null",
    "check_unique",
    "current_version",
    "drop_excluded",
    "identified_users",
    "mask_email",
    "new_keys",
    "newest_per_key",
    "null_key_counts",
    "raw_table_name",
    "row_count",
    "scd2_apply",
    "skip_empty",
    "union_all",
    "upsert",
    "upsert_partitions",
    "with_audit",
    "work_dir",
]
