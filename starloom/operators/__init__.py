"""Generic table operators: survivors per key, surrogate ids, load modes and checks."""

from starloom.operators.dedupe import first_per_key, last_per_key
from starloom.operators.loads import (
    insert_ignore,
    insert_new_members,
    load_if_empty,
    replace_by_key,
    replace_fact_slice,
    replay_replace_by_key,
    upsert_columns,
    write_table_state,
)

__all__ = [
    "first_per_key",
    "insert_ignore",
    "insert_new_members",
    "last_per_key",
    "load_if_empty",
    "replace_by_key",
    "replace_fact_slice",
    "replay_replace_by_key",
    "upsert_columns",
    "write_table_state",
]
