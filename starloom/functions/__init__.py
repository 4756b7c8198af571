"""Column expressions used by the builders.

All of them are native Spark expressions, so they stay inside whole-stage code
generation; the only Python helper is the reader of search answers in ``search``.
"""

from starloom.functions.text import (
    blank_to_null,
    md5_key,
    null_last_key,
    round_half_up,
    search_key,
    strip_apostrophes,
    user_id_bigint,
)
from starloom.functions.time import (
    calendar_parts,
    from_epoch_millis,
    from_epoch_seconds,
    weekday,
)

__all__ = [
    "blank_to_null",
    "calendar_parts",
    "from_epoch_millis",
    "from_epoch_seconds",
    "md5_key",
    "null_last_key",
    "round_half_up",
    "search_key",
    "strip_apostrophes",
    "user_id_bigint",
    "weekday",
]
