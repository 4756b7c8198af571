"""Text cleaning, key construction and numeric rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_apostrophes(c) -> Column:
    """Remove every apostrophe (') from a text value."""
    return F.translate(_col(c), "'", "")


def blank_to_null(c) -> Column:
    """The empty string becomes NULL; other values pass unchanged."""
    return F.nullif(_col(c), F.lit(""))


def user_id_bigint(c) -> Column:
    """A textual user id as bigint; the empty string and non-numbers give NULL."""
    return blank_to_null(c).try_cast("bigint")


def round_half_up(c, scale: int = 0, precision: int = 18) -> Column:
    """Round half away from zero and type as ``decimal(precision, scale)``."""
    return F.round(_col(c), scale).cast(f"decimal({precision},{scale})")


def md5_key(session_id, start_time) -> Column:
    """Hex MD5 of the session id in decimal followed by the start second.

    NULL when either part is NULL (``concat`` propagates NULL).
    """
    return F.md5(F.concat(_col(session_id).cast("string"),
                          F.date_format(_col(start_time), "yyyy-MM-dd HH:mm:ss")))


def search_key(artist, track) -> Column:
    """Lookup text of the metadata search: ``artist:<artist> track:<track>``."""
    return F.concat(F.lit("artist:"), _col(artist), F.lit(" track:"), _col(track))


def null_last_key(*cols, descending_nulls_low: bool = False) -> Column:
    """A struct that orders rows by ``cols`` ascending with NULLs last.

    Each column is preceded by its NULL flag, so comparing two keys (with
    ``min``/``max`` or ``min_by``/``max_by``) never depends on how a struct
    compares NULL fields.  With ``descending_nulls_low`` the flag is inverted,
    so NULLs sort lowest, as wanted when the greatest row is taken.
    """
    fields = []
    for i, c in enumerate(cols):
        c = _col(c)
        flag = c.isNotNull() if descending_nulls_low else c.isNull()
        fields.append(flag.alias(f"n{i}"))
        fields.append(c.alias(f"v{i}"))
    return F.struct(*fields)
