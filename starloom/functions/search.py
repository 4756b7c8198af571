"""Extract the first hit of a stored track-metadata search answer.

An answer is kept only when the body is valid JSON and its first
``tracks.items`` element carries every wanted key (``album.name``,
``album.album_type``, ``album.release_date``, ``popularity``, ``duration_ms``
and ``explicit``).  A key present with JSON null yields NULL; an absent key
drops the answer.  Key presence cannot be told from JSON null with Spark's
JSON functions, so this small check runs in Python over Arrow batches.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

HIT = T.StructType([
    T.StructField("ok", T.BooleanType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("album_type", T.StringType()),
    T.StructField("album_release_date", T.StringType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("explicit", T.BooleanType()),
])

_ALBUM_KEYS = ("name", "album_type", "release_date")
_HIT_KEYS = ("popularity", "duration_ms", "explicit", "album")
_INT32 = (-(2 ** 31), 2 ** 31 - 1)


def _reject_constant(name):
    raise ValueError(name)


def _text(v):
    return v if isinstance(v, str) else None


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and _INT32[0] <= v <= _INT32[1] else None


def first_hit(body):
    """The first hit's fields as a dict, or None when the answer is skipped."""
    if body is None:
        return None
    try:
        doc = json.loads(body, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    tracks = doc.get("tracks") if isinstance(doc, dict) else None
    items = tracks.get("items") if isinstance(tracks, dict) else None
    if not isinstance(items, list) or not items or not isinstance(items[0], dict):
        return None
    hit = items[0]
    album = hit.get("album")
    if not all(k in hit for k in _HIT_KEYS) or not isinstance(album, dict) \
            or not all(k in album for k in _ALBUM_KEYS):
        return None
    return {
        "ok": True,
        "album_name": _text(album["name"]),
        "album_type": _text(album["album_type"]),
        "album_release_date": _text(album["release_date"]),
        "popularity": _int(hit["popularity"]),
        "duration": _int(hit["duration_ms"]),
        "explicit": hit["explicit"] if isinstance(hit["explicit"], bool) else None,
    }


def _hits(bodies: pd.Series) -> pd.DataFrame:
    rows = [first_hit(b) or {"ok": False} for b in bodies]
    out = pd.DataFrame.from_records(rows, columns=HIT.fieldNames())
    out["ok"] = out["ok"].astype(bool)
    out["popularity"] = out["popularity"].astype("Int32")
    out["duration"] = out["duration"].astype("Int32")
    out["explicit"] = out["explicit"].astype("boolean")
    for c in ("album_name", "album_type", "album_release_date"):
        out[c] = out[c].astype(object)
    return out


# Non-deterministic so a filter on the result is not rewritten into a second call.
first_hit_udf = F.pandas_udf(_hits, returnType=HIT).asNondeterministic()
