"""JSON bodies as Spark variants.

A body is parsed once with ``try_parse_json``; an invalid document gives NULL,
which is the jobs' test for "does not parse".  Fields are then read with
``try_variant_get``, which yields NULL on a missing path or an unusable type
instead of failing the row.  Strings keep their exact text; numbers and nested
values read as strings give their JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The live endpoints prefix their JSON with this 9-character guard.
GUARD = "for (;;);"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def after_guard(body) -> Column:
    """The body without its first 9 characters (the guard)."""
    body = col_of(body)
    return F.substring(body, F.lit(len(GUARD) + 1), F.char_length(body))


def parse(text) -> Column:
    """Parse JSON text to a variant; NULL when it is not valid JSON."""
    return F.try_parse_json(col_of(text))


def get(v, path: str, type_: str) -> Column:
    """Read ``path`` of a variant as ``type_``; NULL when absent or not convertible."""
    return F.try_variant_get(col_of(v), path, type_)


def get_bool(v, path: str) -> Column:
    """A JSON boolean; other values (strings, numbers) give NULL."""
    raw = get(v, path, "variant")
    return F.when(F.schema_of_variant(raw) == F.lit("BOOLEAN"), get(v, path, "boolean"))


def json_text(v) -> Column:
    """The JSON text of a variant value."""
    return F.to_json(col_of(v))
