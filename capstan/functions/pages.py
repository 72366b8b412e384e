"""The loose key/value rule for video pages.

Video pages carry their data as a flat ``"key":value`` object inside a script.
The collectors read it without a JSON parser: delete every double quote,
backslash, ``{`` and ``}``; split what is left on ``,``; keep the tokens that
contain exactly one ``:``; the key is the text before it and the value the text
after it.  Nothing is trimmed.  When a key repeats, the last token wins.  So a
value holding a URL (two colons) is lost, and a value is cut at its first comma.

All of this is expressed with array functions inside one row, so it needs no
shuffle and stays in generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from capstan.functions.json import col_of

# Characters the rule deletes before splitting.
DELETED_CHARS = '"\\{}'

# Text of a page whose video was taken down.
TOMBSTONE_TEXT = "This content is no longer available"


def pair_tokens(body) -> Column:
    """All tokens of a page that hold exactly one colon, in page order."""
    cleaned = F.translate(col_of(body), DELETED_CHARS, "")
    tokens = F.split(cleaned, ",", -1)
    return F.filter(tokens, lambda t: (F.length(t) - F.length(F.replace(t, F.lit(":"), F.lit("")))) == 1)


def pair_key(token: Column) -> Column:
    return F.substring_index(token, ":", 1)


def pair_value(token: Column) -> Column:
    return F.substring_index(token, ":", -1)


def page_value(tokens: Column, key: str) -> Column:
    """The value of ``key`` by the loose rule (last occurrence), NULL when absent."""
    prefix = key + ":"
    matches = F.filter(tokens, lambda t: t.startswith(prefix))
    return pair_value(F.try_element_at(matches, F.lit(-1)))


def page_has(tokens: Column, key: str) -> Column:
    prefix = key + ":"
    return F.exists(tokens, lambda t: t.startswith(prefix))


def quoted_value(body, key: str) -> Column:
    """The whole quoted JSON string value of ``key``, last occurrence, ``\\/`` read as ``/``.

    Unlike the loose rule this keeps absolute URLs and commas.  NULL when the key
    is absent or its value is not a string.
    """
    pattern = '"' + key + r'"\s*:\s*"((?:[^"\\]++|\\.)*+)"'
    found = F.regexp_extract_all(col_of(body), F.lit(pattern), 1)
    last = F.try_element_at(found, F.lit(-1))
    return F.replace(last, F.lit("\\/"), F.lit("/"))


def is_tombstone(body) -> Column:
    return col_of(body).contains(TOMBSTONE_TEXT)
