"""Work lists: turning parent rows into request rows, and newest documents.

A request is ``(kind, url, context)``, the shared requests layout: ``context``
carries the parent keys a later capture needs (video, channel, seed, account,
code, page, run), replacing the folder names and request metadata the
collectors kept.  URL templates are parameters; requests never hold session
tokens or headers.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FIELD = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")


def format_url(template: str, encode: bool = True) -> Column:
    """A URL from a template such as ``'https://h/{user_id}/?page={page_no}'``,
    each ``{column}`` replaced by that column's (URL-encoded) text.  A NULL
    value gives a NULL URL."""
    parts: list[Column] = []
    pos = 0
    for m in _FIELD.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        value = F.col(m.group(1)).cast("string")
        parts.append(F.url_encode(value) if encode else value)
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit(template)


def to_requests(parents: DataFrame, kind: str, template: str, context_columns: list[str],
                run_id: str | None = None, encode: bool = True) -> DataFrame:
    """One request per parent row: ``kind``, the URL from ``template`` and the
    parent keys in ``context`` (NULL keys left out).  Rows whose URL cannot be
    formed (a NULL key) are dropped."""
    entries = []
    for c in context_columns:
        entries += [F.lit(c), F.col(c).cast("string")]
    if run_id is not None:
        entries += [F.lit("run_id"), F.lit(run_id)]
    context = F.map_filter(F.create_map(*entries), lambda k, v: v.isNotNull())
    return parents.select(F.lit(kind).alias("kind"), format_url(template, encode).alias("url"),
                          context.alias("context")).filter(F.col("url").isNotNull())


def latest_documents(df: DataFrame, keys: list[str],
                     order: tuple[str, ...] = ("captured_at", "capture_id")) -> DataFrame:
    """The newest row per key: largest ``order`` values, compared in turn.

    Written as a ``max_by`` aggregation rather than a ranking window, so rows
    of a very frequent key are combined on the map side before the shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    newest = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_doc"))
    return newest.select(*keys, *[F.col("_doc")[c].alias(c) for c in others]).select(*df.columns)
