"""Finding keys at any depth of a JSON text."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql.functions import pandas_udf


class Number(str):
    """A number as it is written."""


def _text(node) -> str:
    """JSON text of a parsed value, numbers as they were written."""
    if isinstance(node, Number):
        return node
    if isinstance(node, dict):
        return "{" + ",".join(f"{json.dumps(k)}:{_text(v)}" for k, v in node.items()) + "}"
    if isinstance(node, list):
        return "[" + ",".join(map(_text, node)) + "]"
    return json.dumps(node)


def find_keys(text: str, keys: list[str]) -> dict[str, str]:
    """JSON text of the value of each key that is found.

    An object's own key hides deeper ones.  Otherwise the last child that yields a
    value counts: children in sorted key order, or in order of position.
    """
    document = json.loads(text, strict=False, parse_float=Number, parse_int=Number)
    found = {}
    for key in keys:
        waiting = [document]  # the last one is searched first, with all below it
        while waiting:
            node = waiting.pop()
            if isinstance(node, dict):
                if key in node:
                    found[key] = _text(node[key])
                    break
                waiting += [node[k] for k in sorted(node)]
            elif isinstance(node, list):
                waiting += node
    return found


def key_search(keys: list[str]):
    """A column function from JSON text to the keys found in it."""
    @pandas_udf("map<string,string>")
    def search(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: find_keys(text, keys))

    return search
