"""The fields of a JSON text: where each stands, and what type its value has."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def fields(text: str) -> list[tuple[str, str]]:
    """Distinct (path, type) of all values below the root.

    Object keys are joined by dots, and ``[]`` stands for any element of an array:
    ``payload.streams[].name``.
    """
    found, waiting = set(), [("", "", json.loads(text, strict=False))]
    while waiting:
        path, joint, node = waiting.pop()
        if isinstance(node, dict):
            below = [(f"{path}{joint}{key}", value) for key, value in node.items()]
        elif isinstance(node, list):
            below = [(f"{path}[]", value) for value in node]
        else:
            continue
        for inner, value in below:
            found.add((inner, TYPES.get(type(value), "number")))
            if isinstance(value, (dict, list)):
                waiting.append((inner, ".", value))
    return sorted(found)


def json_fields(text: str) -> Column:
    """The fields of a column of JSON texts."""
    @pandas_udf("array<struct<path:string,type:string>>")
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [{"path": path.encode(errors="replace").decode(), "type": kind} for path, kind in fields(text)])

    return found(text)
