"""Missing-cell tokens and Python-literal decoding for raw CSV exports.

Cells of the raw exports hold Python list, set and dict literals.  They are decoded with
``ast.literal_eval`` (which never runs code) inside Arrow-batched pandas UDFs, one batch of
cells per call; everything else stays a built-in Spark expression.
"""

from __future__ import annotations

import ast
import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-cell texts that mark a missing value in the CSV exports (besides the empty cell).
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Halves of UTF-16 pairs, which escapes in a cell can name but no text can hold.
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def is_missing(cell: Column) -> Column:
    """Null, or exactly one of the missing-value tokens."""
    return cell.isNull() | cell.isin(NA_TOKENS)


def null_if_missing(cell: Column) -> Column:
    return F.when(~is_missing(cell), cell)


def _literal(text):
    if text is None:
        return None, False
    try:
        return ast.literal_eval(text), True
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None, False


def _as_text(value):
    if value is None:
        return None
    return _LONE_SURROGATE.sub("\ufffd", value if isinstance(value, str) else str(value))


LIST_TYPE = T.StructType([
    T.StructField("is_list", T.BooleanType()),
    T.StructField("items", T.ArrayType(T.StringType())),
])

NESTED_LIST_TYPE = T.StructType([
    T.StructField("is_list", T.BooleanType()),
    T.StructField("items", T.ArrayType(T.ArrayType(T.StringType()))),
])


def _list_struct(series: pd.Series, nested: bool) -> pd.DataFrame:
    flags, items = [], []
    for text in series:
        value, ok = _literal(text)
        if ok and isinstance(value, list):
            flags.append(True)
            if nested:
                items.append([None if v is None else
                              ([_as_text(x) for x in v] if isinstance(v, (list, tuple, set)) else [_as_text(v)])
                              for v in value])
            else:
                items.append([_as_text(v) for v in value])
        else:
            flags.append(False)
            items.append(None)
    return pd.DataFrame({"is_list": flags, "items": items})


@F.pandas_udf(LIST_TYPE)
def parse_list_literal(cells: pd.Series) -> pd.DataFrame:
    """``(is_list, items)``: whether the cell is one complete Python list literal, and its
    elements as text (``None`` elements stay null)."""
    return _list_struct(cells, nested=False)


@F.pandas_udf(NESTED_LIST_TYPE)
def parse_nested_list_literal(cells: pd.Series) -> pd.DataFrame:
    """As :func:`parse_list_literal` for a list of lists; each inner list becomes an array."""
    return _list_struct(cells, nested=True)


@F.pandas_udf(T.ArrayType(T.StringType()))
def parse_string_set_literal(cells: pd.Series) -> pd.Series:
    """A set or list literal of strings as its sorted distinct elements; anything else null."""
    out = []
    for text in cells:
        value, ok = _literal(text)
        if ok and isinstance(value, (set, frozenset, list)) and all(isinstance(v, str) for v in value):
            out.append(sorted({_as_text(v) for v in value}))
        else:
            out.append(None)
    return pd.Series(out, dtype=object)


@F.pandas_udf(T.MapType(T.StringType(), T.StringType()))
def parse_text_map(cells: pd.Series) -> pd.Series:
    """A JSON object or Python dict literal as a map of keys to their values as text.

    Null if the cell is neither, or holds a value that JSON cannot express, such as a set.
    """
    out = []
    for text in cells:
        value = None
        if text is not None:
            try:
                value = json.loads(text)
            except (ValueError, RecursionError):
                value, _ = _literal(text)
        try:
            out.append({_as_text(str(k)): _as_text(v if v is None or isinstance(v, str) else json.dumps(v))
                        for k, v in value.items()} if isinstance(value, dict) else None)
        except (TypeError, ValueError, RecursionError):
            out.append(None)
    return pd.Series(out, dtype=object)
