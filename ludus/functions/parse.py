"""Lenient parsing of list-like text values into lists of strings.

Text that cannot be a Python literal (the common case, such as
``Action, RPG``) is handled by native column expressions; only values that
start like a literal are passed to an Arrow-batched pandas UDF that
evaluates them with ``ast.literal_eval`` (other rows reach it as nulls).
"""

from __future__ import annotations

import ast

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ludus.functions.text import as_column, unescape_amp

from ludus.session import ship_by_value

ship_by_value(__name__)

# Text starting like this may be a Python literal (string, number, list, tuple, dict, set, constant).
LITERAL_START = r"^\s*([\[\(\{'\"0-9+\-.]|[uUbBrR]{1,2}['\"]|True|False|None)"


NO_LITERAL = object()


def _literal(text: str) -> object:
    """The value that a text spells as a Python literal, else NO_LITERAL."""
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return NO_LITERAL


def parse_literal_text(text: str) -> list[str]:
    """The items of a literal list; any other literal, tuples included, is one element as Python prints it."""
    spelled = _literal(text)
    if spelled is NO_LITERAL:
        return [text.strip()] if text.strip() else []
    return [str(item) for item in (spelled if isinstance(spelled, list) else [spelled])]


@pandas_udf(T.ArrayType(T.StringType()))
def _parse_literal(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else parse_literal_text(t))


def safe_parse(c) -> Column:
    """Text value to list of strings: null -> []; literal list -> its items;
    other literal -> [value as text]; anything else -> [trimmed text] or [] when blank."""
    v = unescape_amp(as_column(c))
    trimmed = F.regexp_replace(v, r"(?U)^\s+|\s+\z", "")
    plain = F.when(trimmed == F.lit(""), F.array().cast("array<string>")).otherwise(F.array(trimmed))
    return (F.when(v.isNull(), F.array().cast("array<string>"))
            .when(v.rlike(LITERAL_START), _parse_literal(F.when(v.rlike(LITERAL_START), v)))
            .otherwise(plain))
