"""Minify JSON text exactly: member order, repeated names and number spellings are kept.

Spark's JSON functions re-render numbers (``1E5`` becomes ``100000.0``) and
drop or merge repeated members. In a text without escapes only the white space
between strings has to go. Strings with escapes are rewritten with only those that JSON
requires, by a small tokenizer run per Arrow batch.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.jsontypes import is_json
from tidepool.session import ship_package

_TOKEN = re.compile(
    r'[ \t\n\r]*(?:("(?:[^"\\]|\\.)*")|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'
    r'|(true|false|null)|([{}\[\],:]))',
    re.S)
_SURROGATE = re.compile("[\ud800-\udfff]")


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _string(token: str) -> str:
    rendered = json.dumps(json.loads(token), ensure_ascii=False)
    # A lone surrogate cannot be written as UTF-8, so it keeps its escape.
    return _SURROGATE.sub(lambda m: f"\\u{ord(m.group()):04x}", rendered)


def compact(text: str | None) -> str | None:
    """The JSON value of ``text`` without insignificant white space; None if ``text`` is not one JSON value."""
    if text is None:
        return None
    try:
        json.loads(text, parse_constant=_reject_constant, parse_int=str, parse_float=str)
    except (ValueError, RecursionError):
        return None
    out = []
    pos = 0
    end = len(text.rstrip(" \t\n\r"))
    while pos < end:
        m = _TOKEN.match(text, pos)
        if m is None:
            return None
        string, number, literal, punct = m.groups()
        if string is not None:
            out.append(_string(string))
        else:
            out.append(number or literal or punct)
        pos = m.end()
    return "".join(out)


@F.pandas_udf(T.StringType())
def _compact_udf(texts: pd.Series) -> pd.Series:
    return texts.map(compact, na_action="ignore").astype(object).where(texts.notna(), None)


def compact_json(text: Column) -> Column:
    """Column of minified JSON (null for invalid JSON). Only texts with a backslash go to Python."""
    ship_package()
    escaped = F.contains(text, F.lit("\\"))
    without_blanks = F.regexp_replace(text, r'("[^"]*")|[ \t\n\r]+', "$1")
    return F.when(escaped, _compact_udf(F.when(escaped, text))).when(is_json(text), without_blanks)


def escape_for_json_string(compact_text: Column) -> Column:
    """Backslashes doubled, then quotes escaped, so the text can sit inside a JSON string."""
    doubled = F.replace(compact_text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit('"'), F.lit('\\"'))
