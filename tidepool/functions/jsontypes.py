"""Strict JSON typing on Spark's VARIANT type.

``from_json`` coerces (``5`` becomes ``"5"``) and cannot tell a missing member
from a null one, so validation parses once into a VARIANT and asks for the JSON
type of each path with ``schema_of_variant``. Everything stays JVM-side.

Type names reported for a value: ``STRING``, ``BOOLEAN``, ``BIGINT`` (any JSON
integer that fits 64 bits), ``DECIMAL(p,s)`` / ``DOUBLE`` (other numbers),
``VOID`` (JSON null), ``OBJECT<...>`` and ``ARRAY<...>``. A missing path is SQL NULL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# The white space JSON allows between tokens.
JSON_BLANKS = " \t\r\n"


# Ends the array in which ``parse`` wraps a text; no text can contain it.
_END = uuid.uuid4().hex


def parse(text: Column) -> Column:
    """Parse JSON text into a VARIANT; null for invalid JSON, duplicate member names or more than one value.

    The parser ignores what follows a complete value. So the text is parsed as the first
    element of an array, and a marker must be the second.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    alone = lambda v: F.when(F.try_variant_get(v, "$[1]", "string") == _END, F.variant_get(v, "$[0]", "variant"))
    return F.transform(F.array(wrapped), alone)[0]


def read_members(text: Column, paths: dict[str, str]) -> Column:
    """Read some members of a text that is one JSON object, as a struct nested like the object; null for any other text.

    ``paths`` maps member paths (``user.name``) to their types; no path may lead through another. With type ``variant`` a
    value keeps its JSON type, and an absent member is null. All other members are checked for syntax and skipped, so they
    may repeat names; of a repeated name that is read, the last one counts.
    """
    tree: dict = {}
    for path, kind in paths.items():
        *outer, name = path.split(".")
        level = tree
        for step in outer:
            level = level.setdefault(step, {})
        level[name] = kind

    def ddl(level) -> str:
        return level if isinstance(level, str) else "struct<" + ",".join(f"`{name}`:{ddl(inner)}" for name, inner in level.items()) + ">"

    return _alone(text, ddl(tree))[0]


def is_json(text: Column) -> Column:
    """True for text that is exactly one JSON value of any type; objects may repeat names."""
    return F.coalesce(F.size(_alone(text, "string")) == 1, F.lit(False))


def _alone(text: Column, kind: str) -> Column:
    """The text's only JSON value, read with a type, as an array of one; null when the text is not exactly one value."""
    # The reader ignores what follows a complete value, so the text must be one of exactly two members.
    wrapped = F.concat(F.lit('{"":'), text, F.lit(f',"{_END}":{{}}}}'))
    found = F.from_json(wrapped, f"map<string,{kind}>", {
        "allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxNumLen": str(2**31 - 1), "maxStringLen": str(2**31 - 1)})
    return F.when((F.size(found) == 2) & F.map_contains_key(found, _END), F.slice(F.map_values(found), 1, 1))


def has_member(text: Column, name: str) -> Column:
    """True when text that is a JSON object has a member of this name, whatever its value."""
    return F.coalesce(F.array_contains(F.json_object_keys(text), name), F.lit(False))


def member(v: Column, path: str) -> Column:
    """The VARIANT at a JSON path (SQL NULL when the path is absent)."""
    return F.variant_get(v, path, "variant")


def type_of(v: Column) -> Column:
    """JSON type name of a VARIANT value (see module doc)."""
    return F.schema_of_variant(v)


def is_absent_or_null(v: Column) -> Column:
    t = type_of(v)
    return t.isNull() | (t == "VOID")


def type_is_string(t: Column) -> Column:
    return F.coalesce(t == "STRING", F.lit(False))


def type_is_boolean(t: Column) -> Column:
    return F.coalesce(t == "BOOLEAN", F.lit(False))


def type_is_integer(t: Column) -> Column:
    return F.coalesce(t.isin(*INTEGER_TYPES), F.lit(False))


def type_is_object(t: Column) -> Column:
    return F.coalesce(t.startswith("OBJECT"), F.lit(False))


def type_is_array(t: Column) -> Column:
    return F.coalesce(t.startswith("ARRAY"), F.lit(False))


def is_string(v: Column) -> Column:
    return type_is_string(type_of(v))


def is_boolean(v: Column) -> Column:
    return type_is_boolean(type_of(v))


def is_integer(v: Column) -> Column:
    return type_is_integer(type_of(v))


def is_object(v: Column) -> Column:
    return type_is_object(type_of(v))


def is_array(v: Column) -> Column:
    return type_is_array(type_of(v))


def elements(v: Column) -> Column:
    """The elements of a JSON array as ``array<variant>`` (null when not an array)."""
    return F.when(is_array(v), F.try_variant_get(v, "$", "array<variant>"))


def member_names(v: Column) -> Column:
    """Member names of a JSON object (null when not an object)."""
    return F.when(is_object(v), F.map_keys(F.try_variant_get(v, "$", "map<string,variant>")))


def all_elements(arr: Column, predicate) -> Column:
    """True when every element of an ``array<variant>`` satisfies ``predicate`` (true for an empty array)."""
    return F.coalesce(F.forall(arr, predicate), F.lit(False))


def looks_like_object(text: Column) -> Column:
    """JSON text that is one object, if it parses: first and last non-blank characters are braces."""
    blank = F.lit(JSON_BLANKS)
    return F.coalesce(F.ltrim(text, blank).startswith("{") & F.rtrim(text, blank).endswith("}"), F.lit(False))


def bind(df: DataFrame, keep: list[str], columns: dict[str, Column]) -> DataFrame:
    """Evaluate ``columns`` exactly once per row and expose them as plain columns beside ``keep``.

    A projection would be inlined wherever its output is used (and copied
    into pushed-down filters); a one-row ``inline`` generator is evaluated
    once and later filters stay above it. Used to parse each document once
    and look up each member once.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, F.inline(F.array(packed)))
