"""Strict JSON checks as native column expressions.

``parse_json`` already enforces RFC 8259 syntax (double quotes only, no NaN, no leading zeros, no raw
control characters in strings), but it stops after the first complete value and ignores what follows.
Trailing text is caught by parsing the text inside two wrappers:

* ``[`` text ``]`` must be an array of exactly one element, so the value may only be followed by ``]``;
* ``{"v":`` text ``}`` must be a well-formed object, so the value may only be followed by ``,`` or ``}``.

Together the two leave no room for anything after the value but white space. All three checks are
JVM-side and stay inside the generated code of the projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _only_one_value(text: Column) -> Column:
    in_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    return in_array & in_object


def strict_json(text: Column) -> Column:
    """``text`` parsed as a VARIANT when it is exactly one strict JSON value, else SQL NULL.

    Surrounding JSON white space is allowed. The JSON literal ``null`` gives a variant null, which is
    not SQL NULL.
    """
    return F.when(_only_one_value(text), F.try_parse_json(text))


def is_strict_json(text: Column) -> Column:
    """True when ``text`` is exactly one strict JSON value (of any type), false otherwise or on NULL."""
    return F.coalesce(strict_json(text).isNotNull(), F.lit(False))


def json_type(value: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, DECIMAL(..), DOUBLE, BOOLEAN, VOID (JSON null),
    OBJECT<..>, ARRAY<..>; NULL when the value is missing."""
    return F.schema_of_variant(value)


def is_object(value: Column) -> Column:
    """Whether a variant value is a JSON object. A cast to a one-member struct succeeds exactly for
    objects (a missing member is NULL), and unlike ``schema_of_variant`` it does not render the type of
    the whole subtree as text."""
    return F.try_variant_get(value, "$", "struct<`_`:variant>").isNotNull()


def is_absent(value: Column) -> Column:
    """A member that is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def has_json_type(value: Column, json_kind: str) -> Column:
    """Whether a variant member has the JSON type ``json_kind``; missing or JSON null always passes.

    Kinds: ``string``, ``int`` (an integer that fits in 32 bits), ``boolean``, ``array<string>`` (null
    elements allowed), ``object`` and ``map<string,string>`` (an object whose members are strings or null).
    """
    kind = json_type(value)
    if json_kind == "string":
        ok = kind == "STRING"
    elif json_kind == "boolean":
        ok = kind == "BOOLEAN"
    elif json_kind == "int":
        ok = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") & F.try_variant_get(value, "$", "int").isNotNull()
    elif json_kind == "array<string>":
        ok = kind.isin("ARRAY<STRING>", "ARRAY<VOID>")
    elif json_kind == "object":
        ok = is_object(value)
    elif json_kind == "map<string,string>":
        members = F.try_variant_get(value, "$", "map<string,variant>")
        ok = members.isNotNull() & F.forall(
            F.map_values(members), lambda m: F.schema_of_variant(m).isin("STRING", "VOID"))
    else:
        raise ValueError(f"unknown JSON type {json_kind!r}")
    return is_absent(value) | F.coalesce(ok, F.lit(False))


def typed(value: Column, json_kind: str) -> Column:
    """The Spark value of a variant member already checked with :func:`has_json_type`."""
    spark_type = {"string": "string", "int": "int", "boolean": "boolean", "array<string>": "array<string>",
                  "map<string,string>": "map<string,string>"}[json_kind]
    return F.try_variant_get(value, "$", spark_type)
