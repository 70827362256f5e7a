"""Decoding raw topic records into typed audit records (strict JSON, declared fields, typed or rejected).

One pass per line: the line is parsed once into a VARIANT, the read members are pulled out with a cast
to a declared struct of variants, each member's JSON type is checked, and the typed values are taken
from the same parse. The parse sits under a generator (``inline``) so that filters on the result are
not pushed beneath it, which would parse every line a second time; the reject reason and the typed
values come out of two further generators for the same reason (a filter on the reason then runs before
the values are taken).

Reject reasons, the first that applies:

* ``null``        the record value is NULL;
* ``malformed``   not exactly one strict JSON value (blank, truncated, single quotes, trailing text);
* ``not_object``  JSON, but not an object (arrays, strings, numbers, null);
* ``bad_type``    a read member present and not null has the wrong JSON type;
* ``not_event``   ``kind`` is not exactly ``Event`` (case-sensitive; missing included).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.functions.jsontext import has_json_type, is_absent, json_type, strict_json, typed
from auditflow.functions.once import compute_once
from auditflow.schemas import AUDIT_COLUMNS, AUDIT_FIELDS, AUDIT_SECTIONS

REASON = "reject_reason"

_TOP_MEMBERS = [member for _, section, member, _, _ in AUDIT_FIELDS if section is None] + AUDIT_SECTIONS


def _struct_type(members: list[str]) -> str:
    return "struct<" + ",".join(f"`{m}`:variant" for m in members) + ">"


def _section_members(section: str) -> list[str]:
    return [member for _, s, member, _, _ in AUDIT_FIELDS if s == section]


def decode_lines(raw: DataFrame, line_col: str = "line", more: dict[str, str] | None = None) -> DataFrame:
    """Add the decoded audit columns and ``reject_reason`` (NULL for an accepted audit event) to every
    record of ``raw``; all of ``raw``'s columns are kept. Decoded columns are NULL on malformed lines.

    ``more`` names further columns and the JSON paths of their members. These are optional: a member that is not
    a string gives NULL and no reject."""
    parsed = compute_once(raw, strict_json(F.col(line_col)).alias("_json"))
    with_top = parsed.select("*", F.try_variant_get("_json", "$", _struct_type(_TOP_MEMBERS)).alias("_top"))
    sections = [F.try_variant_get(F.col("_top")[s], "$", _struct_type(_section_members(s))).alias(f"_s_{s}")
                for s in AUDIT_SECTIONS]
    with_sections = with_top.select("*", *sections)

    def member(section: str | None, name: str) -> Column:
        return F.col("_top")[name] if section is None else F.col(f"_s_{section}")[name]

    checks = [has_json_type(member(section, name), kind) for _, section, name, kind, _ in AUDIT_FIELDS]
    checks += [is_absent(F.col("_top")[s]) | F.col(f"_s_{s}").isNotNull() for s in AUDIT_SECTIONS]
    types_ok = checks[0]
    for check in checks[1:]:
        types_ok = types_ok & check
    values = [typed(member(section, name), kind).alias(column) for column, section, name, kind, _ in AUDIT_FIELDS]
    for column, path in (more or {}).items():
        found = F.try_variant_get("_json", path, "variant")
        values.append(F.when(json_type(found) == "STRING", typed(found, "string")).alias(column))
    kind = typed(member(None, "kind"), "string")
    reason = (F.when(F.col(line_col).isNull(), F.lit("null"))
              .when(F.col("_json").isNull(), F.lit("malformed"))
              .when(F.col("_top").isNull(), F.lit("not_object"))
              .when(~types_ok, F.lit("bad_type"))
              .when(F.coalesce(kind != "Event", F.lit(True)), F.lit("not_event")))
    checked = compute_once(with_sections, reason.alias(REASON))
    return compute_once(checked, *values, keep=raw.columns + [REASON]).select(*raw.columns, *AUDIT_COLUMNS, *(more or {}), REASON)


def decoded_records(raw: DataFrame) -> DataFrame:
    """Records whose line is one strict JSON object with correctly typed read members, of any kind."""
    decoded = decode_lines(raw)
    return decoded.filter(F.col(REASON).isNull() | (F.col(REASON) == "not_event")).drop(REASON)


def audit_events(raw: DataFrame, more: dict[str, str] | None = None) -> DataFrame:
    """Decoded records whose kind is exactly 'Event'. Lists and other objects are dropped, never unnested."""
    decoded = decode_lines(raw, more=more)
    return decoded.filter(F.col(REASON).isNull()).drop(REASON)


def rejects(raw: DataFrame) -> DataFrame:
    """Records that do not become audit events, with the first reason they fail, and their line."""
    decoded = decode_lines(raw)
    return decoded.filter(F.col(REASON).isNotNull()).select(*raw.columns, F.col(REASON).alias("reason"))
