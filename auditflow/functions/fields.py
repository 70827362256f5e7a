"""Derived audit fields as native column expressions, each applied to a whole table at once.

All of them are built from ``pyspark.sql.functions``: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Annotation that carries the authoriser's decision on a request.
DECISION_ANNOTATION = "authorization.k8s.io/decision"

#: Date and time, up to six digits of the fraction, and the offset; T and Z may be lower-case.
_RFC3339 = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[Tt]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)[0-9]*"
            r"(?:[Zz]|([+-])([01][0-9]|2[0-3]):([0-5][0-9]))$")
#: The usual form, in UTC.
_UTC = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?Z$"


def timestamp_millis(ts: Column) -> Column:
    """Cut the first run of four or more fractional digits to three, never rounding.

    ``.999999999Z`` gives ``.999Z``, ``.123456+02:00`` gives ``.123+02:00``; NULL, empty text, text
    without a fraction and fractions of one to three digits pass through unchanged.
    """
    return F.regexp_replace(ts, r"(?s)^(.*?\.[0-9]{3})[0-9]+", "$1")


def event_time(ts: Column) -> Column:
    """RFC 3339 text as a timestamp: Z or a numeric offset is honoured, fractional digits beyond six are
    dropped (not rounded), no fraction is a whole second; NULL, empty or unparsable text gives NULL."""
    # Nearly all times end in Z, and a cast reads them as they are. Others are taken apart.
    return F.when(ts.rlike(_UTC), ts.try_cast("timestamp")).when(ts.rlike(_RFC3339), _local_time(ts))


def _local_time(ts: Column) -> Column:
    part = lambda i: F.regexp_extract(ts, _RFC3339, i)
    local = F.try_to_timestamp(F.concat(part(1), F.lit("T"), part(2), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    # Spark reads offsets up to 18 hours only, so larger ones are subtracted here as well.
    minutes = F.coalesce(part(4).try_cast("int") * 60 + part(5).try_cast("int"), F.lit(0))
    return F.timestamp_micros(F.unix_micros(local) - F.when(part(3) == "-", -minutes).otherwise(minutes) * F.lit(60_000_000).cast("bigint"))


def epoch_seconds(ts: Column) -> Column:
    """A timestamp as (fractional) seconds since the Unix epoch."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def utc_hour(ts: Column) -> Column:
    """The start of the UTC hour holding instant ``ts``, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of instant ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour_text(ts: Column) -> Column:
    """The UTC hour of ``ts`` as ``yyyyMMddHH`` text, whatever the session time zone."""
    hours = F.floor(F.unix_seconds(ts) / 3600)
    day = F.date_from_unix_date(F.floor(hours / 24).cast("int"))
    return F.concat(F.date_format(day, "yyyyMMdd"), F.lpad((hours % 24).cast("string"), 2, "0"))


def event_outcome(code: Column) -> Column:
    """'unknown' for no code, 'success' below 400 (so the 101 of an exec upgrade succeeds), else 'failure'."""
    return (F.when(code.isNull(), F.lit("unknown"))
            .when(code < 400, F.lit("success"))
            .otherwise(F.lit("failure")))


def event_action(subresource: Column, verb: Column) -> Column:
    """The subresource unless it is NULL or empty, else the verb."""
    return F.coalesce(F.nullif(subresource, F.lit("")), verb)


def event_type(stage: Column) -> Column:
    """['start'] for the ResponseStarted stage, ['end'] for every other stage, NULL included."""
    return F.array(F.when(stage == "ResponseStarted", F.lit("start")).otherwise(F.lit("end")))


def source_ip(source_ips: Column) -> Column:
    """First source address; NULL for a missing, NULL or empty list (``get`` never throws)."""
    return F.get(source_ips, 0)


def row_id(audit_id: Column, stage: Column) -> Column:
    """Natural key ``<auditID>:<stage>``; a missing part is written as the text 'None'."""
    return F.concat(F.coalesce(audit_id, F.lit("None")), F.lit(":"), F.coalesce(stage, F.lit("None")))


def _query_decode(text: Column) -> Column:
    """Form decoding: '+' is a space, '%XX' a byte, any other '%' literal; bytes read as UTF-8 with
    invalid sequences replaced. A lone '%' is escaped first so that the decoder never fails."""
    return F.url_decode(F.regexp_replace(text, r"%(?![0-9A-Fa-f]{2})", "%25"))


def exec_command(request_uri: Column) -> Column:
    """Every ``command`` query parameter of the request URI, decoded, in order, blanks kept.

    The query is the text after the first '?' up to the first '#' (tab, CR and LF removed first). It is
    split on '&' only, empty pieces are skipped, each piece is split at its first '='; a piece without
    '=' has the value ''. Names and values are form-decoded, and values whose decoded name is exactly
    ``command`` are kept. An empty array when there are none.
    """
    uri = F.regexp_replace(F.coalesce(request_uri, F.lit("")), r"[\t\r\n]", "")
    query = F.regexp_extract(uri, r"^[^?#]*\?([^#]*)", 1)
    pieces = F.filter(F.split(query, "&"), lambda p: p != "")
    pairs = F.transform(pieces, lambda p: F.struct(
        _query_decode(F.substring_index(p, "=", 1)).alias("name"),
        F.when(F.instr(p, "=") > 0, _query_decode(F.substring(p, F.instr(p, "=") + 1, 1 << 30)))
        .otherwise(F.lit("")).alias("value")))
    return F.transform(F.filter(pairs, lambda kv: kv["name"] == "command"), lambda kv: kv["value"])


def authz_decision(annotations: Column) -> Column:
    """The authoriser's decision annotation, matched exactly; NULL when absent."""
    return F.try_element_at(annotations, F.lit(DECISION_ANNOTATION))


def user_roles(groups: Column) -> Column:
    """The user's groups with order and repeats kept; the empty array when missing."""
    return F.coalesce(groups, F.array().cast("array<string>"))

