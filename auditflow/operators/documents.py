"""Records of the normalised-document topic: parsed documents, their row_id, and the index they
converge to when upserted by row_id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditflow.functions.jsontext import is_object, strict_json
from auditflow.functions.once import compute_once
from auditflow.operators import dedupe
from auditflow.operators.normalize import TRANSPORT_FIELDS


def unwrapped(doc: Column) -> Column:
    """The document in a consumed record's JSON text.

    If ``payload`` is an object, its members move to the top level in its place and replace others of the same
    name; then the transport fields go from the top level. Text without either, or that is no object, stays.
    """
    members = F.try_variant_get(strict_json(doc), "$", "map<string,variant>")
    payload = F.try_variant_get(F.try_element_at(members, F.lit("payload")), "$", "map<string,variant>")
    inner = F.coalesce(payload, F.create_map().cast("map<string,variant>"))
    outer = F.map_filter(members, lambda k, v: ~F.map_contains_key(inner, k) & ((k != "payload") | payload.isNull()))
    whole = F.map_filter(F.map_concat(outer, inner), lambda k, v: ~k.isin(*TRANSPORT_FIELDS))
    changed = payload.isNotNull() | F.exists(F.map_keys(members), lambda k: k.isin(*TRANSPORT_FIELDS))
    return F.when(changed, F.to_json(whole, {"ignoreNullFields": "false"})).otherwise(doc)


def topic_documents(topic: DataFrame) -> DataFrame:
    """Document topic records, out of their envelopes if they have any, with their parsed doc (``_doc`` VARIANT) and its row_id (NULL when the doc
    is not a JSON object or has no non-empty string row_id)."""
    topic = topic.withColumn("doc", unwrapped(F.col("doc")))
    parsed = compute_once(topic, strict_json(F.col("doc")).alias("_parsed"))
    doc = F.when(is_object(F.col("_parsed")), F.col("_parsed"))
    parsed = compute_once(parsed, doc.alias("_doc"), keep=topic.columns)
    rid = F.try_variant_get("_doc", "$.k8s.audit.row_id", "variant")
    good = F.coalesce(F.schema_of_variant(rid) == "STRING", F.lit(False))
    row = F.when(good, F.try_variant_get("_doc", "$.k8s.audit.row_id", "string"))
    return compute_once(parsed, F.when(row != "", row).alias("row_id"))


def index_entries(topic: DataFrame) -> DataFrame:
    """The index the document topic converges to: per row_id, the latest record's position, broker time
    and parsed document (``_doc``). The document text is dropped before the shuffle; the parsed form
    carries the same content."""
    docs = (topic_documents(topic).filter(F.col("row_id").isNotNull())
            .select("row_id", "topic_partition", "topic_offset", "broker_ts", "_doc"))
    return dedupe.latest_delivery(docs)
