"""auditflow: Kubernetes audit-log analytics on Spark, in batch and with Structured Streaming.

Raw audit lines are decoded strictly, normalised to Elastic Common Schema documents, deduplicated on
their natural key, stamped with exec approval from a revocable allowlist, and served to analyst queries.
"""
