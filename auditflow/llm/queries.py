"""The corpus jobs over whole tables: each takes a session and a data folder and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditflow.llm import (decontaminate, language, licenses, mixing, personal_data, piecewise, repeats, simhash, token_counts,
                           token_files, toxicity)
from auditflow.llm.tables import read
from auditflow.session import run_dir

#: Documents with more tokens than this are over the limit of one training sequence.
TOKEN_LIMIT = 2048


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; ``folder`` defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def fold_of(key: Column | str, folds: int) -> Column:
    """The fold of a row in repeatable splits: CRC32 of its id as text, modulo the number of folds."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(read(spark, data_dir, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, and read back where each lies, with a checksum."""
    path = run_dir(spark, "token_ids")
    token_files.write_tokens(read(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", token_files.ids_crc32("ids").alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document has personal data."""
    found = personal_data.personal_data(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", sha256(F.col("base")).alias("base_sha256"), "spans")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for one training sequence."""
    text = F.coalesce("text", F.lit(""))
    counted = read(spark, data_dir, "documents").select(
        "doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"),
        token_counts.token_count("text", tokenizer_file("word_bpe_49k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def passages_in_other_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's passages of 50 words or more that occur in other documents too."""
    return repeats.repeated_passages(read(spark, data_dir, "documents"), length=50)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piecewise hashes of documents, and how alike they are to an edited version and to the next document."""
    found = piecewise.edited_fingerprints(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_chars", F.col("edited").alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                        piecewise.likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                        piecewise.likeness("fingerprint", "next_fingerprint").alias("near_next"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    held_out = fold_of("doc_id", 4) == 2
    model = language.train(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.language_of("text", model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which."""
    found = decontaminate.with_overlaps(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    hit = decontaminate.words_hit("overlaps.spans")
    return found.select("doc_id", F.col("overlaps.n_words").alias("n_words"), hit.alias("n_hit"),
                        F.size("overlaps.items").cast("bigint").alias("n_items"),
                        sha256(F.concat_ws(",", F.array_sort("overlaps.items"))).alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic each document is, learned from four fifths of the labels."""
    docs = read(spark, data_dir, "documents")
    held_out = fold_of("doc_id", 5) == 0
    lexicon = toxicity.learn(docs.filter(~held_out), read(spark, data_dir, "labels").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity_of("text", lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document a mixture of the sources with weights 5, 2 and 1 takes."""
    return mixing.mix(read(spark, data_dir, "documents"), weights=(5, 2, 1), rounds=3)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences each document names, where, and how strict they are."""
    found = read(spark, data_dir, "documents").select("doc_id", licenses.licenses_in("text").alias("found")).select("doc_id", "found.*")
    return found.select("doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"), F.array_min("places").alias("first_word"),
                        F.array_max("places").alias("last_word"), F.array_join("counted_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")
