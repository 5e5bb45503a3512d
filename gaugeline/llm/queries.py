"""Corpus reports: each applies one operator to the whole tables of a folder.

Every function takes ``(spark, root)``, where ``root`` holds ``<table>.parquet`` tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm import (byte_pairs, credentials, decontamination, fingerprints, ngram_join, packing,
                           personal_data, site_quality, token_files, toxicity, url_rules)
from gaugeline.llm.columns import held_out
from gaugeline.llm.tokens import default_tokenizer
from gaugeline.session import new_workspace
from gaugeline.sources.tables import table_path

#: Host, path and verdict of the rules that pages are judged by.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint each document, and compare it with an edited version and its neighbour.

    The edited text ends with the start of the next document instead of its own second half.
    """
    docs = _table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("print", fingerprints.fingerprint(F.col("text")))
    docs = fingerprints.with_next(docs, ["text", "print"])
    n = F.length("text")
    cut = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    docs = docs.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "print", "next_print")
    docs = docs.withColumn("edited_print", fingerprints.fingerprint(F.col("edited")))
    return docs.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.to_text(F.col("print")).alias("fingerprint"),
        fingerprints.to_text(F.col("edited_print")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.likeness(F.col("print"), F.col("next_print")).alias("near_next"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of each document and the size of its shingle set."""
    return ngram_join.similar_components(_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    return packing.pack(_table(spark, root, "documents"), default_tokenizer())


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as compressed token ids, read them back and index them."""
    path = new_workspace(spark, "token-files")
    token_files.write_tokens(_table(spark, root, "documents"), path, default_tokenizer())
    return token_files.token_index(spark, path)


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block each page by the longest URL rule that fits."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(_table(spark, root, "pages"), rules)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in each document: hit words and the items that they come from."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark(docs, _table(spark, root, "benchmark"))
    hits = F.aggregate("found.hits", F.lit(0).cast("long"), lambda n, h: n + h["last"] - h["first"] + 1)
    return found.select(
        "doc_id", F.col("found.n_words").alias("n_words"), hits.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ",").cast("binary"), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"))


def _labels(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Labels that models may learn from."""
    return _table(spark, root, "labels").where(~held_out()).select("doc_id", F.col(name).alias("label"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document from its shape and from its source's and language's record."""
    docs = _table(spark, root, "documents")
    scored = site_quality.score(docs, site_quality.fit(docs, _labels(spark, root, "quality")))
    return scored.select("doc_id", held_out().alias("held_out"), "evidence", "site_rate", "section_rate",
                         "quality", (F.col("quality") >= 0.5).alias("keep"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document by a model fitted on labels that are not held out."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity.fit(docs, _labels(spark, root, "toxic")))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["base"] & (s["kind"] == kind))).cast("long")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _base_digest() -> Column:
    return F.sha2(_listed(F.filter("found", lambda s: s["base"])).cast("binary"), 256)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """E-mail, IP, card and phone numbers of each document: counts, digest and places."""
    docs = personal_data.find_personal_data(_table(spark, root, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", *(_count(k).alias(f"n_{k}") for k in personal_data.KINDS),
        _base_digest().alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def credential_spans(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and tokens of each document: counts, digest and places."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    finder = credentials.learn_formats(credentials.known_credentials(docs))
    return credentials.find_credentials(docs, finder).select(
        "doc_id", *(_count(k).alias(f"n_{k}") for k in credentials.KINDS[:3]),
        _base_digest().alias("base_sha256"), _listed(F.col("found")).alias("spans"))


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode each document to byte-pair ids and decode them: number and digests."""
    ranks = byte_pairs.default_ranks()
    docs = byte_pairs.encode_texts(_table(spark, root, "documents").select("doc_id", "text"), ranks)
    return byte_pairs.decode_ids(docs.drop("text"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
