"""Corpus jobs over a data folder: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (
    bpe,
    decontaminate,
    near_dedup,
    pii,
    quality,
    repeated_text,
    resampling,
    sharding,
    token_store,
    toxicity,
    url_filter,
    vector_search,
)
from farebox.session import work_area

#: Id that ends each document in the token store.
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL, with the rule or pattern that gave it."""
    rules = url_filter.host_path_rules(spark).unionByName(url_filter.host_word_rules(spark))
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict", "pattern")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    spans = pii.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    of_kind = lambda name: F.filter("spans", lambda s: s["kind"] == name)
    counts = [F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in pii.BASE_KINDS]
    return spans.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is text of the benchmark, and from which items."""
    found = decontaminate.find_test_text(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", decontaminate.hit_words().alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), decontaminate.contaminated().alias("contaminated"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as a token store, and read every document back."""
    path = work_area(spark, "tokens") + "/store"
    token_store.write_tokens(_table(spark, folder, "documents"), path, bpe.tokenizer_path(name="word_bpe_49k.json"), END_ID)
    return token_store.read_tokens(spark, path)


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents and decode them again, with digests of the ids and of the decoded text."""
    tokenizer = bpe.tokenizer_path()
    encoded = bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    return bpe.decode(encoded.drop("text"), tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def _held_out(parts: int, kept_back: int) -> Column:
    """Whether a document belongs to the part of the ids that no model learns labels from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == kept_back


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a line model learnt from labels outside the held-out part."""
    docs, held_out = _table(spark, folder, "documents").select("doc_id", "text"), _held_out(4, 2)
    labels = _table(spark, folder, "labels").where(~held_out)
    model = quality.fit(*quality.sample_labelled(docs, labels, "quality", quality.TRAIN_DOCS))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.GOOD_FROM).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a word list learnt from labels outside the held-out part."""
    docs, held_out = _table(spark, folder, "documents").select("doc_id", "text"), _held_out(5, 0)
    labels = _table(spark, folder, "labels").where(~held_out)
    sample = quality.sample_labelled(docs, labels, "toxic", toxicity.TRAIN_DOCS)
    model = toxicity.fit(*sample, toxicity.letter_model(docs))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for each vector whose id is divisible by 100."""
    vectors = _table(spark, folder, "embeddings")
    return vector_search.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to, and whether it is the one kept."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, with a digest of the bytes that are left."""
    return repeated_text.remove_repeated(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.when(F.col("kept").isNull(), F.col("sha256")).otherwise(F.sha2("kept", 256)).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The one of 16 shards that every document belongs to and its place in it; counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document reads like the benchmark, and the rank of the twentieth part drawn by that."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
