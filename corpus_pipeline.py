"""Turn raw documents into token ids for training, one stage after another.

Each stage takes all documents that the one before kept and returns the same columns; the last
adds the token ids. Stages are written as Parquet and read again, so a lost executor never costs
more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import bpe, decontaminate, near_dedup, pii, quality
from farebox.session import work_area


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model learnt from the quality labels rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.fit(*quality.sample_labelled(docs, labels, "quality", quality.TRAIN_DOCS))
    return quality.keep_good(docs, model)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates, once if rows repeat it."""
    dropped = near_dedup.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    single = docs.join(dropped.unionByName(repeated), "doc_id", "left_anti")
    once = docs.join(repeated.join(dropped, "doc_id", "left_anti"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(once).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark text covers one word in twenty or more."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the kind of personal data over each span found, and count the characters again."""
    masked = pii.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids, with the text as it reads when decoded from them."""
    tokenizer = bpe.tokenizer_path()
    return bpe.decode(bpe.encode(docs, tokenizer).drop("text"), tokenizer)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_text", drop_benchmark_text),
    ("personal_data", mask_personal_data),
    ("token_ids", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder and return the last one's result."""
    folder = work_area(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
