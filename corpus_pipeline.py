"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame that is
stored as Parquet before the next stage reads it, so a failed run resumes from
whole tables.  All stages but the last return the columns of ``documents``;
the source mix adds the number of each copy, by which packing spreads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprofile.llm.jaccard import near_copies
from lakeprofile.llm.jobs import load, tokenizer
from lakeprofile.llm.mixing import mix_sources
from lakeprofile.llm.packing import pack_documents
from lakeprofile.llm.quality import describe, keep_quality, train
from lakeprofile.llm.repeats import remove_repeats
from lakeprofile.llm.shared import free_names, stored


def reject_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are more likely good than poor, as learned from the labels."""
    labels = load(spark, data_dir, "labels").select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    return keep_quality(docs, train(stored(describe(docs, "doc_id", "text"), "quality"), labels))


def one_row_a_text(docs: DataFrame, row: str) -> DataFrame:
    """One row of each id and text, with a number of its own in column ``row``.

    That is the id, but where an id has several texts, all but one of them get
    a number above 2^62 from their hash.  Rows without an id all stay, without
    a number.
    """
    text, (least,) = F.xxhash64("text"), free_names(docs, "least_hash")
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count("*").alias("rows"), F.min(text).alias(least)).where("rows > 1")
    repeated = stored(repeated.select("doc_id", least), "repeated_ids")
    if repeated.isEmpty():
        return docs.withColumn(row, F.col("doc_id"))
    hashed = F.xxhash64("doc_id", "text").bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62)
    several = docs.join(repeated, "doc_id").withColumn(row, F.when(text == F.col(least), F.col("doc_id")).otherwise(hashed))
    single = docs.join(repeated, "doc_id", "left_anti").withColumn(row, F.col("doc_id"))
    columns = [*docs.columns, row]
    return stored(single.select(columns).union(several.select(columns).dropDuplicates([row])), "single_rows")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles: the smallest id.

    Of rows that repeat an id and its text one stays.  Where an id has several
    texts, each is judged by itself, and all but one of them rank after the
    other documents.
    """
    (row,) = free_names(docs, "row_number")
    rows = one_row_a_text(docs, row)
    copies = near_copies(rows, words=5, percent=80, id_column=row).where(F.col(row) != F.col("component_id")).select(row)
    return rows.join(copies, row, "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that stand earlier in the corpus."""
    kept = remove_repeats(docs, window=50)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The corpus with every source at the same weight, in random order, and each row's ``copy`` number."""
    return mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return pack_documents(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", reject_poor),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("source mix", balance_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = load(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "corpus_pipeline")
    return docs
