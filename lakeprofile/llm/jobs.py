"""The operators applied to whole stored tables; each job takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprofile.llm.idfiles import read_ids, write_ids
from lakeprofile.llm.infill import fill_in_middle, restore
from lakeprofile.llm.jaccard import near_copies
from lakeprofile.llm.licenses import scan_licenses
from lakeprofile.llm.mixing import mix_sources
from lakeprofile.llm.neighbours import nearest_neighbours
from lakeprofile.llm.packing import pack_documents
from lakeprofile.llm.perplexity import learn_pairs, score_texts
from lakeprofile.llm.quality import describe, score_quality, train
from lakeprofile.llm.repeats import remove_repeats
from lakeprofile.llm.shared import stored
from lakeprofile.llm.topk import exact_top_k
from lakeprofile.work import run_folder, table_path


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return pack_documents(load(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"), capacity=2048, end_id=0)


def closest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector with all others."""
    return exact_top_k(load(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sharing 85 % of their distinct four-word shingles."""
    return near_copies(load(spark, data_dir, "documents"), words=4, percent=85)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return scan_licenses(load(spark, data_dir, "documents")).drop("notices")


def held_out(doc_id: F.Column) -> F.Column:
    """A fixed quarter of the documents, kept from training."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality, learned from three quarters of the labels."""
    documents = stored(describe(load(spark, data_dir, "documents"), "doc_id", "text"), "document_quality")
    labels = load(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))
    scored = score_quality(documents, train(documents, labels))
    return scored.select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    return nearest_neighbours(load(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without windows of 20 words that start earlier elsewhere."""
    kept = remove_repeats(load(spark, data_dir, "documents").select("doc_id", "text"), window=20)
    # Words joined by one space each: white space is what separates them.
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with every source at the same weight, in random order."""
    return mix_sources(load(spark, data_dir, "documents"))


def stored_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document as read back from compressed id files."""
    files = write_ids(load(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"), 1, f"{run_folder(spark, 'stored_ids')}/ids")
    return read_ids(spark.range(0), files)


def predicted_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well a model of word pairs from nine tenths of the documents predicts every document."""
    documents = load(spark, data_dir, "documents")
    tenth = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    model = learn_pairs(documents.where(~tenth), run_folder(spark, "word_pairs"))
    train_tokens = F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens")
    return score_texts(documents, model).select("doc_id", tenth.alias("held_out"), "n_tokens", "n_known", train_tokens, "base_score", "score")


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document as a fill-in-the-middle example, and of the text rebuilt from it."""
    made = fill_in_middle(load(spark, data_dir, "documents").select("doc_id", "text"), seed=7)
    digests = F.sha2("text", 256).alias("output_sha256"), F.sha2(restore(F.col("text"), F.col("form")), 256).alias("restored_sha256")
    return made.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars", *digests)
