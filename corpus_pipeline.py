"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before left, written as Parquet and
read again, and returns documents with the same columns; the last returns
where each piece of text lies in the packed sequences. Ids may be null or stand
for several texts: every row is judged by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.llm import classifier, mixing, packing, passages, similarity
from doseflow.llm.common import read_table, stored


def with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, equal only for rows that are equal in all that stages look at."""
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text", "source", "lang"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    sample = classifier.labelled_sample(docs, read_table(spark, sf_dir, "labels"))
    keyed = with_row_key(docs)
    judged = classifier.classify(keyed.withColumn("doc_id", F.col("row_key")), classifier.fit_evidence(sample))
    good = judged.where("kept").select(F.col("doc_id").alias("row_key"))
    return keyed.join(good.hint("merge"), "row_key", "left_semi").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that of the smallest id, null last.

    Of several texts under that id one stays. Documents without words are in no
    group; of those that are equal in all respects one stays.
    """
    keyed = with_row_key(docs)
    grouped = similarity.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
    # Copies of a row have one key, so each side of the join has a key once.
    member = grouped.select(F.col("doc_id").alias("row_key"), "class_id").distinct()
    ids = keyed.select("row_key", "doc_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    first = member.join(ids.hint("merge"), "row_key").groupBy("class_id").agg(F.min(order).alias("first")).select("first.row_key")
    return keyed.join(first.hint("merge"), "row_key", "left_semi").dropDuplicates(["row_key"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share with others."""
    return passages.remove_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, and those of sources short of their target weight up to four times.

    Each use is a row. No text is left out for the sake of the weights.
    """
    mixed = mixing.mix_sources(mixing.with_domain(docs), mixing.WEIGHTS, share=1.0, min_epochs=1)
    return mixed.withColumn("use", F.explode(F.sequence(F.lit(1), F.col("epochs")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the remaining documents in sequences of 2048 tokens."""
    return packing.packed_digest(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("mixing sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
