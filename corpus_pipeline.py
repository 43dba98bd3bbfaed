"""From raw documents to packed training sequences.

Quality rules, language identification, near-duplicate removal and packing,
each over all that the stage before it kept. Run it with ``run(spark, folder)``
or apply the functions of ``STAGES`` one by one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.llm.jaccard_join import jaccard_groups
from threadpulse.llm.language_id import identify_languages, learn_profiles
from threadpulse.llm.packing import pack_documents
from threadpulse.llm.quality_rules import judge_quality
from threadpulse.llm.tables import written


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with their columns."""
    kept = judge_quality(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told, which ``lang`` then names.

    Texts without letters go, and so do those that two languages fit equally well.
    """
    found = identify_languages(docs, learn_profiles(docs.select("doc_id", "text", "lang")))
    return found.where("lang_pred <> 'und' and score > 0.5").withColumn("lang", F.col("lang_pred")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id; of rows that share an id, one."""
    kept = jaccard_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and their place in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=2048, end_id=0)


STAGES = [
    ("quality rules", keep_good_quality),
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("best-fit packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
