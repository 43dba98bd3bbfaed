"""The operators of this package applied to a folder of tables.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame, made
from the whole table. ``tokenizer_dir`` is a folder with tokenizer files that
every executor can open; it defaults to the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadpulse.llm.bpe_automaton import decode_with_automaton, encode_with_automaton
from threadpulse.llm.byte_bpe import decode_ids, encode_texts
from threadpulse.llm.jaccard_join import jaccard_groups
from threadpulse.llm.language_id import identify_languages, learn_profiles
from threadpulse.llm.packing import pack_documents
from threadpulse.llm.quality_cotraining import score_quality
from threadpulse.llm.quality_rules import judge_quality
from threadpulse.llm.token_alignment import align_tokenizers
from threadpulse.llm.token_files import read_token_files, write_token_files
from threadpulse.llm.toxicity import learn_toxicity, score_toxicity
from threadpulse.llm.url_templates import judge_urls
from threadpulse.llm.vector_neighbours import near_duplicate_vectors
from threadpulse.session import work_dir

#: The fold that a document is in, from its id alone; fold 0 is held out of training.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"

#: Verdict, host and path.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _file(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    profiles = learn_profiles(docs.where(f"not ({HELD_OUT})").select("doc_id", "text", "lang"))
    found = identify_languages(docs.select("doc_id", "text"), profiles)
    return found.selectExpr("doc_id", f"{HELD_OUT} as held_out", "lang_pred", "score")


def token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's tokens stand in compressed token files, and a checksum of them, as read back."""
    path = work_dir(spark, "token-files")
    write_token_files(_table(spark, tables_dir, "documents"), path, _file(tokenizer_dir, "byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, path).selectExpr(
        "doc_id", "start", "cast(length(ids) div 4 as bigint) as n_tokens", "crc32(ids) as ids_crc32"
    )


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in training sequences of 2048 tokens."""
    packed = pack_documents(_table(spark, tables_dir, "documents"), _file(tokenizer_dir, "byte_bpe_50k.json"), capacity=2048, end_id=0)
    return packed.selectExpr("doc_id", "piece", "start", "length", "crc32(ids) as ids_crc32", "sequence_id", "offset")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that each document is in: 0.75 of all their five-word shingles in common."""
    return jaccard_groups(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document, and whether the quality rules keep it."""
    return judge_quality(_table(spark, tables_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents, with checksums of the ids and of the bytes that these decode to."""
    ranks = _file(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return decode_ids(encoded, ranks).select(
        "doc_id", F.expr("cast(length(token_ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def automaton_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents by a tokenization automaton, with checksums of the ids and of the text that these decode to."""
    path = _file(tokenizer_dir, "byte_bpe_50k.json")
    encoded = encode_with_automaton(_table(spark, tables_dir, "documents").select("doc_id", "text"), path)
    return decode_with_automaton(encoded, path).select(
        "doc_id", F.expr("cast(length(token_ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def tokenizer_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentence-piece model fit together in every document."""
    paths = _file(tokenizer_dir, "byte_bpe_50k.json"), _file(tokenizer_dir, "piece_bpe_32k.model")
    return align_tokenizers(_table(spark, tables_dir, "documents"), *paths)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to keep the page behind each url, by ``URL_RULES`` and by templates of similar pages."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near duplicates among all embeddings: equal labels and a cosine of at least 0.93."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each document is toxic, learned from the labelled ones; poor quality is the category before it."""
    docs, categories = _table(spark, tables_dir, "documents"), ["low_quality", "toxic"]
    labels = _table(spark, tables_dir, "labels").selectExpr("doc_id", "1 - quality as low_quality", "toxic")
    scores = score_toxicity(docs, learn_toxicity(docs, labels, categories), categories)
    return scores.selectExpr("doc_id", "toxic_score >= 0.5 as toxic", "toxic_score", "low_quality_score")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    return score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
