"""Jobs that run each operator on a full table with production settings: ``job(spark, data_dir)``.

The data directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import bpe, mixing
from feedlens.llm.execution import to_utf8_bytes
from feedlens.llm.grid_join import near_duplicate_vectors
from feedlens.llm.interpolation import score_documents
from feedlens.llm.language_id import identify_languages, train_text_model
from feedlens.llm.quality import train_quality_model
from feedlens.llm.repeats import find_repeats
from feedlens.llm.simhash import near_duplicate_groups
from feedlens.llm.toxicity import ToxicityModel, train_toxicity_model

SCORE_THRESHOLD = 0.7
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 3
MIN_COSINE = 0.95
MIN_REPEAT_BYTES = 400
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_REPEATS = 2
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a decimal string, mod ``n_folds``, is ``fold``."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, with a quarter of the labels ``held_out`` for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 4)
    model = train_quality_model(
        docs, _read_labels(spark, data_dir, "quality").where(~is_held_out)
    )
    return _add_predictions(docs, is_held_out, model.score("text"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the two thirds of the documents that are not held out."""
    train_docs = read_table(spark, data_dir, "documents").where(~in_fold(1, 3))
    return train_toxicity_model(train_docs, _read_labels(spark, data_dir, "toxic"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, with a third of them ``held_out`` for evaluation."""
    score = toxicity_model(spark, data_dir).score("text")
    return _add_predictions(
        read_table(spark, data_dir, "documents"), in_fold(1, 3), score
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every page using a text model trained on all documents."""
    model = train_text_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix (``taken``) alongside the target."""
    sizes = mixing.compute_document_sizes(read_table(spark, data_dir, "documents"))
    plan = mixing.plan_mix(
        sizes, mixing.weights_round_robin(SOURCE_WEIGHTS), [MIX_BUDGET], MAX_REPEATS
    )
    return mixing.with_copy_counts(sizes, plan).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count and group, flagging one per group to keep."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), MIN_COSINE)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on the 80% that are not ``held_out``."""
    is_held_out = in_fold(1, 5)
    scores = score_documents(
        read_table(spark, data_dir, "documents"), ~is_held_out
    ).scores
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document substring deduplication statistics and a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_repeats(docs, MIN_REPEAT_BYTES).select(
        "doc.doc_id",
        F.length(to_utf8_bytes("doc.text")).cast("long").alias("n_bytes"),
        F.expr(
            "aggregate(removed, 0L, (sum, run) -> sum + run.end - run.start) AS n_removed"
        ),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def read_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Read the production vocabulary; the directory defaults to the ``TOKENIZER_DIR`` env var."""
    vocab_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.read(os.path.join(vocab_dir, VOCABULARY_FILE))


def tokenized(docs: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Return each row's ``packed_ids``, token count, and digests of the ids and decoded text."""
    return docs.select(
        "doc_id", bpe.round_trip("text", vocabulary).alias("coded")
    ).selectExpr(
        "doc_id",
        "length(coded.packed_ids) DIV 4 AS n_tokens",
        "sha2(coded.packed_ids, 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
        "coded.packed_ids",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests for auditing both steps."""
    docs = read_table(spark, data_dir, "documents")
    return tokenized(docs, read_vocabulary(tokenizer_dir)).drop("packed_ids")


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def _add_predictions(docs: DataFrame, is_held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )
