"""Five-stage pipeline that converts raw documents into training tokens.

The stages are toxicity filtering, near-duplicate removal, repeated passage removal, weighted source
mixing and tokenization. Each takes the session, the previous stage's output and the data directory.
All but the last return documents.

Every stage treats null text as empty and a null source as a distinct source, passes extra columns
through unchanged, and returns empty output for empty input. Identical rows count as duplicates.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession

from feedlens import files
from feedlens.checkpoints import resolve_output_dir
from feedlens.llm import jobs, mixing, repeats, simhash
from feedlens.llm.execution import releasing_shuffles

# Training text should not repeat any passage longer than 50 words. The byte limit covers scripts
# that are written without spaces.
REPEAT_TOLERANCE = repeats.RepeatTolerance(
    max_words=50, max_bytes=jobs.MIN_REPEAT_BYTES - 1
)
# Minimum repeat length to detect: 50 three-letter words.
MIN_PASSAGE_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents flagged by the toxicity classifier for ``sf_dir``."""
    return docs.where(
        jobs.toxicity_model(spark, sf_dir).score("text") < jobs.SCORE_THRESHOLD
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id per group. Texts without words form one group."""
    return simhash.drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long repeated passages and drop documents that become empty as a result.

    Documents without a long repeat are unchanged, including null and empty ones.
    """
    return repeats.remove_repeats(docs, MIN_PASSAGE_BYTES, tolerance=REPEAT_TOLERANCE)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target source weights. Each appears zero or more times."""
    weight_fn = mixing.weights_round_robin(jobs.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weight_fn, jobs.MIX_BUDGET, jobs.MAX_REPEATS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and compute digests of the token ids and the decoded text."""
    return jobs.tokenized(docs, jobs.read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mix", mix_to_weights),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to Parquet.

    Rerunning with the ``output_dir`` of an interrupted run resumes after the last completed stage.
    Each stage attempt writes to its own directory, so nothing is overwritten.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = find_completed_stage_path(spark, base_dir, name)
        if path is None:
            path = f"{base_dir}/{name}/{uuid.uuid4().hex}"
            result = stage(spark, docs, sf_dir)
            with releasing_shuffles(spark):
                result.write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def find_completed_stage_path(
    spark: SparkSession, output_dir: str, stage: str
) -> str | None:
    """Return the output path of a successful attempt at ``stage``, or None if there is none."""
    stage_dir = f"{output_dir}/{stage}"
    attempts = (f"{stage_dir}/{name}" for name in files.list_dir(spark, stage_dir))
    return next(
        (path for path in attempts if files.exists(spark, f"{path}/_SUCCESS")), None
    )
