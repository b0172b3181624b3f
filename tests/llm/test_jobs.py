"""Integration tests for the corpus jobs and pipeline on the sample tables."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES
from feedlens.llm import jobs, sql
from tests.compare import assert_matches_sql
from tests.faults import simulate_executor_loss
from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tests.llm.test_classifiers import abuse

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


# Some documents labelled toxic contain no distinguishing words, hence the lower recall threshold.
@pytest.mark.parametrize(
    ("job", "label", "least_recalls"),
    [
        (jobs.quality_scores, "quality", (0.95, 0.95)),
        (jobs.toxicity_scores, "toxic", (0.99, 0.8)),
    ],
)
def test_classifiers_meet_per_class_recall_on_held_out_documents(
    spark, job, label, least_recalls
):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = jobs.read_table(spark, data_dir, "labels")
    predictions = job(spark, data_dir).where("held_out").join(labels, "doc_id")
    recalls = dict(
        predictions.groupBy(label)
        .agg(F.expr(f"avg(int(predicted = {label}))"))
        .collect()
    )
    assert recalls[0] > least_recalls[0] and recalls[1] > least_recalls[1]


def test_embedding_groups_match_reference_sql(spark, sample_dir):
    groups = jobs.embedding_groups(spark, sample_dir)
    assert_matches_sql(groups, sql.EMBEDDING_GROUPS_SQL, sample_dir)


def test_source_sizes_match_reference_sql(spark, sample_dir):
    sizes = jobs.source_mix(spark, sample_dir).select("doc_id", "size", "source_size")
    assert_matches_sql(sizes, sql.SOURCE_SIZES_SQL, sample_dir)


def test_detected_page_language_matches_declared_language(spark, sample_dir):
    rows = jobs.page_languages(spark, sample_dir).collect()
    assert sum(
        row.lang == row.text_lang == row.declared_lang for row in rows
    ) > 0.95 * len(rows)


def test_language_model_beats_baseline_on_held_out_documents(spark, sample_dir):
    held_out = jobs.language_model_scores(spark, sample_dir).where("held_out")
    score, base_score = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert base_score < score < 0


def write_input_tables(spark, data_dir, docs, labels) -> str:
    documents(spark, docs, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    documents(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_digest_columns_are_correct_and_survive_executor_loss(spark, tmp_path):
    long_text = "é" + "ab" * 300
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate([None, "!", long_text])
    ]
    data_dir = write_input_tables(spark, tmp_path, rows, [])
    expected = {
        jobs.simhash_groups: (0, "0" * 16, 0),
        jobs.token_digests: (1, 1, sha256(bytes(4)), sha256(b"!")),
        jobs.repeated_passages: (2, 602, 600, 1, sha256("é".encode())),
    }
    for job, expected_row in expected.items():
        result = job(spark, data_dir)
        rows_before = sorted(result.collect())
        simulate_executor_loss(spark)
        assert (
            sorted(result.collect()) == rows_before
            and rows_before[expected_row[0]] == expected_row
        )


def test_each_pipeline_stage_consumes_previous_stage_output(spark, tmp_path, out):
    passage = generate_text(2000, 100)
    original = generate_text(2001, 4000)
    texts = [(i, abuse(i) if i % 5 == 0 else generate_text(i, 60)) for i in range(300)]
    texts += [(400, original), (401, f"{original} more")]
    texts += [
        (i, f"{generate_text(i, 200)}{delimiter}{passage}{delimiter}")
        for i, delimiter in ((402, "<"), (403, ">"))
    ]
    rows = [
        (
            doc_id,
            text,
            None,
            [None, "books", "web"][(doc_id or 0) % 3],
            text and len(text) or 0,
        )
        for doc_id, text in texts + make_edge_case_rows()
    ]
    data_dir = write_input_tables(
        spark, tmp_path, rows, [(i, int(i % 5 == 0)) for i in range(250)]
    )
    encoded = corpus_pipeline.run(spark, data_dir, out).collect()

    paths = [
        corpus_pipeline.find_completed_stage_path(spark, out, name)
        for name, _ in STAGES[:-1]
    ]
    stage_dfs = [spark.read.parquet(path) for path in paths]
    assert all(
        df.dtypes == jobs.read_table(spark, data_dir, "documents").dtypes
        for df in stage_dfs
    )
    non_toxic, deduplicated, trimmed, _ = (
        {row.doc_id: row.text for row in df.collect()} for df in stage_dfs
    )
    assert {row[0] for row in rows} - non_toxic.keys() == set(range(0, 300, 5))
    assert non_toxic.keys() - deduplicated.keys() == {401, 901, 902, None}
    assert trimmed == deduplicated | {
        i: deduplicated[i].replace(passage, "") for i in (402, 403)
    }
    mixed = [(row.doc_id, (row.text or "").encode()) for row in stage_dfs[-1].collect()]
    assert len(trimmed) < len(mixed) <= 2 * len(trimmed)
    assert sorted((row.doc_id, row.decoded_sha256) for row in encoded) == sorted(
        (doc_id, sha256(text)) for doc_id, text in mixed
    )
    assert corpus_pipeline.run(spark, data_dir, out).count() == len(encoded)


def test_pipeline_removes_repeated_passages_by_word_count_regardless_of_word_length(
    spark,
):
    def make_numbered_words(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{number:02}" for number in range(num_words))

    cjk_text = "".join(map(chr, range(0x4E00, 0x5000)))
    expected_removed = [make_numbered_words("a", 51), cjk_text[:134]]
    expected_retained = [
        make_numbered_words("b", 50),
        make_numbered_words("long", 50),
        cjk_text[200:333],
    ]
    passages = [
        (passage, delimiter)
        for passage in expected_removed + expected_retained
        for delimiter in "<>"
    ]
    rows = [
        (i, f"{delimiter}{passage}{delimiter}")
        for i, (passage, delimiter) in enumerate(passages)
    ]
    result = corpus_pipeline.cut_repeated_passages(
        spark, documents(spark, rows), "unused"
    )
    assert sorted(result.select("doc_id", "text").collect()) == [
        *enumerate(["<<", ">>", "<<", ">>"]),
        *rows[4:],
    ]


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [])
        ).collect()
        == []
    )
