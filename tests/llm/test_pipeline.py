"""End-to-end tests for the corpus pipeline, plus empty-input tests for every query and stage."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kilnhouse.llm import queries
from kilnhouse.llm.pii import rewrite_text
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, generate_text, write_corpus
from tests.llm.test_packing import assert_well_packed
from tests.support import settings

# Dummy key for tests only.
PSEUDONYM_KEY = "a key for the tests"


@pytest.fixture(autouse=True)
def key(spark):
    with settings(spark, {queries.PSEUDONYM_KEY_SETTING: PSEUDONYM_KEY}):
        yield


def test_packed_output_reflects_every_stage(spark, tmp_path):
    # The email address is fictional.
    pii_text = f"{generate_text(3)} jo@example.org"
    long_text = generate_text(2, 20_000)
    rows = [
        (1, None),
        (2, "too short"),
        (3, generate_text(1)),
        (4, generate_text(1).title()),
        (5, long_text),
        (6, f"{long_text} more"),
    ]
    rows += [(7, pii_text), (7, pii_text), (None, generate_text(4))]
    expected_rows = [
        (4, generate_text(1).title()),
        (5, long_text),
        (7, rewrite_text(pii_text, PSEUDONYM_KEY.encode())[0]),
        (None, generate_text(4)),
    ]
    assert_well_packed(
        corpus_pipeline.run(spark, write_corpus(tmp_path, rows)).collect(),
        expected_rows,
    )


def test_intermediate_table_is_deleted_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    input_paths, existence_snapshots = [], []

    def record_stage_input(spark, documents_df, sf_dir):
        input_paths.append(Path(urlparse(documents_df.inputFiles()[0]).path))
        existence_snapshots.append([path.exists() for path in input_paths])
        return documents_df

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("watching", record_stage_input)] * 4
    )
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, [(1, "one"), (2, None)])
    )
    assert existence_snapshots[-1] == [True, False, False, True]
    assert [path.exists() for path in input_paths] == [True, False, False, False]
    assert result_df.count() == 2


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, name, stage):
    documents_df = corpus(spark, EDGE_CASE_ROWS)
    result_df = stage(spark, documents_df, "unused")
    assert result_df.collect()
    assert (
        name == corpus_pipeline.STAGES[-1][0] or result_df.dtypes == documents_df.dtypes
    )


@pytest.mark.parametrize(
    "query",
    [
        *(
            queries.language_model_scores,
            queries.url_verdicts,
            queries.quality_verdicts,
            queries.near_duplicates,
        ),
        *(
            queries.sentence_piece_ids,
            queries.packed_pieces,
            queries.exact_duplicates,
            queries.stored_token_ids,
        ),
        *(
            queries.document_licences,
            queries.pseudonymized_documents,
            corpus_pipeline.run,
        ),
    ],
)
def test_empty_input_returns_empty_result(spark, small_dir, tmp_path, query):
    for name in ("documents", "pages", "labels"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []
