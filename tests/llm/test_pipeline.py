from collections import Counter

import pytest

import corpus_pipeline
from starloom.llm import queries
from tests.compare import assert_rows_equal
from tests.llm.corpus import TOXIC_WORDS


def test_each_stage_transforms_previous_stage_output(spark, odd_corpus, scratch):
    stage_dfs = [queries.read(spark, odd_corpus)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(scratch.keep(stage(spark, stage_dfs[-1], odd_corpus)))
    input_df = stage_dfs[0].select(corpus_pipeline.DOCUMENT_COLUMNS)
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs[1:-1])
    non_toxic, trimmed, deduplicated, mixed, packed = (
        df.collect() for df in stage_dfs[1:]
    )

    assert_rows_equal(
        stage_dfs[1],
        [
            row
            for row in input_df.collect()
            if not any(word in (row.text or "") for word in TOXIC_WORDS)
        ],
    )
    assert Counter(row.doc_id for row in trimmed) == Counter(
        row.doc_id for row in non_toxic
    )
    assert {row.doc_id for row in trimmed if "rights reserved" in (row.text or "")} == {
        -2,
        None,
    }
    assert all(row.n_chars == len(row.text) for row in trimmed if row.text)
    assert Counter(deduplicated) < Counter(trimmed) and len(deduplicated) > 0.9 * len(
        trimmed
    )
    assert set(mixed) < set(deduplicated) and len(set(mixed)) < len(mixed)
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        len(row.ids) == 4 * row.length and row.offset + row.length <= 1024
        for row in packed
    )


@pytest.mark.parametrize("folder", ["sample_dir", "empty_corpus"])
def test_pipeline_runs_end_to_end(spark, request, folder):
    packed_df = corpus_pipeline.run(spark, request.getfixturevalue(folder))
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed_df.columns)
    assert packed_df.isEmpty() == (folder == "empty_corpus")
