import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import queries, queries_sql
from starloom.llm.cuckoo import CuckooFilter
from starloom.llm.line_dedup import LineIndex, dedup_lines
from tests.compare import assert_matches_sql, assert_rows_equal


def test_deduplicated_lines_matches_reference_sql(spark, on_every_corpus):
    sql = queries_sql.DEDUPLICATED_LINES
    on_every_corpus(
        lambda data_dir: assert_matches_sql(
            queries.deduplicated_lines(spark, data_dir), data_dir, sql
        )
    )


def test_dedup_normalizes_keys_keeps_lines_in_first_document_and_preserves_other_columns(
    spark, like_a_cluster
):
    first_text = "ten chars!\nten chars!\nééééééééé\nÉcole normale"
    second_text = " TEN chars!\r\nééééééééé\n\nécole normale"
    rows = [
        (2, second_text, "x"),
        (1, first_text, "y"),
        (3, "ten chars!", None),
        (4, None, "z"),
    ]
    result_df = dedup_lines(
        spark.createDataFrame(rows, "doc_id int, text string, lines string")
    )
    deduped_text = "ééééééééé\n\nécole normale"
    expected = [
        (1, first_text, "y", 4, 0),
        (2, deduped_text, "x", 4, 1),
        (3, "", None, 1, 1),
        (4, None, "z", 1, 0),
    ]
    assert_rows_equal(result_df, expected)


def test_incremental_inserts_and_deletes_match_full_index_rebuild(
    spark, documents, tmp_path
):
    rng = random.Random(2)
    lines = {
        i: [f"shared line {rng.randrange(150)}" for _ in range(12)] for i in range(40)
    }

    def make_docs(ids):
        return documents((i, "\n".join(lines[i])) for i in ids)

    def assert_matches_rebuild(index, ids):
        prior_lines = {
            i: {line for other_id in ids if other_id < i for line in lines[other_id]}
            for i in ids
        }
        expected = [
            (i, "\n".join(line for line in lines[i] if line not in prior_lines[i]))
            for i in ids
        ]
        assert_rows_equal(
            index.dedup(make_docs(ids)).select("doc_id", "text"), expected
        )
        fingerprint_count = sum(
            np.count_nonzero(np.frombuffer(row.cuckoo, np.uint16))
            for row in index.filters.collect()
        )
        assert fingerprint_count == len(
            {line for i in ids for line in prior_lines[i] & set(lines[i])}
        )

    index = (
        LineIndex.empty(spark, keys_per_shard=40)
        .insert(make_docs(range(36, 40)))
        .insert(make_docs(range(26, 38)))
    )
    index = index.insert(make_docs(range(30)))
    assert_matches_rebuild(index, range(40))
    index.save(str(tmp_path / "index"))
    assert_matches_rebuild(
        LineIndex.load(spark, str(tmp_path / "index")).delete(make_docs(range(25))),
        range(25, 40),
    )


@settings(deadline=None, max_examples=40)
@given(st.sets(st.integers(-(2**63), 2**63 - 1), max_size=300), st.integers(0, 300))
def test_cuckoo_filter_retains_undeleted_keys(keys, split_index):
    keys = np.array(list(keys), np.int64)
    cuckoo = CuckooFilter.of(keys)
    cuckoo.delete(keys[:split_index])
    assert CuckooFilter(cuckoo.to_bytes()).contains(keys[split_index:]).all()
    cuckoo.delete(keys[split_index:])
    assert not any(cuckoo.to_bytes())


def test_cuckoo_filter_reaches_high_load_with_few_false_positives_and_reports_overflow():
    cuckoo = CuckooFilter(bytes(2 * 65_536))
    keys = np.arange(60_000)
    assert cuckoo.insert(keys) and cuckoo.contains(keys).all()
    assert cuckoo.contains(-1 - keys).mean() < 3e-4
    assert not cuckoo.insert(-1 - keys[:6000])
