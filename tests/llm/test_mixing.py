import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from starloom.llm import queries
from starloom.llm.mixing import mix_sources


@pytest.fixture
def docs(spark):
    source_expr = "CASE WHEN id < 10 THEN 'tiny' WHEN id < 4000 THEN 'books' WHEN id < 19000 THEN 'web' END AS source"
    return spark.range(20_000).selectExpr(
        "id AS doc_id", "'x' AS text", source_expr, "IF(id < 4000, 30, 10) AS n_chars"
    )


def compute_source_shares(df, size_col):
    totals = dict(df.groupBy("source").agg(F.sum(size_col)).collect())
    return {
        source: total / sum(totals.values()) for source, total in totals.items()
    }, sum(totals.values())


def test_source_shares_match_weights_with_extreme_oversampling(docs):
    shares, total = compute_source_shares(
        mix_sources(docs, {"tiny": 2, "books": 1, "web": 1, "absent": 9}, epochs=2),
        lit(1),
    )
    assert shares == pytest.approx({"tiny": 0.5, "books": 0.25, "web": 0.25}, abs=0.01)
    assert total == pytest.approx(40_000, rel=0.02)


def test_default_shares_are_proportional_to_sqrt_of_source_size(docs):
    weights = {
        source: math.sqrt(share)
        for source, share in compute_source_shares(docs, "n_chars")[0].items()
    }
    shares, _ = compute_source_shares(mix_sources(docs, size=col("n_chars")), "n_chars")
    assert shares == pytest.approx(
        {source: weight / sum(weights.values()) for source, weight in weights.items()},
        abs=0.015,
    )


def test_copy_counts_are_poisson_distributed(docs):
    copy_stats = (
        mix_sources(docs, {"web": 1}, epochs=1.5)
        .groupBy("doc_id")
        .agg(F.count("*"), F.max("copy"))
        .collect()
    )
    assert all(count == max_copy + 1 for _, count, max_copy in copy_stats)
    histogram = Counter(count for _, count, _ in copy_stats)
    for k in range(1, 8):
        assert histogram[k] / 15_000 == pytest.approx(
            math.exp(-2) * 2**k / math.factorial(k), abs=0.012
        )


def test_row_order_is_random_and_depends_only_on_seed(docs, like_a_cluster):
    rows = mix_sources(docs).collect()
    assert (
        mix_sources(docs.repartition(3)).collect()
        == rows
        != mix_sources(docs, seed=1).collect()
    )
    num_ascending = sum(
        row.doc_id < next_row.doc_id for row, next_row in zip(rows, rows[1:])
    )
    assert num_ascending / len(rows) == pytest.approx(0.5, abs=0.02)


def test_no_python_runs_on_executors(docs, capsys):
    mix_sources(docs).explain()
    assert not re.search("Python|Pandas|Arrow|RDD", capsys.readouterr().out)


def test_sampling_preserves_row_values(spark, on_every_corpus):
    def check(data_dir):
        input_rows = queries.read(spark, data_dir).drop("copy").collect()
        sampled_rows = (
            queries.source_mixture(spark, data_dir)
            .drop("copy", "shuffle_key")
            .collect()
        )
        assert (
            set(sampled_rows) <= set(input_rows)
            and len(sampled_rows) >= len(input_rows) / 2
        )

    on_every_corpus(check)


def test_empty_weights_return_no_rows_and_negative_weights_raise(docs):
    assert mix_sources(docs, {}).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(docs, {"web": -1})
