import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallycast.llm import exact_dedup, jobs, sql
from tallycast.runtime import create_local_df
from tests.helpers import to_tuples
from tests.llm.corpora import (
    to_multiset,
    make_documents_df,
    get_physical_plan,
    run_corpus_sql,
)


def test_duplicate_groups_match_sql(spark, corpus):
    actual = jobs.exact_duplicates(spark, corpus.folder)
    expected = run_corpus_sql(sql.EXACT_DUPLICATES_SQL, corpus)
    assert actual.columns == expected.column_names
    assert to_multiset(actual) == to_multiset(expected)
    assert "Python" not in get_physical_plan(actual)


@pytest.mark.parametrize("counters", [1, 8, 1_000])
def test_results_are_independent_of_heavy_hitter_sketch_size(
    spark, awkward_corpus, counters
):
    docs = jobs.read_documents(spark, awkward_corpus.folder).repartition(3)
    expected = run_corpus_sql(sql.EXACT_DUPLICATES_SQL, awkward_corpus)
    assert to_multiset(
        exact_dedup.find_exact_duplicates(docs, counters=counters)
    ) == to_multiset(expected)
    deduped_df = exact_dedup.drop_exact_duplicates(docs, counters=counters)
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        expected.filter(expected["kept"]).select(["doc_id"])
    )


def test_misra_gries_retains_frequent_items_across_merges(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SUMMARIES_PER_MERGE", 2)
    rng, counters = random.Random(0), 20
    items = [int(rng.paretovariate(0.4)) % 10**9 for _ in range(6_000)]
    df = create_local_df(spark, zip(items), "value long").repartition(11)
    summary = dict(to_tuples(exact_dedup.misra_gries(df, "value", counters)))
    assert len(summary) <= counters
    for item, count in Counter(items).items():
        assert count - len(items) / (counters + 1) <= summary.get(item, 0) <= count


def test_frequent_text_is_detected_as_heavy_hitter_with_exact_count(spark):
    text = F.when(F.col("id") % 3 == 1, "copied").otherwise(F.col("id").cast("string"))
    docs = spark.range(30_000, numPartitions=7).select(
        F.col("id").alias("n"), text.alias("body")
    )
    heavy_hitters = exact_dedup._find_heavy_hitters(
        exact_dedup._compute_digests(docs, "n", "body"), None
    )
    assert to_tuples(heavy_hitters.select("winner.doc_id", "group_size")) == [
        (1, 10_000)
    ]
    assert exact_dedup.drop_exact_duplicates(docs, "n", "body").count() == 20_001


def test_drop_exact_duplicates_preserves_all_columns(spark):
    docs = make_documents_df(spark, ["a b", "a\n b", "a b ", None, ""])
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(deduped_df.collect()) == docs.filter("doc_id IN (0, 2, 3)").collect()
