from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallycast.llm import jobs, mixing
from tests.helpers import to_tuples
from tests.llm.corpora import to_multiset, make_documents_df, words_of


def exact_targets(source_sizes: Counter) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle((5, 2, 1))))
    targets = {}
    remaining = Fraction(source_sizes.total())
    for source in sorted(
        sources, key=lambda source: Fraction(source_sizes[source], weights[source])
    ):
        targets[source] = min(
            3 * source_sizes[source],
            remaining * weights[source] / sum(weights.values()),
        )
        remaining -= targets[source]
        del weights[source]
    return targets


def test_each_source_is_within_half_a_document_of_capped_target(spark, corpus):
    source_sizes, max_doc_sizes = Counter(), Counter()
    for row in corpus.rows:
        source_sizes[row["source"]] += len(words_of(row["text"]))
        max_doc_sizes[row["source"]] = max(
            max_doc_sizes[row["source"]], len(words_of(row["text"]))
        )
    targets = exact_targets(source_sizes)
    sampled_sizes = Counter()
    docs = jobs.read_documents(spark, corpus.folder)
    plan = mixing.plan_mix(docs, jobs.source_schedule).collect()
    assert len(plan) == len(corpus.rows)
    for row, doc_size, source_size, target, positions, sampled_size in plan:
        assert (doc_size, source_size) == (
            len(words_of(row.text)),
            source_sizes[row.source],
        )
        assert target == pytest.approx(float(targets[row.source]))
        assert sampled_size == doc_size * len(positions) <= 3 * doc_size
        assert all(0 <= position <= 1 for position in positions)
        sampled_sizes[row.source] += sampled_size
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in source_sizes
    )
    report = jobs.source_mix(spark, corpus.folder).select("doc_id", "taken")
    assert to_multiset(report) == Counter(
        (entry.row.doc_id, entry.taken) for entry in plan
    )


def test_source_mix_follows_schedule_in_every_training_decile(spark):
    source = F.array(*map(F.lit, ["fading", "late", "peaked", "unlisted"]))[
        F.col("doc_id") % 4
    ]
    docs = make_documents_df(spark, ["word " * (1 + i % 7) for i in range(8_000)])
    docs = docs.withColumn("source", source)
    times = (0, 0.4, 1)
    weights = {"fading": (4, 1, 0), "late": (0, 0, 3), "peaked": (0, 3, 1)}
    plan = mixing.plan_mix(docs, mixing.MixingSchedule(weights, times), budget=0.9)
    ordered_df = mixing.build_training_order(plan)
    assert ordered_df.select("row.*").columns == docs.columns
    positions, sources, texts = zip(
        *to_tuples(ordered_df.select("position", "row.source", "row.text"))
    )
    sizes = np.array([len(words_of(text)) for text in texts])
    assert np.abs(np.cumsum(sizes) / sizes.sum() - positions).max() < 0.001
    deciles = (np.array(positions) * 10).astype(int)
    assert set(sources) == set(weights)
    for name, source_weights in weights.items():
        shares = np.bincount(
            deciles, sizes * (np.array(sources) == name)
        ) / np.bincount(deciles, sizes)
        assert shares == pytest.approx(
            np.interp(np.arange(0.05, 1, 0.1), times, source_weights) / 4, abs=0.01
        )


def test_plan_depends_on_seed_but_not_partitioning(spark, sample_corpus):
    docs = jobs.read_documents(spark, sample_corpus.folder)

    def collect_order(df, seed):
        plan = mixing.plan_mix(df, jobs.source_schedule, seed=seed)
        return sorted(
            to_tuples(
                mixing.build_training_order(plan).select("position", "row.doc_id")
            )
        )

    assert (
        collect_order(docs, 1)
        == collect_order(docs.repartition(7), 1)
        != collect_order(docs, 2)
    )


@pytest.mark.parametrize(
    "weights, times", [((1,), (0, 1)), ((1, -1), (0, 1)), ((1, 1), (0, 2))]
)
def test_rejects_invalid_schedules(weights, times):
    with pytest.raises(ValueError):
        mixing.MixingSchedule({"web": weights}, times)
