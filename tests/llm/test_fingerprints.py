import re

import numpy as np
from pyspark.sql import functions as F

from tallycast.llm import fingerprints, jobs
from tallycast.llm.fingerprints import (
    remove_from_fingerprint,
    fingerprint,
    add_to_fingerprint,
    estimate_jaccard_similarity,
)
from tallycast.runtime import create_local_df
from tests.helpers import to_tuples
from tests.llm.corpora import make_documents_df, get_physical_plan, words_of


def test_fingerprints_match_iff_paragraph_multisets_match(spark, corpus):
    docs = jobs.read_documents(spark, corpus.folder)
    pairs = {
        (digest, tuple(sorted(filter(words_of, re.split(r"\r?\n", text or "")))))
        for digest, text in to_tuples(docs.select(fingerprint(F.col("text")), "text"))
    }
    assert (
        len(pairs) == len(dict(pairs)) == len({paragraphs for _, paragraphs in pairs})
    )
    assert not re.search(
        "Python|Exchange", get_physical_plan(fingerprints.fingerprint_documents(docs))
    )


def test_fingerprint_ignores_order_and_blank_lines_but_not_duplicates(spark):
    docs = make_documents_df(
        spark, ["a\nb", "b\r\n \n\na\n", "a\nb\na", "a b", None, " \n"]
    )
    digests = [
        digest for _, digest in to_tuples(fingerprints.fingerprint_documents(docs))
    ]
    assert digests[0] == digests[1] and len(set(digests)) == 4
    assert digests[4] == digests[5] == "0" * 512


def test_paragraphs_can_be_added_and_removed_incrementally(spark):
    rows = [
        ("a\nb", "c"),
        ("", "a\na"),
        ("a", ""),
        ("wraps around\n" * 9_000, "wraps around"),
    ]
    base, extra = F.col("base"), F.col("extra")
    combined = fingerprint(F.concat_ws("\n", extra, base))
    checks = create_local_df(spark, rows, "base string, extra string").select(
        add_to_fingerprint(fingerprint(base), extra) == combined,
        remove_from_fingerprint(combined, extra) == fingerprint(base),
    )
    assert set(to_tuples(checks)) == {(True, True)}


def test_estimate_approximates_paragraph_jaccard_similarity(spark):
    def make_paragraphs(start: int, count: int) -> str:
        return "\n".join(f"paragraph {i}" for i in range(start, start + count))

    rows = [
        (make_paragraphs(1_000 * shift, 60), make_paragraphs(1_001 * shift, 60))
        for shift in range(61)
    ]
    df = create_local_df(spark, [*rows, ("", ""), ("", "a")], "a string, b string")
    estimate = estimate_jaccard_similarity(
        fingerprint(F.col("a")), fingerprint(F.col("b"))
    )
    *scores, both_empty, one_empty = (
        score for (score,) in to_tuples(df.select(estimate))
    )
    errors = np.array(scores) - [(60 - shift) / (60 + shift) for shift in range(61)]
    assert np.sqrt(np.mean(errors**2)) < 0.06
    assert (scores[0], both_empty, one_empty) == (1, 1, 0)
    assert all(0 <= score < 1 for score in scores[1:])


def test_aggregated_fingerprint_matches_fingerprint_of_concatenated_texts(spark):
    rows = [(1, "a\nb"), (1, "c"), (1, "c"), (None, "d")]
    docs = create_local_df(spark, rows, "lane int, text string")
    fingerprinted_df = docs.withColumn("fingerprint", fingerprint(F.col("text")))
    concatenated_df = docs.groupBy("lane").agg(
        F.concat_ws("\n", F.collect_list("text")).alias("text")
    )
    expected = concatenated_df.select("lane", fingerprint(F.col("text")))
    assert dict(
        to_tuples(fingerprints.aggregate_fingerprints(fingerprinted_df, ["lane"]))
    ) == dict(to_tuples(expected))
