import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallycast.llm import jobs, language
from tallycast.runtime import create_local_df
from tests.helpers import to_tuples
from tests.llm.corpora import to_multiset, make_documents_df

TRAINING_TEXTS = {
    "de": ["der Hund läuft über die Straße", "die Katze schläft"],
    "en": ["the dog runs across the street", "the cat sleeps there"],
}


def code_length(training_texts: list[str], text: str, order: int) -> float:
    """Compute the code length in bits, byte by byte, using PPM method C with exclusions."""

    def iter_byte_contexts(document: str):
        data = b"\n" * order + document.encode()
        for i in range(order, len(data)):
            yield data[i], [data[i - length : i] for length in range(order, -1, -1)]

    tree, bits = defaultdict(Counter), 0.0
    for training_text in training_texts:
        for byte, contexts in iter_byte_contexts(training_text):
            for context in contexts:
                tree[context][byte] += 1
    for byte, contexts in iter_byte_contexts(text):
        excluded = set()
        for counts in (tree[context] for context in contexts if context in tree):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / counts.get(byte, len(counts)))
            if byte in counts:
                break
            excluded.update(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def lessons(spark):
    rows = [(lang, text) for lang, texts in TRAINING_TEXTS.items() for text in texts]
    return create_local_df(
        spark, [*rows, *rows, (None, "x"), ("fr", None)], "lang string, text string"
    )


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_implementation(lessons, monkeypatch, order):
    model = language.fit_languages(lessons, order)
    monkeypatch.setattr(language, "CODED_AT_ONCE", 7)
    texts = ["the dog sleeps", "", "über die 中文 Katze\x00", "t"]
    expected = [
        [code_length(lang_texts, text, order) for text in texts]
        for lang_texts in TRAINING_TEXTS.values()
    ]
    assert list(model.trees) == list(TRAINING_TEXTS)
    assert model.code_lengths(pa.array(texts)) == pytest.approx(np.array(expected))
    for context in b"oss the", b"unknown":
        ngrams = int.from_bytes(context[len(context) - order :]) << 8 | np.arange(256)
        assert np.exp2(-model.trees["en"].bits(ngrams)).sum() == pytest.approx(1)


def test_predicts_language_of_held_out_documents(spark, sample_corpus):
    labels = {row["doc_id"]: row["lang"] for row in sample_corpus.rows}
    predictions = (
        jobs.language_predictions(spark, sample_corpus.folder)
        .filter("held_out")
        .collect()
    )
    assert {row.doc_id for row in predictions} == {
        i for i in labels if zlib.crc32(b"%d" % i) % 4 == 2
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in predictions]) > 0.98


def test_language_is_undetermined_iff_text_has_no_letters(spark, corpus):
    actual = jobs.language_predictions(spark, corpus.folder).selectExpr(
        "doc_id", "lang_pred != 'und'", "score BETWEEN 0 AND 1", "held_out IS NOT NULL"
    )
    letter_flags = [
        (doc_id, any(map(str.isalpha, text))) for doc_id, text in corpus.texts()
    ]
    assert to_multiset(actual) == Counter((*row, True, True) for row in letter_flags)


def test_scores_full_text_and_breaks_ties_alphabetically(spark, lessons):
    docs = make_documents_df(
        spark, ["the dog runs " * 100_000 + "die Katze schläft " * 200_000]
    )
    model = language.fit_languages(lessons)
    assert language.identify_languages(docs, model).first().lang_pred == "de"
    tied_train_df = lessons.select(
        F.explode(F.array(F.lit("b"), F.lit("a"))).alias("lang"), "text"
    )
    predictions = language.identify_languages(
        docs, language.fit_languages(tied_train_df)
    )
    assert to_tuples(predictions.select("lang_pred", "score")) == [("a", 0.5)]


def test_sample_and_model_respect_size_limits(spark, sample_corpus):
    docs = jobs.read_documents(spark, sample_corpus.folder)
    sample = language._sample_training_texts(
        docs.select("lang", "text"), 20, max_languages=4
    )
    assert {count for _, count in to_tuples(sample.groupBy("lang").count())} == {20}
    model = language.fit_languages(docs, max_grams=400)
    assert [len(tree.depths[-1].grams) for tree in model.trees.values()] == [100] * 4
