from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tallycast.llm import jobs, token_counts
from tests.llm.corpora import to_multiset, make_documents_df, get_physical_plan

texts = (
    st.text()
    | st.text(" ▁\r\n;=-ethna")
    | st.text("ab =", max_size=6).map(lambda s: s * 150)
)


@pytest.fixture(scope="module")
def model(tokenizer_dir):
    return SentencePieceProcessor(
        model_file=str(tokenizer_dir / jobs.COUNTING_TOKENIZER)
    )


@pytest.fixture(scope="module")
def table(model):
    return token_counts.MergeTable(model)


def test_token_counts_match_sentencepiece(spark, corpus, model):
    counts = [
        (doc_id, text, len(model.encode(text))) for doc_id, text in corpus.texts()
    ]
    expected = Counter(
        (doc_id, len(text.encode()), n, n > 4096) for doc_id, text, n in counts
    )
    actual = jobs.document_token_counts(spark, corpus.folder)
    assert to_multiset(actual) == expected
    assert "Exchange" not in get_physical_plan(actual)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(texts, min_size=1, max_size=6))
def test_vectorized_and_heap_merges_match_sentencepiece_on_arbitrary_text(
    model, table, batch
):
    actual = token_counts._count_tokens_per_text(model, table, pa.array(batch))
    assert actual.tolist() == [len(model.encode(text)) for text in batch]


def test_count_tokens_ignores_extra_columns(spark, tokenizer_dir):
    docs = make_documents_df(spark, ["the", None])
    actual = token_counts.count_tokens(docs, tokenizer_dir / jobs.COUNTING_TOKENIZER)
    assert to_multiset(actual) == Counter([(0, 3, 1), (1, 0, 0)])
