"""Toxicity scoring based on clauses matched by a weighted abuse grammar.

The log odds that a text is toxic are a bias plus the weights of its matched clauses, minus a length
adjustment. Training on labels adds insults to the lexicon and updates the weights; patterns absent
from the training data keep their prior weights. Scoring reads full texts and requires no shuffle.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.columns import named
from tallycast.llm.frames import (
    checkpoint_and_release_shuffle,
    make_text_udf,
    text_or_empty,
)
from tallycast.llm.grammar import (
    ABUSE_TRANSDUCER,
    PRIOR_WEIGHTS,
    CompiledTransducer,
    Tag,
)
from tallycast.llm.lexicon import learn_lexicon, build_seed_lexicon, tokenize
from tallycast.operators.ordering import top_n_per_group
from tallycast.runtime import get_parallelism

TOXICITY_THRESHOLD = 0.7
LENGTH_UNIT = 10_000
PRIOR = {"bias": -4.5, "length": 0.0, **PRIOR_WEIGHTS}
PRIOR_STRENGTH = 0.5

PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "n_clauses": pa.int32(), "worst_clause": pa.string()}
)


class ClauseMatcher:
    """Tags tokens using a lexicon and matches them against the abuse grammar."""

    def __init__(self, lexicon: Mapping[str, Tag]):
        self.symbols = {term: tag.value for term, tag in lexicon.items()}
        self.stems = tuple(term[:-1] for term in lexicon if term.endswith("*"))
        self.plain = Tag.PLAIN.value
        self.insult = Tag.INSULT.value
        self.machine = CompiledTransducer(
            ABUSE_TRANSDUCER, {self.plain, self.insult, *self.symbols.values()}
        )
        trigger_tags = Tag.INSULT | Tag.MILD_INSULT | Tag.VIOLENCE
        self.any_essential = "|".join(
            re.escape(term.rstrip("*"))
            for term, tag in lexicon.items()
            if tag & trigger_tags
        )

    def _symbol(self, token: str) -> int:
        return self.symbols.get(
            token, self.insult if token.startswith(self.stems) else self.plain
        )

    def matches(self, texts: pa.Array) -> Iterator[list[tuple[str, list[str]]]]:
        """Yield each text's matched clauses with the weight names on their transducer paths."""
        # Every weighted path requires an insult or a violent verb, so skip texts with neither.
        candidate_mask = pc.match_substring_regex(
            texts, self.any_essential, ignore_case=True
        )
        for text, is_candidate in zip(texts, candidate_mask.to_pylist()):
            tokens = tokenize(text.as_py()) if is_candidate else []
            clauses = self.machine.matched_clauses(map(self._symbol, tokens))
            yield [(" ".join(tokens[span]), path) for span, path in clauses]

    def weight_uses(self, texts: pa.Array) -> pa.Array:
        """Return a feature vector for each text, with one entry per weight in `PRIOR`."""
        rows = []
        for clauses, length in zip(self.matches(texts), _scaled_lengths(texts)):
            feature_counts = Counter(name for _, path in clauses for name in path)
            feature_counts.update(bias=1, length=length)
            rows.append([feature_counts[name] for name in PRIOR])
        return pa.array(rows, pa.list_(pa.float64()))


def _scaled_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy() / LENGTH_UNIT


def _logistic(log_odds):
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model consisting of a clause matcher and a weight for each feature in `PRIOR`."""

    matcher: ClauseMatcher
    weights: Mapping[str, float]

    def judge(self, texts: pa.Array) -> pa.Array:
        predictions = []
        baselines = self.weights["bias"] + self.weights["length"] * _scaled_lengths(
            texts
        )
        for clauses, baseline in zip(self.matcher.matches(texts), baselines):
            scored_clauses = [
                (sum(map(self.weights.get, path)), clause) for clause, path in clauses
            ]
            log_odds = baseline + sum(weight for weight, _ in scored_clauses)
            _, worst_clause = max(scored_clauses, default=(0, None))
            predictions.append((_logistic(log_odds), len(scored_clauses), worst_clause))
        return pa.array(predictions, PREDICTION_TYPE)


def build_prior_model() -> ToxicityModel:
    """Build a model from the seed lexicon and prior weights, for use without labels."""
    return ToxicityModel(ClauseMatcher(build_seed_lexicon()), PRIOR)


def _fit_weights(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression with a Gaussian prior around `PRIOR`, using damped Newton steps."""
    weights = prior = np.array(list(PRIOR.values()))

    def loss(candidate: np.ndarray) -> float:
        log_loss = np.logaddexp(
            0, np.where(labels, -1, 1) * (features @ candidate)
        ).sum()
        return log_loss + PRIOR_STRENGTH / 2 * np.sum((candidate - prior) ** 2)

    while True:
        probs = _logistic(features @ weights)
        gradient = features.T @ (probs - labels) + PRIOR_STRENGTH * (weights - prior)
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        next_weights = min(
            (weights - step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(weights) - loss(next_weights) < 1e-9:
            return weights
        weights = next_weights


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 4_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit a model on up to `rows_per_class` documents per class: toxic (1) and clean (0).

    Documents are sampled by a hash of the id. Null labels and labels with no matching document are
    ignored. If an id has several texts, the first in code-point order is used. Texts are then
    deduplicated. Falls back to the prior model if either class has no examples.
    """
    valid_labels = labels.select(
        named(id_col).alias("doc_id"), named(label_col).alias("label")
    ).dropna()
    toxic_ids, clean_ids = (
        valid_labels.filter(F.col("label").cast("int") == label)
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(rows_per_class)
        .select("doc_id", F.lit(label == 1).alias("toxic"))
        for label in (1, 0)
    )
    text = F.make_valid_utf8(text_or_empty(text_col)).alias("text")
    sampled_docs = docs.select(named(id_col).alias("doc_id"), text).join(
        F.broadcast(toxic_ids.union(clean_ids)), "doc_id"
    )
    examples = checkpoint_and_release_shuffle(
        top_n_per_group(sampled_docs, [F.col("text")], 1, ["doc_id", "toxic"])
        .repartition(get_parallelism(docs.sparkSession), "text")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    matcher = ClauseMatcher(learn_lexicon(examples))
    features_udf = make_text_udf(matcher.weight_uses, "array<double>")
    rows = sorted(examples.select(features_udf("text"), "toxic").collect())
    if len({is_toxic for _, is_toxic in rows}) < 2:
        return build_prior_model()
    weights = dict(zip(PRIOR, _fit_weights(*map(np.array, zip(*rows))).tolist()))
    # Cap the length weight at 0: length may offset a spurious match but must never raise the score.
    return ToxicityModel(matcher, weights | {"length": min(weights["length"], 0.0)})


def _predict_toxicity(model: ToxicityModel, text_col: str) -> Column:
    predict_udf = make_text_udf(
        model.judge, "score double, n_clauses int, worst_clause string"
    )
    return predict_udf(F.make_valid_utf8(text_or_empty(text_col)))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return doc_id, score (0 to 1), n_clauses (matched) and worst_clause for each input row.

    An empty text is scored from the bias alone. No text without a matched clause scores higher.
    """
    scored_df = docs.select(
        named(id_col).alias("doc_id"),
        _predict_toxicity(model, text_col).alias("verdict"),
    )
    return scored_df.select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return docs.filter(_predict_toxicity(model, text_col)["score"] < threshold)
