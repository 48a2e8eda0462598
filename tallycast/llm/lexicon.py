"""Lexicon for the abuse grammar: a small seed list plus insults learned from labeled examples.

A cue is a lowercase word, or a stem such as `imbecil*`, which matches every word with that prefix.
"""

import re
from collections import Counter
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallycast.llm.frames import map_slices
from tallycast.llm.grammar import Tag

TOKEN_PATTERN = re.compile(r"""[^\W\d_]+(?:['’](?:t|ll|re|m)\b)?|[.!?;\n"“”„«»]""")
STEM_LENGTHS = range(3, 10)

# Minimum coverage gain, in toxic texts, for a new cue. A much lower minimum applies to whole words
# whose association with toxic texts has a p-value below exp(-SIGNIFICANCE_THRESHOLD).
MIN_GAIN = 2.0
MIN_GAIN_IF_SIGNIFICANT = 0.1
SIGNIFICANCE_THRESHOLD = 7.0

# Common words for each tag in English, German, French and Spanish. Words with a harmless meaning in
# another of these languages, such as "die" and "con", are excluded.
SEED_WORDS = {
    Tag.INSULT: """
        asshole assholes bastard bastards bitch cretin dickhead dimwit dumbass halfwit idiot idiots
        imbecile jackass loser losers lowlife moron morons scum scumbag shithead slut whore
        abschaum arschloch dummkopf mistkerl schlampe trottel vollidiot
        abruti connard connasse crétin imbécile salaud salope
        cabrón escoria gilipollas idiota imbécil pendejo""",
    Tag.MILD_INSULT: """
        clown creep disgusting dumb filthy fool freak garbage jerk pathetic pig stupid trash ugly
        useless vermin worthless
        blöd dumm erbärmlich widerlich
        débile minable stupide
        asqueroso estúpida estúpido tonto""",
    Tag.VIOLENCE: """
        beat burn choke destroy hang hurt kill murder punch shoot slap stab strangle torture
        erschieße erwürge töte töten frapper tuer golpear matar""",
    Tag.INTENT: "gonna i i'll i'm we we'll ich wir je nous vamos voy",
    Tag.TARGET: """
        her him them u you you're your
        dein deine dich dir du euch toi tu vous ti tú usted ustedes""",
    Tag.TARGET | Tag.INTENT: "yourself yourselves",
    Tag.NEGATOR: """
        aren't can't didn't doesn't don't isn't neither never no nobody nor not wasn't weren't won't
        wouldn't kein keine nicht nie niemals aucun jamais pas jamás nadie nunca""",
    Tag.REPORTER: """
        alleged called claimed claims quoted reported said says shouted told wrote
        nannte sagt sagte schrieb dit disait écrit traité dice dijo escribió llamó""",
    Tag.QUOTE: '" “ ” „ « »',
    Tag.CLAUSE_END: ". ! ? ; but however aber sondern mais pero",
}


def build_seed_lexicon() -> dict[str, Tag]:
    """Map each seed word to its tag, including straight and curly apostrophe variants."""
    tags = {word: tag for tag, words in SEED_WORDS.items() for word in words.split()}
    curly_variants = {word.replace("'", "’"): tag for word, tag in tags.items()}
    return tags | curly_variants | {"\n": Tag.CLAUSE_END | Tag.LINE_END}


def tokenize(text: str) -> list[str]:
    """Split text into lowercase words, clause delimiters and quotes, and append a newline token."""
    return [*TOKEN_PATTERN.findall(text.lower()), "\n"]


def _count_cues(text: str) -> Counter:
    counts = Counter()
    for word, count in Counter(tokenize(text)).items():
        if word.isalpha():
            counts[word] = count
            for length in range(
                STEM_LENGTHS.start, min(len(word) + 1, STEM_LENGTHS.stop)
            ):
                counts[word[:length] + "*"] += count
    return counts


def _document_frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
    doc_freq, toxic_doc_freq = Counter(), Counter()
    for text, is_toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
        cues = _count_cues(text).keys()
        doc_freq.update(cues)
        toxic_doc_freq.update(cues if is_toxic else ())
    n_toxic = np.array([toxic_doc_freq[cue] for cue in doc_freq], np.int64)
    n_clean = np.array(list(doc_freq.values()), np.int64) - n_toxic
    return pa.record_batch(
        {"cue": pa.array(doc_freq, pa.string()), "toxic": n_toxic, "clean": n_clean}
    )


def _count_cue_occurrences(
    toxic_texts: DataFrame, cue_to_id: Mapping[str, int]
) -> pd.DataFrame:
    """Count occurrences per (text id, cue id) pair, with texts numbered from 0."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        records = [
            (key, cue_to_id[cue], count)
            for key, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist())
            for cue, count in _count_cues(text).items()
            if cue in cue_to_id
        ]
        columns = np.array(records, np.int64).reshape(-1, 3).T
        return pa.record_batch(list(columns), ["text", "cue", "n"])

    keyed_texts = toxic_texts.select(F.xxhash64("text").alias("key"), "text")
    occurrences = (
        map_slices(keyed_texts, count_batch, "text long, cue long, n long")
        .toArrow()
        .to_pandas()
    )
    occurrences = occurrences.sort_values(["text", "cue"], ignore_index=True)
    return occurrences.assign(text=pd.factorize(occurrences["text"])[0])


def _select_covering_cues(
    cue_stats: pd.DataFrame, occurrences: pd.DataFrame
) -> list[str]:
    """Select cues by greedy set cover over the toxic texts.

    Each insult occurrence halves a text's uncovered weight. This skips harmless words that only
    co-occur with insults, such as the words of a toxic text with many near-duplicates.
    """
    text_ids = occurrences["text"].to_numpy()
    cue_ids = occurrences["cue"].to_numpy()
    decay = 0.5 ** occurrences["n"].values
    uncovered_weight = np.ones(text_ids.max(initial=-1) + 1)
    terms = cue_stats["cue"].str.rstrip("*")
    is_stem = (terms != cue_stats["cue"]).to_numpy()
    is_available = np.ones(len(cue_stats), bool)

    def select_cue(cue_id: int) -> None:
        uncovered_weight[text_ids[cue_ids == cue_id]] *= decay[cue_ids == cue_id]
        is_broader = is_stem & terms.map(terms[cue_id].startswith).to_numpy(bool)
        is_narrower = is_stem[cue_id] & terms.str.startswith(terms[cue_id]).to_numpy(
            bool
        )
        is_available[is_broader | is_narrower] = is_available[cue_id] = False

    for seed_id in np.flatnonzero(cue_stats["is_seed"]):
        select_cue(seed_id)
    is_significant = ~is_stem & (
        cue_stats["surprise"].to_numpy() >= SIGNIFICANCE_THRESHOLD
    )
    selected_cues = []
    while True:
        gain = np.bincount(
            cue_ids, uncovered_weight[text_ids] * (1 - decay), len(cue_stats)
        ).round(9)
        net_gain = gain - cue_stats["clean"].to_numpy() / 2
        meets_min_gain = (net_gain >= MIN_GAIN) | (
            is_significant & (gain >= MIN_GAIN_IF_SIGNIFICANT)
        )
        if not np.any(meets_min_gain & is_available):
            return selected_cues
        best_id = np.where(meets_min_gain & is_available, net_gain, -np.inf).argmax()
        select_cue(best_id)
        selected_cues.append(cue_stats["cue"][best_id])


def learn_lexicon(
    examples: DataFrame, min_lift: float = 10, max_candidates: int = 5_000
) -> dict[str, Tag]:
    """Refine and extend the seed lexicon from a bounded table of distinct (`text`, `toxic`) rows.

    A cue's lift is how many times more likely it is to appear in a toxic text than in a clean one.
    Seed insults are promoted to `Tag.INSULT` if their lift is at least `min_lift`, and dropped if
    they are about as common in clean texts. Of the `max_candidates` most frequent other cues that
    meet `min_lift`, those that cover otherwise uncovered toxic texts are added.
    """
    lexicon = build_seed_lexicon()
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return lexicon
    seed_insults = [
        word for word, tag in lexicon.items() if tag & (Tag.INSULT | Tag.MILD_INSULT)
    ]
    lift = (F.col("toxic") / class_counts[True]) / (
        (F.col("clean") + 0.5) / class_counts[False]
    )
    is_candidate = (
        ~F.col("cue").isin(*lexicon) & (F.col("toxic") >= 3) & (lift >= min_lift)
    )
    # Negative log of the Chernoff bound on the probability of a class split this uneven.
    pooled_rate = (F.col("toxic") + F.col("clean")) / sum(class_counts.values())
    significance = sum(
        F.when(
            F.col(name) > 0, F.col(name) * F.log(F.col(name) / (pooled_rate * size))
        ).otherwise(0)
        for name, size in (
            ("toxic", class_counts[True]),
            ("clean", class_counts[False]),
        )
    )
    cue_stats = (
        map_slices(
            examples, _document_frequencies, "cue string, toxic long, clean long"
        )
        .groupBy("cue")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumns(
            {
                "lift": lift,
                "surprise": significance,
                "is_seed": F.col("cue").isin(seed_insults),
            }
        )
        .where(F.col("is_seed") | is_candidate)
        # Break ties in favor of the most specific cue.
        .orderBy(
            F.desc("is_seed"),
            F.desc("toxic"),
            F.col("cue").endswith("*"),
            -F.length("cue"),
            "cue",
        )
        .limit(len(seed_insults) + max_candidates)
        .toArrow()
        .to_pandas()
    )
    is_rejected_seed = (
        cue_stats["is_seed"] & (cue_stats["clean"] >= 10) & (cue_stats["lift"] < 2)
    )
    for word in cue_stats["cue"][is_rejected_seed]:
        del lexicon[word]
    cue_stats = cue_stats[~is_rejected_seed].reset_index(drop=True)
    confirmed_seeds = cue_stats["cue"][
        cue_stats["is_seed"] & (cue_stats["lift"] >= min_lift)
    ]
    occurrences = _count_cue_occurrences(
        examples.where("toxic"), dict(zip(cue_stats["cue"], cue_stats.index))
    )
    return lexicon | dict.fromkeys(
        [*confirmed_seeds, *_select_covering_cues(cue_stats, occurrences)], Tag.INSULT
    )
