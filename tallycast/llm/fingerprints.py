"""Document fingerprints that add up: a homomorphic hash of the multiset of paragraphs.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors modulo a
power of two (Bellare and Micciancio, "A New Paradigm for Collision-Free Hashing", 1997). So the
order of paragraphs does not matter, and paragraphs can be added or taken out without the rest of
the text. The entries are small and centred on 0, which makes the vectors of different paragraphs
nearly orthogonal: two fingerprints also tell how much their texts share. They guard against
accidents, not against forgery.

A paragraph is a line that holds a word, compared exactly. A text without any, or null, has the
all-zero fingerprint. Fingerprints are lowercase hex, and all steps are built-in functions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallycast.functions.columns import named
from tallycast.llm.frames import WORD_PATTERN

NUM_LANES = 128
HEX_DIGITS_PER_LANE = 4
MODULUS = 16**HEX_DIGITS_PER_LANE
# A paragraph's entries are the odd numbers from -15 to 15.
MAX_ENTRY_VALUE = 15


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed a single time however often it is mentioned."""
    return F.transform(F.array(value), use)[0]


def _to_hex(lanes: Column) -> Column:
    def digits(lane: Column) -> Column:
        return F.lpad(F.hex(lane.bitwiseAND(MODULUS - 1)), HEX_DIGITS_PER_LANE, "0")

    return F.lower(F.array_join(F.transform(lanes, digits), ""))


def _to_lanes(hexed: Column) -> Column:
    """The lanes as the residues nearest to 0."""

    def signed(digits: Column) -> Column:
        return (
            F.conv(digits, 16, 10).cast("long") + MODULUS // 2
        ) % MODULUS - MODULUS // 2

    return F.transform(
        F.regexp_extract_all(hexed, F.lit("." * HEX_DIGITS_PER_LANE), 0), signed
    )


def split_paragraphs(text: Column) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(
        F.split(F.coalesce(text, F.lit("")), r"\r?\n"),
        lambda line: line.rlike(WORD_PATTERN),
    )


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text."""

    def add(lanes: Column, digest: Column) -> Column:
        def entry(lane: Column) -> Column:
            return (
                2 * F.xxhash64(lane, digest).bitwiseAND(MAX_ENTRY_VALUE)
                - MAX_ENTRY_VALUE
            )

        return F.transform(lanes, lambda so_far, lane: so_far + entry(lane))

    digests = F.transform(
        split_paragraphs(text), lambda paragraph: F.unhex(F.sha2(paragraph, 256))
    )
    return F.aggregate(
        digests, F.array_repeat(F.lit(0).cast("long"), NUM_LANES), add, _to_hex
    )


def add_to_fingerprint(whole: Column, text: Column) -> Column:
    """The fingerprint `whole` after the paragraphs of `text` have been added anywhere."""
    added = _to_lanes(fingerprint(text))
    return _to_hex(
        F.zip_with(_to_lanes(whole), added, lambda lane, entry: lane + entry)
    )


def remove_from_fingerprint(whole: Column, text: Column) -> Column:
    """The fingerprint `whole` after the paragraphs of `text` have been taken out."""
    removed = _to_lanes(fingerprint(text))
    return _to_hex(
        F.zip_with(_to_lanes(whole), removed, lambda lane, entry: lane - entry)
    )


def estimate_jaccard_similarity(left: Column, right: Column) -> Column:
    """From two fingerprints, an estimate of the Jaccard similarity of their paragraphs, 0 to 1.

    It is 1 only for equal fingerprints. Its standard error is about 0.05.
    """

    def dot(first: Column, second: Column) -> Column:
        products = F.zip_with(first, second, lambda a, b: a * b)
        return F.aggregate(
            products, F.lit(0).cast("long"), lambda so_far, each: so_far + each
        )

    def overlap(pair: Column) -> Column:
        shared = dot(pair[0], pair[1])
        both = dot(pair[0], pair[0]) + dot(pair[1], pair[1])
        return _evaluate_once(
            shared, lambda known: F.greatest(known, F.lit(0)) / (both - known)
        )

    estimate = _evaluate_once(F.array(_to_lanes(left), _to_lanes(right)), overlap)
    return F.when(left == right, 1.0).otherwise(estimate)


def fingerprint_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per input row: doc_id and fingerprint. Nothing is shuffled."""
    return docs.select(
        named(id_col).alias("doc_id"), fingerprint(named(text_col)).alias("fingerprint")
    )


def aggregate_fingerprints(
    df: DataFrame, keys: Sequence[str], fingerprint_col: str = "fingerprint"
) -> DataFrame:
    """Per group, the fingerprint of all its documents together, such as a shard's or a source's.

    Two copies of a corpus agree on it however their rows are ordered. Null keys form a group.
    """
    group = F.struct(*map(named, keys)).alias("group")
    lanes = df.select(
        group, F.posexplode(_to_lanes(named(fingerprint_col))).alias("lane", "entry")
    )
    sums = lanes.groupBy("group", "lane").agg(F.sum("entry").alias("entry"))
    in_order = F.sort_array(F.collect_list(F.struct("lane", "entry")))["entry"]
    combined = sums.groupBy("group").agg(in_order.alias("lanes"))
    return combined.select("group.*", _to_hex(F.col("lanes")).alias(fingerprint_col))
