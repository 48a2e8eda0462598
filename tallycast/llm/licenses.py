"""License detection by matching digests of canonicalized text against a catalog.

Canonicalization removes differences that the SPDX matching guidelines ignore: case, whitespace,
punctuation, comment markers, list numbers, copyright lines and equivalent spellings. A passage
matches a license only if the digest of the entire passage matches, so a changed condition or an
added "not" never matches the original. The passages looked up are the full text, each paragraph
and each line.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallycast.functions.columns import named
from tallycast.llm.frames import checkpoint_and_release_shuffle, text_or_empty
from tallycast.llm.license_texts import (
    FULL_TEXT_DIGESTS,
    LICENSES,
    NOTICE_PARTS,
    LICENSE_TEXTS,
)
from tallycast.runtime import create_local_df

CATEGORY_PRECEDENCE = ("restricted", "copyleft", "permissive")
MAX_BROADCAST_CATALOG_ROWS = 100_000

# Maps spelling variants to their canonical form. Applied after punctuation is replaced by spaces.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "non commercial": "noncommercial",
    "organis": "organiz",
    "per cent": "percent",
    "programme": "program",
    "recognis": "recogniz",
    "sub license": "sublicense",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Require a copyright symbol or a year, since a wrapped line may also begin with "copyright".
_COPYRIGHT_LINE_PATTERN = (
    r"(?:copyright:? *(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\) *\d{4})[^\n]*"
    r"(?:\n[^a-z\n]*all rights reserved)?"
)
_LIST_NUMBER_PATTERN = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)] "
IGNORED_TEXT_PATTERN = (
    rf"\n[ \t#*/;%>-]*+(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN})"
)
# Matches any word separator within a line, unless it is already a single space.
SEPARATOR_PATTERN = r"(?:[^a-z \n\p{L}\p{N}]| [^a-z\n\p{L}\p{N}])[^a-z\n\p{L}\p{N}]*+"


def _normalize_lines(text: Column) -> Column:
    """Normalize text to lowercase alphanumeric tokens separated by single spaces or newlines."""
    normalized = F.regexp_replace(
        F.concat(F.lit("\n"), F.lower(text)), IGNORED_TEXT_PATTERN, "\n"
    )
    normalized = F.regexp_replace(
        F.replace(normalized, F.lit("&"), F.lit(" and ")), SEPARATOR_PATTERN, " "
    )
    for padded_newline in (" \n", "\n "):
        normalized = F.replace(normalized, F.lit(padded_newline), F.lit("\n"))
    return F.btrim(normalized, F.lit(" \n"))


def _digest(normalized: Column) -> Column:
    canonical = F.array_join(F.array_remove(F.split(normalized, "\n"), ""), " ")
    for variant, replacement in EQUIVALENT_SPELLINGS.items():
        canonical = F.replace(canonical, F.lit(variant), F.lit(replacement))
    return F.sha2(canonical, 256)


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 of a text's canonical form. Use it to build a custom license catalog."""
    return _digest(_normalize_lines(text))


def default_catalog(spark: SparkSession) -> DataFrame:
    """Return license, category and digest for common full texts, headers and one-line notices."""
    text_rows = []
    for spdx_id, (category, aliases) in LICENSES.items():
        templates = (" ".join(parts) for parts in product(*NOTICE_PARTS))
        variants = [
            template.format(name)
            for template in templates
            for name in (spdx_id, *aliases)
        ]
        variants += f"SPDX-License-Identifier: {spdx_id}", f"License: {spdx_id}"
        for body in LICENSE_TEXTS.get(spdx_id, ()):
            titles = "", f"{spdx_id} License", f"The {spdx_id} License ({spdx_id})"
            variants += (f"{title}\n{body}" for title in titles)
        text_rows += ((spdx_id, category, variant) for variant in variants)
    hashed_texts = create_local_df(
        spark, text_rows, "license string, category string, text string"
    ).select("license", "category", canonical_digest(F.col("text")).alias("digest"))
    precomputed_rows = [
        (name, LICENSES[name][0], digest) for name, digest in FULL_TEXT_DIGESTS.items()
    ]
    return hashed_texts.union(
        create_local_df(spark, precomputed_rows, hashed_texts.schema.toDDL())
    )


def scan_licenses(
    docs: DataFrame,
    catalog: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return doc_id, licenses (sorted), category and is_license_text for each input row.

    `catalog` has the same schema as `default_catalog`. The category is the strictest one matched,
    or `unknown` if nothing matches, as with an empty text. is_license_text is true if the entire
    text matched. Only the matches and the ids are shuffled.
    """
    lookup = checkpoint_and_release_shuffle(
        default_catalog(docs.sparkSession) if catalog is None else catalog
    )
    if lookup.count() <= MAX_BROADCAST_CATALOG_ROWS:
        lookup = F.broadcast(lookup)
    text = text_or_empty(text_col)
    key = F.struct(
        named(id_col).alias("doc_id"), F.xxhash64(text).alias("text_hash")
    ).alias("key")
    passages = F.concat(
        F.array("bare"), F.split("bare", "\n\n+"), F.split("bare", "\n")
    )
    matches = (
        docs.select(key, _normalize_lines(text).alias("bare"))
        .select(
            "key", F.posexplode(F.array_distinct(passages)).alias("place", "passage")
        )
        .select("key", "place", _digest(F.col("passage")).alias("digest"))
        .join(lookup, "digest")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("license")).alias("licenses"),
            F.collect_set("category").alias("categories"),
            (F.min("place") == 0).alias("is_license_text"),
        )
    )
    strictest_first = (
        F.when(F.array_contains("categories", category), category)
        for category in CATEGORY_PRECEDENCE
    )
    return (
        docs.select(key)
        .join(matches, "key", "left")
        .select(
            "key.doc_id",
            F.coalesce("licenses", F.array()).alias("licenses"),
            F.coalesce(*strictest_first, F.lit("unknown")).alias("category"),
            F.coalesce("is_license_text", F.lit(False)).alias("is_license_text"),
        )
    )
