"""Entity resolution for country names, without pairwise comparison.

Different countries can be one letter apart, so every match type except spelling also requires matching attributes.
Each match type generates *match keys* for a name, and names that share a key are treated as the same country:

- spelling: the same letters, ignoring case, accents, whitespace and punctuation.
- typo: the same letters after deleting one from either name or both, with the same region and
  urbanisation rate. This covers a single insertion, deletion, substitution or transposition.
- title: the same words apart from stop words such as "Republic of", with the same region and
  similar numeric attributes.
- abbreviation: the same initial and attributes, provided that one name is a subsequence of the other.
- renamed: the same attributes. Only a blank name or one that is no longer reported is linked by this key.

Names that share a key link to the most preferred one, so the cost is linear in the number of names.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    log,
    regexp_extract_all,
    regexp_replace,
    rlike,
    sequence,
    size,
    struct,
    substr,
    substring,
    to_json,
    transform,
    when,
)

from starloom.functions.text import normalise_and_lowercase
from starloom.operators.joins import allow_skew_join
from starloom.storage import ScratchSpace

MATCH_ATTRIBUTES = ("region", "urbanization_rate", "gdp_per_capita")
# Ordered from strongest to weakest.
MATCH_TYPES = ("spelling", "typo", "title", "abbreviation", "renamed")
# Words in official names that are often abbreviated, reordered or omitted, and do not distinguish countries.
STOP_WORDS = (
    "the",
    "of",
    "republic",
    "rep",
    "kingdom",
    "federation",
    "fed",
    "union",
    "state",
)
# Values within this ratio of each other always count as similar; values beyond its square never do.
MAX_ATTRIBUTE_RATIO = 1.15


def standardize_names(
    mentions: DataFrame,
    scratch: ScratchSpace,
    *,
    min_typo_length: int = 4,
    min_share: float = 0.1,
) -> DataFrame:
    """Match names given ``country``, its ``MATCH_ATTRIBUTES``, a ``reports`` count and a nullable ``country_id``.

    Returns each name with its ``reports``, its ``standard_name``, the match type as ``evidence`` (null
    for a standard name) and the ``country_id`` for its whole cluster (null if the cluster has none).

    Names shorter than ``min_typo_length`` skip typo matching, since one edit changes too much of them.
    Attribute sets seen in less than ``min_share`` of a name's reports may be data errors and are ignored,
    unless they are already stored or are its most frequent set. Every name therefore keeps at least one.
    """
    aggs = F.sum("reports").alias("reports"), F.min("country_id").alias("country_id")
    profiles = scratch.keep(
        mentions.filter("country IS NOT NULL")
        .groupBy("country", *MATCH_ATTRIBUTES)
        .agg(*aggs)
    )
    names = scratch.keep(_tokenize_names(profiles.groupBy("country").agg(*aggs)))
    match_keys = _build_match_keys(
        _with_trusted_attributes(names, profiles, min_share), min_typo_length
    )
    links = _resolve_roots(scratch.keep(_select_best_links(match_keys)), scratch)

    matched_df = names.join(links, "country", "left").withColumn(
        "standard_name", coalesce("leader", "country")
    )
    root_id = F.min(when(isnull("leader"), col("country_id")))
    cluster_ids = matched_df.groupBy("standard_name").agg(
        coalesce(root_id, F.min("country_id")).alias("country_id")
    )
    resolved_df = matched_df.drop("country_id").join(
        allow_skew_join(cluster_ids), "standard_name"
    )
    return resolved_df.select(
        "country", "reports", "standard_name", "evidence", "country_id"
    )


def _tokenize_names(names: DataFrame) -> DataFrame:
    """Add each name's normalised ``words`` and ``letters``, and a ``preference`` sort key where lower is preferred."""
    unaccented = regexp_replace(
        normalise_and_lowercase("country", "NFKD"),
        r"\p{InCombiningDiacriticalMarks}",
        "",
    )
    tokens = regexp_extract_all(unaccented, lit(r"([\p{L}\p{M}\p{N}]+)"))
    preference = struct(
        (size("words") == 0).alias("is_blank"),
        (-col("reports")).alias("rarity"),
        isnull("country_id").alias("is_new"),
        "country",
    )
    tokenized_df = names.withColumn("words", tokens)
    return tokenized_df.withColumns(
        {"letters": array_join("words", ""), "preference": preference}
    )


def _with_trusted_attributes(
    names: DataFrame, profiles: DataFrame, min_share: float
) -> DataFrame:
    """Return one row per name and attribute set that is stored, is its most frequent, or reaches ``min_share``."""
    attributes = profiles.selectExpr(
        "country",
        *MATCH_ATTRIBUTES,
        "reports AS support",
        "country_id IS NOT NULL AS is_stored",
    )
    sort_key = struct("support", *MATCH_ATTRIBUTES)
    most_frequent_df = names.join(
        attributes.groupBy("country").agg(F.max(sort_key).alias("commonest")), "country"
    )
    is_frequent = col("support") >= min_share * col("reports")
    return attributes.join(allow_skew_join(most_frequent_df), "country").filter(
        col("is_stored") | is_frequent | (sort_key == col("commonest"))
    )


def _build_match_keys(profiles: DataFrame, min_typo_length: int) -> DataFrame:
    """Return one row per name and match ``key``, with the ``rank`` of the key's match type."""
    letters = col("letters")
    initial = substring("letters", 1, 1)
    tokens = array_sort(array_except("words", lit(list(STOP_WORDS))))
    has_urbanisation = col("urbanization_rate") > 0
    has_gdp = col("gdp_per_capita") > 0

    def build_key(*parts: Column | str) -> Column:
        return to_json(struct(*parts))

    def build_deletion_key(position: Column) -> Column:
        """Build a typo key with the letter at ``position`` deleted. Position 0 leaves the name unchanged."""
        variant = concat(left(letters, position - 1), substr(letters, position + 1))
        return build_key(variant, "region", "urbanization_rate")

    def get_log_buckets(attribute: str) -> list[Column]:
        """Return two adjacent log-scale buckets, so that similar values share at least one."""
        bucket = floor(log(MAX_ATTRIBUTE_RATIO, attribute))
        return [bucket, bucket + 1]

    def build_rule(match_type: str, condition: Column, keys: Column) -> Column:
        return struct(
            lit(MATCH_TYPES.index(match_type)).alias("rank"),
            when(condition, keys).alias("keys"),
        )

    typo_keys = transform(sequence(lit(0), length(letters)), build_deletion_key)
    bucket_pairs = product(
        get_log_buckets("urbanization_rate"), get_log_buckets("gdp_per_capita")
    )
    title_keys = array(
        *(build_key(tokens, "region", array(*pair)) for pair in bucket_pairs)
    )
    rules = array(
        build_rule("spelling", letters != "", array(letters)),
        build_rule(
            "typo", (length(letters) >= min_typo_length) & has_urbanisation, typo_keys
        ),
        build_rule(
            "title",
            (size(tokens) > 0) & isnotnull("region") & (has_urbanisation | has_gdp),
            title_keys,
        ),
        build_rule(
            "abbreviation",
            has_urbanisation & has_gdp,
            array(build_key(initial, *MATCH_ATTRIBUTES)),
        ),
        build_rule(
            "renamed", has_urbanisation | has_gdp, array(build_key(*MATCH_ATTRIBUTES))
        ),
    )
    name_cols = ["country", "reports", "preference", "letters"]
    return profiles.select(*name_cols, inline(rules)).select(
        *name_cols, "rank", explode("keys").alias("key")
    )


def _select_best_links(match_keys: DataFrame) -> DataFrame:
    """Link each name to a parent (``leader``): the most preferred name under its strongest key led by another name."""
    parents = match_keys.groupBy("rank", "key").agg(
        F.min(struct("preference", "country", "letters")).alias("leader")
    )
    rank = col("rank")
    child = col("letters")
    parent = col("leader.letters")
    is_valid_link = (
        when(
            rank == MATCH_TYPES.index("abbreviation"),
            _is_subsequence(child, parent) | _is_subsequence(parent, child),
        )
        .when(
            rank == MATCH_TYPES.index("renamed"), (col("reports") == 0) | (child == "")
        )
        .otherwise(True)
    )
    best_links = (
        match_keys.join(allow_skew_join(parents), ["rank", "key"])
        .filter((col("leader.country") != col("country")) & is_valid_link)
        .groupBy("country")
        .agg(F.min(struct("rank", "leader")).alias("best"))
    )
    match_type = get(lit(list(MATCH_TYPES)), "best.rank")
    return best_links.select(
        "country",
        col("best.leader.country").alias("leader"),
        match_type.alias("evidence"),
    )


def _is_subsequence(short: Column, full: Column) -> Column:
    """True where all the letters of ``short`` occur in ``full`` in the same order."""
    pattern = regexp_replace(short, "(.)", "[^$1]*+$1")
    return rlike(full, concat(lit("^"), pattern))


def _resolve_roots(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Resolve each ``leader`` to the root of its chain by pointer jumping.

    Links point only to more preferred names, so there are no cycles, and each iteration halves every chain.
    """
    while True:
        parent_links = links.selectExpr("country AS leader", "leader AS next_leader")
        if links.join(parent_links, "leader", "left_semi").isEmpty():
            return links
        joined_df = links.join(parent_links, "leader", "left")
        links = scratch.keep(
            joined_df.select(
                "country", coalesce("next_leader", "leader").alias("leader"), "evidence"
            )
        )
