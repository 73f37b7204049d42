"""Probabilistic matching of registrations, based on Fellegi and Sunter, "A Theory for Record Linkage" (1969).

Registrations are compared field by field. The probability of each agreement level among non-matches (u) is estimated
from random pairs, and its probability among true matches (m) is learned without labels by expectation-maximisation.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat,
    count,
    explode,
    greatest,
    ifnull,
    lead,
    least,
    left,
    length,
    levenshtein,
    lit,
    log2,
    lower,
    nullif,
    overlay,
    pmod,
    regexp_replace,
    right,
    sequence,
    soundex,
    struct,
    transform,
    upper,
    when,
    xxhash64,
    year,
)

from carestrata.clinical.identity import normalize_contacts
from carestrata.clinical.patients import PATIENT_KEY
from carestrata.functions.codes import UNKNOWN_SEX
from carestrata.functions.nulls import not_null
from carestrata.functions.text import empty_as_null
from carestrata.operators.joins import join_skewed
from carestrata.workspace import materialize

CONTACT_FIELDS = ("phone", "email")
FIELDS = (
    "first_name",
    "last_name",
    "birth_date",
    "sex",
    "blood_group",
    *CONTACT_FIELDS,
)
AGREEMENT_LEVELS = ("different", "close", "same", "missing")
DIFFERENT, CLOSE, SAME, MISSING = range(len(AGREEMENT_LEVELS))

MAX_NAME_EDITS = 2
FIT_ITERATIONS = 50

# Initial probabilities of different, close and same among true matches, used for every field.
_INITIAL_M_PROBABILITIES = np.array([0.15, 0.1, 0.75])
_RANDOM_GROUP_SIZE = 1000
_RARITY_COLUMNS = [f"{field}_rarity" for field in CONTACT_FIELDS]


def match_scores(patients: DataFrame) -> DataFrame:
    """Return candidate registration pairs with per-field agreement, ``match_weight`` and ``match_probability``.

    Every pair that shares one of the ``_blocking_keys`` is scored. A matching contact is weighted by its inverse
    frequency, so a placeholder shared by many registrations contributes almost nothing.
    """
    profiles = materialize(_build_profiles(patients), "match-profiles")
    n_registrations = profiles.count()
    pairs = _generate_candidate_pairs(profiles).unionByName(
        _sample_random_pairs(profiles, n_registrations)
    )
    comparisons = materialize(
        _compare_pairs(pairs, profiles, n_registrations), "match-pairs"
    )
    # Agreement levels and rarities are small integers, so the number of patterns is bounded regardless of pair count.
    keys = ["is_candidate", *FIELDS, *_RARITY_COLUMNS]
    patterns = np.array(
        comparisons.groupBy(*keys).count().collect(), dtype=np.int64
    ).reshape(-1, len(keys) + 1)
    model = _MatchModel.fit(patterns, n_registrations)

    weight = sum(
        lit(weights.tolist())[F.col(field)]
        for field, weights in zip(FIELDS, model.weights, strict=True)
    )
    weight += sum(map(F.col, _RARITY_COLUMNS))
    return comparisons.filter("is_candidate").select(
        *[f"{name}_{side}" for side in "ab" for name in PATIENT_KEY],
        *[
            lit(list(AGREEMENT_LEVELS))[F.col(field)].alias(f"{field}_agreement")
            for field in FIELDS
        ],
        weight.alias("match_weight"),
        (1 / (1 + F.pow(2.0, -(weight + model.prior_weight)))).alias(
            "match_probability"
        ),
    )


def _build_profiles(patients: DataFrame) -> DataFrame:
    """Normalize each registration for comparison and add the number of registrations sharing each contact value."""

    def normalize_name(col_name: str) -> Column:
        return empty_as_null(regexp_replace(lower(col_name), r"\P{L}+", "")).alias(
            col_name
        )

    day = F.day("date_of_birth")
    month = F.month("date_of_birth")
    # The key is unchanged if day and month were swapped on entry.
    birth_key = (
        year("date_of_birth") * 10000 + least(day, month) * 100 + greatest(day, month)
    )
    contacts = normalize_contacts()
    profiles = patients.filter(not_null("patient_id")).select(
        *PATIENT_KEY,
        xxhash64(*PATIENT_KEY).alias("serial"),
        normalize_name("first_name"),
        normalize_name("last_name"),
        F.col("date_of_birth").alias("birth_date"),
        birth_key.cast("string").alias("birth_key"),
        nullif("sex", lit(UNKNOWN_SEX)).alias("sex"),
        empty_as_null(upper("blood_group")).alias("blood_group"),
        *[value.alias(field) for field, value in contacts.items()],
    )
    with_counts = profiles
    for field in CONTACT_FIELDS:
        contact_counts = profiles.groupBy(field).agg(
            count("*").alias(f"{field}_holders")
        )
        with_counts = join_skewed(with_counts, contact_counts, [field], "left")
    return with_counts


def _blocking_keys() -> Column:
    """Hash field combinations that non-matches rarely share, chosen so true matches share at least one despite errors.

    A contact is never a key by itself, since it may be a placeholder. However common it is, one more attribute is
    enough: the birth date, the Soundex codes of both names, or either name with up to one letter deleted per record.
    """
    birth_key = F.col("birth_key")
    first = F.col("first_name")
    last = F.col("last_name")
    # A contact that is unique to one registration cannot produce a pair, so it needs no keys.
    shared_contacts = {
        field: when(F.col(f"{field}_holders") > 1, F.col(field))
        for field in CONTACT_FIELDS
    }
    rules = [
        [col, soundex(first), soundex(last)]
        for col in (birth_key, *shared_contacts.values())
    ]
    for name, other_name in [(first, last), (last, first)]:
        rules += [
            [birth_key, name, substring_fn(other_name, lit(2))]
            for substring_fn in (left, right)
        ]
    rules += [
        [first, last, date_part]
        for date_part in (left(birth_key, lit(4)), right(birth_key, lit(4)))
    ]
    rules += [[contact, birth_key] for contact in shared_contacts.values()]

    def hash_key(rule_id: int | str, *cols: Column | str) -> Column:
        return when(concat(*cols).isNotNull(), xxhash64(lit(rule_id), *cols))

    def hash_deletion_variants(field: str, name: Column) -> Column:
        name = ifnull(when(shared_contacts[field].isNotNull(), name), lit(""))
        variants = transform(
            sequence(lit(1), length(name) + 1),
            lambda pos: overlay(name, lit(""), pos, 1),
        )
        return transform(
            variants,
            lambda variant: hash_key(field, F.col(field), empty_as_null(variant)),
        )

    rule_keys = array(*[hash_key(rule_id, *cols) for rule_id, cols in enumerate(rules)])
    variant_keys = [
        hash_deletion_variants(field, name)
        for field in CONTACT_FIELDS
        for name in (first, last)
    ]
    return array_distinct(array_compact(concat(rule_keys, *variant_keys)))


def _generate_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Return the distinct pairs that share a blocking key, with ``serial`` less than ``other``."""
    block_members = profiles.select("serial", explode(_blocking_keys()).alias("block"))
    return (
        join_skewed(
            block_members, block_members.withColumnRenamed("serial", "other"), ["block"]
        )
        .filter("serial < other")
        .select(lit(True).alias("is_candidate"), "serial", "other")
        .distinct()
    )


def _sample_random_pairs(profiles: DataFrame, n_registrations: int) -> DataFrame:
    """Pair each ``serial`` with the next one in its hash bucket, to estimate how often non-matches agree."""
    bucket = pmod("serial", n_registrations // _RANDOM_GROUP_SIZE + 1)
    next_serial = lead("serial").over(Window.partitionBy(bucket).orderBy("serial"))
    return profiles.select(
        lit(False).alias("is_candidate"), "serial", next_serial.alias("other")
    )


def _compare_pairs(
    pairs: DataFrame, profiles: DataFrame, n_registrations: int
) -> DataFrame:
    """Compute each pair's agreement level per field and the rarity of each matching contact, rounded to whole bits."""

    def is_similar_name(a: Column, b: Column) -> Column:
        return levenshtein(a, b, MAX_NAME_EDITS) >= 0

    def is_similar_date(a: Column, b: Column) -> Column:
        is_swapped = (
            (year(a) == year(b)) & (F.month(a) == F.day(b)) & (F.day(a) == F.month(b))
        )
        return is_swapped | (levenshtein(a.cast("string"), b.cast("string"), 1) >= 0)

    fuzzy_matchers = {
        "first_name": is_similar_name,
        "last_name": is_similar_name,
        "birth_date": is_similar_date,
    }

    def compare_field(field: str) -> Column:
        a, b = F.col("a")[field], F.col("b")[field]
        is_close = (
            fuzzy_matchers[field](a, b) if field in fuzzy_matchers else lit(False)
        )
        return (
            when(a == b, SAME)
            .when(is_close, CLOSE)
            .when(a != b, DIFFERENT)
            .otherwise(MISSING)
            .alias(field)
        )

    def compute_rarity(field: str) -> Column:
        bits = F.round(log2(n_registrations / F.col("a")[f"{field}_holders"])).cast(
            "int"
        )
        return (
            when(F.col("a")[field] == F.col("b")[field], bits)
            .otherwise(0)
            .alias(f"{field}_rarity")
        )

    count_cols = [f"{field}_holders" for field in CONTACT_FIELDS]
    profile_structs = profiles.select(
        "serial", struct(*PATIENT_KEY, *FIELDS, *count_cols).alias("profile")
    )
    id_cols = [
        F.col(side)[name].alias(f"{name}_{side}")
        for side in "ab"
        for name in PATIENT_KEY
    ]
    return (
        pairs.join(profile_structs, "serial")
        .join(profile_structs.toDF("other", "other_profile"), "other")
        .withColumns(
            {
                "a": least("profile", "other_profile"),
                "b": greatest("profile", "other_profile"),
            }
        )
        .select(
            "is_candidate",
            *id_cols,
            *map(compare_field, FIELDS),
            *map(compute_rarity, CONTACT_FIELDS),
        )
    )


@dataclass(frozen=True)
class _MatchModel:
    """Log2 match ``weights`` by field and agreement level, and the prior log2 odds of a match (``prior_weight``).

    The weight of an exact contact match omits the u probability, which is accounted for by that contact's own rarity.
    """

    weights: np.ndarray
    prior_weight: float

    @classmethod
    def fit(cls, patterns: np.ndarray, n_registrations: int) -> _MatchModel:
        """Fit the model to rows of (candidate flag, agreement level per field, rarity per contact, pair count).

        Pairs that share no blocking key are assumed to be non-matches, so the prior is relative to all possible pairs.
        """
        is_candidate = patterns[:, 0] == 1
        counts = patterns[:, -1]
        one_hot_levels = np.eye(len(AGREEMENT_LEVELS))[patterns[:, 1 : 1 + len(FIELDS)]]
        rarities = patterns[is_candidate, 1 + len(FIELDS) : -1].sum(axis=1)

        def estimate_probs(
            mask: np.ndarray, pair_counts: np.ndarray, smoothing: np.ndarray | float
        ) -> np.ndarray:
            level_counts = (
                np.einsum("p,pfl->fl", pair_counts, one_hot_levels[mask])[:, :MISSING]
                + smoothing
            )
            return level_counts / level_counts.sum(axis=1, keepdims=True)

        u_probs = estimate_probs(~is_candidate, counts[~is_candidate], 0.5)
        u_probs[-len(CONTACT_FIELDS) :, SAME] = 1
        total_pairs = max(n_registrations * (n_registrations - 1) / 2, 1.0)
        expected_matches = np.zeros(is_candidate.sum())
        for _ in range(FIT_ITERATIONS):
            m_probs = estimate_probs(
                is_candidate, expected_matches, _INITIAL_M_PROBABILITIES
            )
            weights = np.pad(np.log2(m_probs / u_probs), ((0, 0), (0, 1)))
            prior_weight = float(
                np.log2(
                    (expected_matches.sum() + 1)
                    / (total_pairs - expected_matches.sum() + 1)
                )
            )
            odds = np.exp2(
                prior_weight
                + rarities
                + np.einsum("pfl,fl->p", one_hot_levels[is_candidate], weights)
            )
            expected_matches = counts[is_candidate] * odds / (1 + odds)
        return cls(weights, prior_weight)
