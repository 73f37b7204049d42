"""Detect licence notices by the Dice coefficient of word bigrams, using only built-in functions and no shuffle.

Sets of n and m bigrams with overlap s have the coefficient 2s / (n + m). Two lossless filters prune most comparisons:

* Size filter: since s <= min(n, m), a threshold t requires n between m * t / (2 - t) and m * (2 - t) / t. A passage is
  intersected only with templates whose size range includes its size.
* Prefix filter: by the same bound, a match shares at least m * t / (2 - t) of the template's bigrams. If it can miss
  at most k, then k + 1 of them serve as the template's *anchors*. For a template with required phrases, any one of
  their bigrams suffices. A document is compared only with templates for which it contains an anchor, and a document
  with no anchors is never split into passages.

Related licences can differ by a single word or digit, which barely changes the coefficient. A match must therefore also
contain the template's required phrases (``marks``), such as its name and version.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    arrays_overlap,
    col,
    concat,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from carestrata.llm.columns import bind_once, select_texts
from carestrata.llm.license_templates import TEMPLATES, LicenseTemplate
from carestrata.workspace import small_table

_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_LINE_BREAK = r"\n"
_SENTENCE_END = r"(?<=\.)\s"
_SPLIT_PATTERNS = (
    _PARAGRAPH_BREAK,
    _LINE_BREAK,
    f"{_LINE_BREAK}|{_SENTENCE_END}",
    f"{_PARAGRAPH_BREAK}|{_SENTENCE_END}",
)

_WORD_PATTERN = (
    r"([\p{L}\p{N}]++(?:(?<=[0-9])\.(?!0++(?!\.?[0-9]))[0-9]++)*+)(?:(?<=[0-9])\.0++)?"
)
"""Matches an alphanumeric token. A version such as 2.1 is a single token, and 2.0 is normalised to 2."""

_TEMPLATE_TYPE = (
    "array<struct<license: string, bigrams: array<string>, marks: array<string>, anchors: array<string>,"
    " smallest: int, largest: int>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Match each document's full text, paragraphs, lines and sentences against the licence templates.

    Matching ignores case, punctuation, comment markers, line wrapping and the "licence"/"license" spelling. Among the
    templates whose required phrases it contains, a passage matches the one with the highest Dice coefficient, provided
    that reaches ``threshold``. A tie between different licences is ambiguous and identifies none of them.

    Returns one row per input row, preserving duplicates and null ids: ``doc_id``; ``licenses``, the sorted names of
    all matches; ``license``, ``dice`` and ``passage`` of the match with the largest bigram overlap; and ``ambiguous``,
    the licences that appeared only in ties. If nothing matches, as for a null, empty or one-word text, the arrays are
    empty and the other match columns are null. Other input columns are ignored, texts are never truncated, and empty
    input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    prepared_templates = _prepare_templates(docs.sparkSession, templates, threshold)
    anchors = sorted(
        {bigram for template in prepared_templates for bigram in template["anchors"]}
    )
    text = col("text")
    all_templates = from_json(lit(json.dumps(prepared_templates)), _TEMPLATE_TYPE)

    def match_passages(candidates: Column) -> Column:
        matches = transform(
            _passages(text), lambda passage: _find_best_match(passage, candidates)
        )
        return F.filter(matches, lambda match: match["dice"] >= threshold)

    def match_document(doc_anchors: Column) -> Column:
        candidates = F.filter(
            all_templates,
            lambda template: arrays_overlap(template["anchors"], doc_anchors),
        )
        return when(
            size(doc_anchors) > 0, bind_once(candidates, match_passages)
        ).otherwise(array())

    doc_matches = bind_once(
        array_distinct(
            F.filter(word_bigrams(text), lambda bigram: bigram.isin(anchors))
        ),
        match_document,
    )
    return select_texts(docs).select(
        "doc_id", inline(transform(array(doc_matches), _summary))
    )


def word_bigrams(text: Column) -> Column:
    """Return the word bigrams of the normalised text, including duplicates."""
    normalized_text = replace(lower(text), lit("licenc"), lit("licens"))

    def build_bigrams(words: Column) -> Column:
        count = greatest(size(words) - 1, lit(0))
        return zip_with(
            F.slice(words, 1, count),
            F.slice(words, 2, count),
            lambda a, b: concat(a, lit(" "), b),
        )

    return bind_once(
        regexp_extract_all(normalized_text, lit(_WORD_PATTERN)), build_bigrams
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate], threshold: float
) -> list[dict]:
    """Compute each template's bigrams, anchors and size bounds, tokenising with the same expression as documents."""
    ratio = Fraction(str(threshold)) / (2 - Fraction(str(threshold)))
    templates_df = small_table(
        spark, "license string, text string, marks array<string>", templates
    )
    bigram_cols = [
        array_distinct(word_bigrams(col("text"))),
        flatten(transform("marks", word_bigrams)),
    ]

    def prepare_template(
        name: str, bigrams: list[str], required_bigrams: list[str]
    ) -> dict:
        min_size = math.ceil(len(bigrams) * ratio)
        max_size = len(bigrams) // ratio
        # Any choice of anchors is lossless; the longest bigrams are the least likely to occur in ordinary text.
        anchors = (
            [max(required_bigrams, key=len)]
            if required_bigrams
            else sorted(bigrams, key=len)[min_size - 1 :]
        )
        return dict(
            license=name,
            bigrams=bigrams,
            marks=required_bigrams,
            anchors=anchors,
            smallest=min_size,
            largest=max_size,
        )

    return [
        prepare_template(*row)
        for row in templates_df.select("license", *bigram_cols).collect()
        if row[1]
    ]


def _passages(text: Column) -> Column:
    return array_distinct(
        concat(array(text), *[split(text, pattern) for pattern in _SPLIT_PATTERNS])
    )


def _find_best_match(passage: Column, templates: Column) -> Column:
    """Return the top ``dice`` and its ``licenses``, or nulls if no template passes the size and phrase filters."""

    def rank_templates(bigrams: Column) -> Column:
        def is_candidate(template: Column) -> Column:
            has_required_bigrams = forall(
                template["marks"], lambda bigram: array_contains(bigrams, bigram)
            )
            return (
                size(bigrams).between(template["smallest"], template["largest"])
                & has_required_bigrams
            )

        def score_template(template: Column) -> Column:
            def build_match(overlap: Column) -> Column:
                dice = 2 * overlap / (size(bigrams) + size(template["bigrams"]))
                return struct(
                    dice.alias("dice"),
                    overlap.alias("shared"),
                    template["license"].alias("license"),
                )

            return bind_once(
                size(array_intersect(bigrams, template["bigrams"])), build_match
            )

        return bind_once(
            sort_array(
                transform(F.filter(templates, is_candidate), score_template), asc=False
            ),
            select_best_with_ties,
        )

    def select_best_with_ties(ranked_matches: Column) -> Column:
        best = get(ranked_matches, 0)
        tied_licenses = array_distinct(
            F.filter(ranked_matches, lambda match: match["dice"] == best["dice"])[
                "license"
            ]
        )
        fields = {
            "shared": best["shared"],
            "dice": best["dice"],
            "licenses": tied_licenses,
            "passage": passage,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    return bind_once(array_distinct(word_bigrams(passage)), rank_templates)


def _summary(matches: Column) -> Column:
    def get_license_names(match_array: Column) -> Column:
        return sort_array(array_distinct(flatten(match_array["licenses"])))

    unambiguous_matches = F.filter(matches, lambda match: size(match["licenses"]) == 1)
    best_match = array_max(unambiguous_matches)
    return struct(
        get_license_names(unambiguous_matches).alias("licenses"),
        best_match["licenses"][0].alias("license"),
        *(best_match[name].alias(name) for name in ("dice", "passage")),
        array_except(
            get_license_names(matches), get_license_names(unambiguous_matches)
        ).alias("ambiguous"),
    )
