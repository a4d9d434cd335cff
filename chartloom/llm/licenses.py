"""Detect licences using the Dice coefficient between the word bigrams of documents and templates.

A licence may be a sentence, a paragraph or a whole file, so all three are compared as *passages*. Passages are
normalised to lowercase words without punctuation or comment markers, and "licence" is mapped to "license". The Dice
coefficient is ``2 * overlap / (passage_size + template_size)`` over distinct bigrams. Three exact upper bounds on the
overlap between a passage and a template prune nearly all comparisons:

- the overlap between the whole document and the template, so most documents are never split into passages;
- the overlap between the passage and the union of all templates;
- the size of the smaller bigram set, so only templates of a similar size can reach the threshold.

The scan is a single projection with the templates as literals. It needs no join or shuffle and stays in the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartloom.llm.frames import sanitize_text
from chartloom.llm.license_templates import STANDARD_TEMPLATES

MIN_DICE = 0.8

_WORD = r"[\p{L}\p{N}]+(?:\.[0-9]+)?"
_SENTENCE_BOUNDARY = r"\n|[.!?][ \t]"
_LINE_WITHOUT_WORDS = r"\n[^\p{L}\p{N}\n]*\n"
_TEMPLATES_SCHEMA = "array<struct<license: string, size: int, bigrams: array<bigint>>>"


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = STANDARD_TEMPLATES,
    min_dice: float = MIN_DICE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan the full text of each row for matches with the licence ``templates``, given as (name, text) pairs.

    Each passage matches its most similar template if their Dice coefficient is at least ``min_dice``. Returns
    ``doc_id``, the best match's ``license`` and ``dice`` (null if nothing matches), the sorted distinct ``licenses``,
    and all ``matches`` with their ``passage``, best first. Ties are broken by name in ascending order. Null and empty
    texts never match, nor do passages or templates with fewer than two words.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must lie above 0 and at most at 1.")
    compiled = _compile_templates(docs.sparkSession, templates)
    passages = F.concat(
        F.split("text", _SENTENCE_BOUNDARY),
        F.split("text", _LINE_WITHOUT_WORDS),
        F.array("text"),
    )
    candidate_passages = F.when(
        F.size("candidates") > 0, F.array_distinct(passages)
    ).otherwise(F.array())
    return (
        docs.select(
            F.col(id_column).alias("doc_id"), sanitize_text(text_column).alias("text")
        )
        .withColumn("bigrams", _hash_bigrams(F.col("text")))
        .select(
            "doc_id",
            "text",
            _find_candidate_templates("bigrams", compiled, min_dice).alias(
                "candidates"
            ),
        )
        .select(
            "doc_id",
            "candidates",
            F.transform(candidate_passages, _with_bigrams).alias("passages"),
        )
        .select(
            "doc_id",
            _match_passages("passages", F.col("candidates"), compiled, min_dice).alias(
                "matches"
            ),
        )
        .selectExpr(
            "doc_id",
            "get(matches, 0).license AS license",
            "get(matches, 0).dice AS dice",
            "sort_array(array_distinct(matches.license)) AS licenses",
            "matches",
        )
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def _hash_bigrams(passage: Column) -> Column:
    """Return the distinct word bigram hashes of the normalised passage."""
    normalised = F.replace(F.lower(passage), F.lit("licenc"), F.lit("licens"))

    def hash_word_pairs(words: Column) -> Column:
        num_pairs = F.greatest(F.size(words) - 1, F.lit(0))
        return F.zip_with(
            F.slice(words, 1, num_pairs),
            F.slice(words, 2, num_pairs),
            lambda a, b: F.xxhash64(a, b),
        )

    return F.array_distinct(
        _evaluate_once(
            F.regexp_extract_all(normalised, F.lit(_WORD), 0), hash_word_pairs
        )
    )


def _with_bigrams(passage: Column) -> Column:
    return F.struct(passage.alias("text"), _hash_bigrams(passage).alias("bigrams"))


def _compile_templates(
    spark: SparkSession, templates: Iterable[tuple[str, str]]
) -> list[dict]:
    """Compute each template's bigram hashes with the same Spark expression that is used for documents."""
    template_array = F.from_json(
        F.lit(json.dumps(list(templates))), "array<array<string>>"
    )
    templates_df = spark.range(0, 1, 1, 1).select(
        F.explode(template_array).alias("template")
    )
    hashed = templates_df.select(
        F.get("template", 0), _hash_bigrams(F.get("template", 1))
    ).collect()
    return [
        {"license": name, "size": len(bigrams), "bigrams": bigrams}
        for name, bigrams in hashed
        if name and bigrams
    ]


def _dice_coefficient(overlap: Column, left_size: Column, right_size: Column) -> Column:
    return F.try_divide(2 * overlap, left_size + right_size)


def _filter_template_bigrams_sql(bigrams_column: str, templates: list[dict]) -> str:
    """Build a SQL expression that filters ``bigrams_column`` to the bigrams found in any template."""
    in_list = ", ".join(
        f"{bigram}L"
        for bigram in sorted({b for template in templates for b in template["bigrams"]})
    )
    return f"filter({bigrams_column}, bigram -> {f'bigram IN ({in_list})' if in_list else 'false'})"


def _find_candidate_templates(
    bigrams_column: str, templates: list[dict], min_dice: float
) -> Column:
    """Return the templates that share enough bigrams with the document for a passage match to be possible."""

    def is_candidate(hashes: Column, template: Column) -> Column:
        def can_match(overlap: Column) -> Column:
            return _dice_coefficient(overlap, overlap, template["size"]) >= min_dice

        return can_match(F.size(hashes)) & _evaluate_once(
            F.size(F.array_intersect(hashes, template["bigrams"])), can_match
        )

    template_array = F.from_json(F.lit(json.dumps(templates)), _TEMPLATES_SCHEMA)
    shared_bigrams = F.expr(_filter_template_bigrams_sql(bigrams_column, templates))
    return _evaluate_once(
        shared_bigrams,
        lambda hashes: F.filter(template_array, lambda t: is_candidate(hashes, t)),
    )


def _match_passages(
    passages_column: str, candidates: Column, templates: list[dict], min_dice: float
) -> Column:
    """Return ``license``, ``dice`` and ``passage`` for each passage that matches a candidate template, best first."""
    filter_sql = _filter_template_bigrams_sql("p.bigrams", templates)
    passages = F.expr(
        f"transform({passages_column}, p -> struct(p.text, size(p.bigrams) AS size, {filter_sql} AS known))"
    )
    prefiltered = F.filter(
        passages,
        lambda p: _dice_coefficient(F.size(p["known"]), p["size"], F.size(p["known"]))
        >= min_dice,
    )
    best_matches = F.transform(
        prefiltered, lambda passage: _best_match(passage, candidates, min_dice)
    )

    def format_match(match: Column) -> Column:
        dice = (-match["negative_dice"]).alias("dice")
        return F.struct(
            match["license"].alias("license"), dice, match["passage"].alias("passage")
        )

    return F.transform(
        F.sort_array(F.filter(best_matches, lambda m: -m["negative_dice"] >= min_dice)),
        format_match,
    )


def _best_match(passage: Column, templates: Column, min_dice: float) -> Column:
    """Return the highest-scoring template that passes the size filter, as a struct that sorts best first."""
    size = passage["size"]

    def score_template(template: Column) -> Column:
        dice = _dice_coefficient(
            F.size(F.array_intersect(passage["known"], template["bigrams"])),
            size,
            template["size"],
        )
        return F.struct(
            (-dice).alias("negative_dice"),
            template["license"].alias("license"),
            passage["text"].alias("passage"),
        )

    candidates = F.filter(
        templates,
        lambda t: _dice_coefficient(F.least(size, t["size"]), size, t["size"])
        >= min_dice,
    )
    return F.array_min(F.transform(candidates, score_template))
