"""Detect licence texts and notices by the Dice coefficient of word bigrams, in one projection.

Templates are inlined as literals, so there is no join, shuffle or Python on the executors.
Sets of sizes a and b share at most min(a, b) bigrams, so a template is compared with a passage only
if 2 min(a, b) / (a + b) reaches the threshold. Passages with too many out-of-vocabulary words are
skipped before their bigrams are built. Neither filter causes false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Row

from barlane.functions.sql import let, comma_separated, literal, literals, is_in
from barlane.llm.frames import pack_passthrough_columns, restore_passthrough_columns
from barlane.llm.licence_templates import TEMPLATES

MIN_DICE_PERCENT = 80

# Copyright notices are stripped because the year and holder vary between documents.
_COPYRIGHT_PATTERN = r"copyright(?: \(c\)| copyright)? [0-9]{4}[^.\n]*"
_NON_WORD_PATTERN = r"[^\p{L}\p{N} \n]+"
# Spellings that the SPDX matching guidelines treat as equivalent.
_SPELLING_REPLACEMENTS = {"licence": "license", "https": "http", "&": " and "}
_BIGRAMS = (
    "array_distinct(transform(slice(terms, 2, size(terms)), "
    "(term, place) -> concat_ws(' ', terms[place], term)))"
)


def scan_licences(
    docs: DataFrame,
    templates: Mapping[str, Iterable[str]] = TEMPLATES,
    min_dice_percent: int = MIN_DICE_PERCENT,
) -> DataFrame:
    """Add a `licences` column of (`licence`, `dice`) matches in `text`, best match first.

    `templates` maps each licence to its text variants. Every line, every paragraph and the whole
    text is scored as a passage. Passages and templates are lowercased and stripped of punctuation
    and copyright notices. A passage matches its highest-scoring licence if the coefficient is at
    least `min_dice_percent`; ties go to the first licence by name.

    Null, empty and single-word texts have no matches. Each row is scanned in full and
    independently, so ids and duplicates have no effect. An existing `licences` column is replaced.
    Empty input returns an empty result.
    """
    template_structs = comma_separated(
        f"struct({literal(licence)} AS licence, {literal(variant)} AS wording)"
        for licence, variants in templates.items()
        for variant in variants
    )
    if not template_structs:
        raise ValueError("there are no templates")
    templates_df = docs.sparkSession.sql(f"SELECT inline(array({template_structs}))")
    bigrams_expr = let(_BIGRAMS, terms=_split_terms(_normalise_text("wording")))
    template_bigrams = templates_df.selectExpr("licence", bigrams_expr).collect()
    best_per_licence = let(
        "filter(matches, (own, place) -> array_position(names, own.licence) = place + 1)",
        whole=_normalise_text("nvl(string(text), '')"),
        passages=r"concat(array(whole), split(whole, '\n *\n'), split(whole, '\n'))",
        matches="sort_array(array_distinct(array_compact(transform(array_distinct(passages), "
        f"passage -> {_find_best_match('passage', template_bigrams, min_dice_percent)}))))",
        names="matches.licence",
    )
    licences_expr = f"transform({best_per_licence}, own -> struct(own.licence, -own.rank AS dice)) AS licences"
    return restore_passthrough_columns(
        docs.selectExpr(pack_passthrough_columns(docs), "text", licences_expr),
        docs,
        "licences",
    )


def _normalise_text(text: str) -> str:
    """Return SQL that normalises `text` to lowercase words, spaces and line breaks."""
    text = f"regexp_replace(replace(lower({text}), '©', 'copyright'), {literal(_COPYRIGHT_PATTERN)}, '')"
    for spelling, replacement in _SPELLING_REPLACEMENTS.items():
        text = f"replace({text}, {literal(spelling)}, {literal(replacement)})"
    return f"regexp_replace({text}, {literal(_NON_WORD_PATTERN)}, ' ')"


def _split_terms(normalised: str) -> str:
    return f"array_remove(split(replace({normalised}, '\\n', ' '), ' '), '')"


def _find_best_match(passage: str, templates: list[Row], min_dice_percent: int) -> str:
    """Return SQL for the best-matching template, or null if none reaches the threshold.

    The result's `rank` field is the negated Dice coefficient.
    """
    template_structs = comma_separated(
        f"struct({literal(licence)} AS licence, {len(bigrams)}L AS size, "
        f"array({literals(bigrams)}) AS bigrams)"
        for licence, bigrams in templates
    )
    total_size = "(size(own) + known.size)"
    intersection_size = "size(array_intersect(own, known.bigrams))"
    size_filter = f"200 * least(size(own), known.size) >= {min_dice_percent} * {total_size} AND known.size > 0"
    best_match = let(
        f"if(-best.rank >= {min_dice_percent} / 100, best, NULL)",
        own=_BIGRAMS,
        best=f"array_min(transform(filter(array({template_structs}), known -> {size_filter}), known -> "
        f"struct(-2 * {intersection_size} / {total_size} AS rank, known.licence)))",
    )
    # Upper-bound the score: every shared bigram starts with an in-vocabulary word, and all but at
    # most one of the out-of-vocabulary words start an unshared bigram.
    vocabulary = {
        word
        for _, bigrams in templates
        for bigram in bigrams
        for word in bigram.split(" ")
    }
    return let(
        f"if(200 * familiar >= {min_dice_percent} * (2 * familiar + unshared), {best_match}, NULL)",
        terms=_split_terms(passage),
        unknown=f"filter(terms, term -> NOT {is_in('term', sorted(vocabulary))})",
        familiar="bigint(size(terms) - size(unknown))",
        unshared="size(array_distinct(unknown)) - 1",
    )
