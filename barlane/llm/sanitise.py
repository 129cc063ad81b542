"""Redaction of personal data and the terms that disclose it, using only built-in functions.

Based on Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization"
(2016). Masking an address is of little use if a name that always co-occurs with it remains.
For a term t and a protected entity c, define over the whole corpus

    IC(c) = -log P(c)        PMI(c; t) = log P(c | t) - log P(c)

where P(c) is the probability that a term occurs near a mention of c. The *disclosure* PMI / IC is
the fraction of the entity's information that the term reveals: 1 if it occurs nowhere else.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from barlane.functions.sql import (
    with_columns,
    evaluate_once,
    let,
    to_aliased_columns,
    prefix_scan,
)
from barlane.llm.frames import (
    VALID_TEXT,
    pack_passthrough_columns,
    restore_passthrough_columns,
    materialize,
    steps,
)
from barlane.llm.personal_data import (
    ENTITY_TYPES,
    TERM_PATTERN,
    EntityType,
    find_entity_spans,
    extract_gaps,
    find_match_ends,
    find_matches,
    replace_spans,
    span,
)
from barlane.operators.partitioning import prepare_for_skew_join

_ENTITY_KEY = ["kind", "entity"]
_ROW_IDENTITY_EXPR = "struct(doc_id, xxhash64(text) AS text_hash) AS identity"


@dataclass(frozen=True)
class Policy:
    """The entity types to protect and the disclosure thresholds for redacting terms.

    A mention's context is the `reach` terms on either side. A term is scored only if it occurs in at
    least `min_contexts` distinct contexts of an entity, since any rare word can occur in just one.
    Disclosive terms use a broadcast join up to `broadcast_bytes`, and a shuffle join above that.
    """

    kinds: Sequence[EntityType] = ENTITY_TYPES
    reach: int = 8
    min_contexts: int = 3
    generalise_from: float = 0.95
    remove_from: float = 0.99
    broadcast_bytes: int = 32 << 20


def sanitise(
    docs: DataFrame, policy: Policy = Policy(), taxonomy: DataFrame | None = None
) -> DataFrame:
    """Sanitise the full `text` of every row in `docs` and add the replaced `spans`.

    A protected entity is replaced with its type in brackets, such as `[EMAIL]`. A disclosive term is
    redacted everywhere, even in documents that mention no entity: it is either removed or generalised
    to its `broader` term in `taxonomy` (`term`, `broader`), falling back to `[NUMBER]` or `[TERM]`.
    Spans are (`kind`, `start`, `end`) with code point offsets into the input, ordered by start and
    then kind. Term spans have the kind `term`. An existing `spans` column is overwritten.

    Null and empty texts are returned unchanged, with no spans. Null ids, duplicate ids and
    duplicate rows are all preserved. Empty input returns an empty result.
    """
    keyed_docs = docs.selectExpr(
        _ROW_IDENTITY_EXPR, VALID_TEXT, pack_passthrough_columns(docs)
    )
    replacements = materialize(
        _build_replacements(find_disclosive_terms(docs, policy), policy, taxonomy)
    )
    estimated_bytes = replacements.selectExpr(
        "nvl(sum(octet_length(term || replacement) + 64), 0)"
    ).first()[0]
    lookup = replacements.hint(
        "broadcast" if estimated_bytes <= policy.broadcast_bytes else "merge"
    )
    matches = (
        _extract_term_occurrences(keyed_docs).join(lookup, "term").groupBy("identity")
    )
    matches = materialize(
        matches.agg(
            *to_aliased_columns(places="collect_set(struct(place, replacement))")
        )
    )

    entity_spans = find_entity_spans("text", policy.kinds)
    spans_expr = f"sort_array(concat({entity_spans}, {_term_spans_expr(len(policy.kinds))})) AS found"
    joined = keyed_docs.join(matches, "identity", "left")
    sanitised = joined.selectExpr(
        "carried", "text", evaluate_once(spans_expr)
    ).selectExpr(
        "carried",
        f"{replace_spans('text', 'found')} AS text",
        "transform(found, own -> struct(own.kind, own.start, own.`end`)) AS spans",
    )
    return restore_passthrough_columns(sanitised, docs, "spans")


def find_disclosive_terms(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return each lowercased `term` that reaches a policy threshold, with its maximum `disclosure`.

    Contexts are deduplicated, so duplicate documents neither create nor hide a disclosure.
    """
    keyed_docs = docs.selectExpr(_ROW_IDENTITY_EXPR, VALID_TEXT)
    with steps(docs.sparkSession) as materialize_step:
        term_counts = materialize_step(
            _extract_term_occurrences(keyed_docs)
            .groupBy("term")
            .agg(*to_aliased_columns(anywhere="count(*)"))
        )
        total_terms = term_counts.selectExpr("nvl(sum(anywhere), 0)").first()[0]
        co_occurrences = materialize_step(_count_co_occurrences(keyed_docs, policy))
        information_content = (
            f"log2({total_terms + 1} / least(sum(together), {max(total_terms, 1)}))"
        )
        entities = co_occurrences.groupBy(*_ENTITY_KEY).agg(
            *to_aliased_columns(information=information_content)
        )
        out_of_context_count = "greatest(anywhere - with_copies, 0)"
        disclosure = (
            f"1 + log2(together / (together + {out_of_context_count})) / information"
        )
        return materialize(
            co_occurrences.filter(f"contexts >= {policy.min_contexts}")
            .join(prepare_for_skew_join(entities), _ENTITY_KEY)
            .join(term_counts, "term")
            .groupBy("term")
            .agg(*to_aliased_columns(disclosure=f"max({disclosure})"))
            .filter(f"disclosure >= {min(policy.generalise_from, policy.remove_from)}")
        )


def _extract_term_occurrences(docs: DataFrame) -> DataFrame:
    terms_expr = f"posexplode({find_matches('text', TERM_PATTERN)}) AS (place, term)"
    return with_columns(docs.selectExpr("identity", terms_expr), term="lower(term)")


def _count_co_occurrences(docs: DataFrame, policy: Policy) -> DataFrame:
    """Count term-entity co-occurrences over distinct contexts and over all contexts (`with_copies`)."""
    context_start = f"greatest(before[nth] - {policy.reach}, 0)"
    context_terms = f"slice(terms, {context_start} + 1, before[nth] + {policy.reach} - {context_start})"
    mentions = let(
        "transform(found, (own, nth) -> "
        f"struct(own.kind, own.entity, transform({context_terms}, term -> lower(term)) AS context))",
        by_gap=f"transform({extract_gaps('text', 'found')}, gap -> "
        f"nvl({find_matches('gap', TERM_PATTERN)}, array()))",
        sizes="transform(by_gap, gap -> size(gap))",
        before=prefix_scan("sizes"),
        terms="flatten(by_gap)",
    )
    return (
        docs.selectExpr(
            "text", evaluate_once(f"{find_entity_spans('text', policy.kinds)} AS found")
        )
        .filter("size(found) > 0")
        .selectExpr(f"inline({mentions})")
        .groupBy(*_ENTITY_KEY, "context")
        .agg(*to_aliased_columns(copies="count(*)"))
        .selectExpr("*", "posexplode(context) AS (place, term)")
        .groupBy(*_ENTITY_KEY, "term")
        .agg(
            *to_aliased_columns(
                contexts="count_if(array_position(context, term) = place + 1)",
                together="count(*)",
                with_copies="sum(copies)",
            )
        )
    )


def _build_replacements(
    terms: DataFrame, policy: Policy, taxonomy: DataFrame | None
) -> DataFrame:
    """Map each term to its `replacement`, excluding broader terms that are themselves disclosive."""
    generalisation = "if(term RLIKE '^[0-9]+$', '[NUMBER]', '[TERM]')"
    if taxonomy is not None:
        candidates = taxonomy.selectExpr(
            "lower(term) AS term", "broader", "lower(broader) AS folded"
        )
        safe_candidates = candidates.join(
            terms.selectExpr("term AS folded"), "folded", "left_anti"
        )
        terms = terms.join(
            safe_candidates.groupBy("term").agg(
                *to_aliased_columns(broader="min(broader)")
            ),
            "term",
            "left",
        )
        generalisation = f"nvl(broader, {generalisation})"
    replacement = f"if(disclosure >= {policy.remove_from}, '', {generalisation})"
    return terms.selectExpr("term", f"{replacement} AS replacement")


def _term_spans_expr(sort_order: int) -> str:
    end, term = "ends[own.place]", "terms[own.place]"
    term_span = span(
        f"{end} - length({term})", sort_order, end, "term", term, "own.replacement"
    )
    spans = let(
        f"transform(places, own -> {term_span})",
        terms=find_matches("text", TERM_PATTERN),
        ends=find_match_ends("text", TERM_PATTERN, "terms"),
    )
    return f"if(places IS NULL, array(), {spans})"
