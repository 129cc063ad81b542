"""Document quality filtering with threshold rules, compiled into one projection of built-in functions.

The rules follow Rae et al., "Scaling Language Models" (2021), appendix A. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from barlane.functions.sql import any_of, let, comma_separated, literal, is_in
from barlane.llm.expressions import WORD_PATTERN, extract_words
from barlane.llm.frames import pack_passthrough_columns, restore_passthrough_columns

# The most common function words in English, French, German and Spanish.
STOP_WORDS = tuple("""a and are as be by for have in is it of on that the to was with
    dans de des du en est et la le les par pour que qui un une
    auf das den der die ein für ist mit nicht sich und von zu
    con del el las los no para por se su una y""".split())


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on the `count` metric, optionally divided by the `per` metric."""

    name: str
    count: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def failure(self, metrics: str) -> str:
        """Build an integer-only SQL predicate for when the `metrics` struct violates this rule."""
        divisor = f"{metrics}.{self.per}" if self.per else "1L"
        bounds = {"<": self.at_least, ">": self.at_most}
        return any_of(
            f"{metrics}.{self.count} * {ratio.denominator} {op} {divisor} * {ratio.numerator}"
            for op, bound in bounds.items()
            if bound is not None
            for ratio in [Fraction(bound).limit_denominator()]
        )


BASE_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_words", "n_repeat_words", "n_words", at_most=0.5),
)
RULES = (
    *BASE_RULES,
    QualityRule("word_length", "word_chars", "n_words", at_least=2, at_most=12),
    QualityRule("symbols", "n_symbols", "n_words", at_most=0.1),
    QualityRule("stop_words", "n_stop_words", "n_words", at_least=0.02),
    QualityRule("capitals", "n_capital_runs", "n_words", at_most=0.3),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", "n_lines", at_most=0.9),
    QualityRule("unfinished_lines", "n_ellipsis_lines", "n_lines", at_most=0.3),
)


def _repeated_word_count_expr(tokens: str) -> str:
    """Build SQL that counts the `tokens` in repeated trigrams. Sorting makes duplicates adjacent."""
    shifted_slices = comma_separated(
        f"slice({tokens}, {start}, size({tokens}) - 2)" for start in (1, 2, 3)
    )
    is_duplicate = any_of(
        " AND ".join(
            f"own.`{field}` = get(windows, place {offset}).`{field}`" for field in "210"
        )
        for offset in ("- 1", "+ 1")
    )
    newly_covered = (
        "transform(starts, (own, place) -> least(3, own - get(starts, place - 1)))"
    )
    covered_count = let(
        f"aggregate({newly_covered}, 0, (total, more) -> total + more)",
        windows=f"sort_array(arrays_zip({shifted_slices}, sequence(3, size({tokens}))))",
        starts=f"sort_array(filter(windows, (own, place) -> {is_duplicate}).`3`)",
    )
    return f"if(size({tokens}) < 4, 0, {covered_count})"


def _matching_line_count_expr(pattern: str) -> str:
    return f"size(filter(lines, line -> line RLIKE {literal(pattern)}))"


def _quality_metric_exprs(stop_words: Iterable[str]) -> dict[str, str]:
    case_variants = {form for word in stop_words for form in (word, word.capitalize())}
    return {
        "n_words": "size(tokens)",
        "word_chars": "length(concat_ws('', tokens))",
        "n_symbols": "regexp_count(whole, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_word_count_expr("tokens"),
        "n_stop_words": f"size(filter(tokens, token -> {is_in('token', sorted(case_variants))}))",
        "n_capital_runs": f"regexp_count(whole, {literal(r'\p{Lu}{2,}')})",
        "n_lines": "size(lines)",
        "n_bullet_lines": _matching_line_count_expr(r"\A\s*+[-*•‣◦]\s"),
        "n_ellipsis_lines": _matching_line_count_expr(r"[.…](?<=\.\.\.|…)\s*+\z"),
    }


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add quality metrics for the full `text`, `failed_rules`, and `kept` (true if no rule fails).

    The metrics are `n_words`; `word_chars` (code points in words); `n_symbols` (characters from
    `#*$%&|<>`); `n_lines` (lines containing a word) and its subsets `n_dup_lines` (duplicates of an
    earlier line), `n_bullet_lines` and `n_ellipsis_lines`; `n_repeat_words` (words in a repeated
    trigram); `n_stop_words`; and `n_capital_runs` (runs of two or more uppercase letters). Pass
    `stop_words` for languages that `STOP_WORDS` does not cover.

    Null text is treated as empty: all metrics are 0, so only rules without `per` can fail. Rows are
    evaluated independently, so ids, duplicates and other columns have no effect. Added columns
    overwrite existing columns of the same name. Empty input returns an empty result.
    """
    metrics = _quality_metric_exprs(stop_words)
    unknown_metrics = {
        name for rule in rules for name in (rule.count, rule.per) if name
    } - metrics.keys()
    if unknown_metrics:
        raise ValueError(f"rules name unknown counts: {sorted(unknown_metrics)}")
    failures = comma_separated(
        f"if({rule.failure('n')}, {literal(rule.name)}, NULL)" for rule in rules
    )
    evaluation_expr = let(
        f"struct(n AS counts, array_compact(cast(array({failures}) AS array<string>)) AS failed)",
        whole="nvl(string(text), '')",
        tokens=extract_words("whole"),
        lines=f"filter(split(whole, '\\n'), line -> line RLIKE {literal(WORD_PATTERN)})",
        n=f"struct({comma_separated(f'bigint({expr}) AS {name}' for name, expr in metrics.items())})",
    )
    evaluated = docs.selectExpr(
        pack_passthrough_columns(docs), "text", f"{evaluation_expr} AS verdict"
    ).selectExpr(
        *("carried", "text", "verdict.counts.*"),
        "verdict.failed AS failed_rules",
        "size(verdict.failed) = 0 AS kept",
    )
    return restore_passthrough_columns(
        evaluated, docs, *metrics, "failed_rules", "kept"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, with their columns unchanged."""
    evaluated = evaluate_quality(
        docs.selectExpr(pack_passthrough_columns(docs), "text"), rules, stop_words
    )
    return restore_passthrough_columns(evaluated.filter("kept"), docs)
