"""Quality rules evaluated as a short-circuit cascade in pure Spark SQL.

A document is dropped by the first rule that rejects it, so rule order affects cost but not which documents are
kept. Each rule is profiled on a sample, and rules run in descending order of rejections per unit cost
(Babu et al., "Adaptive ordering of pipelined stream filters", 2004).
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from landfall.functions.codes import literal
from landfall.llm.words import WORD_PATTERN
from landfall.operators.grouping import summarise

MIN_WORDS = 20
REPEAT_WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30
SAMPLE_ROWS = 2000

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_NANO_TIME_SQL = "bigint(java_method('java.lang.System', 'nanoTime'))"


class Rule(NamedTuple):
    """A quality rule. ``rejects`` is a SQL predicate on ``text``, arrays ``words`` and ``lines``, and ``MEASURES``."""

    name: str
    rejects: str


class RuleEstimate(NamedTuple):
    """A rule's cost per document and its rejection rate among documents that pass the preceding rules."""

    rule: Rule
    nanoseconds: float
    rejected_share: float


def _count_matches(pattern: str) -> str:
    return f"regexp_count(text, {literal(pattern)})"


def _count_matching_lines(pattern: str) -> str:
    return f"size(filter(lines, line -> line RLIKE {literal(pattern)}))"


DEFAULT_RULES = (
    Rule("symbols", "n_symbols > 0.25 * n_words"),
    Rule("word_length", "word_chars NOT BETWEEN 2 * n_words AND 12 * n_words"),
    Rule("duplicate_lines", "n_dup_lines > 2 AND n_dup_lines > 0.5 * size(lines)"),
    Rule("shouting", _count_matches(r"\p{Lu}{2,}+") + " > 0.4 * n_words"),
    Rule("exclamations", _count_matches(r"[!?]{2,}+") + " > 0.1 * n_words"),
    Rule("numbers", _count_matches(r"[0-9]") + " > 0.5 * word_chars"),
    Rule("few_distinct_words", "size(array_distinct(words)) < 1.5 * sqrt(n_words)"),
    Rule(
        "bullet_lines",
        "size(lines) > 4 AND "
        + _count_matching_lines(r"^\s*+[-*•]")
        + " > 0.9 * size(lines)",
    ),
    Rule(
        "cut_off_lines",
        _count_matches(r"(?m)(\.\.\.|…)$") + " > greatest(2, 0.3 * size(lines))",
    ),
    Rule(
        "broken_encoding",
        "contains(text, '\ufffd') AND "
        + _count_matches("\ufffd")
        + " > 0.01 * word_chars",
    ),
    Rule("placeholder", "contains(text, 'orem ipsum')"),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile all rules on about ``sample_rows`` documents and return their estimates in execution order.

    A single job times each rule on the executors and counts each combination of rule outcomes, using only documents
    that pass the base check. If none pass, the original rule order is preserved.
    """
    sample = docs.select("doc_id", "text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    trace_expr = ", ".join(
        [
            _NANO_TIME_SQL,
            *(f"if({rule.rejects}, 1L, 0L), {_NANO_TIME_SQL}" for rule in rules),
        ]
    )
    traces = (
        _with_quality_measures(sample)
        .selectExpr(f"if(base_failed, NULL, array({trace_expr})) AS trace")
        .where("trace IS NOT NULL")
    )
    outcomes_expr = ", ".join(f"trace[{2 * i + 1}] = 1" for i in range(len(rules)))
    timing_aggs = {
        f"time_{i}": f"sum(trace[{2 * i + 2}] - trace[{2 * i}])"
        for i in range(len(rules))
    }
    outcome_stats = summarise(
        traces,
        [f"array({outcomes_expr}) AS verdicts"],
        documents="count(*)",
        **timing_aggs,
    ).collect()

    sample_count = max(sum(row.documents for row in outcome_stats), 1)
    costs = [
        max(sum(row[time_col] for row in outcome_stats) / sample_count, 1.0)
        for time_col in timing_aggs
    ]
    return order_by_rejection_per_cost(
        rules, costs, {tuple(row.verdicts): row.documents for row in outcome_stats}
    )


def order_by_rejection_per_cost(
    rules: Sequence[Rule],
    costs: Sequence[float],
    outcome_counts: Mapping[tuple[bool, ...], int],
) -> list[RuleEstimate]:
    """Greedily order rules by remaining documents rejected per unit cost, breaking ties by lower cost.

    ``outcome_counts`` holds the document count for each combination of rejections, so redundant rules rank lower.
    """
    pending, passing_counts, estimates = (
        list(range(len(rules))),
        dict(outcome_counts),
        [],
    )
    while pending:
        rejections = {
            i: sum(count for outcomes, count in passing_counts.items() if outcomes[i])
            for i in pending
        }
        _, _, best = min((-rejections[i] / costs[i], costs[i], i) for i in pending)
        estimates.append(
            RuleEstimate(
                rules[best],
                costs[best],
                rejections[best] / max(sum(passing_counts.values()), 1),
            )
        )
        pending.remove(best)
        passing_counts = {
            outcomes: count
            for outcomes, count in passing_counts.items()
            if not outcomes[best]
        }
    return estimates


def apply_cascade(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, the ``MEASURES`` and ``base_failed, kept, failed_rule`` for every row, without a shuffle.

    - ``word_chars`` counts the code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``.
    - ``n_dup_lines`` counts non-blank lines that duplicate an earlier line.
    - ``n_repeat_words`` counts words covered by 8-grams that occur more than once in the text.
    - ``base_failed`` flags texts with fewer than 20 words, or with more than 30% of words in repeated 8-grams.

    For documents that pass the base check, ``rules`` are evaluated in order and the first rejection is recorded in
    ``failed_rule``. A rule that evaluates to null does not reject. Null text is treated as empty and fails the base
    check. Null ids and duplicate rows are preserved.
    """
    when_clauses = " ".join(
        f"WHEN {rule.rejects} THEN {literal(rule.name)}" for rule in rules
    )
    evaluated = _with_quality_measures(docs).selectExpr(
        "*",
        f"CASE WHEN base_failed THEN string(NULL) {when_clauses} END AS failed_rule",
    )
    kept_expr = "NOT base_failed AND failed_rule IS NULL AS kept"
    # The generator blocks predicate pushdown, so a downstream filter on these columns does not recompute them.
    result_expr = f"inline(array(struct({', '.join(MEASURES)}, base_failed, {kept_expr}, failed_rule)))"
    return evaluated.selectExpr("doc_id", result_expr)


def assess_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Apply the rules in the order chosen by ``plan_cascade``. Only ``failed_rule`` can differ between runs."""
    return apply_cascade(
        docs, [estimate.rule for estimate in plan_cascade(docs, rules, sample_rows)]
    )


def _with_quality_measures(docs: DataFrame) -> DataFrame:
    tokenized = docs.selectExpr(
        "doc_id", "coalesce(string(text), '') AS text"
    ).selectExpr(
        "*",
        f"regexp_extract_all(text, {literal(WORD_PATTERN)}, 0) AS words",
        f"filter(split(text, '\\n'), line -> line RLIKE {literal(WORD_PATTERN)}) AS lines",
    )
    with_measures = tokenized.selectExpr(
        "*",
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        f"bigint({_count_matches('[#*$%&|<>]')}) AS n_symbols",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"{_count_repeated_words(REPEAT_WINDOW_WORDS)} AS n_repeat_words",
    )
    too_repetitive = f"100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return with_measures.selectExpr(
        "*", f"n_words < {MIN_WORDS} OR {too_repetitive} AS base_failed"
    )


def _count_repeated_words(window_words: int) -> str:
    """Build SQL counting words in repeated windows. Skips the sort in the common case that all window hashes differ."""
    window_count = f"size(words) - {window_words - 1}"
    starts = f"sequence(1, {window_count})"
    window = f"concat_ws(' ', slice(words, start, {window_words}))"
    all_distinct = f"size(array_distinct(transform({starts}, start -> xxhash64({window})))) = {window_count}"

    sorted_windows = f"sort_array(transform({starts}, start -> struct({window} AS spelled, start AS start)))"
    is_duplicate = "own.spelled IN (get(windows, place - 1).spelled, get(windows, place + 1).spelled)"
    duplicate_starts = _let(
        "windows",
        sorted_windows,
        f"sort_array(filter(windows, (own, place) -> {is_duplicate}).start)",
    )
    new_word_counts = f"transform(starts, (start, place) -> least({window_words}, start - get(starts, place - 1)))"
    total = _let(
        "starts",
        duplicate_starts,
        f"aggregate({new_word_counts}, 0L, (so_far, more) -> so_far + more)",
    )
    return f"CASE WHEN size(words) <= {window_words} THEN 0L WHEN {all_distinct} THEN 0L ELSE {total} END"


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in SQL so it is evaluated once, even if ``body`` references it inside a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"
