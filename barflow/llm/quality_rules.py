"""Quality rules applied as a short-circuit cascade, using only built-in SQL functions.

Evaluation stops at the first rule that rejects a document, so rule order affects the cost but never
whether the document is kept. Each rule is profiled on a sample, and the rules are ordered greedily
by how many of the remaining documents they reject per second.
"""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, struct, when

from barflow.llm.expressions import bind_once, text_or_empty, with_struct_fields
from barflow.llm.sampling import bounded_sample
from barflow.llm.text_measures import MEASURES, split_words
from barflow.sources import storage

log = logging.getLogger(__name__)

MeasureLookup = Callable[[str], Column]

SAMPLE_ROWS = 1000
_MIN_SECONDS = 0.001


@dataclass(frozen=True)
class QualityRule:
    """A named predicate. ``rejects`` takes a lookup of ``MEASURES`` by name; null does not reject."""

    name: str
    rejects: Callable[[MeasureLookup], Column]


BASE_RULES = (
    QualityRule("too_short", lambda measure: measure("n_words") < 20),
    QualityRule(
        "repetitive",
        lambda measure: 100 * measure("n_repeat_words") > 30 * measure("n_words"),
    ),
)
RULES = (
    *BASE_RULES,
    QualityRule(
        "symbols", lambda measure: 10 * measure("n_symbols") > measure("n_words")
    ),
    QualityRule(
        "shouting", lambda measure: 2 * measure("n_capitals") > measure("word_chars")
    ),
    QualityRule(
        "repeated_lines",
        lambda measure: 2 * measure("n_dup_lines") > measure("n_lines"),
    ),
    QualityRule(
        "not_words",
        lambda measure: 100 * measure("n_lettered_words") < 60 * measure("n_words"),
    ),
    QualityRule(
        "overlong_words",
        lambda measure: measure("word_chars") > 15 * measure("n_words"),
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: runtime per rule, and document counts per set of failed rules."""

    seconds: Mapping[str, float]
    outcomes: Mapping[frozenset[str], int]

    def order(self, rules: Sequence[QualityRule]) -> list[QualityRule]:
        """Order rules greedily by rejections per second among the documents that reach them."""
        ordered, pending, remaining = [], list(rules), dict(self.outcomes)

        def priority(rule: QualityRule) -> tuple[float, float]:
            n_rejected = sum(
                count for failed, count in remaining.items() if rule.name in failed
            )
            return n_rejected / self.seconds[rule.name], -self.seconds[rule.name]

        while pending:
            ordered.append(best := max(pending, key=priority))
            pending.remove(best)
            remaining = {
                failed: n for failed, n in remaining.items() if best.name not in failed
            }
        return ordered


def assess(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Order the rules using up to ``sample_rows`` documents, then run ``apply_rule_cascade`` on all.

    Timings vary, so ``rejected_by`` may differ between runs for a document that fails several rules.
    """
    ordered_rules = profile_rules(docs, rules, report, sample_rows).order(rules)
    log.info(
        "quality rules run in the order %s",
        ", ".join(rule.name for rule in ordered_rules),
    )
    return apply_rule_cascade(docs, ordered_rules, report)


def apply_rule_cascade(
    docs: DataFrame, rules: Sequence[QualityRule], report: Sequence[str] = ()
) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the first of ``rules`` that rejects the full ``text``.

    Measures listed in ``report`` are added for every document; the others are computed only when a
    rule that needs them is evaluated. No shuffle is required.

    Null text is treated as empty, so it has no words and is too short. Runtime is ``O(n log n)`` in
    the text length. Rows are processed independently, so null and duplicate ids pass through. Other
    columns are preserved unless an output column has the same name. Empty input returns an empty
    DataFrame.
    """

    def evaluate_rules(measure: MeasureLookup) -> Column:
        reasons = [when(rule.rejects(measure), rule.name) for rule in rules]
        rejected_by = coalesce(*reasons, lit(None).cast("string")).alias("rejected_by")
        return struct(*[measure(name).alias(name) for name in report], rejected_by)

    evaluated_df = with_struct_fields(docs, _bind_measures(evaluate_rules, report))
    return evaluated_df.withColumn("kept", col("rejected_by").isNull())


@storage.scratch_scope()
def profile_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> RuleProfile:
    """Profile each rule independently on a sample.

    Word splitting and the ``report`` measures are excluded from the timings, since they are
    computed for every document anyway.
    """
    text, words = col("text"), col("words")
    raw_sample = bounded_sample(docs.select("doc_id", "text"), sample_rows)
    tokenized = raw_sample.select(text_or_empty().alias("text")).withColumn(
        "words", split_words(text)
    )
    sample = storage.materialize(
        tokenized.withColumns(
            {name: _compute_measure(name, text, words) for name in report}
        )
    )

    def measure(name: str) -> Column:
        return col(name) if name in report else _compute_measure(name, text, words)

    def time_condition(condition: Column) -> float:
        start_time = time.perf_counter()
        sample.select(text, words, condition).write.format("noop").mode(
            "overwrite"
        ).save()
        return time.perf_counter() - start_time

    conditions = {rule.name: rule.rejects(measure) for rule in rules}
    failed_rules = array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
    outcomes = {
        frozenset(names): n
        for names, n in sample.groupBy(failed_rules).count().collect()
    }
    timings = {
        name: time_condition(condition) for name, condition in conditions.items()
    }
    overhead = time_condition(lit(False))
    seconds = {
        name: max(total - overhead, _MIN_SECONDS) for name, total in timings.items()
    }
    return RuleProfile(seconds, outcomes)


def _compute_measure(name: str, text: Column, words: Column) -> Column:
    return MEASURES[name](text, words).cast("long")


def _bind_measures(
    body: Callable[[MeasureLookup], Column], report: Sequence[str]
) -> Column:
    """Evaluate ``body``, computing the words and ``report`` measures once and the others lazily."""

    def with_words(words: Column) -> Column:
        def with_reported(precomputed: Column) -> Column:
            return body(
                lambda name: (
                    precomputed[name]
                    if name in report
                    else _compute_measure(name, text, words)
                )
            )

        reported = struct(
            *[_compute_measure(name, text, words).alias(name) for name in report]
        )
        return bind_once(reported, with_reported)

    text = text_or_empty()
    return bind_once(split_words(text), with_words)
