"""Heuristic rules that reject low-quality documents, applied as a short-circuit cascade.

Profiling on a sample measures each rule's cost and which documents it rejects. The rules are then ordered by
rejections per unit cost, and each runs only on the documents that passed all earlier rules. The order affects the
running time and which rule is reported for a rejection, but never whether a document is kept.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.llm import arrays
from staycast.llm.measures import TextMetrics
from staycast.llm.tasks import (
    Columns,
    map_texts,
    build_text_filter,
    sanitize_text,
    with_text_columns,
)
from staycast.llm.texts import Texts

_PROFILING_TASKS = 4
_CLOCK_RESOLUTION_SECONDS = 1e-9


@dataclass(frozen=True)
class QualityRule:
    """A named quality check. ``rejects`` returns a boolean mask of the texts in a batch that fail it."""

    name: str
    rejects: Callable[[TextMetrics], np.ndarray]


RULES = (
    QualityRule("too_few_words", lambda m: m.n_words < 10),
    QualityRule("repeated_phrases", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
    QualityRule("repeated_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
    QualityRule("many_symbols", lambda m: 4 * m.n_symbols > m.n_words),
    QualityRule(
        "shouting",
        lambda m: m.count_between("A", "Z")
        > 4 * m.count_between("a", "z") + m.word_chars // 4,
    ),
    QualityRule("few_lettered_words", lambda m: 2 * m.n_lettered_words < m.n_words),
    QualityRule(
        "odd_word_length",
        lambda m: (2 * m.word_chars < 3 * m.n_words) | (m.word_chars > 30 * m.n_words),
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """Profiling results for a sample: CPU seconds per rule, and document counts per set of failed rules."""

    seconds: Mapping[QualityRule, float]
    outcomes: Mapping[frozenset[QualityRule], int]

    def cascade(self) -> list[QualityRule]:
        """Order the rules greedily by rejections per second among the documents not yet rejected."""
        pending, remaining_outcomes, ordered = (
            list(self.seconds),
            dict(self.outcomes),
            [],
        )

        def rejections_per_second(rule: QualityRule) -> tuple[float, float]:
            rejections = sum(
                count for failed, count in remaining_outcomes.items() if rule in failed
            )
            return (
                rejections / max(self.seconds[rule], _CLOCK_RESOLUTION_SECONDS),
                -self.seconds[rule],
            )

        while pending:
            best = max(pending, key=rejections_per_second)
            pending.remove(best)
            ordered.append(best)
            remaining_outcomes = {
                failed: count
                for failed, count in remaining_outcomes.items()
                if best not in failed
            }
        return ordered


def profile_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, sample_rows: int = 2000
) -> RuleProfile:
    """Profile each rule in isolation on a random sample of about ``sample_rows`` documents."""

    def profile_batch(_: pa.RecordBatch, texts: Texts) -> Columns:
        rejection_masks, seconds = [], []
        for rule in rules:
            uncached_metrics = TextMetrics(Texts(texts.data, texts.offsets))
            start_time = time.thread_time()
            rejection_masks.append(rule.rejects(uncached_metrics))
            seconds.append((time.thread_time() - start_time) / len(texts))
        offsets = np.arange(len(texts) + 1) * len(rules)
        return {
            "broken": arrays.to_list_array(
                np.array(rejection_masks, bool).T.ravel(), offsets
            ),
            "seconds": arrays.to_list_array(np.tile(seconds, len(texts)), offsets),
        }

    fraction = min(sample_rows / max(docs.count(), 1), 1.0)
    sample = (
        docs.sample(fraction, seed=1)
        .select(sanitize_text("text").alias("text"))
        .repartition(_PROFILING_TASKS)
    )
    totals = (
        map_texts(sample, profile_batch, "broken array<boolean>, seconds array<double>")
        .groupBy("broken")
        .agg(
            F.count("*"),
            *(F.sum(F.col("seconds")[index]) for index in range(len(rules))),
        )
        .collect()
    )
    return RuleProfile(
        seconds={
            rule: sum(row[2 + index] for row in totals)
            for index, rule in enumerate(rules)
        },
        outcomes={
            frozenset(rule for rule, failed in zip(rules, row[0]) if failed): row[1]
            for row in totals
        },
    )


def run_cascade(metrics: TextMetrics, cascade: Sequence[QualityRule]) -> np.ndarray:
    """Return the index of the first rule that rejects each text, or -1 if the text passes all rules."""
    rule_indices = np.full(len(metrics.texts), -1)
    remaining = np.arange(len(rule_indices))
    for index, rule in enumerate(cascade):
        rejected = rule.rejects(metrics)
        rule_indices[remaining[rejected]] = index
        if rejected.all():
            break
        if rejected.any():
            remaining = remaining[~rejected]
            metrics = TextMetrics(metrics.texts.where(~rejected))
    return rule_indices


def apply_rules(
    docs: DataFrame, cascade: Sequence[QualityRule], metric_names: Sequence[str] = ()
) -> DataFrame:
    """Add the columns ``kept`` and ``rejected_by`` (the name of the first rule that ``text`` fails, or null).

    ``metric_names`` lists the ``TextMetrics`` counts to add for every row, rejected or not. Null text is treated
    as empty, which is too short for the default rules. Rows are evaluated independently without a shuffle, so
    duplicate rows are preserved and empty input gives empty output. A long text is processed whole, in one task.
    Existing columns with the same names are replaced.
    """
    rule_names = pa.array([rule.name for rule in cascade], pa.string())

    def evaluate_batch(texts: Texts) -> Columns:
        metrics = TextMetrics(texts)
        metric_columns = {name: getattr(metrics, name) for name in metric_names}
        rule_indices = run_cascade(metrics, cascade)
        return metric_columns | {
            "kept": rule_indices < 0,
            "rejected_by": rule_names.take(
                pa.array(rule_indices, mask=rule_indices < 0)
            ),
        }

    schema = ", ".join(
        [
            *(f"{name} long" for name in metric_names),
            "kept boolean",
            "rejected_by string",
        ]
    )
    return with_text_columns(docs, evaluate_batch, schema)


def drop_rejected(docs: DataFrame, cascade: Sequence[QualityRule]) -> DataFrame:
    """Return the rows that ``apply_rules`` would keep, with their columns unchanged."""
    return docs.where(
        build_text_filter(
            docs, lambda texts: run_cascade(TextMetrics(texts), cascade) < 0
        )
    )
