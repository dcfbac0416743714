"""Quality filtering by weak supervision: rule votes are weighted by their estimated accuracy.

Requiring all rules to pass would drop every good text that fails one noisy rule. Instead, a rule
votes only when its metric is clearly good or clearly bad, and ``label_model`` weights the votes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywick.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from tallywick.llm.staging import settle
from tallywick.llm.text_signals import text_signals


@dataclass(frozen=True)
class QualityRule:
    """A labelling function on ``measure / base``, both SQL expressions over ``text_signals``.

    The rule votes good at or beyond the ``good`` threshold and bad at or beyond the ``bad`` one.
    It abstains between the two, when ``base`` is 0, and on texts shorter than ``min_words``.
    """

    name: str
    measure: str
    base: str
    good: float
    bad: float
    min_words: int = 1

    def vote(self) -> Column:
        """Return the rule's vote as a column: ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        sign = 1 if self.good > self.bad else -1
        signed_ratio = sign * F.try_divide(F.expr(self.measure), F.expr(self.base))
        return (
            F.when(F.col("n_words") < self.min_words, ABSTAIN)
            .when(signed_ratio >= sign * self.good, GOOD)
            .when(signed_ratio <= sign * self.bad, BAD)
            .otherwise(ABSTAIN)
        )


QUALITY_RULES = (
    QualityRule("symbols", "n_symbols", "n_words", good=0.02, bad=0.1),
    QualityRule("odd_marks", "n_odd_marks", "n_words", good=0.05, bad=0.2),
    QualityRule("capitals", "n_capitals", "word_chars", good=0.1, bad=0.4),
    QualityRule("long_words", "word_chars", "n_words", good=7.5, bad=10),
    QualityRule(
        "variety", "n_distinct_words", "sqrt(n_words)", good=3.5, bad=2.5, min_words=20
    ),
    QualityRule("stop_words", "n_stop_words", "1", good=4, bad=1, min_words=40),
    QualityRule(
        "repeated_passages",
        "n_repeat_words",
        "n_words",
        good=0.1,
        bad=0.3,
        min_words=16,
    ),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", good=0.1, bad=0.3),
    QualityRule("closed_lines", "n_closed_lines", "n_lines", good=0.8, bad=0.4),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    min_probability: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_signals``, per-rule ``votes`` and filter decision.

    ``base_failed`` flags texts that are too short or too repetitive to use regardless of the votes,
    including null and empty ones. Rule accuracies are estimated on the remaining rows, which are
    marked ``kept`` if ``p_good``, the posterior probability of good quality, is at least
    ``min_probability``. Duplicate rows get the same result and each counts towards the estimate.
    ``doc_id`` is only passed through. The texts are read once and never shuffled.
    """
    signals = docs.select("doc_id", F.inline(F.array(text_signals("text"))))
    with_votes = settle(signals).withColumn(
        "votes", F.array(*(rule.vote() for rule in rules))
    )
    base_failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    p_good = fit_label_model(with_votes.filter(~base_failed), len(rules)).probability(
        F.col("votes")
    )
    vote_columns = [
        F.col("votes")[index].alias(rule.name) for index, rule in enumerate(rules)
    ]
    return with_votes.withColumns(
        {
            "votes": F.struct(*vote_columns),
            "p_good": p_good,
            "base_failed": base_failed,
            "kept": ~base_failed & (p_good >= min_probability),
        }
    )
