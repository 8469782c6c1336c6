"""Quality filtering by weak supervision: rules vote, and an unsupervised label model weights the votes.

Each document has a latent class, good or bad. Conditional on that class, each rule independently votes bad,
abstains or votes good (Dawid and Skene, 1979). Expectation-maximisation estimates these probabilities from
rule agreement over the whole corpus. Documents are then filtered on their posterior probability, so a single
unreliable rule cannot remove one. Spark counts the vote patterns, and the model is fitted on that
aggregate, which has a bounded size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD, ABSTAIN, GOOD = 0, 1, 2

MAX_RULES = 13
"""Limits the number of distinct vote patterns to 1.6 million."""


@dataclass(frozen=True)
class Rule:
    """A pair of SQL predicates on the quality signals or any other column. The rule abstains if neither is true."""

    name: str
    bad_if: str = "false"
    good_if: str = "false"

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.bad_if), BAD)
            .when(F.expr(self.good_if), GOOD)
            .otherwise(ABSTAIN)
        )


# Most thresholds follow the published heuristics of Rae et al. (2021) and Penedo et al. (2024).
RULES = (
    Rule("length", "n_words < 20", "n_words >= 50"),
    Rule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "word_chars < 7 * n_words",
    ),
    Rule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.01 * n_words"),
    Rule(
        "letters", "n_letter_words <= 0.8 * n_words", "n_letter_words > 0.95 * n_words"
    ),
    Rule(
        "top_word",
        "top_word_count > 2 + 0.2 * n_words",
        "top_word_count < 0.12 * n_words",
    ),
    Rule(
        "vocabulary",
        "n_distinct_words < pow(n_words, 0.75)",
        "n_distinct_words > pow(n_words, 0.9)",
    ),
    Rule(
        "repeated_words",
        "n_repeat_words > 0.3 * n_words",
        "n_repeat_words < 0.1 * n_words",
    ),
    Rule("repeated_lines", bad_if="n_dup_lines > 0.5 * n_lines"),
    Rule(
        "sentences",
        "n_closed_lines <= 0.12 * n_lines",
        "n_closed_lines > 0.5 * n_lines",
    ),
    Rule("capitals", bad_if="n_capitals > 0.3 * word_chars"),
    Rule("digits", bad_if="n_digits > 0.3 * word_chars"),
)

# Prior shared by all rules: the probability of each vote given a bad document (row 0) or a good one (row 1).
_VOTE_PRIOR = np.array([[0.3, 0.3, 0.4], [0.01, 0.29, 0.7]])
_BELIEF_SHARE, _BELIEF_DOCUMENTS = 0.002, 5
_TOLERANCE, _MAX_PASSES = 1e-9, 100_000


@dataclass(frozen=True)
class LabelModel:
    rules: Sequence[Rule]
    good_share: float
    chances: np.ndarray
    """Conditional vote probabilities, indexed by rule, document class (bad or good) and vote."""

    @property
    def accuracies(self) -> dict[str, float]:
        """Each rule's estimated accuracy, excluding abstentions."""
        joint = self.chances * np.array([[1 - self.good_share], [self.good_share]])
        correct = joint[:, 0, BAD] + joint[:, 1, GOOD]
        incorrect = joint[:, 0, GOOD] + joint[:, 1, BAD]
        return dict(
            zip(
                (rule.name for rule in self.rules),
                (correct / (correct + incorrect)).tolist(),
            )
        )

    @property
    def evidence(self) -> np.ndarray:
        """The log-likelihood ratio of good to bad for each rule and vote."""
        return np.log(self.chances[:, 1] / self.chances[:, 0])

    @property
    def prior_odds(self) -> float:
        return log(self.good_share / (1 - self.good_share))


def fit_label_model(signals_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate each rule's reliability from the votes on the full output of `measure_quality`.

    EM is initialized from all-must-pass filtering and runs until the posteriors converge. A weak prior that
    rules are better than random prevents label switching. An empty input returns just that prior.
    """
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"There must be between 1 and {MAX_RULES} rules.")
    pattern = sum(rule.vote() * 3**i for i, rule in enumerate(rules))
    pattern_counts = (
        signals_df.groupBy(pattern.alias("pattern"))
        .count()
        .toArrow()
        .sort_by("pattern")
    )
    votes = (
        pattern_counts["pattern"].to_numpy() // 3 ** np.arange(len(rules))[:, None] % 3
    )
    counts = pattern_counts["count"].to_numpy()
    prior_weight = _BELIEF_DOCUMENTS + _BELIEF_SHARE * counts.sum()

    posterior = (votes != BAD).all(axis=0).astype(float)
    for _ in range(_MAX_PASSES):
        vote_counts = np.array(
            [
                [
                    np.bincount(rule_votes, counts * prob, 3)
                    for prob in (1 - posterior, posterior)
                ]
                for rule_votes in votes
            ]
        )
        vote_counts = vote_counts + prior_weight * _VOTE_PRIOR
        good_share = (counts @ posterior + prior_weight / 2) / (
            counts.sum() + prior_weight
        )
        model = LabelModel(
            rules,
            float(good_share),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        log_odds = model.prior_odds + np.take_along_axis(
            model.evidence, votes, axis=1
        ).sum(axis=0)
        posterior, prev_posterior = 1 / (1 + np.exp(-log_odds)), posterior
        if np.abs(posterior - prev_posterior).max(initial=0) < _TOLERANCE:
            return model
    raise RuntimeError("The label model did not converge.")


def score_quality(
    signals_df: DataFrame, model: LabelModel, threshold: float = 0.5
) -> DataFrame:
    """Add `quality`, the posterior probability of being good, and `kept`, whether it is at least `threshold`.

    A null or empty text is scored like any other text with no words, and long texts are not truncated. Rows
    are scored independently, so null and duplicate ids are allowed. An empty input returns no rows. Existing
    columns with the same names as the output columns are overwritten.
    """
    log_likelihood_ratio = sum(
        F.lit(log_ratios)[rule.vote()]
        for rule, log_ratios in zip(model.rules, model.evidence.tolist())
    )
    scored = signals_df.withColumn(
        "quality", 1 / (1 + F.exp(-(log_likelihood_ratio + model.prior_odds)))
    )
    return scored.withColumn("kept", F.col("quality") >= threshold)
