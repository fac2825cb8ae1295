"""Quality filtering by weak supervision, weighting rule votes by accuracies learned from the corpus.

Unlike a filter that requires all rules to pass, one false positive does not drop a document. It is
kept if the combined votes give a high enough probability that it is good. The rules are variants of
the heuristics of Rae et al., "Scaling Language Models" (2021). Texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.label_model import LabelModel, fit_label_model, vote
from tillbook.llm.text_signals import STOP_WORDS, text_signals
from tillbook.sources.scratch import materialize


def prose_rules(signals: Column) -> dict[str, Column]:
    """Return the votes of ten labelling rules on whether the signals indicate natural prose."""

    def per_word(name: str) -> Column:
        return F.try_divide(signals[name], signals["n_words"])

    stop_word_ratio = per_word("n_stop_words")
    plain_word_ratio = per_word("n_plain_words")
    sentence_end_ratio = per_word("n_sentence_ends")
    return {
        "stop_words": vote(bad=stop_word_ratio < 0.03, good=stop_word_ratio >= 0.12),
        "plain_words": vote(bad=plain_word_ratio < 0.6, good=plain_word_ratio >= 0.85),
        "sentences": vote(
            bad=sentence_end_ratio < 0.005, good=sentence_end_ratio.between(0.03, 0.25)
        ),
        "symbols": vote(bad=per_word("n_symbols") > 0.1),
        "capitals": vote(bad=per_word("n_capital_words") > 0.5),
        "word_length": vote(bad=~per_word("word_chars").between(3, 10)),
        "top_word": vote(bad=per_word("n_top_word") > 0.25),
        "repeated_words": vote(bad=per_word("n_repeat_words") > 0.35),
        "repeated_lines": vote(bad=signals["n_dup_lines"] > 0.3 * signals["n_lines"]),
        "length": vote(bad=signals["n_words"] < 20),
    }


@dataclass(frozen=True)
class QualityPolicy:
    """Criteria that a document must meet to pass the quality filter.

    The base check requires at least ``min_words`` words, with at most ``max_repeat_percent`` in
    repeated runs. The ``rules`` must also give a quality probability of ``min_probability`` or more.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5
    rules: Callable[[Column], Mapping[str, Column]] = prose_rules
    stop_words: Collection[str] = STOP_WORDS

    def fit(self, signals_df: DataFrame) -> LabelModel:
        """Learn the rules' accuracies from a DataFrame with a ``signals`` column."""
        return fit_label_model(signals_df, self.rules(F.col("signals")))

    def verdicts(self, model: LabelModel) -> dict[str, Column]:
        signals = F.col("signals")
        n_words = signals["n_words"]
        too_repetitive = (
            100 * signals["n_repeat_words"] > self.max_repeat_percent * n_words
        )
        base_failed = (n_words < self.min_words) | too_repetitive
        probability = model.probability(self.rules(signals))
        passes_filter = ~base_failed & (probability >= self.min_probability)
        return {
            "base_failed": base_failed,
            "kept": passes_filter,
            "probability": probability,
        }


def assess_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Return ``doc_id``, ``signals``, ``base_failed``, ``kept`` and ``probability`` for each row.

    Null and empty texts have no words and fail the base check. Ids do not affect scoring and may
    be null. Duplicate rows each count in training and get the same result. A probability equal to
    the threshold passes. Other columns are ignored, and empty input returns no rows.
    """
    signals_df = materialize(
        docs.select("doc_id", text_signals(policy.stop_words).alias("signals"))
    )
    return signals_df.withColumns(policy.verdicts(policy.fit(signals_df)))


def drop_low_quality(
    docs: DataFrame,
    policy: QualityPolicy = QualityPolicy(),
    model: LabelModel | None = None,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, unchanged.

    Without a ``model``, the texts are read twice: once to fit it and once to filter them. On a
    cluster, this is cheaper than shuffling the texts to join them to materialized results.
    """
    signals = text_signals(policy.stop_words).alias("signals")
    model = model or policy.fit(docs.select(signals))
    signals_df = docs.select(F.struct("*").alias("doc"), signals)
    return signals_df.filter(policy.verdicts(model)["kept"]).select("doc.*")
