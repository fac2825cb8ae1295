"""Distinguish random strings from ordinary identifiers with two character-level Markov models.

Spark counts transitions in labelled samples and scores strings with built-in expressions. The
model is a lookup table of a few thousand log-likelihood ratios, regardless of the data size.
"""

from __future__ import annotations

import json
import string
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.expressions import let

# State 0 represents both the start of a string and any character outside the alphabet.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/",
    "_-",
)
_ALPHABET = "".join(_CHAR_CLASSES)
_STATE_TO_CLASS = np.repeat(
    np.arange(len(_CHAR_CLASSES) + 1), [1, *map(len, _CHAR_CLASSES)]
)
_NUM_STATES = len(_STATE_TO_CLASS)

# Each model is interpolated with a character-class model to generalize to unseen sequences.
_CLASS_MODEL_SHARE = 0.4


@dataclass(frozen=True)
class RandomnessModel:
    """``log_ratios[a * states + b]`` is log P(b | a, random) - log P(b | a, ordinary)."""

    log_ratios: tuple[float, ...]

    def score(self, value: Column) -> Column:
        """Return a string's log-likelihood ratio, positive if it looks random. Null stays null."""
        lookup = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        return F.aggregate(
            _transitions(value), F.lit(0.0), lambda acc, index: acc + lookup[index]
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both models to strings (``value``) labelled by ``is_random``, skipping rows with nulls.

    If either class has no samples, every string scores 0.
    """
    transitions = samples.select(
        "is_random", F.explode(_transitions(F.col("value"))).alias("step")
    )
    counts = np.zeros((2, _NUM_STATES * _NUM_STATES))
    for is_random, transition, count in (
        transitions.dropna().groupBy("is_random", "step").count().collect()
    ):
        counts[int(is_random), transition] = count
    p_ordinary, p_random = (
        _transition_probabilities(row.reshape(_NUM_STATES, _NUM_STATES))
        for row in counts
    )
    log_ratios = np.log(p_random / p_ordinary) * counts.any(axis=1).all()
    return RandomnessModel(tuple(log_ratios.round(3).ravel().tolist()))


def _transitions(value: Column) -> Column:
    def encode_transitions(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.zeroifnull(F.get(states, i - 1)) * _NUM_STATES + state,
        )

    characters = F.array_remove(F.split(value, ""), "")
    return let(
        F.transform(characters, lambda c: F.position(c, F.lit(_ALPHABET))),
        encode_transitions,
    )


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    def normalize_rows(matrix: np.ndarray) -> np.ndarray:
        return matrix / matrix.sum(axis=1, keepdims=True)

    membership = np.eye(len(_CHAR_CLASSES) + 1)[_STATE_TO_CLASS]
    class_transitions = normalize_rows(
        membership.T @ counts @ membership + 1
    ) / membership.sum(axis=0)
    class_model = membership @ class_transitions @ membership.T
    return _CLASS_MODEL_SHARE * class_model + (1 - _CLASS_MODEL_SHARE) * normalize_rows(
        counts + class_model
    )
