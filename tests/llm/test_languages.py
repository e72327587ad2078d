"""Word-by-word language probabilities against an enumeration of all labellings."""

from __future__ import annotations

import time
from itertools import pairwise, product

import numpy as np
import pytest

from panorama.llm import languages


def enumerated(scores: np.ndarray, switches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities and expected switches of one short text, by weighing every labelling."""
    n = scores.shape[1]
    found, expected, total = np.zeros(scores.shape), np.zeros((n, n)), 0.0
    for labels in product(range(n), repeat=len(scores)):
        weight = np.exp(
            sum(scores[i, label] for i, label in enumerate(labels)) + sum(switches[pair] for pair in pairwise(labels))
        )
        total += weight
        found[np.arange(len(scores)), labels] += weight
        for pair in pairwise(labels):
            expected[pair] += weight
    return found / total, expected / total


@pytest.mark.parametrize("piece_words", [1, 2, 3, 500])
def test_probabilities_equal_an_enumeration_of_all_labellings(monkeypatch, piece_words):
    monkeypatch.setattr(languages, "PIECE_WORDS", piece_words)
    chance = np.random.default_rng(5)
    bounds = np.array([0, 6, 6, 7, 12, 14, 14])
    scores, switches = chance.normal(0, 2, (14, 3)), chance.normal(0, 1, (3, 3))
    found, switched = languages.probabilities(scores, bounds, switches)
    expected = np.zeros((3, 3))
    for first, last in pairwise(bounds):
        if last > first:
            each, pairs = enumerated(scores[first:last], switches)
            np.testing.assert_allclose(found[first:last], each, atol=1e-9)
            expected += pairs
    np.testing.assert_allclose(switched, expected, atol=1e-9)


def test_a_very_long_text_takes_few_steps():
    scores = np.random.default_rng(6).normal(0, 2, (1_500_000, 4))
    began = time.monotonic()
    found, _ = languages.probabilities(scores, np.array([0, len(scores)]), np.eye(4))
    assert time.monotonic() - began < 30
    np.testing.assert_allclose(found.sum(axis=1), 1)
