"""Shares of the sources in each window of packed sequences."""

import numpy as np
import pytest

from panorama.llm.packing import served

WINDOW = 5000


def window_shares(spark, targets):
    rng = np.random.default_rng(2)
    rows = [(source, int(rng.integers(1, 60))) for source, n in (("a", 3000), (None, 3000), ("c", 1500)) for _ in range(n)]
    rows = [(source, nth, tokens) for nth, (source, tokens) in enumerate(rows)]
    places = served(spark.createDataFrame(rows, "source string, _row long, n_tokens long"), WINDOW, targets)
    at = {row["_row"]: row["_at"] for row in places.collect()}
    placed = sorted((at[nth], tokens, source) for source, nth, tokens in rows)
    assert [p[0] for p in placed] == [0, *np.cumsum([p[1] for p in placed])[:-1]]
    total = sum(p[1] for p in placed)
    tokens = np.zeros((total // WINDOW + 1, 3))
    for begin, length, source in placed:
        tokens[begin // WINDOW, ["a", None, "c"].index(source)] += length
    return tokens / WINDOW, total


def test_windows_keep_the_sources_own_shares(spark):
    shares, _ = window_shares(spark, None)
    assert np.abs(shares[:-1] - [0.4, 0.4, 0.2]).max() < 0.05


def test_windows_keep_target_weights_while_the_queues_last(spark):
    shares, total = window_shares(spark, {"a": 6, None: 3, "c": 1})
    lasting = int(0.4 * total / 0.6 / WINDOW) - 1  # windows until the heaviest source ends
    assert lasting > 20 and np.abs(shares[:lasting] - [0.6, 0.3, 0.1]).max() < 0.05
    after = shares[lasting + 3 : lasting + 10]
    assert (after[:, 0] == 0).all() and np.abs(after[:, 1].mean() - 0.75) < 0.05


def test_sources_without_a_weight_keep_their_share(spark):
    shares, _ = window_shares(spark, {"a": 3, None: 1})
    assert np.abs(shares[:20] - [0.6, 0.2, 0.2]).max() < 0.05
    with pytest.raises(ValueError):
        window_shares(spark, {"a": 0})
