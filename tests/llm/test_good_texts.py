"""The quality classifier on made-up good and bad texts, of which it is shown only good ones."""

import numpy as np
import pyarrow as pa
import pytest

from panorama.llm import good_texts

WORDS = "river stone window garden letter morning people water music paper winter bridge light".split()


def text_of(rng, good):
    words = rng.choice(WORDS, rng.integers(20, 80))
    return " ".join(words).capitalize() + "." if good else " ".join(f"{word.upper()}!!" for word in words)


@pytest.mark.parametrize("share", [0.5, 0.85])
def test_held_out_texts_are_told_apart(spark, share):
    rng = np.random.default_rng(1)
    good = rng.random(1200) < share
    rows = [(i, text_of(rng, is_good), "own") for i, is_good in enumerate(good)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    trusted = spark.createDataFrame([(int(i),) for i in np.flatnonzero(good[:800])[::2]], "doc_id long")
    model = good_texts.fit(docs.where("doc_id < 800"), trusted)
    assert model.prior == pytest.approx(share, abs=0.08)
    found = {row["doc_id"]: row["score"] >= 0.5 for row in good_texts.score(docs, model).where("doc_id >= 800").collect()}
    assert np.mean([found[i] == good[i] for i in found]) > 0.98


def test_prior_is_the_least_quotient_of_shares():
    rng = np.random.default_rng(0)
    good, bad = rng.normal(2, 1, 4000), rng.normal(-2, 1, 1200)
    assert good_texts.estimated_prior(good[:1000], np.append(good[1200:], bad)) == pytest.approx(0.7, abs=0.05)


def test_odd_texts_and_no_examples(spark):
    texts = [None, "", " \n", "a", "word " * 300_000, "日本語"]
    found = good_texts.features(pa.array(texts))
    assert found.shape == (len(texts), good_texts.FEATURES) and np.isfinite(found).all()
    assert (found[0] == found[1]).all()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = good_texts.fit(docs, docs.limit(0))
    assert {row["score"] for row in good_texts.score(docs, model).collect()} == {0.5}
    assert good_texts.score(docs.limit(0), model).count() == 0
