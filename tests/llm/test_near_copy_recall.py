"""Near copies against a comparison of all pairs, on made-up texts close to the threshold."""

import numpy as np

from panorama.llm import near_copies


def runs(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def all_pairs(texts):
    """Like pairs of texts, by their places."""
    number = {}
    sets = [np.array(sorted({number.setdefault(run, len(number)) for run in runs(text)})) for text in texts]
    has = np.zeros((len(texts), len(number)), np.float32)
    for i, held in enumerate(sets):
        has[i, held] = 1
    common, size = has @ has.T, has.sum(axis=1)
    a, b = np.nonzero(np.triu(common >= 0.8 * (size[:, None] + size - common) - 1e-3, 1))
    return list(zip(a.tolist(), b.tolist(), strict=True))


def texts_near_the_threshold(rng, count):
    """Each text once as it is and once with some words replaced, so that about 0.8 of its runs stay."""
    for nth in range(count):
        words = [f"t{nth}w{i}" for i in range(rng.integers(150, 300))]
        yield " ".join(words)
        for at in rng.choice(len(words), round(len(words) * rng.uniform(0.01, 0.035)), replace=False):
            words[at] = "other"
        yield " ".join(words)


def test_pairs_near_the_threshold_are_found(spark):
    texts = list(texts_near_the_threshold(np.random.default_rng(4), 400))
    pairs = all_pairs(texts)
    assert 150 < len(pairs) < 390
    found = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).toPandas()
    classes = dict(zip(found.doc_id, found.class_id, strict=True))
    links = dict(zip(found.doc_id, found.n_links, strict=True))
    caught = [classes[a] == classes[b] == a and links[a] == links[b] == 1 for a, b in pairs]
    assert np.mean(caught) >= 0.98
    like = {i for pair in pairs for i in pair}
    assert all(classes[i] == i and links[i] == 0 for i in classes if i not in like)


def test_a_crowd_with_common_passages_forms_no_group(spark):
    common = " ".join(f"c{i}" for i in range(100))
    texts = [f"{common} " + " ".join(f"o{nth}x{i}" for i in range(95)) for nth in range(2000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sketches = docs.selectExpr("doc_id as _key", "doc_id as _text", "text").mapInArrow(
        near_copies._sketched, "_key long, _text long, text_key long, n_runs long, sketch binary"
    )
    links = near_copies._candidate_links(sketches.select("text_key", "sketch").cache())
    assert near_copies.components(links).groupBy("component").count().where("count > 20").count() == 0


def test_a_large_group_of_near_copies_is_settled_at_once(spark):
    rng = np.random.default_rng(1)
    texts = []
    for _ in range(600):
        words = [f"w{i}" for i in range(200)]
        for at in rng.choice(200, 2, replace=False):
            words[at] = f"x{rng.integers(1 << 30)}"
        texts.append(" ".join(words))
    found = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).toPandas()
    links = np.zeros(len(texts), int)
    for a, b in all_pairs(texts):
        links[a] += 1
        links[b] += 1
    assert set(found.class_id) == {0}
    assert (found.sort_values("doc_id").n_links.to_numpy() == links).all()


def test_a_crowd_of_half_like_texts_parts_soon(spark, monkeypatch):
    """Texts made up from one text, so that most pairs are half like; some have a near copy of their own."""
    rng = np.random.default_rng(2)
    texts = []
    for nth in range(1, 601):
        words = [f"w{i}" for i in range(200)] if nth % 6 else texts[-1].split()
        for at in rng.choice(200, 10 if nth % 6 else 2, replace=False):
            words[at] = f"x{rng.integers(1 << 30)}"
        texts.append(" ".join(words))
    carried, saved = [], near_copies.saved

    def counted(df, name):
        result = saved(df, name)
        if name == "children":
            carried.append(result.count())
        return result

    monkeypatch.setattr(near_copies, "saved", counted)
    found = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).toPandas()
    links = np.zeros(len(texts), int)
    for a, b in all_pairs(texts):
        links[a] += 1
        links[b] += 1
    assert links.sum() > 150
    assert (found.sort_values("doc_id").n_links.to_numpy() == links).all()
    assert carried[1] < 0.7 * carried[0]
