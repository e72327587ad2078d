"""All stages on made-up documents with nulls, repeats and columns named like the stages' own."""

import numpy as np

import corpus_pipeline

ENGLISH = "the and of that with for is to be on river stone window garden letter people".split()
FRENCH = "le la les des que et dans une est pour rivière pierre fenêtre jardin lettre gens".split()
OWN = ("score", "_key", "_text", "_hash", "_copies", "_carried")


def test_stages_keep_columns_and_clean_documents(spark):
    rows = []
    for i in range(60):
        words = (ENGLISH, FRENCH)[i % 2]
        text = " ".join(np.random.default_rng(i).choice(words, 80))
        rows.append((i, text, f"s{i % 3}", ("en", "fr")[i % 2]))
    rows += [(60, None, None, None), (61, "12 ½ !", "s1", None), (62, rows[0][1], "s0", "en"), rows[5], (None, None, None, None)]
    # Made-up credentials.
    rows.append((63, rows[3][1][::-1].replace("s", "t") + " password = abcdefgh12345", "s1", "en"))
    rows = [(*row, len(row[1] or ""), *[f"{name}{row[0]}" for name in OWN]) for row in rows]
    schema = "doc_id long, text string, source string, lang string, n_chars int, " + ", ".join(f"{name} string" for name in OWN)
    docs = spark.createDataFrame(rows, schema)
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "").cache()
        assert after.schema.names == docs.schema.names
        seen[name] = after.collect()
        assert all(row[own] == f"{own}{row['doc_id']}" for row in seen[name] for own in OWN)
        docs = after
    assert {row["doc_id"] for row in seen["language"]} >= set(range(60)) and not {60, 61} & {row["doc_id"] for row in seen["language"]}
    assert sorted(row["doc_id"] for row in seen["near copies"] if row["doc_id"] < 63) == list(range(60))
    assert not any("abcdefgh12345" in row["text"] for row in seen["secrets"])
    assert all(row["n_chars"] == len(row["text"]) for row in seen["secrets"])
    pieces = corpus_pipeline.pack_sequences(spark, docs, "").collect()
    assert {row["doc_id"] for row in pieces} == {row["doc_id"] for row in seen["mixture"]}
