import random

import numpy as np
import pytest

from tarmac.llm import toxicity
from tarmac.llm.common import held_out


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts; a third of the toxic ones hold words of their own only."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(300):
        text = rng.choices(words, k=rng.randint(5, 60))
        if i % 5 == 0:
            text += ["vile", "rotten"] if i % 3 else [f"slur{i}", f"slur{i}x"]
        rows.append((i, " ".join(text), int(i % 5 == 0)))
    rows += [(900, "", 0), (901, None, 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(3).cache()


@pytest.fixture(scope="module")
def index(labelled):
    return toxicity.train(labelled.drop("toxic"), labelled.select("doc_id", "toxic"))


def test_nearest_equals_full_scan(labelled, index):
    vectors = np.zeros((index.size, len(index.number)))
    for i in range(index.size):
        terms, values = index.example(i)
        vectors[i, terms] = values
    for row in labelled.collect():
        terms, values = index.vector(row.text.encode() if row.text else None)
        query = np.zeros(len(index.number))
        query[terms] = values
        cosines = (vectors @ query).round(9)
        order = [i for i in np.lexsort((np.arange(index.size), -cosines))[:index.k] if cosines[i] > 0]
        found = index.nearest([(terms, values)])[0]
        assert np.allclose([s for s, _ in found], cosines[order], atol=1e-8)
        assert {i for s, i in found if s > found[-1][0] + 1e-8} == {i for i in order if cosines[i] > found[-1][0] + 1e-8}


def test_document_frequencies_cover_all_documents(labelled):
    n, found = toxicity.document_frequencies(labelled, [b"vile", b"w1", b"never"])
    texts = [set((r.text or "").split()) for r in labelled.collect()]
    assert n == 302
    assert found.tolist() == [sum(w in t for t in texts) for w in ("vile", "w1", "never")]


def test_copies_of_examples_find_them(spark, labelled, index):
    known = labelled.where(~held_out(labelled["doc_id"])).where("toxic = 1").collect()
    copies = spark.createDataFrame([(r.doc_id, r.text.upper()) for r in known], "doc_id long, text string")
    for row in toxicity.score_toxicity(copies, index).collect():
        assert row.evidence[0] == row.id


def test_odd_texts_and_labels(spark, labelled, index):
    odd = [(1, None), (1, None), (2, ""), (None, "vile rotten"), (3, "unheard of"), (4, "vile rotten " * 50_000)]
    docs = spark.createDataFrame(odd, "doc_id long, text string")
    scores = {(r.id, r.score) for r in toxicity.score_toxicity(docs, index).collect()}
    assert {i for i, s in scores if s >= 0.5} == {None, 4}
    assert {s for i, s in scores if i in (1, 2, 3)} == {index.bare}
    assert toxicity.score_toxicity(docs.limit(0), index).count() == 0
    labels = labelled.select("doc_id", "toxic")
    for few in (labels.limit(0), labels.where("toxic = 1"), labels.where("doc_id = 900")):
        got = toxicity.score_toxicity(docs, toxicity.train(labelled.drop("toxic"), few)).collect()
        assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)
    assert toxicity.score_toxicity(docs, toxicity.train(docs.limit(0), labels)).count() == 6
