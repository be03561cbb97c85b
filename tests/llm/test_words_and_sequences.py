"""Spelling variants, packing and periodic runs against brute force on small made-up texts."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm import packing, periodic, spelling

SCHEMA = "doc_id long, text string, word string, length long, offset long, runs int"


def frame(spark, texts):
    # All columns but the first two clash with names the operators use inside.
    return spark.createDataFrame([(i, t, "x", 7, 7, 7) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.fixture(scope="module")
def words():
    rng, made = random.Random(3), set()
    while len(made) < 300:
        made.add("".join(rng.choices("abcdeßx", k=rng.randint(3, 6))))
    return {w: rng.choice([5, 6, 30, 200, 2000]) for w in sorted(made)}


@pytest.mark.parametrize("crowd", [200_000, 20])
def test_variants_equal_all_pairs(spark, words, crowd):
    form = {}
    for w, n in words.items():
        close = [(-words[x], x) for x in words if near(w, x)]
        best = min(close, default=None)
        form[w] = (len(close), best[1] if best and -best[0] >= 5 * n else None)
    got = {r.word: r for r in spelling.variants(spark.createDataFrame(list(words.items()), "word string, n long"),
                                                crowd=crowd).collect()}
    assert {w: (r.n_near, r.form) for w, r in got.items()} == form
    for w, r in got.items():
        root = w
        while form[root][1]:
            root = form[root][1]
        assert r.root == root and r.form_n == words.get(r.form)


def test_word_counts(spark):
    texts = ["Straße strasse, STRASSE\nÉtudes etudes×", None, "", "strasse-strasse strasse", "kurz kurz"]
    expected = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    lowered = Counter()
    for w, n in expected.items():
        lowered["".join(c.lower() if c.isascii() else c for c in w)] += n
    got = {r.word: r.n for r in spelling.word_counts(frame(spark, texts), least_length=5, least_count=1).collect()}
    assert got == {w: n for w, n in lowered.items() if len(w) >= 5}
    none = spelling.word_counts(frame(spark, [None, ""]))
    assert spelling.variants(none).count() == 0


def test_pieces_hold_all_tokens_in_gapless_sequences(spark):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(1)
    odd = "Don't STOP, l'Été ß İx ΑΣ Σ. a1b2 ...?! 가 Å x\x1cy \x85 ×÷ ª é"
    texts = [None, "", " \n", odd, odd, *(" ".join(rng.choices(odd.split() + ["the", "The,"], k=rng.randint(1, 60)))
                                         for _ in range(80))]
    tokenizer = tokenizers.Tokenizer.from_file(path)
    expected = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    pieces = packing.token_pieces(frame(spark, texts), path, end_id=1, capacity=32)
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(pieces, capacity=32, most_open=8).collect():
        documents[r.id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, ids in enumerate(expected):
        parts = sorted(documents[i])
        assert [p[0] for p in parts] == list(range(len(parts)))
        assert all(len(p[2]) == 32 for p in parts[:-1])
        assert [p[1] for p in parts] == [32 * k for k in range(len(parts))]
        assert sum((p[2] for p in parts), []) == ids
    for parts in sequences.values():
        ends = [a + n for a, n in sorted(parts)]
        assert [a for a, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 32


def test_fullest_sequence_closes_first_and_few_are_made():
    few = packing.OpenSequences(10, 2)
    assert [few.place(n) for n in (6, 8, 7)] == [(0, 0), (1, 0), (2, 0)]
    assert few.place(2) == (2, 7)  # the second, with 2 places left, was closed
    assert few.place(4) == (0, 6)
    with pytest.raises(ValueError):
        few.place(11)
    rng, many = random.Random(2), packing.OpenSequences(1000, 64)
    sizes = [min(1000, int(rng.expovariate(1 / 150)) + 1) for _ in range(5000)]
    for n in sizes:
        many.place(n)
    assert many.n_made <= 1.02 * sum(sizes) / 1000


def every_run(words, least):
    found, n = [], len(words)
    for q in range(1, n // 2 + 1):
        start = 0
        while start + q < n:
            stop = start
            while stop + q < n and words[stop] == words[stop + q]:
                stop += 1
            length = stop + q - start
            shorter = any(all(words[k] == words[k + p] for k in range(start, start + length - p)) for p in range(1, q))
            if length >= max(least, 2 * q) and not shorter:
                found.append((start, length, q))
            start = stop + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force(spark):
    rng, texts = random.Random(1), [None, "", " \n ", "a " * 40, "x y " * 9 + "z " + "x y " * 9]
    for _ in range(400):
        made = rng.choices("abcd"[:rng.randint(1, 4)], k=rng.randint(0, 50))
        if made and rng.random() < 0.7:
            a, p = rng.randrange(len(made)), rng.randint(1, 7)
            made = [made[i] if i < a else made[min(a + (i - a) % p, len(made) - 1)] for i in range(len(made))]
        texts.append("\t".join(made))
    got = {r.id: r for r in periodic.collapse_runs(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        made = (text or "").split()
        runs = every_run(made, 12)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for k, w in enumerate(made) if k not in gone)
        longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        assert (got[i].longest and tuple(got[i].longest)) == longest
    assert periodic.collapse_runs(frame(spark, [None]).where(F.lit(False))).count() == 0


def test_runs_of_a_long_text():
    rng = random.Random(4)
    part = [b"%d" % rng.randrange(300) for _ in range(5000)]
    found = periodic.document_runs([b"start", *part, *part, *part[:100], b"end"], 12)
    assert [1, 5000, 10_100] in found.tolist()
