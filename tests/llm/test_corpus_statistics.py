"""Line rules, collocations and whitening against plain Python versions, on small rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tally.llm import collocations, whitening

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(seed, n, vocabulary=400):
    numbers = random.Random(seed)
    return " ".join(f"w{numbers.randrange(vocabulary)}" for _ in range(n))


ODD = [None, "", " \n\t", "a b c d", "x " * 3000, "a b c d e " * 3 + "f", "A\nA\n\n A\nB #|%", "é x \x1c y\x0bz\rq", "one\n" * 4]


def text_counts(text):
    words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
    runs = defaultdict(list)
    for i in range(len(words) - 4):
        runs[tuple(words[i:i + 5])].append(i)
    repeated = {i + k for at in runs.values() if len(at) > 1 for i in at for k in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated))


def best_phrases(docs, most, least, longest=5):
    counts, total, out = defaultdict(Counter), Counter(), []
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if a >= least}
        covered = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   if frequent[p[i:i + k]] == a}
        rows = []
        for p, a in frequent.items():
            if len(p) > 1 and p not in covered:
                score, k = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, total[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("most, least, ahead", [(2000, 5, 10), (7, 5, 1), (40, 2, 1)])
def test_collocations_match_a_full_count(spark, most, least, ahead):
    numbers = random.Random(5)
    passage = "the Quick brown fox jumps. over the lazy dog"
    docs = [(f"{passage}, {' '.join('abcdefghij'[min(9, int(numbers.expovariate(0.4)))] for _ in range(60))}; en de und", lang)
            for lang in ("en", "de", None, "und") for _ in range(15)]
    docs += [(None, "en"), ("", None), ("...", "fr"), ("é é é é é é é é\ré é", "fr")]
    rows = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, phrase int")
    got = collocations.collocations(rows, most=most, least=least, ahead=ahead)
    assert sorted(map(tuple, got.collect())) == best_phrases(docs, most, least)


def test_eigenvalues_are_counted_and_found():
    numbers = np.random.default_rng(2)
    mixed = numbers.normal(size=(20, 20))
    mixed = mixed + mixed.T
    for value in np.linspace(-9, 9, 50):
        assert whitening.above(mixed, value) == (np.linalg.eigvalsh(mixed) > value).sum()
    turned = np.linalg.qr(numbers.normal(size=(6, 6)))[0]
    for values in ([5, 5, 5, 2, 1, 0], [1e9, 1, 1 - 1e-9, 1e-3, 0, 0], [1, 0, 0, 0, 0, 0], [0] * 6):
        matrix = turned @ np.diag(np.array(values, float)) @ turned.T
        matrix = (matrix + matrix.T) / 2
        found, axes = whitening.leading(matrix, 4)
        assert len(found) >= sum(v > 1e-5 * values[0] for v in values[:4])
        assert np.allclose(found, values[:len(found)], atol=1e-12 * max(values))
        assert np.allclose(axes.T @ axes, np.eye(len(found)), atol=1e-12)


def test_whitened_vectors(spark):
    numbers = np.random.default_rng(3)
    vectors = (numbers.normal(size=(300, 6)) @ numbers.normal(size=(6, 6))).tolist()
    odd = [None, [], [None] * 6, [float("inf")] * 6, [1.0, 2.0], [1e300] * 6, vectors[0], vectors[0]]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, n string")
    got = whitening.whiten(rows).orderBy("vec_id", "component").collect()
    used = np.floor(np.array(vectors + odd[-2:]) * 256).astype(int)
    distinct = np.unique(used, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (used - total / n) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    result = np.array([r.whitened for r in got]).reshape(-1, 4)
    assert [r.vec_id for r in got[::4]] == [*range(300), 306, 307]
    assert np.allclose(np.abs(result), np.abs(expected), atol=1e-9) and got[0].n == n
    assert [int(r.deviation) for r in got[::4]] == ((n * used - total) ** 2).sum(axis=1).tolist()
    assert np.allclose([r.explained for r in got[:4]], values[:-5:-1] / values.sum()) and got[0].identity_error < 1e-9


def test_exact_deviations_beyond_64_bits(spark):
    rows = spark.createDataFrame([(i, [float(1 << 22) * i, 0.0]) for i in range(2)], "vec_id long, embedding array<double>")
    got = whitening.whiten(rows, scale=256).collect()
    assert [int(r.deviation) for r in got] == [(1 << 30) ** 2] * 2 and {r.component for r in got} == {1}
    assert int(whitening.whiten(rows.union(rows.selectExpr("vec_id + 2", "array(embedding[0], 1e6)")), scale=511).agg(
        {"deviation": "max"}).first()[0]) == max(
        sum((4 * x - sum(column)) ** 2 for x, column in zip(row, zip(*fit)))
        for fit in [[(511 * (1 << 22) * i, y) for y in (0, 511_000_000) for i in range(2)]] for row in fit)


def test_common_words_are_not_opened_first(spark, monkeypatch):
    opened, store = [], collocations.stored

    def watched(table, name):
        done = store(table, name)
        if name == "open-words":
            opened.append(max(r.n for r in done.collect()))
        return done

    monkeypatch.setattr(collocations, "stored", watched)
    rows = [(f"the r{i} s{i} the", "en") for i in range(40)] * 5
    got = collocations.collocations(spark.createDataFrame(rows, "text string, lang string"), most=7, least=5, ahead=10)
    assert got.count() == 7 and opened[0] == 5
