"""The masked-word network: gradients, and real word order against shuffled."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from accesslens.llm import pseudo_likelihood as model
from accesslens.llm.words import NON_SPACE, Words


def vocabulary(size):
    """``size`` words with a number of their own, and some uses of all others."""
    return model.Vocabulary(np.arange(size) * 7919, 10 + size - np.arange(size), np.arange(1, model.GROUPS + 1))


def test_neighbours_stop_at_the_ends_of_a_text():
    words = Words([b"a b c", b"", b"d"], NON_SPACE)
    edge = 1024
    assert model.neighbours(np.array([1, 2, 3, 4]), words.first, edge).tolist() == [
        [edge, edge, 2, 3], [edge, 1, 3, edge], [1, 2, edge, edge], [edge, edge, edge, edge]
    ]


@pytest.mark.parametrize("size", [768, 20_000])
def test_gradients_match_finite_differences(size):
    pick = np.random.default_rng(0)
    known = vocabulary(size)
    flat = model.initial_weights(known).astype(float)
    network = model.network_of(flat, known)
    numbers = pick.integers(0, known.edge, 50)
    around = pick.integers(0, known.edge + 1, (50, 4))
    found = model.gradients(network, known, around, numbers)
    for name, part in network.items():
        slopes = np.zeros(part.shape)
        slopes[found[name][0]] = found[name][1]
        place = np.unravel_index(np.abs(slopes).argmax(), part.shape)
        losses = []
        for step in (1e-3, -2e-3):
            part[place] += step
            losses.append(-model.log_probabilities(network, known, around, numbers).mean())
        part[place] += 1e-3
        assert np.isclose((losses[0] - losses[1]) / 2e-3, slopes[place], rtol=0.02), name


@pytest.mark.parametrize("size", [0, 5, 768, 769, 9000, 20_000])
def test_chances_of_all_words_add_up_to_one(size):
    known = vocabulary(size)
    network = model.network_of(model.initial_weights(known), known)
    every = np.arange(known.edge)
    chances = model.log_probabilities(network, known, np.tile([0, 1, 2, known.edge], (len(every), 1)), every)
    assert np.isclose(np.exp(chances).sum(), 1, atol=1e-4)


def test_words_with_the_same_ending_of_their_hash_keep_their_numbers():
    hashes = np.arange(1, 2002) * 2**40 + 7
    known = model.Vocabulary(hashes[:2000], np.arange(2000, 0, -1), np.ones(model.GROUPS, int))
    assert known.numbers(hashes).tolist() == [*range(2000), 2000 + 7]


def test_large_weights_keep_chances_in_range():
    known = vocabulary(2000)
    network = model.network_of(model.initial_weights(known) * 100, known)
    every = np.random.default_rng(3).permutation(known.edge)
    chances = model.log_probabilities(network, known, np.tile([0, 1, 2, known.edge], (len(every), 1)), every)
    assert np.isfinite(chances).all() and np.isclose(np.exp(chances).sum(), 1, atol=1e-3)


def test_words_are_told_apart_by_their_uses(documents):
    # Made-up words: 1500 used forty times each, 300 three times, 300 once.
    often, seldom, once = ([f"{kind}{at}" for at in range(n)] for kind, n in (("often", 1500), ("seldom", 300), ("once", 300)))
    texts = [f"we saw {word} again" for word in often * 40 + seldom * 3 + once]
    random.Random(2).shuffle(texts)
    # The same row twice counts as two documents with the same score.
    rows = [*enumerate(texts), (0, texts[0])]
    got = model.score_documents(documents(rows)).collect()
    assert len(got) == len(rows) and len({r.fit.log_likelihood for r in got if r.doc_id == 0}) == 1
    mean = lambda kind: np.mean([r.fit.log_likelihood for r in got if kind in r.text])
    assert mean("often") > mean("seldom") + 1.5 and mean("seldom") > mean("once") + 0.7


def test_shuffled_words_fit_worse(spark, documents):
    pick = random.Random(1)
    names = ["anna", "ben", "cleo", "dan"]
    line = lambda: f"the {pick.choice(names)} sees a {pick.choice(names)} and sings ."
    texts = [" ".join(line() for _ in range(40)) for _ in range(300)]
    shuffled = [" ".join(pick.sample(text.split(), len(text.split()))) for text in texts[:20]]
    odd = [None, "", "one", "word " * 50_000]
    table = documents(enumerate([*texts, *shuffled, *odd])).withColumn("n_words", F.lit("kept"))
    got = {r.doc_id: r for r in model.score_documents(table).collect()}
    mean = lambda ids: np.mean([got[i].fit.per_word for i in ids])
    assert mean(range(300)) > mean(range(300, 320)) + 1
    assert [got[i].fit.n_words for i in range(320, 324)] == [0, 0, 1, 50_000]
    assert got[320].fit.log_likelihood == 0 and got[320].fit.per_word is None and got[1].n_words == "kept"


def test_empty_table(documents):
    assert model.score_documents(documents([])).count() == 0
