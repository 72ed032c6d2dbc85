"""Near duplicates against a direct comparison of all shingle sets."""

import random

from accesslens.llm.near_duplicates import near_duplicates


def shingles(text):
    words = (text or "").encode().lower().split()
    if not words:
        return set()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def expected(rows):
    """Components over all pairs; keeps the smallest id of each."""
    sets = [shingles(text) for _, text in rows]
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            shared = len(sets[i] & sets[j])
            if shared and 100 * shared >= 75 * len(sets[i] | sets[j]):
                parent[root(i)] = root(j)
    groups = {}
    for i, (doc, _) in enumerate(rows):
        groups.setdefault(root(i), []).append(doc)
    return sorted((doc, len(sets[i]), min(groups[root(i)])) for i, (doc, _) in enumerate(rows))


def edited(words, changes, pick):
    words = list(words)
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"edit{pick.randrange(10**6)}"
    return " ".join(words)


def test_matches_comparison_of_all_pairs(documents):
    pick = random.Random(5)
    rows = []
    for group in range(12):
        base = [f"w{pick.randrange(4000)}" for _ in range(pick.choice([30, 120, 300]))]
        rows += [edited(base, pick.randrange(0, 9), pick) for _ in range(pick.choice([1, 2, 40]))]
    rows += ["one two", "ONE  two", "one", "", " \n", None, "a b c d e", "a b c d e", "Été un deux trois quatre"]
    rows = list(zip(pick.sample(range(10**6), len(rows)), rows))
    got = near_duplicates(documents(rows)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == expected(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_chain_of_edits_is_one_component(documents):
    words = [f"w{i}" for i in range(200)]
    rows = []
    for step in range(40):
        rows.append((100 - step, " ".join(words)))
        words[step * 5] = f"new{step}"
    got = near_duplicates(documents(rows)).collect()
    assert {r.component_id for r in got} == {61}


def test_odd_rows_and_empty_table(documents):
    got = near_duplicates(documents([(None, "a b"), (3, "a b"), (3, "a b"), (None, None), (5, None)])).collect()
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in got), key=repr) == [
        (3, 3, True), (3, 3, True), (5, 5, True), (None, 3, False), (None, None, True)
    ]
    assert near_duplicates(documents([])).count() == 0
