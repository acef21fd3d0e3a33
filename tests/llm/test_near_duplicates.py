"""Groups of near duplicates against exact comparison of all pairs."""

from __future__ import annotations

import random

from flowlab.llm.near_duplicates import keep_one_of_each, near_duplicates


def _groups(rows, size):
    """Component of each id by comparing every pair of shingle sets."""
    sets = []
    for r in rows:
        w = (r.text or "").encode().lower().split()
        sets.append((r.doc_id, {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()))
    label = {i: i for i, _ in sets}
    links = [(a, b) for a, s in sets for b, t in sets if a is not None and b is not None and s and t and 100 * len(s & t) >= 80 * len(s | t)]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


def test_links_match_all_pairs(docs, workspace):
    """Copies with a few to many changed words: most links lie near the limit."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    texts = []
    for _ in range(6):
        base = [word() for _ in range(60)]
        for n in range(50):
            copy = list(base)
            for i in rng.sample(range(60), n % 9):
                copy[i] = word()
            texts.append(" ".join(copy))
    table = docs(texts)
    expected = _groups(table.collect(), 2)
    assert {r.doc_id: r.component_id for r in near_duplicates(table, workspace, shingle_words=2).collect()} == expected


def test_copies_in_a_large_loose_family(docs, workspace):
    """All texts are about 0.4 alike; copies meet only in buckets whose centre is a third, less similar text."""
    rng = random.Random(5)
    phrases = [f"w{i}" for i in range(340)]
    family = [rng.sample(phrases, 200) for _ in range(4000)]
    for n in range(300):
        family.append(family[n][:-20] + [f"own{n}x{i}" for i in range(20)])
    got = {r.doc_id: r.component_id for r in near_duplicates(docs([" ".join(t) for t in family]), workspace, shingle_words=1).collect()}
    assert got == {i: i - 4000 if i >= 4000 else i for i in range(4300)}


def test_odd_rows(odd_docs, docs, workspace):
    got = near_duplicates(odd_docs, workspace).collect()
    expected = _groups(odd_docs.collect(), 5)
    assert len(got) == odd_docs.count() and all(r.component_id == expected[r.doc_id] for r in got)
    kept = keep_one_of_each(odd_docs, workspace)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == [0, 2, 3, 4, 5, 6, 7]
    assert near_duplicates(docs([]), workspace).count() == 0
