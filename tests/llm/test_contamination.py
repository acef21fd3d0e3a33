"""Benchmark items planted in documents."""

from __future__ import annotations

import math
import random

import numpy as np

from flowlab.llm.contamination import ItemIndex, _hashes, drop_contaminated, find_contamination


def test_planted_items_are_found(spark, docs, odd_docs):
    """Items stand whole, with changed letter case, or with one other word; halves do not count."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, f"{text(25)}?\n{text(8)}", "x") for i in range(40)] + [(90, None, "x"), (91, "", "x"), (92, "too short", "x")]
    changed = items[2][1].split()
    changed[10] = "other"
    texts = [text(300), f"{text(200)} {items[0][1]} {text(90)}", items[1][1].upper(), f"{text(70)} {' '.join(changed)}",
             f"{text(50)} {' '.join(items[3][1].split()[:16])} {text(50)}", None, ""]
    benchmark = spark.createDataFrame(items, "item_id long, text string, doc_id string")
    table = docs(texts)
    assert {(r.doc_id, r.item_id) for r in find_contamination(table, benchmark).collect()} == {(1, 0), (2, 1), (3, 2)}
    kept = drop_contaminated(table, benchmark)
    assert kept.columns == table.columns and sorted(r.doc_id for r in kept.collect()) == [0, 4, 5, 6]
    assert drop_contaminated(odd_docs, benchmark).count() == odd_docs.count()
    assert find_contamination(table, benchmark.limit(0)).count() == find_contamination(docs([]), benchmark).count() == 0


def test_short_items_need_all_their_words_in_a_row(spark, docs):
    benchmark = spark.createDataFrame([(1, "Blue Whale"), (2, "forty two"), (3, "who?")], "item_id long, text string")
    table = docs(["see the blue whale dive", "a whale in blue water", "forty  two", "forty and two", "who? me"])
    assert {(r.doc_id, r.item_id) for r in find_contamination(table, benchmark).collect()} == {(0, 1), (2, 2), (4, 3)}


def test_search_equals_scoring_every_item():
    """Retrieval with block bounds returns what plain BM25 over all items returns."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(120)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 40)))) for i in range(100)]
    passages = [rng.choices(words + ["other"], k=60) for _ in range(80)] + [t.split() for _, t in items[:20]]
    split = [t.split() for _, t in items]
    mean = sum(map(len, split)) / len(split)

    def weight(word, item):
        n, found = item.count(word), sum(word in other for other in split)
        return math.log1p((len(split) - found + 0.5) / (found + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(item) / mean))

    expected = {(p, i) for p, passage in enumerate(passages) for i, item in enumerate(split)
                if sum(weight(w, item) for w in set(item) & set(passage)) >= 0.6 * sum(weight(w, item) for w in set(item))}
    index = ItemIndex(items)
    ends = np.cumsum([len(p) for p in passages])
    hits = index.search(_hashes(" ".join(w for p in passages for w in p)), np.r_[0, ends[:-1]], ends, 0.6)
    assert {(p, index.items[i].item_id) for p, i in hits} == expected and len(expected) > 100
