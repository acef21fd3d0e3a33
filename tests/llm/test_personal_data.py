"""Base spans against Python's patterns. All addresses and numbers are made up for the test."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from flowlab.llm.personal_data import FEATURES, KINDS, find_personal_data, fit_candidates

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")),
            "card": 12 <= len(digits) <= 19 and total % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]


def test_base_spans_match_patterns(docs, odd_docs, workspace):
    texts = ["write to ann.b@mail.example.com, or a@b.c_x@d.e and a@b@c.d", "日本 10.0.0.1 é 1.2.3.4.5.6.7.8 999.1.1.1 000255.1.1.1",
             "card 4111 1111 1111 1111. and 4111111111111111 27.65.9", "+1 (607) 555-1595 or +49 30 5550 or +1234567890123456", "1" * 5000, "1." * 5000, "a" * 50_000 + "@", "+" + "1 " * 3000]
    for table in (docs(texts), odd_docs):
        texts_by_id = {r.doc_id: r.text or "" for r in table.collect() if r.doc_id is not None}
        got = find_personal_data(table, workspace.__class__(table.sparkSession, "spans")).collect()
        assert len(got) == table.count()
        for r in got:
            if r.doc_id is None:
                continue
            text = texts_by_id[r.doc_id]
            expected = sorted((m.start(), n, m.end()) for n, k in enumerate(KINDS) for m in re.finditer(PATTERNS[k], text) if _valid(k, m[0])) if len(text) < 40_000 else []
            assert [tuple(s) for s in r.base] == expected and set(map(tuple, r.base)) <= set(map(tuple, r.spans))
            assert [r[f"n_{k}"] for k in KINDS] == [sum(s[1] == n for s in expected) for n in range(4)]


def test_model_adds_a_card_that_the_greedy_pattern_lost(docs, workspace):
    """Made-up numbers: valid cards, long numbers that are none, and one card with a number after it."""
    cards = ["4111111111111111", "4012888888881881", "5555555555554444", "5105105105105100"]
    texts = [f"pay with {c} now {i}th" if i % 2 else f"order {int(c) + 1} was sent" for i in range(200) for c in [cards[i % 4]]]
    texts.append("pay with 4111111111111111 27 times")
    row = next(r for r in find_personal_data(docs(texts), workspace).collect() if r.doc_id == 200)
    assert row.base == [] and [tuple(s) for s in row.spans] == [(9, 2, 25)]


def test_every_settled_span_counts(spark):
    """Made-up spans: 60,000 mail addresses, and one span of each other kind among the documents that set thresholds."""
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    rare = [r.doc_id for r in spark.range(60_000, 60_100).select(F.col("id").alias("doc_id")).where(apart).limit(3).collect()]
    kind = F.coalesce(*[F.when(F.col("doc_id") == i, n) for n, i in enumerate(rare, 1)], F.lit(0))
    ids = spark.range(60_000).union(spark.createDataFrame([(i,) for i in rare], "id long")).select(F.col("id").alias("doc_id"), F.lit(0).alias("start"))
    right = (F.col("doc_id") % 2 == 0) | (kind > 0)
    spans = ids.select("*", right.cast("double").alias("settled"), *[(right.cast("double") if c == "length" else F.lit(0.0)).alias(c) for c in FEATURES if c != "kind_no"], kind.alias("kind_no"))
    assert set(fit_candidates(spans)[1]) == {0, 1, 2, 3}


def test_empty_table(docs, workspace):
    assert find_personal_data(docs([]), workspace).count() == 0
