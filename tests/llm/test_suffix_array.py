"""Suffix arrays against plain sorting, repeats against a search for every string."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flowlab.llm.suffix_array import SEPARATOR, repeated, suffix_array


def as_bytes(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.binary(max_size=60), st.text("ab", max_size=80).map(str.encode), st.text("abc", max_size=12).map(lambda t: t.encode() * 9)))
def test_suffixes_are_sorted(text):
    assert suffix_array(as_bytes(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@pytest.mark.parametrize("text", [b"a" * 3000, b"ab" * 2000, b"mississippi" * 100 + b"\xff" + b"mississippi" * 50, bytes(range(256)) * 4])
def test_long_runs_are_sorted(text):
    assert suffix_array(as_bytes(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("ab", max_size=25).map(str.encode), max_size=6), st.integers(1, 6))
def test_repeats_match_search(texts, length):
    places = {}
    for t, text in enumerate(texts):
        for i in range(len(text) - length + 1):
            places.setdefault(text[i : i + length], []).append((t, i))
    expected = {(t, i + k) for found in places.values() if len(found) > 1 for t, i in found for k in range(length)}
    joined = bytes([SEPARATOR]).join(texts)
    begin = np.cumsum([0] + [len(t) + 1 for t in texts])
    covered = repeated(as_bytes(joined), length)
    assert {(t, i) for t, text in enumerate(texts) for i in range(len(text)) if covered[begin[t] + i]} == expected
