"""CSV records with line breaks inside quotes, read from files that are cut into small parts."""

from __future__ import annotations

import csv
import io
import random

import pytest

from flowlab.sources.records import read_csv_records, read_records


def made_up_fields(rng: random.Random) -> list[str]:
    """Random fields full of quotes, commas and line breaks, made up for this test."""
    return ["".join(rng.choices(['"', ",", "\n", "\r\n", "\r", " ", "\t", "a", "é", "word"], k=rng.choice([0, 1, 3, 30, 200]))) for _ in range(3)]


@pytest.mark.parametrize("part_bytes", [None, 512])
def test_fields_survive_any_cut(spark, tmp_path, part_bytes):
    rng = random.Random(5)
    expected = set()
    for name, end, encoding in (("one.csv", "\n", "utf-8"), ("two.csv", "\r\n", "latin-1")):
        rows = [made_up_fields(rng) for _ in range(120)]
        text = io.StringIO()
        writer = csv.writer(text, quoting=csv.QUOTE_ALL, lineterminator=end)
        writer.writerows([["a", " b ", "c"] if end == "\n" else ["c", "b", "a"], *rows])
        (tmp_path / name).write_bytes(text.getvalue().encode(encoding))
        expected |= {(name, i, *(r if end == "\n" else r[::-1]), None) for i, r in enumerate(rows, 2)}
    got = read_csv_records(spark, str(tmp_path), dict.fromkeys(["a", "b", "c", "d"], "string"), part_bytes)
    assert {tuple(r) for r in got.collect()} == expected


def test_empty_values_and_types(spark, tmp_path):
    (tmp_path / "x.csv").write_text('n,t\n1,""\n\n2,\nx,plain\n3')
    got = read_csv_records(spark, str(tmp_path), {"n": "int", "t": "string"}).orderBy("record_no").collect()
    assert [tuple(r)[1:] for r in got] == [(2, 1, ""), (4, 2, None), (5, None, "plain"), (6, 3, None)]


def test_header_alone_and_no_records(spark, tmp_path):
    (tmp_path / "x.csv").write_text("")
    (tmp_path / "y.csv").write_text('"a\nb",c')
    assert [tuple(r) for r in read_records(spark, str(tmp_path)).collect()] == [("y.csv", 1, '"a\nb",c')]
    assert read_csv_records(spark, str(tmp_path), {"c": "string"}).count() == 0
