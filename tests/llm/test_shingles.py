"""Shingle sets of texts that are hashed in several blocks."""

from __future__ import annotations

import random

import pyarrow as pa

from ledgerlens.llm import shingles


def test_blocks_of_a_text_give_the_set_of_the_whole(monkeypatch):
    r = random.Random(2)
    texts = ["", None, "a b", "x" * 300, " " * 300, "one two three four " + "y" * 200, "é" * 90 + " b c d e f"]
    texts += [r.choice([" ", "\n\t", "  "]).join(f"w{r.randrange(9)}" for _ in range(r.randrange(400))) for _ in range(40)]
    whole = [found.tolist() for found in shingles.shingle_sets(pa.array(texts))]
    for size in (1, 7, 64, 1000):
        monkeypatch.setattr(shingles, "BYTES_AT_ONCE", size)
        assert [found.tolist() for found in shingles.shingle_sets(pa.array(texts))] == whole
    assert [len(found) for found in whole[:7]] == [0, 0, 1, 1, 0, 1, 2]
