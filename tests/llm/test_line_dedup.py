"""Repeated lines against counting them in memory, before and after documents are deleted."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import line_dedup

SCHEMA = "doc_id long, text string, n_lines string"


def _key(line):
    kept = line.strip(" \t\n\r\x0b\x0c")
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in kept)


def _cleaned(docs, indexed, documents):
    """Each text without the lines that enough of the indexed documents hold."""
    counts = Counter(key for _, text, _ in indexed for key in {_key(line) for line in (text or "").split("\n")} if key)
    result = []
    for doc_id, text, _ in docs:
        lines = (text or "").split("\n")
        left = [line for line in lines if counts[_key(line)] < documents]
        result.append((doc_id, "\n".join(left), len(lines), len(lines) - len(left)))
    return sorted(result, key=str)


def _documents(seed, first):
    r = random.Random(seed)
    lines = [f"Line {i}" for i in range(60)] + ["  line 7\t", "LINE 8\r", "É", "é", " ", "", " "]
    rows = [(first + i, "\n".join(r.choice(lines[:r.choice([9, 67])]) for _ in range(r.randrange(1, 9))), "x") for i in range(150)]
    return rows + [(None, None, None), (first, "", "y"), (first, "line 1\nline 1", None)]


@pytest.mark.parametrize("largest,shard_keys,bits", [(1 << 26, 1 << 17, 32), (1 << 26, 4, 3), (0, 1 << 17, 32)])
def test_lines_go_and_return_as_documents_come_and_go(spark, scratch_dir, monkeypatch, largest, shard_keys, bits):
    monkeypatch.setattr(line_dedup, "LARGEST_BROADCAST", largest)
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", shard_keys)
    # Few distinct marks make the filters answer yes for many other lines.
    monkeypatch.setattr(line_dedup, "line_key", _short_marks(line_dedup.line_key, bits))
    first, second = _documents(1, 0), _documents(2, 1000)
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in (first, second)]
    index = line_dedup.LineIndex(spark, f"{scratch_dir}/lines", 10)

    def cleaned(docs):
        return sorted(map(tuple, index.cleaned(docs).select("doc_id", "text", "n_lines", "n_dropped").collect()), key=str)

    index.add(frames[0])
    assert cleaned(frames[0]) == _cleaned(first, first, 10)
    before = {bytes(row["key"]): row["docs"] for row in index.counts().collect()}
    index.add(frames[1])
    assert cleaned(frames[0]) == _cleaned(first, first + second, 10) != _cleaned(first, first, 10)
    index.delete(frames[1])
    assert {bytes(row["key"]): row["docs"] for row in index.counts().collect()} == before
    assert cleaned(frames[0]) == _cleaned(first, first, 10)
    index.delete(frames[0])
    assert index.counts().count() == 0


def _short_marks(line_key, bits):
    def key(line):
        found = line_key(line)
        return found and found[:4] + (int.from_bytes(found[4:8], "little") >> 32 - bits).to_bytes(4, "little") + found[8:]
    return key


def test_an_index_of_nothing(spark, scratch_dir):
    docs = spark.createDataFrame([], SCHEMA)
    index = line_dedup.LineIndex(spark, f"{scratch_dir}/lines")
    index.add(docs)
    assert index.cleaned(docs).count() == 0 and index.cleaned(docs).columns == ["doc_id", "text", "n_lines", "n_dropped"]


def test_cuckoo_filter_holds_what_was_not_discarded():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 30_000).astype("uint64"))
    held = line_dedup.CuckooFilter.of(keys[:20_000])
    assert held.has(keys[:20_000]).all() and held.has(keys[20_000:]).mean() < 0.001
    held.discard(keys[:10_000])
    assert held.has(keys[10_000:20_000]).all() and held.has(keys[:10_000]).mean() < 0.001
    assert held.add(keys[20_000:]) and held.has(keys[10_000:]).all()
