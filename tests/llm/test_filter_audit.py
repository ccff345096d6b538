"""Filter orders against running the filters one after the other."""

from __future__ import annotations

import random
import re
from itertools import permutations

from ledgerlens.llm import filter_audit


def _fails(letter, text, doc_id, firsts):
    words = [w for w in re.split("[ \t-\r]+", text) if w]
    return {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": firsts[text] != doc_id}[letter]


def _expected(docs, labels):
    """One row per part, order and step, from filtering the documents in that order."""
    docs = [(i, text or "", source or "") for i, text, source in docs]
    firsts = {}
    for i, text, _ in docs:
        firsts[text] = min(i, firsts.get(text, i))
    failing = {i: {f for f in "ABCDE" if _fails(f, text, i, firsts)} for i, text, _ in docs}
    rows, shapley = {}, {}
    for part in {source for _, _, source in docs}:
        every = [i for i, _, source in docs if source == part]
        for order in permutations("ABCDE"):
            left = every
            for step, f in enumerate(order, 1):
                removed = [i for i in left if f in failing[i]]
                left = [i for i in left if f not in failing[i]]
                shapley[part, f] = shapley.get((part, f), 0) + len(removed)
                rows[part, "".join(order), step] = (
                    len(left), len(removed), sum(f in failing[i] for i in every) - len(removed),
                    sum(failing[i] == {f} for i in every), sum(labels.get(i, (0, 0))[0] == 1 for i in removed),
                    sum(labels.get(i, (0, 0))[1] == 1 for i in removed))
    return {key: row + (shapley[key[0], key[1][key[2] - 1]],) for key, row in rows.items()}


def test_orders_equal_running_the_filters(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "_BLOCK", 64)
    r = random.Random(5)
    docs = []
    for i in range(400):
        words = [f"w{r.randrange(r.choice([40, 5000]))}" for _ in range(r.choice([3, 199, 200, 260]))]
        text = r.choice([" ", "\t\n", " x "]).join(words) + r.choice(["", " $5", " " + "AB" * 30, "É"])
        docs.append((i, docs[r.randrange(i)][1] if i and r.random() < 0.3 else text, r.choice(["a", "b", "", None])))
    docs += [(500, None, "a"), (501, "", "b"), (502, "", None)]
    labels = {i: (r.choice([0, 1, None]), r.choice([0, 1, None])) for i in range(0, 500, 2)}
    table = spark.createDataFrame([row + (1,) for row in docs], "doc_id long, text string, source string, failed int")
    marks = spark.createDataFrame([(i, *row) for i, row in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    result = filter_audit.order_steps(filter_audit.failure_cells(table, marks)).collect()
    assert len(result) == 3 * 600
    assert {tuple(row[:3]): tuple(row[3:]) for row in result} == _expected(docs, labels)
    assert filter_audit.order_steps(filter_audit.failure_cells(table.limit(0), marks)).count() == 0


def test_repeated_rows_count_as_copies_and_rows_without_id_come_last(spark):
    docs = spark.createDataFrame([(1, "x", "a"), (1, "x", "a"), (None, "x", "b")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 1, 0), (1, None, 1)], "doc_id long, quality int, toxic int")
    cells = filter_audit.failure_cells(docs, labels).where("docs > 0").collect()
    assert sorted(map(tuple, cells)) == [("a", 1, 1, 1, 1), ("a", 17, 1, 1, 1), ("b", 17, 1, 0, 0)]
