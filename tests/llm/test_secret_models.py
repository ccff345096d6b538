"""How well the letter statistics tell secrets of unknown format from identifiers."""

from __future__ import annotations

import os
import random
import string

from ledgerlens.llm import secret_scan

NAMES = "get set customer account balance month report number retry before failure index parse write table value total daily".split()


def test_random_tokens_among_texts_and_identifiers(spark, medium_dir):
    # All credentials here are made up for the test.
    r = random.Random(4)
    texts = [row["text"] or "" for row in spark.read.parquet(os.path.join(medium_dir, "documents.parquet")).orderBy("doc_id").collect()]
    planted, docs = set(), []
    for number, text in enumerate(texts):
        if number % 3 == 0:
            token = "".join(r.choices(string.ascii_letters + string.digits + "-_" * (number % 2), k=r.randrange(24, 45)))
        else:
            words = r.choices(NAMES, k=6)
            token = "_".join(words) if number % 3 == 1 else words[0] + "".join(w.title() for w in words[1:])
        before = text[:text.find(" ", r.randrange(len(text) + 1)) + 1]
        docs.append((number, f"{before}{token} {text[len(before):]}"))
        if number % 3 == 0:
            planted.add((number, f"random:{len(before)}:{len(before) + len(token)}"))
    found = {(row["doc_id"], span) for row in secret_scan.find_secrets(spark.createDataFrame(docs, "doc_id long, text string")).collect()
             for span in row["spans"].split(",") if span.startswith("random")}
    assert len(found & planted) >= 0.95 * len(planted), f"recall {len(found & planted)} of {len(planted)}"
    assert len(found & planted) >= 0.95 * len(found), f"precision {len(found & planted)} of {len(found)}"
