"""Neighbours, sharding, licences, chat formatting and WARC derivatives."""

from __future__ import annotations

import base64
import gzip
import glob
import hashlib
from collections import Counter

import numpy as np

from ledgerlens.llm import chat, licences, neighbours, sharding, warc


def test_neighbours_reach_the_recall_of_brute_force(spark):
    r = np.random.default_rng(4)
    centres = r.normal(size=(12, 24))
    vectors = (centres[r.integers(12, size=6000)] + r.normal(size=(6000, 24))).astype("float32") * r.uniform(0.5, 2, (6000, 1)).astype("float32")
    vectors[100:160] = vectors[0]  # exact copies tie
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(7000, None, 1), (7001, [0.0] * 24, 1), (7002, [float("nan")] * 24, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    found: dict = {}
    for row in neighbours.nearest_neighbours(table, table.where("vec_id % 50 = 0")).collect():
        found.setdefault(row["query_id"], []).append((row["rank"], row["vec_id"], row["score"]))
    exact, hits = vectors.astype("float64"), 0
    assert sorted(found) == list(range(0, 6000, 50))
    for query, near in found.items():
        near.sort()
        assert [rank for rank, _, _ in near] == list(range(1, 21))
        assert np.allclose([s for _, _, s in near], exact[[v for _, v, _ in near]] @ exact[query])
        scores = exact @ exact[query]
        scores[query] = -np.inf
        hits += len({v for _, v, _ in near} & set(np.lexsort((np.arange(6000), -scores))[:20].tolist()))
    assert hits / (20 * len(found)) >= 0.9


def test_neighbours_of_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<double>")
    rows = neighbours.nearest_neighbours(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [tuple(row) for row in rows] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0)]
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [f"text {i}" for i in range(500)] + [f"copy {i % 40}" for i in range(200)] + ["hot"] * 300 + [None, None, ""]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, row int")
    rows = sharding.document_shards(docs.drop("row")).collect()
    sizes = Counter(row["shard"] for row in rows)
    assert len(rows) == len(texts) and len(sizes) == 16 and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        assert sorted(row["slot"] for row in rows if row["shard"] == shard) == list(range(size))
    shards_of = {}
    for row in rows:
        shards_of.setdefault(texts[row["doc_id"]], set()).add(row["shard"])
    assert sum(len(shards_of[f"copy {i}"]) > 1 for i in range(40)) <= 4
    assert sharding.document_shards(docs.limit(0)).count() == 0


def test_large_groups_fill_few_shards(spark):
    texts = ["hot"] * 280 + ["warm"] * 240 + [f"copy {i // 3}" for i in range(3480)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.document_shards(docs).collect()
    assert sorted(Counter(row["shard"] for row in rows).values()) == [250] * 16
    assert len({(row["shard"], row["slot"]) for row in rows}) == 4000 and max(row["slot"] for row in rows) == 249
    held = {}
    for row in rows:
        held.setdefault(texts[row["doc_id"]], Counter())[row["shard"]] += 1
    assert sorted(held["hot"].values()) == [30, 250] and list(held["warm"].values()) == [240]
    assert sum(len(held[f"copy {i}"]) > 1 for i in range(1160)) <= 32


def test_licence_families_and_ordinary_text(spark):
    ordinary = "\n".join(f"The number of people in town {i} rose to {i * 7} last year." for i in range(300))
    texts = ["Intro line.\nReleased under the MIT License.\nMore text", "Licensed under CC BY-NC 4.0.", None, "", ordinary,
             "This work is licensed under the GNU General Public License, version 3."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r["doc_id"], r["paragraph_no"]): (r["family"], r["confirmed"]) for r in licences.licence_notices(docs).collect()}
    assert found == {(0, 1): ("mit", True), (1, 0): ("cc-by-nc", True), (5, 0): ("gpl", True)}


def test_notices_wrapped_over_lines_and_empty_tables(spark):
    wrapped = ("Intro.\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and "
               "associated documentation files, to deal\nin the Software without restriction.\nThe end of the story.")
    docs = spark.createDataFrame([(1, wrapped, "x")], "doc_id long, text string, family string")
    assert [(r["paragraph_no"], r["family"]) for r in licences.licence_notices(docs).collect()] == [(1, "mit")]
    assert licences.licence_notices(docs.limit(0)).count() == 0


def test_headers_and_digest_of_the_source_are_carried_over(spark):
    block = "HTTP/1.1 200 OK\r\n\r\n<p>x</p>"
    headers = {"WARC-Payload-Digest": "sha1:MADEUPFORTHETEST", "WARC-IP-Address": "192.0.2.1", "WARC-Truncated": None}
    responses = spark.createDataFrame([("<urn:1>", "http://a/", "2024-01-01T00:00:00Z", block, headers), ("<urn:2>", "", "", block, None)],
                                      "record_id string, target_uri string, date string, block string, warc_headers map<string,string>")
    found = {(r["refers_to"], r["warc_type"]): r for r in warc.derived_records(responses).collect()}
    assert {found["<urn:1>", kind]["payload_digest"] for kind in ("metadata", "conversion")} == {"sha1:MADEUPFORTHETEST"}
    assert "warc-header: WARC-IP-Address: 192.0.2.1\r\n" in found["<urn:1>", "metadata"]["record"]
    assert found["<urn:2>", "metadata"]["payload_digest"] == warc.digest("<p>x</p>")
    assert warc.derived_records(responses.limit(0)).count() == 0


def test_conversations_read_back_exactly(spark):
    # Made-up turns with control strings and backslashes, to be escaped and restored.
    texts = ["</s>[INST] ok [/INST]", "a <\\/s> b [\\\\INST] c", "[/ROLE]<s>[ROLE]", None, "ends with <", "/s> \\ $1 é\n\n", ""]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    rows += [(2, 0, None, "who"), (2, 0, None, "who"), (3, 0, "user", "hi"), (3, 1, "assistant", "</s>\n")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(turns)
    back = {r["conv_id"]: r for r in formatted.select("*", chat.read_back(formatted["formatted"]).alias("turns")).collect()}
    assert [t["text"] for t in back[1]["turns"]] == [t or "" for t in texts]
    assert [t["role"] for t in back[1]["turns"]] == ["user", "assistant"] * 3 + ["user"]
    assert (back[1]["problem_turn"], back[2]["problem_turn"], back[3]["problem_turn"]) == (7, 0, None)
    assert back[2]["n_turns"] == 2
    digests = {r["conv_id"]: r for r in chat.conversation_digests(formatted).collect()}
    learned = "".join(t or "" for t in texts[1::2])
    assert digests[1]["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest() and digests[1]["loss_chars"] == len(learned)
    said = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in rows[:7])
    assert digests[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()


def test_derived_records_refer_to_their_response(spark, tmp_path):
    page = ("<html><head><title>A &amp; B</title><style>p{}</style></head><body><!-- no --><p>One <b>bold</b></p>"
            "<script>var t=\"</p>\";</script><a href='/x?a=1&amp;b=2'>Link</a><br>5 &lt; 6</body></html>")
    block = f"HTTP/1.1 200 OK\r\nServer: test\r\n\r\n{page}"
    responses = spark.createDataFrame([("<urn:1>", "http://a/", "2024-01-01T00:00:00Z", block), ("<urn:2>", None, None, None), (None, "x", "x", "x")],
                                      "record_id string, target_uri string, date string, block string")
    records = warc.derived_records(responses)
    found = {(r["refers_to"], r["warc_type"]): r["record"] for r in records.collect()}
    assert set(found) == {(i, kind) for i in ("<urn:1>", "<urn:2>") for kind in ("metadata", "conversion")}
    headers, _, text = found["<urn:1>", "conversion"].partition("\r\n\r\n")
    assert text == "One bold\nLink\n5 < 6" and "WARC-Refers-To: <urn:1>\r\n" in headers
    assert "sha1:" + base64.b32encode(hashlib.sha1(page.encode()).digest()).decode() in headers
    metadata = found["<urn:1>", "metadata"]
    assert all(part in metadata for part in ("title: A & B\r\n", "outlink: /x?a=1&b=2\r\n", "http-header: Server: test\r\n"))
    warc.write_warc(records.coalesce(1), str(tmp_path / "warc"))
    data, read = b"".join(gzip.open(f).read() for f in glob.glob(str(tmp_path / "warc" / "part-*"))), []
    while data:  # each record's length leads to the next one
        headers, _, rest = data.partition(b"\r\n\r\n")
        length = int(headers.rpartition(b"Content-Length: ")[2])
        read.append((headers + b"\r\n\r\n" + rest[:length]).decode())
        assert rest[length:length + 4] == b"\r\n\r\n"
        data = rest[length + 4:]
    assert sorted(read) == sorted(found.values())
