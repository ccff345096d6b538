"""Pack tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces; every piece then goes whole into
one sequence.  How to fill sequences depends only on how many pieces there are of each
length, so the plan is made from that count table (at most one row per token length) and
carried out by Spark on any number of pieces:

* Large pieces (above a third of the capacity) fit at most two to a sequence.  From the
  longest down, each is paired with the longest large piece that still fits, which gives the
  greatest possible number of pairs.
* Smaller pieces, longest first, go where the least room remains that still holds them.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import checkpointed, numbered

END_OF_DOCUMENT = 0
WORDS_KEPT = 400_000
WORDS_AT_ONCE = 2_000
DOCUMENTS_AT_ONCE = 200


class WordTokenizer:
    """Token ids of texts, with the ids of words seen before kept for reuse.

    For a tokenizer that drops white space and marks word ends: the ids of a text are then
    those of its space-separated chunks in turn.  Chunks that are lower-case letters but for
    a closing full stop or comma are looked up without it, so most new chunks cost nothing.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {"": b""}

    def _whole(self, chunk: str) -> bytes:
        return np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn_words(self, words: list[str]) -> None:
        """Tokenize words of letters in one go, cutting the ids at the word ends."""
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at:at + WORDS_AT_ONCE]
            ids = np.array(self.tokenizer.encode(" ".join(some), add_special_tokens=False).ids, "<u4")
            stops = (np.flatnonzero(self.ends[ids]) + 1) * 4
            if len(stops) == len(some):
                data, start = ids.tobytes(), 0
                for word, stop in zip(some, stops.tolist()):
                    self.known[word] = data[start:stop]
                    start = stop
            else:
                self.known.update((word, self._whole(word)) for word in some)

    def _learn(self, chunks: set[str]) -> None:
        known, words, composed = self.known, set(), []
        for chunk in chunks:
            if chunk.isalpha():
                words.add(chunk)
            elif chunk[-1] in ".," and chunk[:-1].isalpha():
                composed.append(chunk)
                if chunk[:-1] not in known:
                    words.add(chunk[:-1])
            else:
                known[chunk] = self._whole(chunk)
        self._learn_words(list(words))
        marks = {mark: self._whole(mark) for mark in ".,"}
        for chunk in composed:
            known[chunk] = known[chunk[:-1]] + marks[chunk[-1]]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as unsigned little-endian 32-bit numbers."""
        chunked = []
        for text in texts:
            if "<|" not in text:  # else lower case could make a control token of plain text
                try:
                    text.encode("latin-1")
                    text = text.lower()  # letter by letter in this range, as the tokenizer does it
                except UnicodeEncodeError:
                    pass
            chunked.append(text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" "))
        needed = set().union(*chunked)
        if len(self.known) + len(needed) > WORDS_KEPT:
            self.known = {"": b""}
        self._learn(needed.difference(self.known))
        known = self.known
        for chunks in chunked:
            yield b"".join([known[chunk] for chunk in chunks])


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Pieces of every document: doc_id, piece, start, length, ids_crc32.

    A document is its text's ids and a closing 0; null text counts as empty, so every
    document has at least one piece.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, close = _tokenizer(tokenizer_path), np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            ids, texts = batch["doc_id"].array, batch["text"].fillna("").tolist()
            for at in range(0, len(texts), DOCUMENTS_AT_ONCE):
                rows, end = [], at + DOCUMENTS_AT_ONCE
                for doc_id, tokens in zip(ids[at:end], tokenizer.encode(texts[at:end])):
                    data = tokens + close
                    for piece, start in enumerate(range(0, len(data), 4 * capacity)):
                        part = data[start:start + 4 * capacity]
                        rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
                yield out.assign(doc_id=pd.array(out["doc_id"], dtype="Int64"))

    columns = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return columns.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def packing_plan(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Where pieces go, by length and by their number among the pieces of that length.

    Returns rows (length, first number, pieces per sequence, first sequence, offset), sorted,
    and the number of sequences.  A row covers the numbers up to the next row's first.
    """
    left = {length: n for length, n in counts.items() if n}
    groups: list[tuple[int, int, list[tuple[int, int]]]] = []  # room, sequences, (length, pieces in each)
    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        longest = large[-1]
        others = large if left[longest] > 1 else large[:-1]
        at = bisect_right(others, capacity - longest) - 1
        mate = others[at] if at >= 0 else None
        if mate is None:
            sequences, content = left[longest], [(longest, 1)]
        elif mate == longest:
            sequences, content = left[longest] // 2, [(longest, 2)]
        else:
            sequences, content = min(left[longest], left[mate]), [(longest, 1), (mate, 1)]
        for length, each in content:
            left[length] -= each * sequences
        groups.append((capacity - sum(length * each for length, each in content), sequences, content))
        large = [length for length in large if left[length]]

    rooms: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}
    sizes: list[int] = []  # the rooms that some sequence has, ascending

    def put(room: int, sequences: int, content: list[tuple[int, int]]) -> None:
        if sequences:
            if room not in rooms:
                rooms[room] = []
                insort(sizes, room)
            rooms[room].append((sequences, content))

    for room, sequences, content in groups:
        put(room, sequences, content)
    for length in sorted((x for x in left if 3 * x <= capacity and left[x]), reverse=True):
        n = left[length]
        while n:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                each = capacity // length
                put(capacity, -(-n // each), [])
                continue
            room = sizes[at]
            sequences, content = rooms[room].pop()
            if not rooms[room]:
                del rooms[room]
                sizes.pop(at)
            each = room // length
            full = min(sequences, n // each)
            put(room - each * length, full, content + [(length, each)])
            n -= full * each
            if full < sequences:
                if n:
                    put(room - n * length, 1, content + [(length, n)])
                    full, n = full + 1, 0
                put(room, sequences - full, content)

    rows, used, first = [], dict.fromkeys(counts, 0), 0
    for room in sizes:
        for sequences, content in rooms[room]:
            offset = 0
            for length, each in content:
                rows.append((length, used[length], each, first, offset))
                used[length] += each * sequences
                offset += each * length
            first += sequences
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5), first


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add sequence_id and offset to pieces that have a ``length`` from 1 to ``capacity``.

    Every piece is placed; an empty table gives an empty result.  ``pieces`` is read more
    than once, so pass a checkpoint.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan, _ = packing_plan(counts, capacity)
    wide = np.int64(1) << 48
    starts = plan[:, 0] * wide + plan[:, 1]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                length, number = batch["length"].to_numpy(), batch.pop("_number").to_numpy()
                row = plan[np.searchsorted(starts, length * wide + number, side="right") - 1]
                sequence, within = np.divmod(number - row[:, 1], row[:, 2])
                yield batch.assign(sequence_id=row[:, 3] + sequence, offset=row[:, 4] + within * length)

    ranked = numbered(pieces, ["length"], ["doc_id", "piece"], "_number")
    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return ranked.select(*pieces.columns, "_number").mapInPandas(place, f"{schema}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Tokenize, cut and pack documents into sequences of at most ``capacity`` tokens."""
    return pack(checkpointed(tokenized_pieces(docs, tokenizer_path, capacity)), capacity)
