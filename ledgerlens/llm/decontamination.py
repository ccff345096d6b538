"""Find test items in documents, also slightly edited ones.

An item counts as found where a stretch of the text differs from it by at most ``ERROR_SHARE``
of its length in edits (k).  Of k + 1 pieces of an item, at least one must then occur unchanged,
so an automaton over all pieces finds every candidate place in one pass over a text.  Each
place is verified with Myers' bit-parallel edit distance.  Case and white space are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_SHARE = 0.05
BLOCK_CHARS = 8_000_000  # characters of items that are sent to the executors at once


def normalized(text: str) -> str:
    return " ".join(text.lower().split())


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """``edits + 1`` consecutive pieces of nearly equal length with their places."""
    cuts = [len(item) * k // (edits + 1) for k in range(edits + 2)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:])]


def nearest_distance(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into some stretch of ``text`` (Myers, 1999)."""
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    at: dict[str, int] = {}
    for k, letter in enumerate(item):
        at[letter] = at.get(letter, 0) | 1 << k
    up, down, distance = full, 0, size  # where the column of the edit table rises and falls
    best = distance
    for letter in text:
        same = at.get(letter, 0)
        diagonal = ((((same & up) + up) ^ up) | same | down) & full
        right_up, right_down = down | (full & ~(diagonal | up)), up & diagonal
        if right_up & top:
            distance += 1
        elif right_down & top:
            distance -= 1
            best = min(best, distance)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | (full & ~(diagonal | right_up)), right_up & diagonal
    return best


class ItemFinder:
    def __init__(self, items: list[tuple[int, str]]):
        import ahocorasick

        self.items = [(item_id, text, int(len(text) * ERROR_SHARE)) for item_id, text in items]
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, edits) in enumerate(self.items):
            for start, piece in pieces(text, edits):
                places.setdefault(piece, []).append((number, start))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """item_id and distance of every item in a normalized text."""
        found: dict[int, int] = {}
        tried: set[tuple[int, int]] = set()
        for end, (length, where) in self.automaton.iter(text):
            for number, start in where:
                item_id, item, edits = self.items[number]
                at = end + 1 - length - start
                if found.get(item_id, 1) == 0:
                    continue
                if text.startswith(item, max(at, 0)):
                    found[item_id] = 0
                elif edits and (number, at) not in tried:
                    tried.add((number, at))
                    distance = nearest_distance(item, text[max(0, at - edits):at + len(item) + edits])
                    if distance <= edits:
                        found[item_id] = min(distance, found.get(item_id, distance))
        return found


def _find(items: Broadcast) -> callable:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = ItemFinder(items.value)
        for batch in batches:
            rows = [(doc_id, item_id, distance) for doc_id, text in zip(batch["doc_id"], batch["text"])
                    for item_id, distance in finder.find(normalized(text)).items()]
            yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits"])
    return find


def _blocks(items: DataFrame) -> Iterator[Broadcast]:
    """(item_id, normalized text) of all items, sent to the executors in blocks of a bounded size."""
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = -(-chars // BLOCK_CHARS)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield items.sparkSession.sparkContext.broadcast([(r["item_id"], normalized(r["text"])) for r in rows])


def _holds_any(items: Broadcast) -> callable:
    def holds_any(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = ItemFinder(items.value)
        for texts in batches:
            yield pd.Series([bool(finder.find(normalized(text))) for text in texts.fillna("")], dtype=bool)
    return holds_any


def uncontaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text holds no item, whatever ids rows and items have or lack.

    Items without words match nothing, and null texts hold none.
    """
    items = benchmark.where("text RLIKE '\\\\S'").select(F.lit(0).alias("item_id"), "text").distinct()
    for some in _blocks(items):
        docs = docs.where(~F.pandas_udf(_holds_any(some), "boolean")("text"))
    return docs


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and edits for every item that a document holds.

    Items without words match nothing, as do null texts; rows without doc_id or item_id are
    left out.  Items are taken in blocks of a bounded size, so any number of them will do.
    """
    items = benchmark.where("text RLIKE '\\\\S' AND item_id IS NOT NULL").select(
        F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "doc_id long, item_id long, edits int"
    found = [texts.mapInPandas(_find(some), schema) for some in _blocks(items)]
    if not found:
        return docs.sparkSession.createDataFrame([], schema)
    return reduce(DataFrame.union, found)
