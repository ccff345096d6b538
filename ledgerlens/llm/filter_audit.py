"""How text filters work together: what each removes in every order they could run in.

Documents are counted by the set of filters that they fail; such a count is a cell.  A walk
over all sets of active filters in Gray-code order turns one filter on or off at a time.  It keeps,
for each cell, how many active filters the cell fails, and the running number of survivors, which
changes only by the cells whose number falls to or rises from zero.  The survivors of every set
are stored; what a filter removes at a place of an order is the difference of two stored states.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import checkpointed

MEASURES = ["docs", "good", "toxic"]
STEP_COLUMNS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
FEWEST_WORDS = 200
FEWEST_DISTINCT = 50  # per cent of the words
MOST_CAPITALS = 2  # per cent of the code points
FILTERS = 5  # few words, repeated words, capitals, symbols, copies

_BLOCK = 1 << 20
_SPACE = re.compile(rb"[ \t-\r]")
_SYMBOL = re.compile(rb"[#$%&*|]")
_CAPITALS = bytes(range(65, 91))
_PARTS_AT_ONCE = 256


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in blocks, so that a very long text is never split as a whole."""
    at = 0
    while at < len(text):
        space = _SPACE.search(text, at + _BLOCK)
        end = space.start() if space else len(text)
        yield text[at:end].split()
        at = end


def failed_text_filters(text: str) -> int:
    """The filters on a single text that it fails, as bits in their order."""
    data = text.encode()
    words, distinct = 0, set()
    for some in _words(data):
        words += len(some)
        distinct.update(some)
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return ((words < FEWEST_WORDS) | (100 * len(distinct) < FEWEST_DISTINCT * words) << 1
            | (100 * capitals > MOST_CAPITALS * len(text)) << 2 | bool(_SYMBOL.search(data)) << 3)


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, failed (bits) and the numbers of documents, of good and of toxic ones.

    ``docs`` has doc_id, text and source, ``labels`` doc_id, quality and toxic; null texts count as
    empty, null sources as "".  The last bit marks copies: of the rows with equal texts, all but one
    with the smallest doc_id; rows without doc_id come last.  As copies fail the same filters on
    texts, cells are first counted as if all rows were copies and then corrected by one row of each text.
    """
    @F.pandas_udf("int")
    def failed(texts: pd.Series) -> pd.Series:
        return texts.map(failed_text_filters).astype("int32")

    text = F.coalesce("text", F.lit(""))
    marked = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    judged = checkpointed(docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), failed(text).alias("failed"),
                                      F.unhex(F.sha2(text, 256)).alias("same")).join(marked, "doc_id", "left"))
    cell = ["part", "failed", F.coalesce(F.col("good"), F.lit(False)).cast("long").alias("good"),
            F.coalesce(F.col("toxic"), F.lit(False)).cast("long").alias("toxic")]
    row = F.struct(F.col("doc_id").isNull(), "doc_id", "part", "failed", "good", "toxic")
    first = judged.groupBy("same").agg(F.min(row).alias("row")).select("row.*").select(*cell)
    first = first.groupBy(*first.columns).count()
    copy = F.lit(1 << FILTERS - 1)
    counts = (judged.select(*cell).groupBy("part", "failed", "good", "toxic").count().withColumn("failed", F.col("failed").bitwiseOR(copy))
              .unionByName(first.withColumn("failed", F.col("failed").bitwiseOR(copy)).withColumn("count", -F.col("count")))
              .unionByName(first))
    return counts.groupBy("part", "failed").agg(
        F.sum("count").alias("docs"), *(F.sum(F.col(c) * F.col("count")).alias(c) for c in MEASURES[1:]))


def survivors(cells: np.ndarray) -> np.ndarray:
    """What is left under every set of active filters, by a Gray-code walk.

    ``cells[part, failed, measure]`` are counts; the result is ``[part, active, measure]``.
    """
    failing = np.arange(cells.shape[1])
    failures = np.zeros(cells.shape[1], dtype=int)
    states, running, active = np.empty_like(cells), cells.sum(axis=1), 0
    states[:, 0] = running
    for step in range(1, cells.shape[1]):
        toggled = step & -step
        active ^= toggled
        passed = failures == 0
        failures[failing & toggled > 0] += 1 if active & toggled else -1
        passes = failures == 0
        running = running + cells[:, passes & ~passed].sum(axis=1) - cells[:, passed & ~passes].sum(axis=1)
        states[:, active] = running
    return states


def order_steps(cells: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """What every filter removes at every place of every order, for each part.

    ``cells`` comes from :func:`failure_cells` or has its columns; ``filters`` names the bits from
    the lowest on, a letter each.  Returns, per part, filter_order and step (from 1): kept and
    removed; redundant, failing this filter but removed before; unique_fails, failing only this
    one; good_lost and toxic_lost among the removed; and shapley, what this filter removes summed
    over all orders.  No cells give no rows.
    """
    orders = list(permutations(range(len(filters))))
    of = np.array(orders).ravel()
    bits = 1 << np.array(orders)
    after = np.cumsum(bits, axis=1).ravel()
    before = after - bits.ravel()
    names = np.repeat(["".join(filters[i] for i in order) for order in orders], len(filters))
    steps, every = np.tile(np.arange(1, len(filters) + 1), len(orders)), (1 << len(filters)) - 1
    single = 1 << np.arange(len(filters))

    def audited(parts: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((len(parts), every + 1, len(MEASURES)), dtype=np.int64)
        for i, found in enumerate(parts["cells"]):
            for cell in found:
                counts[i, cell["failed"]] = [cell[m] for m in MEASURES]
        states = survivors(counts)
        lost = states[:, before] - states[:, after]
        removed = lost[:, :, 0]
        total = np.stack([removed[:, of == i].sum(axis=1) for i in range(len(filters))], axis=1)
        failing = states[:, :1, 0] - states[:, single, 0]
        unique = states[:, every - single, 0] - states[:, every:, 0]
        columns = [states[:, after, 0], removed, failing[:, of] - removed, unique[:, of], lost[:, :, 1], lost[:, :, 2], total[:, of]]
        return pd.DataFrame({"part": np.repeat(parts["part"].to_numpy(), len(of)), "filter_order": np.tile(names, len(parts)),
                             "step": np.tile(steps, len(parts))} | {c: v.ravel() for c, v in zip(STEP_COLUMNS, columns)})

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), _PARTS_AT_ONCE):
                yield audited(batch[at:at + _PARTS_AT_ONCE])

    return (cells.groupBy("part").agg(F.collect_list(F.struct("failed", *MEASURES)).alias("cells"))
            .mapInPandas(walk, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in STEP_COLUMNS)))
