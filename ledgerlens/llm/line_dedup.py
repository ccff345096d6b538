"""Removal of lines that many documents share, kept up to date as documents come and go.

An index holds, for every line, in how many documents it occurs.  Lines found in enough of them
are repeated ones; their marks also lie in cuckoo filters, one per shard of the lines, which are
small enough for every task to hold.  When documents are added or deleted, the counts change,
and only lines that become or cease to be repeated enter or leave the filters.  Nothing is
taken out of the documents themselves, so a line returns once the documents that made it common go.

A filter also answers yes for a few other lines.  As the index knows all lines, these are found
beforehand and kept as exceptions, which makes the answer exact for every indexed document.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import read_written

COUNTS = "key binary, docs long, before long"
FILTERS = "shard long, shards long, slots binary"
SHARD_KEYS = 1 << 17  # repeated lines of a shard at most, on average
LARGEST_BROADCAST = 64 << 20  # bytes of all filters together
SLOTS = 4  # of a bucket
KICKS = 500
_SPREAD = 0x9E3779B1
_MIX = np.uint64(0xD6E8FEB86659FD93)


def line_key(line: bytes) -> bytes:
    """A 128-bit hash of a line without white space around it and with A-Z in lower case; b"" if blank."""
    line = line.strip().lower()
    return hashlib.blake2b(line, digest_size=16).digest() if line else b""


class CuckooFilter:
    """A set of 64-bit keys that forgets exactly what it is told to, with few false members.

    A key leaves a 32-bit mark in one of two buckets.  Either bucket follows from the other and the
    mark, so marks can make room for each other.
    """

    def __init__(self, slots: np.ndarray):
        self.slots = slots.reshape(-1, SLOTS)
        self.last = len(self.slots) - 1

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter with room for a third more than ``keys``."""
        buckets = 1 << max(0, int(len(keys) * 4 / 3 / SLOTS)).bit_length()
        while True:
            made = cls(np.zeros(buckets * SLOTS, dtype=np.uint32))
            if made.add(keys):
                return made
            buckets *= 2

    def _marks(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.maximum(keys >> 32, 1), keys & self.last

    def _other(self, bucket, mark):
        """The other bucket of a mark, for single numbers and for arrays."""
        return bucket ^ (mark * _SPREAD >> 13 & self.last)

    def has(self, keys: np.ndarray) -> np.ndarray:
        marks, first = self._marks(keys)
        held = self.slots[first], self.slots[self._other(first, marks)]
        return (held[0] == marks[:, None]).any(axis=1) | (held[1] == marks[:, None]).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Add keys that are not in yet; False if there is no room, which leaves the filter unusable."""
        slots = self.slots.tolist()
        for mark, at in zip(*(part.tolist() for part in self._marks(keys))):
            if 0 not in slots[at]:
                at = self._other(at, mark)
            for kick in range(KICKS):
                if 0 in slots[at]:
                    slots[at][slots[at].index(0)] = mark
                    break
                mark, slots[at][kick % SLOTS] = slots[at][kick % SLOTS], mark
                at = self._other(at, mark)
            else:
                return False
        self.slots = np.array(slots, dtype=np.uint32)
        return True

    def discard(self, keys: np.ndarray) -> None:
        """Take out keys that are in."""
        for mark, at in zip(*(part.tolist() for part in self._marks(keys))):
            bucket = at if mark in self.slots[at] else self._other(at, mark)
            self.slots[bucket, np.flatnonzero(self.slots[bucket] == mark)[0]] = 0


def _numbers(keys) -> np.ndarray:
    """The first 64 bits of keys, which filters work on."""
    return np.frombuffer(b"".join(keys), dtype="<u8")[::2]


class RepeatedLines:
    """All shards' filters and their exceptions, as every task holds them."""

    def __init__(self, filters: pd.DataFrame):
        self.shards = int(filters["shards"].max()) if len(filters) else 1
        self.filters = {row.shard: CuckooFilter(np.frombuffer(row.slots, dtype=np.uint32)) for row in filters.itertuples()}
        self.exceptions: frozenset[bytes] = frozenset()

    def among(self, keys: list[bytes]) -> set[bytes]:
        """The repeated ones of ``keys``, none of which is blank."""
        if not keys or not self.filters:
            return set()
        numbers = _numbers(keys)
        shards = _shard(numbers, self.shards)
        found = np.zeros(len(keys), dtype=bool)
        for shard in np.unique(shards).tolist():
            if shard in self.filters:
                here = np.flatnonzero(shards == shard)
                found[here] = self.filters[shard].has(numbers[here])
        return {keys[i] for i in np.flatnonzero(found)} - self.exceptions


def _shard(numbers: np.ndarray, shards: int) -> np.ndarray:
    return numbers * _MIX >> 40 & (shards - 1)


def _without(text: str, keys: list[bytes], repeated: set[bytes]) -> tuple[str, int, int]:
    lines = text.split("\n")
    left = [line for line, key in zip(lines, keys) if key not in repeated]
    return "\n".join(left), len(lines), len(lines) - len(left)


def _keys(text: str) -> list[bytes]:
    return [line_key(line) for line in text.encode().split(b"\n")]


class LineIndex:
    """The lines of a changing set of documents, kept in a folder that all executors share.

    Documents are rows with a text; null texts are empty ones, and repeated rows count as documents
    of their own.  Each change writes a new version of the tables and then commits its number, so a
    change that was stopped halfway has no effect and can be repeated.  A line is repeated when it
    is found in ``documents`` of them at least; blank lines never are.
    """

    def __init__(self, spark: SparkSession, path: str, documents: int = 10):
        self.spark, self.path, self.documents = spark, path, documents

    def add(self, docs: DataFrame) -> None:
        self._change(docs, 1)

    def delete(self, docs: DataFrame) -> None:
        """Take documents out again, with their texts as they were added."""
        self._change(docs, -1)

    def counts(self) -> DataFrame:
        """key, the hash of a line, and docs, how many documents hold it."""
        return self._table("counts", COUNTS).where("docs > 0").select("key", "docs")

    def _version(self) -> int:
        return read_written(self.spark, f"{self.path}/versions", "version int").agg(F.max("version")).first()[0] or 0

    def _table(self, name: str, schema: str) -> DataFrame:
        version = self._version()
        if not version:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}/{version}")

    def _change(self, docs: DataFrame, by: int) -> None:
        def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = Counter(key for text in batch["text"] for key in set(_keys(text)) if key)
                yield pd.DataFrame({"key": list(found), "docs": [by * n for n in found.values()]})

        old, filters, version = self._table("counts", COUNTS), self._table("filters", FILTERS), self._version() + 1
        changes = docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInPandas(lines, "key binary, docs long")
        (old.select("key", "docs", F.col("docs").alias("before")).union(changes.select("key", "docs", F.lit(0).cast("long")))
         .groupBy("key").agg(F.sum("docs").alias("docs"), F.sum("before").alias("before"))
         .where("docs > 0 OR before > 0").write.mode("overwrite").parquet(f"{self.path}/counts/{version}"))
        counts = self.spark.read.schema(COUNTS).parquet(f"{self.path}/counts/{version}")
        self._filters(counts, filters).write.mode("overwrite").parquet(f"{self.path}/filters/{version}")
        self.spark.createDataFrame([(version,)], "version int").coalesce(1).write.mode("append").parquet(f"{self.path}/versions")

    def _filters(self, counts: DataFrame, old: DataFrame) -> DataFrame:
        """The shards' filters after a change; where the number of shards grows, all are made anew."""
        repeated = counts.where(f"docs >= {self.documents} OR before >= {self.documents}")
        shards = 1 << max(0, repeated.count() // SHARD_KEYS).bit_length()
        least = self.documents

        @F.pandas_udf("long")
        def shard(keys: pd.Series) -> pd.Series:
            return pd.Series(_shard(_numbers(keys), shards).astype("int64"))

        def changed(keys: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
            now, was, numbers = keys["docs"] >= least, keys["before"] >= least, _numbers(keys["key"])
            made = CuckooFilter(np.frombuffer(filters["slots"].iloc[0], dtype=np.uint32).copy()) if len(filters) else None
            if made:
                made.discard(numbers[was & ~now])
            if not made or not made.add(numbers[now & ~was]):
                made = CuckooFilter.of(numbers[now])
            number = (keys if len(keys) else filters)["shard"].iloc[0]
            return pd.DataFrame({"shard": [number], "shards": [shards], "slots": [made.slots.tobytes()]})

        return (repeated.withColumn("shard", shard("key")).groupBy("shard")
                .cogroup(old.where(F.col("shards") == shards).groupBy("shard")).applyInPandas(changed, FILTERS))

    def cleaned(self, docs: DataFrame) -> DataFrame:
        """Indexed documents without their repeated lines.

        Returns the columns of ``docs`` with the new text, and n_lines and n_dropped, which replace
        columns of these names.  A null text becomes an empty one.
        """
        filters = self._table("filters", FILTERS)
        size = filters.agg(F.sum(F.length("slots"))).first()[0] or 0
        text = F.coalesce("text", F.lit(""))
        schema = "text string, n_lines long, n_dropped long"
        if size <= LARGEST_BROADCAST:
            repeated = self.spark.sparkContext.broadcast(self._repeated(filters))

            @F.pandas_udf(schema)
            def clean(texts: pd.Series) -> pd.DataFrame:
                keys = [_keys(text) for text in texts]
                found = repeated.value.among(list({key for some in keys for key in some if key}))
                return pd.DataFrame([_without(*row, found) for row in zip(texts, keys)], columns=["text", "n_lines", "n_dropped"])

            rows = docs.select(F.struct("*").alias("row"), clean(text).alias("clean"))
        else:
            rows = self._cleaned_by_join(docs, text, schema)
        kept = [F.col("clean.text").alias("text") if c == "text" else F.col("row")[c].alias(c)
                for c in docs.columns if c not in ("n_lines", "n_dropped")]
        return rows.select(*kept, "clean.n_lines", "clean.n_dropped")

    def _repeated(self, filters: DataFrame) -> RepeatedLines:
        """The filters, and as exceptions the other lines of the index that they answer yes for."""
        repeated = RepeatedLines(filters.toPandas())
        held = self.spark.sparkContext.broadcast(repeated)

        def mistaken(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame({"key": list(held.value.among(list(batch["key"])))})

        others = self.counts().where(F.col("docs") < self.documents).select("key").mapInPandas(mistaken, "key binary")
        repeated.exceptions = frozenset(bytes(row["key"]) for row in others.collect())  # about one line in a billion
        return repeated

    def _cleaned_by_join(self, docs: DataFrame, text: F.Column, schema: str) -> DataFrame:
        """For filters too large to broadcast: texts meet their repeated lines by a join on the lines."""
        def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                pairs = [(same, key) for same, text in zip(batch["same"], batch["text"]) for key in set(_keys(text)) if key]
                yield pd.DataFrame(pairs, columns=["same", "key"])

        @F.pandas_udf(schema)
        def clean(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
            found = [set() if keys is None else set(keys) for keys in repeated]
            return pd.DataFrame([_without(text, _keys(text), some) for text, some in zip(texts, found)],
                                columns=["text", "n_lines", "n_dropped"])

        same = F.unhex(F.sha2(text, 256))
        common = self.counts().where(F.col("docs") >= self.documents).select("key")
        found = (docs.select(same.alias("same"), text.alias("text")).mapInPandas(lines, "same binary, key binary").distinct()
                 .join(common, "key").groupBy("same").agg(F.collect_list("key").alias("repeated")))
        return (docs.select(F.struct("*").alias("row"), same.alias("same"), text.alias("text")).join(found, "same", "left")
                .select("row", clean("text", "repeated").alias("clean")))
