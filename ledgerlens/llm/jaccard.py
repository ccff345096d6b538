"""Exact similarity join of documents on their word-shingle sets.

Two documents link when the Jaccard similarity of their sets reaches a threshold.  Any two
such sets share an element among the first ``n - ceil(t * n) + 1`` of each, in any order that
both follow.  The order here puts rare shingles first:

* A rare shingle of that prefix is indexed by itself.
* Where a set has too few rare shingles to fill its prefix, the prefix is extended to all its
  frequent shingles, indexed in combinations: those whose hashes fall into the same of ``m``
  classes form one key.  ``m`` is large enough for more classes to be filled than the sets can
  differ in elements, so linked sets have at least one combination in common.

Candidates are then sifted by tests that never reject a link: how many index keys they share,
and how many bits differ between their parity sketches, which is at most the number of elements
in which the sets differ.  What passes is verified on the full sets.

Equal sets are joined once and for all by their fingerprint.  Where many sets meet under one
key, each is first compared with one central set only; what this leaves in different
components is then compared in full, in blocks that different tasks take.  So a group of near
copies costs about as many comparisons as it has members, and no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.shingles import mixed, set_id, shingle_sets
from ledgerlens.llm.tables import checkpointed, shuffle_partitions

PERCENT = 80
FREQUENT = 24  # texts that hold a shingle from which on it may count as frequent
CROWD = 8  # sets under one key from which on a central set is compared first
BLOCK = 4096  # sets under one key that one task compares with as many others
PAIRS_AT_ONCE = 100_000
TOKENS_COUNTED_AT_ONCE = 4_000_000
_SUMMARIES = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()),
                        ("shingle", pa.int64()), ("copies", pa.int64()), ("sketch", pa.binary())])
# ``extent`` holds a set's size in its upper half and the number of its rare shingles in the lower one.
_INDEX = pa.schema([("key", pa.int64()), ("set_id", pa.int64()), ("extent", pa.int64())])
_MEETINGS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("shared", pa.int64()), ("needed", pa.int64()),
                       ("key", pa.int64())])
_SETS_FILTER_BITS = 1 << 23


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'binary' if f.type == pa.binary() else 'long'}" for f in schema)


def _batch(schema: pa.Schema, *columns) -> pa.RecordBatch:
    arrays = [c if isinstance(c, pa.Array) else pa.array(c, type=pa.int64()) for c in columns]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _pairs(a: np.ndarray, b: np.ndarray, needed: np.ndarray) -> pa.RecordBatch:
    """A row for each different pair, the smaller set first, with the number of keys it shares here."""
    a, b = np.minimum(a, b), np.maximum(a, b)
    order = np.lexsort((needed, b, a))
    a, b, needed = a[order], b[order], needed[order]
    new = np.ones(len(a), dtype=bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    shared = np.diff(np.r_[np.flatnonzero(new), len(a)])
    return _batch(_MEETINGS, a[new], b[new], shared, needed[new], pa.nulls(len(shared), pa.int64()))


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document, and a row per shingle that several texts of a batch share."""
    def shared(tokens: list[np.ndarray]) -> pa.RecordBatch:
        found, copies = np.unique(np.concatenate(tokens), return_counts=True)
        found, copies = found[copies > 1], copies[copies > 1]
        none = [None] * len(found)
        return _batch(_SUMMARIES, none, none, none, found.view(np.int64), copies, pa.nulls(len(found), pa.binary()))

    for batch in batches:
        sizes, ids, sketches, tokens, held, seen = [], [], [], [], 0, set()
        for found in shingle_sets(batch.column(1)):
            sizes.append(len(found))
            ids.append(set_id(found) if len(found) else None)
            sketches.append(_sketch(found))
            if len(found) and ids[-1] not in seen:
                seen.add(ids[-1])
                tokens.append(found)
                held += len(found)
                if held > TOKENS_COUNTED_AT_ONCE:
                    yield shared(tokens)
                    tokens, held = [], 0
        none = pa.nulls(len(sizes), pa.int64())
        yield _batch(_SUMMARIES, batch.column(0), sizes, ids, none, none, pa.array(sketches, pa.binary()))
        if tokens:
            yield shared(tokens)


def _prefix(size):
    """How many of a set's first shingles are sure to hold one that a linked set has there, too."""
    return size - (PERCENT * size + 99) // 100 + 1


def _size_class(size: int) -> tuple[int, int, int]:
    """The class of a set's size and the bounds above it and above the next; linked sets are at most one apart."""
    bound, number = 1, 0
    while (above := bound * 100 // PERCENT + 1) <= size:
        bound, number = above, number + 1
    return number, above, above * 100 // PERCENT + 1


def _combinations(tokens: np.ndarray, size: int) -> np.ndarray:
    """Keys of the combinations of a set's frequent shingles, for its own size class and the next."""
    number, above, far_above = _size_class(size)
    keys, spread = [], mixed(tokens ^ np.uint64(0x5851F42D4C957F2D))
    for level, bound in ((number, above), (number + 1, far_above)):
        of = spread % np.uint64(bound * 35 // 100 + 2)
        order = np.argsort(of, kind="stable")
        of, values = of[order], mixed(spread[order])
        starts = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
        keys.append(mixed(np.add.reduceat(values, starts) + np.uint64(level)))
        if len(starts) <= size * (100 - PERCENT) // PERCENT:
            keys.append(tokens)  # too few classes are filled to be sure: each shingle counts by itself
    return np.concatenate(keys)


def _index_keys(tokens: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, int]:
    """The keys of one set, and how many of its shingles are rare (as far as that matters)."""
    def is_frequent(some: np.ndarray) -> np.ndarray:
        if not len(frequent):
            return np.zeros(len(some), dtype=bool)
        return frequent[np.minimum(np.searchsorted(frequent, some), len(frequent) - 1)] == some

    need = _prefix(len(tokens))
    some = tokens[:2 * need]
    rare = some[~is_frequent(some)]
    if len(rare) < need and len(some) < len(tokens):
        rare = tokens[~is_frequent(tokens)]
    if len(rare) >= need:
        return rare[:need], len(rare)
    return np.concatenate([rare, _combinations(tokens[is_frequent(tokens)], len(tokens))]), len(rare)


def _index(frequent: Broadcast) -> callable:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, seen = frequent.value, set()
        for batch in batches:
            keys, ids, extents = [], [], []
            for tokens in shingle_sets(batch.column(0)):
                if len(tokens) and (own := set_id(tokens)) not in seen:
                    if len(seen) > 200_000:
                        seen.clear()
                    seen.add(own)
                    found, rare = _index_keys(tokens, often)
                    keys.append(found)
                    ids.append(own)
                    extents.append(len(tokens) << 32 | rare)
            if keys:
                each = [len(k) for k in keys]
                yield _batch(_INDEX, np.concatenate(keys).view(np.int64), *(np.repeat(x, each) for x in (ids, extents)))
    return index


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Columns of rows sorted by key, so divided that the rows of a key stay together."""
    rest: dict[str, np.ndarray] = {}
    for batch in batches:
        rows = {n: c.to_numpy(zero_copy_only=False) for n, c in zip(batch.schema.names, batch.columns)}
        if rest:
            rows = {n: np.concatenate([rest[n], c]) for n, c in rows.items()}
        if len(rows["key"]):
            cut = int(np.searchsorted(rows["key"], rows["key"][-1]))
            rest = {n: c[cut:] for n, c in rows.items()}
            if cut:
                yield {n: c[:cut] for n, c in rows.items()}
    if rest:
        yield rest


def _distinct(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    order = np.lexsort((rows["set_id"], rows["key"]))
    rows = {n: c[order] for n, c in rows.items()}
    new = np.r_[True, (rows["key"][1:] != rows["key"][:-1]) | (rows["set_id"][1:] != rows["set_id"][:-1])]
    return {n: c[new] for n, c in rows.items()}


def _alike(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes can link at all."""
    return 100 * np.minimum(x, y) >= PERCENT * np.maximum(x, y)


def _shared_keys_needed(size_a: np.ndarray, rare_a: np.ndarray, size_b: np.ndarray, rare_b: np.ndarray) -> np.ndarray:
    """Fewest index keys that linked sets of these sizes share.

    Of two prefixes of rare shingles, one ends first; what it holds, the other set can only have
    in its own prefix.  So it shares all but the few shingles in which linked sets may differ.
    """
    common = -(-PERCENT * (size_a + size_b) // (100 + PERCENT))
    never = np.iinfo(np.int64).max
    need_a = np.where(rare_a >= _prefix(size_a), _prefix(size_a) - (size_a - common), never)
    need_b = np.where(rare_b >= _prefix(size_b), _prefix(size_b) - (size_b - common), never)
    need = np.minimum(need_a, need_b)
    return np.where(need == never, 1, np.maximum(need, 1))


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sets to compare; a crowded key gives pairs with a central set, and its members."""
    for rows in _runs(batches):
        rows = _distinct(rows)
        key, sets, size, rare = rows["key"], rows["set_id"], rows["extent"] >> 32, rows["extent"] & 0xFFFFFFFF
        starts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        each = np.diff(np.r_[starts, len(key)])
        crowded = np.repeat(each > CROWD, each)
        few = np.flatnonzero(np.repeat((each > 1) & (each <= CROWD), each))
        a, b, needed = [], [], []
        for step in range(1, CROWD):
            at = few[:-step]
            at = at[(few[step:] - at == step) & (key[few[step:]] == key[at])]
            if not len(at):
                break
            at = at[_alike(size[at], size[at + step])]
            a.append(sets[at])
            b.append(sets[at + step])
            needed.append(_shared_keys_needed(size[at], rare[at], size[at + step], rare[at + step]))
        for start, n in zip(starts[each > CROWD].tolist(), each[each > CROWD].tolist()):
            own = slice(start, start + n)
            order = np.argsort(size[own], kind="stable")
            s, r, ids = size[own][order], rare[own][order], sets[own][order]
            at = 0
            while at < n:  # a centre for every range of sizes that can link
                end = int(np.searchsorted(s, s[at] * 100 // PERCENT, side="right"))
                centre = at + int(np.lexsort((ids[at:end], r[at:end]))[0])
                others = np.flatnonzero(_alike(s, s[centre]) & (ids != ids[centre]))
                a.append(np.full(len(others), ids[centre]))
                b.append(ids[others])
                needed.append(np.zeros(len(others), dtype=np.int64))
                at = end
        if a:
            yield _pairs(np.concatenate(a), np.concatenate(b), np.concatenate(needed))
        if crowded.any():
            members = np.flatnonzero(crowded)
            none = pa.nulls(len(members), pa.int64())
            yield _batch(_MEETINGS, sets[members], none, none, none, key[members])


def _sketch(tokens: np.ndarray) -> bytes:
    """A bit for each class of shingle hashes, set if the set has an odd number of them."""
    width = 1 << max(6, len(tokens).bit_length() + 2)
    return np.packbits(np.bincount((tokens % np.uint64(width)).astype(np.int64), minlength=width) & 1).tobytes()


def _may_link(size: int, sketch: np.ndarray, sizes: np.ndarray, sketches: np.ndarray) -> np.ndarray:
    """Whether sets with these equally wide sketches differ in few enough bits."""
    bits = np.bitwise_count(sketches ^ sketch).sum(axis=1, dtype=np.int64)
    return bits <= sizes + size - 2 * -(-PERCENT * (sizes + size) // (100 + PERCENT))


def _folded(sketch: bytes, width: int) -> np.ndarray:
    """A sketch made as narrow as another: classes that fall together add their parities."""
    bits = np.frombuffer(sketch, dtype=np.uint8)
    return np.bitwise_xor.reduce(bits.reshape(-1, width), axis=0)


def _blocks(crowds: DataFrame) -> DataFrame:
    """Deal (key, set_id, component) over units, in which sets of different components meet.

    Under each key, all sets outside its largest component have to meet all others.  These
    ``ask`` in rows and all ``answer`` in columns of a grid whose cells hold about ``BLOCK`` sets
    of either kind, so one key is compared by as many tasks as it takes.
    """
    key = (crowds.groupBy("key", "component").agg(F.count("*").alias("n"))
           .groupBy("key").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("largest"))
           .where("n > largest.n")
           .select("key", F.col("largest.component").alias("main"), F.ceil(F.col("n") / BLOCK).alias("columns"),
                   F.ceil((F.col("n") - F.col("largest.n")) / BLOCK).alias("rows")))
    placed = (crowds.join(key, "key").withColumn("main", F.col("component") == F.col("main"))
              .withColumn("row", F.pmod(F.xxhash64("set_id", F.lit(1)), "rows"))
              .withColumn("column", F.pmod(F.xxhash64("set_id", F.lit(2)), "columns")))

    def cell(row: Column, column: Column, asks: Column, answers: Column) -> Column:
        return F.struct(F.xxhash64("key", row, column).alias("unit"), asks.alias("asks"), answers.alias("answers"))

    answering = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1), lambda row: cell(
        row, F.col("column"), ~F.col("main") & (row == F.col("row")), F.lit(True)))
    elsewhere = F.filter(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1),
                         lambda column: ~F.col("main") & (column != F.col("column")))
    asking = F.transform(elsewhere, lambda column: cell(F.col("row"), column, F.lit(True), F.lit(False)))
    return placed.select("set_id", "component", "main", F.inline(F.concat(answering, asking)))


def _left_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of sets that meet in a unit, may link and are still in different components."""
    for rows in _runs(batches):
        starts = np.flatnonzero(np.r_[True, rows["key"][1:] != rows["key"][:-1]])
        for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(rows["key"])]):
            order = start + np.argsort(rows["size"][start:stop], kind="stable")
            yield from _compared({n: c[order] for n, c in rows.items()})


def _compared(unit: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The pairs of one unit, whose sets come by size."""
    part, size, ids, main, answers, sketches = (unit[n] for n in ("component", "size", "set_id", "main", "answers", "sketch"))
    first = np.searchsorted(size, (size * PERCENT + 99) // 100)
    end = np.searchsorted(size, size * 100 // PERCENT, side="right")
    widths = np.array([len(x) for x in sketches])  # larger sets have wider sketches
    for width in np.unique(widths[unit["asks"]]).tolist():
        asking = np.flatnonzero(unit["asks"] & (widths == width))
        low, high = first[asking[0]], end[asking[-1]]
        narrow = np.stack([_folded(x, widths[low]) for x in sketches[low:high]]).view(np.uint64)
        a, b, held = [], [], 0
        for one in asking.tolist():
            near = slice(first[one], end[one])
            others = first[one] + np.flatnonzero(answers[near] & (part[near] != part[one]) & (main[near] | (part[near] > part[one])))
            others = others[_may_link(size[one], narrow[one - low], size[others], narrow[others - low])]
            a.append(np.full(len(others), ids[one]))
            b.append(ids[others])
            held += len(others)
            if held > PAIRS_AT_ONCE or one == asking[-1]:
                a, b = np.concatenate(a), np.concatenate(b)
                yield _pairs(a, b, np.zeros(len(a), dtype=np.int64))
                a, b, held = [], [], 0


def _filter_of(sets: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bits of all set_ids set: others rarely find theirs set."""
    bit = F.pmod("set_id", F.lit(_SETS_FILTER_BITS))
    words = sets.groupBy(F.shiftright(bit, 5).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST(pmod(set_id, {_SETS_FILTER_BITS}) & 31 AS INT))")).alias("bits"))
    filled = np.zeros(_SETS_FILTER_BITS >> 5, dtype=np.int64)
    found = words.toArrow()
    filled[found.column(0).to_numpy()] = found.column(1).to_numpy()
    return filled.astype(np.uint32)


def _token_sets(chosen: Broadcast) -> callable:
    def token_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, seen = chosen.value, set()
        for batch in batches:
            ids, sets = [], []
            for tokens in shingle_sets(batch.column(0)):
                if len(tokens):
                    own = set_id(tokens)
                    bit = own % _SETS_FILTER_BITS
                    if int(wanted[bit >> 5]) >> (bit & 31) & 1 and own not in seen:
                        seen.add(own)
                        ids.append(own)
                        sets.append(tokens)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([x.tobytes() for x in sets], pa.binary())], names=["set_id", "tokens"])
    return token_sets


def _sifted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keep = []
        for x, y, size_x, size_y in zip(batch["sketch_a"], batch["sketch_b"], batch["size_a"], batch["size_b"]):
            width = min(len(x), len(y))
            keep.append(_may_link(size_x, _folded(x, width), np.array([size_y]), _folded(y, width)[None])[0])
        yield batch.loc[np.array(keep, dtype=bool), ["a", "b"]]


def _verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keep = []
        for x, y in zip(batch["tokens_a"], batch["tokens_b"]):
            both = np.sort(np.concatenate([np.frombuffer(x, dtype=np.uint64), np.frombuffer(y, dtype=np.uint64)]))
            common = int((both[1:] == both[:-1]).sum())
            keep.append(100 * common >= PERCENT * (len(both) - common))
        yield batch.loc[np.array(keep, dtype=bool), ["a", "b"]]


def _with_both(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """Pairs with these columns of both sets."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in columns)), side)
    return pairs


def _links(pairs: DataFrame, docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose sets really are similar enough."""
    likely = checkpointed(_with_both(pairs, sets, "size", "sketch").mapInPandas(_sifted, "a long, b long"))
    needed = likely.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    chosen = docs.sparkSession.sparkContext.broadcast(_filter_of(needed))
    tokens = (docs.where("doc_id IS NOT NULL").select("text")
              .mapInArrow(_token_sets(chosen), "set_id long, tokens binary")
              .join(needed, "set_id", "left_semi").dropDuplicates(["set_id"]))
    return checkpointed(_with_both(likely, checkpointed(tokens), "tokens").mapInPandas(_verified, "a long, b long"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable over links.

    Null or empty texts and texts without words have no shingles and link with nothing; so do
    rows without a doc_id, whose component_id is null.  Repeated rows come back as often as
    they are given.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    summaries = checkpointed(docs.mapInArrow(_summaries, _ddl(_SUMMARIES)))
    documents = summaries.where("shingle IS NULL").select("doc_id", "n_shingles", "set_id", "sketch")
    threshold = max(FREQUENT, documents.count() // 10_000)
    # At most (shingles of a mean document) * 10,000 can be as frequent as that.
    often = (summaries.where("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("copies").alias("copies"))
             .where(F.col("copies") > threshold).select("shingle").toArrow().column(0).to_numpy())
    frequent = spark.sparkContext.broadcast(np.sort(often.view(np.uint64)))

    sets = checkpointed(documents.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id")
                        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"),
                             F.any_value("n_shingles").alias("size"), F.any_value("sketch").alias("sketch")))
    index = docs.where("doc_id IS NOT NULL").select("text").mapInArrow(_index(frequent), _ddl(_INDEX))
    parts = shuffle_partitions(spark)
    meetings = checkpointed(index.repartition(parts, "key").sortWithinPartitions("key")
                            .mapInArrow(_meetings, _ddl(_MEETINGS)))
    pairs = checkpointed(meetings.where("b IS NOT NULL").groupBy("a", "b")
                         .agg(F.sum("shared").alias("shared"), F.min("needed").alias("needed"))
                         .where("shared >= needed").select("a", "b"))
    links = _links(pairs, docs, sets)
    components = connected_components(links)

    crowds = (meetings.where("b IS NULL").select(F.col("a").alias("set_id"), "key")
              .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("component", F.coalesce("component", "set_id")))
    apart = checkpointed(_blocks(crowds).join(sets.select("set_id", "size", "sketch"), "set_id")
                         .select(F.col("unit").alias("key"), "set_id", "size", "sketch", "component", "main", "asks", "answers")
                         .repartition(parts, "key").sortWithinPartitions("key")
                         .mapInArrow(_left_apart, _ddl(_MEETINGS)).select("a", "b").distinct()
                         .join(pairs, ["a", "b"], "left_anti"))
    if not apart.isEmpty():
        components = connected_components(links.unionByName(_links(apart, docs, sets)))

    linked = sets.join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
    smallest = linked.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    labels = checkpointed(linked.where("component IS NOT NULL OR copies > 1")
                          .join(smallest, "component", "left")
                          .select("set_id", F.coalesce("smallest", "doc_id").alias("component_id")))
    return (documents.join(labels, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))
