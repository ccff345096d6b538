"""Deal documents into shards of equal row counts that keep linked documents together.

Groups of linked documents that take up a good part of a shard are placed first, the largest
first, each in as few shards as have room for it.  The others move by balanced label propagation:
every document starts in a shard by hash.  In each round it looks at the shards of the documents
it is linked with and moves to the one that holds most of them, as far as that shard's free room
allows.  Documents without links then fill the shards up to equal counts.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import checkpointed, numbered

ROUNDS = 3
TOGETHER = 1_000  # rows of a group that keep together where a shard runs over
LARGE = 16  # a group with more than this fraction (1/16) of a shard's rows is placed before the others


def _shard_at(place: Column, free: list[int]) -> Column:
    """The shard that holds a place from 0 when the shards' free room is laid end to end."""
    ends = F.array(*[F.lit(end).cast("long") for end in accumulate(free)])
    return F.size(F.filter(ends, lambda end: end <= place))


def _moved(linked: DataFrame, free: list[int], turn: int) -> DataFrame:
    """One round over (row, link, members, shard): links vote for the shard where most of their rows are."""
    held = linked.groupBy("link", "shard").agg(F.count("*").alias("n"))
    votes = (held.groupBy("link").agg(F.max_by("shard", F.struct("n", -F.col("shard"))).alias("wanted"),
                                      F.sum("n").alias("members")))
    sizes = {r["wanted"]: r["n"] for r in votes.groupBy("wanted").agg(F.sum("members").alias("n")).collect()}
    # A shard that more rows want than fit takes so large a share of the links, chosen by hash.
    share = F.array(*[F.lit(min(1.0, room / max(sizes.get(s, 1), 1))) for s, room in enumerate(free)])
    chance = F.pmod(F.xxhash64("link", F.lit(turn)), F.lit(1_000_000)) / 1_000_000
    other = _shard_at(F.pmod(F.xxhash64("link", F.lit(-turn - 1)), F.lit(max(1, sum(free)))), free)
    taken = votes.select("link", F.when(chance < share[F.col("wanted")], F.col("wanted")).otherwise(other).alias("shard"))
    return linked.drop("shard").join(taken, "link").select("row", "link", "members", "shard")


def _stretches(groups: list[tuple], room: list[int]) -> tuple[list[tuple], list[int]]:
    """Places for (link, members): rows ``first`` to ``end`` of a link go to a shard from a slot on; and the room left.

    A group, or what is left of it, goes to the fullest shard that can hold it, or else fills the emptiest.
    """
    free, stretches = list(room), []
    for link, members in sorted(groups, key=lambda group: (-group[1], group[0])):
        first = 0
        while first < members:
            fitting = [s for s, n in enumerate(free) if n >= members - first]
            shard = min(fitting, key=free.__getitem__) if fitting else free.index(max(free))
            end = min(members, first + free[shard])
            stretches.append((link, first, end, shard, room[shard] - free[shard]))
            free[shard] -= end - first
            first = end
    return stretches, free


def balanced_shards(rows: DataFrame, shards: int = 16) -> DataFrame:
    """Add shard (from 0) and slot (gapless from 0 in each shard) to rows with a ``link`` column.

    Rows with equal ``link`` are linked; a null links with nothing.  Shards differ by at most
    one row.  ``rows`` may repeat; ``row``, ``members``, ``large``, ``shard`` and ``slot`` must not be among its columns.
    """
    columns = rows.columns
    total = rows.count()
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    groups = checkpointed(rows.where("link IS NOT NULL").groupBy("link").agg(F.count("*").alias("_members")).where("_members > 1"))
    # There are fewer than LARGE * shards of these.  Their rows are numbered, so no task has to join one of the groups.
    first_placed = [(r["link"], r["_members"]) for r in groups.where(F.col("_members") * LARGE * shards > total).collect()]
    stretches, free = _stretches(first_placed, room)
    large = F.coalesce(F.col("link").isin([link for link, _ in first_placed]), F.lit(False))
    marked = rows.withColumn("large", large)
    joined = marked.where("link IS NOT NULL AND NOT large").join(groups.select("link", F.col("_members").alias("members")), "link", "left")
    others = marked.where("link IS NULL OR large").withColumn("members", F.lit(None).cast("long"))
    known = checkpointed(joined.select(*columns, "large", "members").union(others.select(*columns, "large", "members"))
                         .withColumn("row", F.monotonically_increasing_id()))

    link_type = rows.schema["link"].dataType.simpleString()
    parts = rows.sparkSession.createDataFrame(stretches, f"link {link_type}, first long, end long, shard int, slot long")
    placed = (numbered(known.where("large").select("row", "link"), ["link"], ["row"], "place").join(F.broadcast(parts), "link")
              .where("place >= first AND place < end").select("row", "shard", (F.col("slot") + F.col("place") - F.col("first")).alias("slot")))

    dealt = _shard_at(F.pmod(F.xxhash64("row"), F.lit(max(1, sum(free)))), free).alias("shard")
    linked = checkpointed(known.where("members IS NOT NULL").select("row", "link", "members", dealt))
    for turn in range(ROUNDS):
        linked = checkpointed(_moved(linked, free, turn))

    # Rows of a link stay near each other, so that only links at the edge of a shard's room are cut.
    near = F.when(F.col("members").isNull(), F.xxhash64("row")).otherwise(
        F.xxhash64("link", F.pmod(F.xxhash64("row"), F.ceil(F.col("members") / TOGETHER))))
    ranked = checkpointed(numbered(linked, ["shard"], ["link", "row"], "place", near))
    taken = F.array(*[F.lit(n - left).cast("long") for n, left in zip(room, free)])[F.col("shard")]
    fitting = F.col("place") < F.array(*[F.lit(n).cast("long") for n in free])[F.col("shard")]
    settled = checkpointed(ranked.where(fitting).select("row", "shard", (F.col("place") + taken).alias("slot")).union(placed))
    full = {r["shard"]: r["n"] for r in settled.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    waiting = checkpointed(known.join(settled.select("row"), "row", "left_anti").select("row", "link", "members"))
    queue = numbered(waiting.withColumn("_all", F.lit(0)), ["_all"], ["link", "row"], "place", near)
    gaps = [n - full.get(shard, 0) for shard, n in enumerate(room)]
    # From a place in the queue to a slot: less the gaps of the shards before, plus the rows that the shard has.
    shift = F.array(*[F.lit(full.get(shard, 0) - end + gaps[shard]).cast("long") for shard, end in enumerate(accumulate(gaps))])
    filled = (queue.withColumn("shard", _shard_at(F.col("place"), gaps))
              .select("row", "shard", (F.col("place") + shift[F.col("shard")]).alias("slot")))
    return known.join(settled.unionByName(filled), "row").select(*columns, "shard", "slot")


def document_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document; equal texts are linked.

    The size is the text's UTF-8 bytes plus 1.  Null texts have size 1 and link with nothing.
    """
    text = F.col("text")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
                       F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
                       F.when(text.isNotNull(), F.xxhash64(text, F.octet_length(text))).alias("link"))
    return balanced_shards(checkpointed(rows), shards).drop("link")
