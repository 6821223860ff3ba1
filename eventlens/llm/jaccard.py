"""Join documents whose sets of five-word shingles overlap by at least 75 %.

Comparing all pairs is impossible, so each set gets a few signatures such that
similar sets share one (partition and enumerate).  The domain of the shingle
hashes is partitioned into cells, and a set's value in a cell is its smallest
hash there.  Two sets of similarity ``J`` agree in a cell with probability
``J``.  Cells are taken in groups of three, and every subset of two cells in a
group is a signature: sets that differ in one cell of a group still share one.
With ten groups, two sets of similarity 0.75 fail to share any signature with
probability 1e-8.  Small sets take the finest partition instead, where every
shingle is a cell of its own and similar sets always share one.  Sets only
meet if their sizes allow the similarity.

Equal sets are joined once, as one set.  Candidate pairs are verified on the
complete shingle sets, so no dissimilar documents are ever linked.  A sketch of
a few bytes rules out most other candidates before.

Where many sets share a signature, a few leaders connect most of them.  All
pairs of the signature that this leaves unconnected are then compared, block
by block, so large groups lose no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.components import connected_components
from eventlens.llm.shingles import mix, shingle_sets
from eventlens.sources.storage import checkpointed
from eventlens.sources.tables import read_table

PERCENT = 75
#: Sets up to this size use the finest partition.
SMALL = 32
GROUPS, CELLS = 10, 3
#: Hashes per shingle, so that sets just above ``SMALL`` still fill the cells.
SPREAD = 4
#: Signatures shared by more sets than this first link their members through leaders.
LIGHT = 12
LEADERS = 8
#: Sets of a crowded signature that one task compares with as many others at a time.
BLOCK = 1000
#: Cells of the bit sketch, and the most bits in which sketches of similar sets differ.
#: At a similarity of 0.75 they differ in 64 bits with a deviation of 7.
SKETCH = 512
FAR = 102
#: Cells of the finer sketch that members of crowded signatures are compared by.
DETAIL = 2048
#: Hashes per shingle for it; the more cells a small set fills, the sharper the comparison.
DETAIL_SPREAD = 16
#: Members of crowded signatures with up to this many shingles bring them along and are compared exactly at once.
LISTED = 1000
#: Most rows of ids that are broadcast; larger tables are joined by shuffle.
BROADCAST_ROWS = 500_000

_EDGES = np.array([(k << 64) // (GROUPS * CELLS) for k in range(GROUPS * CELLS)], np.uint64)
_SKETCH_EDGES = np.array([(k << 64) // SKETCH for k in range(SKETCH)], np.uint64)
_DETAIL_EDGES = np.array([(k << 64) // DETAIL for k in range(DETAIL)], np.uint64)
_STEPS = np.arange(1, DETAIL_SPREAD + 1, dtype=np.uint64)[:, None] * np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.array([g * CELLS + i for g in range(GROUPS) for i in (0, 0, 1)])
_SECOND = np.array([g * CELLS + i for g in range(GROUPS) for i in (1, 2, 2)])


def _lowest(hashes: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest of the sorted ``hashes`` in each cell, and whether the cell has any."""
    at = np.searchsorted(hashes, edges)
    return hashes[np.minimum(at, len(hashes) - 1)], at < np.append(at[1:], len(hashes))


def _sketch(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One bit of the smallest of the sorted ``hashes`` in each cell, packed."""
    lowest, filled = _lowest(hashes, edges)
    return np.packbits((lowest & np.uint64(1)).astype(bool) & filled).view(np.int64)


def most_apart(sizes: np.ndarray) -> np.ndarray:
    """The most bits in which the finer sketches of similar sets differ, by the sum of both sizes.

    Sets of similarity 0.75 differ in an eighth of the cells that one of them
    fills.  The limit lies 5.6 deviations above, which misses one pair in 1e8.
    """
    both = DETAIL_SPREAD * sizes / (1 + PERCENT / 100)
    filled = DETAIL * -np.expm1(-both / DETAIL)
    share = (1 - PERCENT / 100) / 2
    return filled * share + 5.6 * np.sqrt(filled * share * (1 - share)) + 1


def signatures(members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures and the two bit sketches of a set given as its sorted distinct hashes."""
    found = []
    many = mix(members + _STEPS)
    hashes = np.sort(many[:SPREAD].ravel())
    if 100 * SMALL >= PERCENT * len(members):
        found.append(mix(members + np.uint64(1)))
    if len(members) > SMALL:
        lowest, filled = _lowest(hashes, _EDGES)
        both = filled[_FIRST] & filled[_SECOND]
        found.append(mix(mix(lowest[_FIRST]) + lowest[_SECOND])[both])
    return np.concatenate(found), _sketch(hashes, _SKETCH_EDGES), _sketch(np.sort(many.ravel()), _DETAIL_EDGES)


def set_id(members: np.ndarray) -> int:
    """A 64-bit id of the set."""
    return int(mix(members ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64).astype(np.int64))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, ids, signed, sketches, details = [], [], [], [], []
        nothing = np.empty(0, np.int64)
        for members in shingle_sets(batch.column("text").to_pylist()):
            sizes.append(len(members))
            ids.append(set_id(members))
            own, sketch, detail = signatures(members) if len(members) else (nothing, nothing, nothing)
            signed.append(own.astype(np.int64))
            sketches.append(sketch)
            details.append(detail)
        longs = [pa.array(x, pa.int64()) for x in (sizes, ids)]
        lists = [pa.array(x, pa.list_(pa.int64())) for x in (signed, sketches, details)]
        names = ["doc_id", "n_shingles", "set_id", "signatures", "sketch", "detail"]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *longs, *lists], names)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for first in range(0, len(texts), 500):
            sets = list(shingle_sets(texts[first : first + 500]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([set_id(s) for s in sets], pa.int64()),
                    pa.array([s.astype(np.int32) for s in sets], pa.list_(pa.int32())),  # half is enough within a pair
                ],
                ["set_id", "members"],
            )


def _possible(a: Column, b: Column) -> Column:
    """Whether two sets can reach the similarity, by their sizes and sketches."""
    apart = sum(F.bit_count(a["sketch"][k].bitwiseXOR(b["sketch"][k])) for k in range(SKETCH // 64))
    return (100 * F.least(a["size"], b["size"]) >= PERCENT * F.greatest(a["size"], b["size"])) & (apart <= FAR)


def _leader_pairs(crowded: DataFrame) -> DataFrame:
    """Each member of a crowded signature with ``LEADERS`` of the signature's sets."""
    rank = lambda k: F.struct(F.xxhash64("set.set_id", F.lit(k)).alias("rank"), "set")
    leaders = crowded.groupBy("signature").agg(F.array_distinct(F.array(*[F.min(rank(k)) for k in range(LEADERS)])).alias("l"))
    return (
        crowded.join(leaders, "signature")
        .select(F.col("set").alias("x"), F.explode("l.set").alias("y"))
        .where((F.col("x.set_id") != F.col("y.set_id")) & _possible(F.col("x"), F.col("y")))
        .select(F.greatest("x.set_id", "y.set_id").alias("a"), F.least("x.set_id", "y.set_id").alias("b"))
    )


def _similar(codes: np.ndarray, ends: np.ndarray, sizes: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether each pair of sets reaches the similarity.

    ``codes`` holds the members of all sets, those of set k up to ``ends[k]``;
    ``one`` comes in order.  Pairs with a set that is not listed count as similar.
    """
    result = np.ones(len(one), bool)
    mark, marked = np.zeros(codes.max(initial=0) + 1, bool), codes[:0]
    starts = np.concatenate(([0], ends))
    last = -1
    for place, (a, b) in enumerate(zip(one.tolist(), other.tolist())):
        if starts[a] == ends[a] or starts[b] == ends[b]:
            continue
        if a != last:
            mark[marked] = False
            marked, last = codes[starts[a] : ends[a]], a
            mark[marked] = True
        common = np.count_nonzero(mark[codes[starts[b] : ends[b]]])
        result[place] = 100 * common >= PERCENT * (sizes[a] + sizes[b] - common)
    return result


def _compared(batches: Iterator[pa.RecordBatch], nearest: bool) -> Iterator[pa.RecordBatch]:
    """The likely links between the blocks ``low`` and ``high`` whose sets are in different components.

    With ``nearest``, only those of each set and its likeliest partner.
    """
    for batch in batches:
        for row in range(batch.num_rows):
            low, high = batch.column("low")[row].as_py(), batch.column("high")[row].as_py()
            ids, sizes, details, members, parts, blocks = batch.column("sets").slice(row, 1).flatten().flatten()
            codes = np.unique(members.flatten().to_numpy(), return_inverse=True)[1]
            ends = np.cumsum(members.value_lengths().to_numpy())
            ids, sizes, parts, blocks = (x.to_numpy() for x in (ids, sizes, parts, blocks))
            details = details.flatten().to_numpy().reshape(len(ids), -1)
            x, y = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
            apart = np.zeros((len(x), len(y)), np.uint16)
            for word in details.view(np.uint64).T:
                apart += np.bitwise_count(word[x][:, None] ^ word[y])
            least, most = np.minimum(sizes[x][:, None], sizes[y]), np.maximum(sizes[x][:, None], sizes[y])
            possible = (parts[x][:, None] != parts[y]) & (100 * least >= PERCENT * most) & (apart <= most_apart(least + most))
            i, j = np.nonzero(possible)
            possible[i, j] = _similar(codes, ends, sizes, x[i], y[j])
            if nearest and possible.any():
                apart[~possible] = DETAIL + 1
                kept = np.zeros_like(possible)
                kept[np.arange(len(x)), apart.argmin(axis=1)] = True
                kept[apart.argmin(axis=0), np.arange(len(y))] = True
                possible &= kept
            i, j = np.nonzero(possible)
            one, other = ids[x[i]], ids[y[j]]
            found = [np.maximum(one, other), np.minimum(one, other), apart[i, j].astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(f) for f in found], ["a", "b", "apart"])


def _open_pairs(crowded: DataFrame, details: DataFrame, parts: DataFrame, nearest: bool) -> DataFrame:
    """All likely links between sets that share a crowded signature and are not in one component yet.

    ``details`` has the finer sketch of each set and the members of all but large ones.  With ``nearest``, only the
    pair of each set whose sketches differ least.
    The members of a signature's largest component are only compared with the
    others.
    """
    own = F.coalesce("component", "set.set_id").alias("part")
    placed = crowded.join(parts, F.col("set.set_id") == F.col("node"), "left").select("signature", "set", own)
    sizes = placed.groupBy("signature", "part").count().groupBy("signature")
    sizes = sizes.agg(F.max(F.struct("count", "part")).alias("main"), F.sum("count").alias("all")).where("all > main.count")
    blocks = lambda rows: F.ceil(rows / BLOCK)
    hashed = F.xxhash64("set.set_id")
    cells = (
        placed.join(sizes, "signature")
        .join(details, F.col("set.set_id") == details["set_id"])
        .withColumn("others", blocks(F.col("all") - F.col("main.count")))
        .withColumn("mains", blocks(F.col("main.count")))
        .withColumn("is_main", F.col("part") == F.col("main.part"))
        .withColumn("block", F.when(F.col("is_main"), F.col("others") + F.pmod(hashed, "mains")).otherwise(F.pmod(hashed, "others")))
        .withColumn("with", F.explode(F.expr("sequence(0L, if(is_main, others, others + mains) - 1)")))
        .select(
            "signature",
            F.least("block", "with").alias("low"),
            F.greatest("block", "with").alias("high"),
            F.struct("set.set_id", "set.size", "detail", "members", "part", "block").alias("set"),
        )
    )
    cells = cells.groupBy("signature", "low", "high").agg(F.collect_list("set").alias("sets"))
    found = cells.select("low", "high", "sets").mapInArrow(lambda b: _compared(b, nearest), "a long, b long, apart long")
    if nearest:
        ends = found.withColumn("x", F.explode(F.array("a", "b")))
        found = ends.groupBy("x").agg(F.min(F.struct("apart", "a", "b")).alias("pair")).select("pair.*")
    return found.select("a", "b").distinct()


def _light_pairs(sparse: DataFrame) -> DataFrame:
    """All pairs of sets that share a signature of at most ``LIGHT`` sets."""
    both = sparse.groupBy("signature").agg(F.collect_list("set").alias("sets"))
    return (
        both.select("sets", F.explode("sets").alias("x"))
        .select("x", F.explode("sets").alias("y"))
        .where((F.col("x.set_id") > F.col("y.set_id")) & _possible(F.col("x"), F.col("y")))
        .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
    )


def _sized(ids: DataFrame) -> DataFrame:
    """``ids``, kept and marked for broadcast if it has few rows."""
    ids = checkpointed(ids)
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def _across(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """The pairs whose sets are not in one component yet."""
    side = lambda c: parts.select(F.col("node").alias(c), F.col("component").alias(f"{c}_part"))
    own = lambda c: F.coalesce(f"{c}_part", c)
    return pairs.join(side("a"), "a", "left").join(side("b"), "b", "left").where(own("a") != own("b")).select("a", "b")


def jaccard_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` and ``component_id`` of every document.

    Two documents are linked if their shingle sets have a Jaccard coefficient
    of at least 0.75; ``component_id`` is the smallest ``doc_id`` reachable by
    links.  Pairs already connected through others are not compared.

    Null and empty texts have no shingles and stand alone.  Repeated rows are
    equal sets.  An empty table gives an empty result.  Other columns of
    ``docs`` are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")
    described = checkpointed(
        texts.mapInArrow(_described, f"doc_id {kind}, n_shingles long, set_id long, signatures array<long>, sketch array<long>, detail array<long>")
    )
    filled = described.where("n_shingles > 0")
    sets = filled.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))
    signed = filled.select("set_id", F.explode("signatures").alias("signature")).distinct()
    shared = signed.groupBy("signature").agg(F.count("*").alias("sharing")).where("sharing > 1")
    described_set = F.struct("set_id", "size", "sketch").alias("set")
    shared = checkpointed(signed.join(shared, "signature").join(sets, "set_id").select("signature", "sharing", described_set))
    crowded = shared.where(F.col("sharing") > LIGHT)
    pairs = _light_pairs(shared.where(F.col("sharing") <= LIGHT)).union(_leader_pairs(crowded))
    pairs = checkpointed(pairs.groupBy("a", "b").agg(F.count("*").alias("common")))

    wanted = shared.select("set.set_id").distinct().join(sets, "set_id").select(F.col("doc_id").alias("wanted")).distinct()
    members = checkpointed(
        texts.join(_sized(wanted), F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
        .mapInArrow(_members, "set_id long, members array<int>")
        .dropDuplicates(["set_id"])
    )

    wide = crowded.select("set.set_id").distinct()
    listed = F.when(F.size("members") <= LISTED, F.col("members")).otherwise(F.array().cast("array<int>"))
    details = members.select("set_id", listed.alias("members")).join(wide, "set_id", "left_semi")
    details = details.join(filled.groupBy("set_id").agg(F.first("detail").alias("detail")), "set_id")

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = _sized(pairs.select("a", "b"))
        side = lambda c: pairs.join(members.withColumnsRenamed({"set_id": c, "members": f"{c}_members"}), c)
        common = F.size(F.array_intersect("a_members", "b_members"))
        whole = F.size("a_members") + F.size("b_members") - F.col("common")
        joined = side("a").join(side("b"), ["a", "b"]).withColumn("common", common)
        return joined.where(100 * F.col("common") >= PERCENT * whole).select("a", "b")

    # The likeliest partner of each set first: it connects most copies, which then need no more comparisons.
    best = pairs.groupBy("a").agg(F.max_by("b", "common").alias("b"))
    links = checkpointed(verified(best))
    parts = connected_components(links)
    more = checkpointed(verified(_across(pairs, parts)))
    if not more.isEmpty():
        links = links.union(more)
        parts = connected_components(links)
    # What leaders left apart in crowded signatures: again the likeliest partner of each set first, then every pair.
    tried = pairs.select("a", "b")
    for nearest in (True, False):
        fresh = checkpointed(_open_pairs(crowded, details, parts, nearest).join(tried, ["a", "b"], "left_anti"))
        more = checkpointed(verified(fresh))
        tried = tried.union(fresh)
        if not more.isEmpty():
            links = links.union(more)
            parts = connected_components(links)

    grouped = sets.join(parts.withColumnRenamed("node", "set_id"), "set_id", "left")
    grouped = grouped.select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    lowest = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(lowest, "component").select("set_id", "component_id")
    return (
        described.drop("signatures", "sketch", "detail")
        .join(named, "set_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            "set_id",
            F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        )
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies of every document of the table ``documents``."""
    return jaccard_groups(read_table(spark, base_dir, "documents"))


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pipeline stage: one document of each group of near copies, the one with the smallest id.

    Documents without words stand alone, repeated rows become one, and further
    columns of any name come through unchanged.
    """
    groups = jaccard_groups(docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first")).distinct()
    kept = docs.join(first, docs["doc_id"].eqNullSafe(first["first"]), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])
