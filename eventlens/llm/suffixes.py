"""Remove long passages that an earlier document already has, byte by byte.

Any string of 50 bytes that starts in a document with a smaller id is removed
from the later documents.  Comparing all suffixes of a corpus needs an index
of every byte.  The index is a family of sorted suffix arrays: each new batch
of documents gets an array of its suffixes (by the hash of their first 50
bytes), which is merge-scanned against the existing levels for matches and then
becomes a level itself.  Levels of about equal size are merged, so a suffix is
merged only a logarithmic number of times.

Spark spreads the suffixes so that equal ones meet: a suffix is assigned by the
smallest hash of the short strings within its first 50 bytes.  Neighbouring
suffixes mostly agree on it, so they travel together as one piece of text.
Pieces whose key occurs once in the whole corpus cannot match anything and stay
at home; a bitmap that grows with the corpus tells most of them.  A piece that an
earlier document has as a whole is removed as a whole, without a look at its suffixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.shingles import chunks, mix
from eventlens.sources.storage import new_work_dir
from eventlens.sources.tables import read_table

LENGTH = 50
#: Length of the short strings whose smallest hash assigns a suffix.
GRAM = 20
#: The bitmap has at most 2 ** SLOT_BITS bits (512 MB), in ranges of 2 ** 16.
SLOT_BITS = 32
#: Pieces are dealt to partitions by this many bits of their key.
KEY_BITS = 16
#: Suffixes that make up a batch of the index.
BATCH = 2_000_000

_BASE = 0x9E3779B97F4A7C15
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
#: Bytes hashed at a time, few enough for the processor's cache.
_BLOCK = 1 << 15
_POWERS = np.multiply.accumulate(np.full(_BLOCK, _BASE, np.uint64))
_INVERSES = np.multiply.accumulate(np.full(_BLOCK, pow(_BASE, -1, 2**64), np.uint64))


def _window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each position of ``data``."""
    result = np.empty(max(len(data) - length + 1, 0), np.uint64)
    sums = np.zeros(_BLOCK + 1, np.uint64)
    for first in range(0, len(result), _BLOCK - length + 1):
        block = data[first : first + _BLOCK]
        n = len(block)
        values = _CODES[block]
        values *= _POWERS[:n]
        np.cumsum(values, out=sums[1 : n + 1])
        part = sums[length : n + 1] - sums[: n - length + 1]
        part *= _INVERSES[: len(part)]
        result[first : first + len(part)] = mix(part)
    return result


def _pieces(group: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of suffixes with one key: the number of their text, key, start in the text and number of suffixes."""
    data = np.frombuffer(b"".join(group), np.uint8)
    low = _window_hashes(data, GRAM)
    wide = LENGTH - GRAM + 1
    if len(low) < wide:
        return tuple(np.empty(0, t) for t in (np.int64, np.uint64, np.int64, np.int64))
    reach = 1
    while reach * 2 <= wide:
        low, reach = np.minimum(low[:-reach], low[reach:]), reach * 2
    low = np.minimum(low[: len(low) - wide + reach], low[wide - reach :])
    lengths = np.array([len(x) for x in group])
    ends = np.cumsum(lengths)
    new = np.ones(len(low), bool)
    np.not_equal(low[1:], low[:-1], out=new[1:])
    # A run ends where its text does, and where less than a whole suffix is left of it.
    edges = np.concatenate((ends, np.maximum(ends - LENGTH + 1, ends - lengths)))
    new[edges[edges < len(low)]] = True
    change = np.flatnonzero(new)
    sizes = np.diff(np.append(change, len(low)))
    text = np.searchsorted(ends, change, side="right")
    kept = change + LENGTH <= ends[text]
    change, sizes, text = change[kept], sizes[kept], text[kept]
    return text, low[change], change - (ends - lengths)[text], sizes


def slot_bits(n_bytes: int) -> int:
    """Size of the bitmap, as a power of two, for texts of ``n_bytes``: 12 to 24 bits for each piece of about 16 suffixes."""
    return min(max((n_bytes * 3 // 4).bit_length(), 17), SLOT_BITS)


def _slot(key: np.ndarray, bits: int) -> np.ndarray:
    """The bit of each key.  Keys are minima and lie close to 0, so they are scrambled again."""
    return mix(key + np.uint64(1)) >> np.uint64(64 - bits)


def _slots(batches: Iterator[pd.DataFrame], bits: int) -> Iterator[pd.DataFrame]:
    """For each range of slots, those that the pieces of the batch hit once and more than once."""
    for batch in batches:
        found = [_slot(_pieces(group)[1], bits) for _, group in chunks(batch["text"].tolist())]
        slots, times = np.unique(np.concatenate(found), return_counts=True) if found else (np.empty(0, np.uint64), np.empty(0))
        ranges = slots >> np.uint64(16)
        numbers, first = np.unique(ranges, return_index=True)
        low = slots.astype(np.uint16)
        edges = [*first, len(slots)]
        spans = list(zip(edges, edges[1:]))
        yield pd.DataFrame(
            {
                "number": numbers.astype(np.int64),
                "hit": [low[a:b].tobytes() for a, b in spans],
                "again": [low[a:b][times[a:b] > 1].tobytes() for a, b in spans],
            }
        )


def _bitmaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The slots of each range that are hit more than once; the rows of a range come one after the other."""
    number, hits = None, np.zeros(1 << 16, np.uint8)
    finished = lambda: {"number": number, "bits": np.packbits(hits > 1).tobytes()}
    for batch in batches:
        done = []
        for row in batch.itertuples(index=False):
            if row.number != number:
                if number is not None:
                    done.append(finished())
                number, hits = row.number, np.zeros(1 << 16, np.uint8)
            slots = np.frombuffer(row.hit, np.uint16)
            hits[slots] = np.minimum(hits[slots] + 1, 2)
            hits[np.frombuffer(row.again, np.uint16)] = 2
        yield pd.DataFrame(done, columns=["number", "bits"])
    if number is not None:
        yield pd.DataFrame([finished()])


def _load_bitmap(path: str, size: int) -> np.ndarray:
    store, root = fs.FileSystem.from_uri(path)
    bits = np.zeros((1 << (size - 16), 1 << 13), np.uint8)
    for file in store.get_file_info(fs.FileSelector(root)):
        if file.path.endswith(".parquet"):
            table = pq.read_table(file.path, filesystem=store)
            for number, data in zip(table["number"].to_pylist(), table["bits"].to_pylist()):
                bits[number] = np.frombuffer(data, np.uint8)
    return bits.ravel()


def _sender(bitmap: str, size_bits: int):
    """A function that cuts out the pieces whose key may occur elsewhere."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = _load_bitmap(bitmap, size_bits)
        for batch in batches:
            ids, rows = batch["doc_id"].to_numpy(), batch["row_id"].to_numpy()
            for first, group in chunks(batch["text"].tolist()):
                text, key, start, size = _pieces(group)
                slot = _slot(key, size_bits).astype(np.int64)
                shared = np.flatnonzero(bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1)
                text, start, size = text[shared], start[shared], size[shared]
                yield pd.DataFrame(
                    {
                        "key": (_slot(key[shared], KEY_BITS)).astype(np.int32),
                        "doc_id": ids[first + text],
                        "row_id": rows[first + text],
                        "start": start,
                        "data": [group[t][a : a + n + LENGTH - 1] for t, a, n in zip(text, start, size)],
                    }
                )

    return send


class SuffixLevels:
    """Sorted arrays of suffix keys that double in size from level to level."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Index a batch and tell which of its suffixes an earlier document has.

        ``docs`` ascends within a batch and from batch to batch, and no document is in two batches.
        """
        order = np.argsort(keys, kind="stable")
        suffixes, owner = keys[order], docs[order]
        head = np.flatnonzero(np.diff(suffixes, prepend=~suffixes[:1]).astype(bool))
        lengths = np.diff(np.append(head, len(suffixes)))
        matched = owner > np.repeat(owner[head], lengths)
        new = suffixes[head]
        for level in self.levels:  # both sides are sorted, so this reads the level once from start to end
            at = np.minimum(np.searchsorted(level, new), len(level) - 1)
            matched |= np.repeat(level[at] == new, lengths)
        self.levels.append(new)
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            self.levels[-2:] = [np.union1d(*self.levels[-2:])]
        result = np.empty(len(keys), bool)
        result[order] = matched
        return result


def _match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Covered byte ranges of the pieces of a partition, which come in the order of ``doc_id``."""
    whole, index, waiting, size = SuffixLevels(), SuffixLevels(), [], 0

    def finish(pieces: pd.DataFrame) -> pd.DataFrame:
        contents = pd.util.hash_array(pieces["data"].to_numpy(object), categorize=False)
        known = whole.add(contents, pieces["doc_id"].to_numpy())
        copies, pieces = pieces[known], pieces[~known]
        ends = copies["start"] + copies["data"].str.len().astype(np.int64)
        covered = pd.DataFrame({"row_id": copies["row_id"], "start": copies["start"], "end": ends})
        return pd.concat([covered, suffixes_of(pieces)]) if len(pieces) else covered

    def suffixes_of(pieces: pd.DataFrame) -> pd.DataFrame:
        data = pieces["data"].tolist()
        lengths = np.array([len(x) for x in data])
        counts = lengths - (LENGTH - 1)
        piece = np.repeat(np.arange(len(data)), counts)
        place = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
        starts = np.cumsum(lengths) - lengths
        keys = _window_hashes(np.frombuffer(b"".join(data), np.uint8), LENGTH)[starts[piece] + place]
        matched = index.add(keys, pieces["doc_id"].to_numpy()[piece])
        edge = np.diff(np.concatenate(([0], matched, [0])).astype(np.int8)) != 0
        edge[1:-1] |= matched[1:] & (np.diff(piece) != 0)  # runs end with their piece
        hits = np.flatnonzero(edge[:-1] & matched)
        last = np.flatnonzero(matched & (edge[1:]))
        owner = piece[hits]
        start = pieces["start"].to_numpy()[owner] + place[hits]
        return pd.DataFrame(
            {"row_id": pieces["row_id"].to_numpy()[owner], "start": start, "end": start + last - hits + LENGTH}
        )

    for batch in batches:
        waiting.append(batch)
        size += int(batch["data"].str.len().sum())
        if size > BATCH:
            pieces = pd.concat(waiting, ignore_index=True)
            done = int(np.searchsorted(pieces["doc_id"], pieces["doc_id"].iloc[-1]))  # the last document may go on
            if done:
                yield finish(pieces[:done].reset_index(drop=True))
                pieces = pieces[done:]
            waiting, size = [pieces], 0
    if waiting and sum(map(len, waiting)):
        yield finish(pd.concat(waiting, ignore_index=True))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts without their covered ranges."""
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"], batch["spans"]):
            data = (text or "").encode("utf-8", "surrogatepass")
            kept, at, runs = [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans) if spans is not None else ():
                if start > at or not runs:
                    runs += 1
                    kept.append(data[at:start])
                at = max(at, end)
            kept.append(data[at:])
            rest = b"".join(kept)
            rows.append((len(data), len(data) - len(rest), runs, hashlib.sha256(rest).hexdigest(), rest))
        result = pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
        yield pd.concat([batch[["doc_id"]].reset_index(drop=True), result], axis=1)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` and the ``kept`` bytes of every row.

    Every byte of a text that lies in a string of 50 bytes which also starts in
    a document with a smaller ``doc_id`` is removed.  All strings are judged on
    the input, and matches never cross documents.  ``n_spans`` counts the
    removed runs.

    A null text is empty.  Rows with one ``doc_id`` do not match each other; a
    null id counts as larger than all others.  An empty table gives an empty
    result.  Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_id"))
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id")
    bitmap = new_work_dir(spark, "repeated-slots")
    bits = slot_bits(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
    hits = docs.select("text").mapInPandas(lambda b: _slots(b, bits), "number long, hit binary, again binary")
    together = hits.repartition("number").sortWithinPartitions("number")
    together.mapInPandas(_bitmaps, "number long, bits binary").write.parquet(bitmap)

    pieces = rows.select(order, "text", "row_id").mapInPandas(
        _sender(bitmap, bits), "key int, doc_id long, row_id long, start long, data binary"
    )
    spans = (
        pieces.repartition("key")
        .sortWithinPartitions("doc_id")
        .drop("key")
        .mapInPandas(_match, "row_id long, start long, end long")
        .groupBy("row_id")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))  # at most one per piece of a text
    )
    as_text = F.col("doc_id").cast("string").alias("doc_id")  # pandas would turn integers beside nulls into floats
    cut = rows.join(spans, "row_id", "left").select(as_text, "text", "spans")
    result = cut.mapInPandas(
        _cut, "doc_id string, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )
    return result.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document of the table ``documents`` without repeated passages."""
    return without_repeats(read_table(spark, base_dir, "documents")).drop("kept")
