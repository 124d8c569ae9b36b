"""Near-duplicate documents by 64-bit fingerprints of word shingles.

A fingerprint bit is the majority of that bit over the hashes of all shingles, so texts that share most
shingles differ in few bits.  Pairs within the bit limit are found by chains on a ring: the 64 bits are cut
into ``limit + 1`` segments, and every pair within the limit has a start from which the first ``n`` segments
together differ in at most ``n * limit / segments`` bits, for every ``n``.  So the first segment is equal and
the second differs in one bit at most, which gives a key to meet on; longer chains and at last the full
distance are checked where candidates meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.llm.components import connected
from faultcast.llm.texts import as_bytes, run_folder, slices, stored, words

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle: int = SHINGLE_WORDS) -> int:
    """Majority bits of the XXH64 hashes of all shingles, repeats included; 0 for a text without words.

    A text of fewer words than a shingle counts as one shingle.
    """
    found = words(text)
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(found) - shingle + 1)
    first, last = starts[:n].tolist(), ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first[at : at + CHUNK], last[at : at + CHUNK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def signed_documents(docs: DataFrame, text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Add the fingerprint of every document as the long column ``_bits``; other columns stay as they are."""
    source = docs.withColumn("_text", as_bytes(f"`{text}`"))
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            bits = np.array([fingerprint(t, shingle) for t in batch.column("_text").to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(bits)], names=[*batch.schema.names[:-1], "_bits"])

    return source.mapInArrow(signed, ", ".join([*fields, "_bits long"]))


class Ring:
    """Segments of the 64 bits in a ring, with the masks of every chain of them."""

    def __init__(self, limit: int):
        self.limit, self.n = limit, limit + 1
        cuts = [round(i * 64 / self.n) for i in range(self.n + 1)]
        self.segments = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
        self.chains = [[np.uint64(sum(self.segments[(i + k) % self.n] for k in range(n))) for n in range(1, self.n + 1)] for i in range(self.n)]

    def keys(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, key, row) so that any pair with a chain from ``start`` shares a key there.

        The key holds the first two segments.  Where the second differs in one bit, the text that has the
        bit set also comes under the key without it.
        """
        starts, keys, rows = [], [], []
        every = np.arange(len(bits))
        for i in range(self.n):
            home = bits & self.chains[i][min(1, self.n - 1)]
            second = self.segments[(i + 1) % self.n] if self.limit else 0
            found = [(home, every)]
            for bit in range(64):
                if second >> bit & 1:
                    has = np.flatnonzero(bits >> np.uint64(bit) & np.uint64(1))
                    found.append((home[has] ^ np.uint64(1 << bit), has))
            keys += [k for k, _ in found]
            rows += [r for _, r in found]
            starts.append(np.full(sum(len(r) for _, r in found), i, np.int32))
        return np.concatenate(starts), np.concatenate(keys), np.concatenate(rows)

    def near(self, one: np.uint64, others: np.ndarray, start: int) -> np.ndarray:
        """Which of ``others`` form a chain with ``one``: the last link of the chain is the full distance."""
        differ = others ^ one
        left = np.arange(len(others))
        for n, mask in enumerate(self.chains[start], 1):
            left = left[np.bitwise_count(differ[left] & mask) <= n * self.limit // self.n]
        return left

    def links(self, bits: np.ndarray, start: int) -> list[tuple[int, int]]:
        """Links that connect whatever chains connect within one key: no more links than fingerprints."""
        found = []
        left = np.unique(bits)
        while len(left) > 1:
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                one = reached.pop()
                near = self.near(one, left, start)
                found += [(int(one), int(x)) for x in left[near]]
                reached += list(left[near])
                left = np.delete(left, near)
        return found


def fingerprint_links(bits: DataFrame, limit: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints of ``bits`` (column ``_bits``) within ``limit`` bits."""
    ring = Ring(limit)
    signed = lambda x: pa.array(np.asarray(x, np.uint64).view(np.int64))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            start, key, row = ring.keys(own)
            yield pa.RecordBatch.from_arrays([pa.array(start), signed(key), signed(own[row])], names=["start", "key", "_bits"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.uint64)]

        def joined(columns: list[np.ndarray]) -> pa.RecordBatch:
            start, key, own = columns
            cuts = np.flatnonzero((start[1:] != start[:-1]) | (key[1:] != key[:-1])) + 1
            edges = np.concatenate([[0], cuts, [len(key)]])
            several = np.flatnonzero(np.diff(edges) > 1)
            found = [x for i in several for x in ring.links(own[edges[i] : edges[i + 1]], int(start[edges[i]]))]
            a, b = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([signed(np.array(a, np.uint64)), signed(np.array(b, np.uint64))], names=["a", "b"])

        waiting = []
        for batch in batches:  # sorted: a key's rows follow each other, maybe over several batches
            columns = [batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_numpy().view(np.uint64)]
            changes = np.flatnonzero((columns[0][1:] != columns[0][:-1]) | (columns[1][1:] != columns[1][:-1]))
            cut = int(changes[-1]) + 1 if len(changes) else 0
            if cut:
                yield joined([np.concatenate([*(w[k] for w in waiting), c[:cut]]) for k, c in enumerate(columns)])
                waiting = []
            waiting.append([c[cut:] for c in columns])
        if waiting:
            yield joined([np.concatenate([w[k] for w in waiting]) for k in range(3)])

    met = bits.select("_bits").mapInArrow(keyed, "start int, key long, _bits long")
    return met.repartition("start", "key").sortWithinPartitions("start", "key").mapInArrow(linked, "a long, b long")


def near_groups(signed: DataFrame, folder: str, limit: int = MOST_BITS) -> DataFrame:
    """(_bits, first_id, group_id) per distinct fingerprint: its smallest doc_id, and that of all it is linked to.

    Null ids come after all others.  ``signed`` has columns doc_id and _bits.
    """
    nodes = stored(signed.groupBy("_bits").agg(F.min("doc_id").alias("first_id")), folder, "fingerprints")
    roots = connected(fingerprint_links(nodes, limit), folder)
    rooted = nodes.join(roots, F.col("_bits") == F.col("node"), "left").select("_bits", "first_id", F.coalesce("root", "_bits").alias("_root"))
    smallest = rooted.groupBy("_root").agg(F.min("first_id").alias("group_id"))
    return rooted.join(smallest, "_root").drop("_root")


def link_documents(docs: DataFrame, *, text: str = "text", shingle: int = SHINGLE_WORDS, limit: int = MOST_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id reachable over links.

    One row per input row.  Null and empty texts have fingerprint zero and link like any other.
    """
    folder = run_folder(docs.sparkSession, "fingerprints")
    signed = stored(signed_documents(docs.select("doc_id", text), text, shingle).select("doc_id", "_bits"), folder, "documents")
    groups = near_groups(signed, folder, limit)
    return signed.join(groups, "_bits").select("doc_id", F.lower(F.lpad(F.hex("_bits"), 16, "0")).alias("fingerprint"), F.col("group_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, *, text: str = "text", shingle: int = SHINGLE_WORDS, limit: int = MOST_BITS) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates, with all its columns.

    Of rows that share that id and fingerprint, one stays.
    """
    folder = run_folder(docs.sparkSession, "fingerprints")
    signed = signed_documents(docs, text, shingle)
    groups = near_groups(stored(signed.select("doc_id", "_bits"), folder, "documents"), folder, limit)
    kept = groups.where("first_id <=> group_id").select(F.col("_bits").alias("_kept"), F.col("first_id").alias("_id"))
    same = (F.col("_bits") == F.col("_kept")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    return signed.join(kept, same, "left_semi").dropDuplicates(["_bits", "doc_id"]).drop("_bits")
