"""Packed token matrices for training: whole documents side by side in rows of one fixed length.

Best fit decreasing: the longest piece first, each into the row with the least room that still takes it.
A segment tree over the room left finds that row in logarithmic time.  Documents longer than a row are cut
without loss.  Each row comes as ready binary data: ids, position ids that restart at every segment, and
the cumulative segment lengths that attention kernels take.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from faultcast.llm.tokens import ID, token_pieces

ROW_IDS = np.dtype("<u2")
MOST_SHORT_IDS = 1 << 16
GROUP_BYTES = 24 << 20


class RoomTree:
    """Rows by room left.  ``take`` finds the row with the least room of at least ``size``."""

    def __init__(self, capacity: int):
        self.width = 1 << (capacity + 1).bit_length()
        self.count = [0] * (2 * self.width)
        self.rows: dict[int, list[int]] = {}

    def _add(self, room: int, n: int) -> None:
        at = room + self.width
        while at:
            self.count[at] += n
            at >>= 1

    def put(self, row: int, room: int) -> None:
        self.rows.setdefault(room, []).append(row)
        self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """(row, its room), removed from the tree; None if no row has the room."""
        at = size + self.width
        if not self.count[at]:
            while at > 1 and (at & 1 or not self.count[at + 1]):  # up to the first branch with more room
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.width:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.width
        self._add(room, -1)
        return self.rows[room].pop(), room


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Indices of the pieces in each row, in their order within it."""
    tree, rows = RoomTree(capacity), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        found = tree.take(size)
        row, room = found or (len(rows), capacity)
        if not found:
            rows.append([])
        rows[row].append(i)
        tree.put(row, room - size)
    return rows


def packed_rows(docs: DataFrame, tokenizer: str, *, length: int = 4096, end_id: int = 1, pad_id: int = 0, text: str = "text") -> DataFrame:
    """Encode all documents and pack them into rows of ``length`` ids.

    Returns sequence_id, n_tokens, doc_ids and doc_starts (document of each segment, and how many of its ids
    came before), cu_seqlens (from 0 to n_tokens), and input_ids and position_ids, each ``length`` little-endian
    unsigned 16-bit numbers, padded with ``pad_id`` and 0.  Ids of a vocabulary too large for that have 32 bits.  ``unpacked`` gives the documents' ids back.

    Null and empty texts are their end id alone.  Pieces are dealt into groups of about ``GROUP_BYTES`` of
    text by their content, one task each, so memory stays bounded for any corpus.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length(f"`{text}`")), F.lit(0))).first()[0]
    id_type = ROW_IDS if Tokenizer.from_file(tokenizer).get_vocab_size() <= MOST_SHORT_IDS else ID
    pieces = token_pieces(docs, tokenizer, most=length, end_id=end_id, text=text, dtype=id_type)
    groups = int(-(-size // GROUP_BYTES)) or 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", F.crc32("ids")), F.lit(groups)))

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece", "ids"], kind="stable", ignore_index=True)
        doc_id, start, ids = group["doc_id"].tolist(), group["start"].tolist(), group["ids"].tolist()
        lengths = group["length"].to_numpy()
        own = range(int(lengths.max(initial=0)))
        positions = np.fromiter(own, ROW_IDS, len(own)).tobytes()
        pad = np.array([pad_id], id_type).tobytes()
        out = []
        for n, row in enumerate(best_fit_decreasing(lengths, length)):
            ends = np.cumsum([0, *lengths[row]])
            left = length - int(ends[-1])
            out.append((int(group["_group"][0]) * 2**32 + n, int(ends[-1]), [None if pd.isna(doc_id[i]) else int(doc_id[i]) for i in row],
                        [start[i] for i in row], ends.tolist(), b"".join([*(ids[i] for i in row), pad * left]),
                        b"".join([*(positions[: ROW_IDS.itemsize * int(lengths[i])] for i in row), bytes(ROW_IDS.itemsize * left)])))
        return pd.DataFrame(out, columns=["sequence_id", "n_tokens", "doc_ids", "doc_starts", "cu_seqlens", "input_ids", "position_ids"])

    return dealt.groupBy("_group").applyInPandas(
        packed, "sequence_id long, n_tokens int, doc_ids array<long>, doc_starts array<long>, cu_seqlens array<int>, input_ids binary, position_ids binary")


def unpacked(rows: DataFrame) -> DataFrame:
    """Segments of packed rows: doc_id, start, ids (binary).  In order of start they make up each document."""
    # a row has as many ids as positions
    width = (F.octet_length("input_ids") * ROW_IDS.itemsize / F.octet_length("position_ids")).cast("int")
    segments = rows.select("input_ids", width.alias("width"), "cu_seqlens", F.posexplode(F.arrays_zip("doc_ids", "doc_starts")).alias("n", "of"))
    start, end = F.element_at("cu_seqlens", F.col("n") + 1), F.element_at("cu_seqlens", F.col("n") + 2)
    return segments.select(F.col("of.doc_ids").alias("doc_id"), F.col("of.doc_starts").alias("start"), F.substring("input_ids", start * F.col("width") + 1, (end - start) * F.col("width")).alias("ids"))
