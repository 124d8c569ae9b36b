"""Pack token pieces into sequences of one fixed length.

Pieces are dealt at random into groups of a bounded number of pieces, and each group is packed by one task.
Within a group a piece goes where the sum of squares is smallest: with ``N(g)`` open sequences that have
``g`` places left, the piece is put where the sum of ``N(g)**2`` over all ``g`` ends lowest.  That keeps gaps
of every size at hand, so later pieces close sequences exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.llm.tokens import token_pieces

GROUP_PIECES = 20_000
#: With ids a piece takes up to 16 kB, not 50 bytes.
GROUP_PIECES_WITH_IDS = 4_000


def sum_of_squares_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin number and offset of each piece.  Longer pieces are placed first; equal choices take the tightest gap."""
    bins = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)  # open bins by places left
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    used = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        gaps = count[size:capacity]
        # half the change of the sum when a bin's gap g becomes g - size; a closed bin counts no more
        change = count[: capacity - size] - gaps + 1.0
        if len(change):
            change[0] = 0.5 - gaps[0]
            change[gaps == 0] = np.inf
        left = int(change.argmin()) if len(change) else 0
        if len(change) and change[left] < (count[capacity - size] + 0.5):
            place = open_bins[left + size].pop()
            count[left + size] -= 1
        else:
            place, left, used = used, capacity - size, used + 1
        if left:
            count[left] += 1
            open_bins[left].append(place)
        bins[i], offsets[i] = place, capacity - left - size
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int, groups: int) -> DataFrame:
    """Add sequence_id and offset to every piece (length up to ``capacity``); offsets are gapless from 0.

    Empty pieces get a place like any other.  Which group a piece joins depends on its values alone, so a
    repeated task gives the same sequences.
    """
    keys = [c for c in pieces.columns]
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)))

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(keys, kind="stable", ignore_index=True)
        bins, offsets = sum_of_squares_bins(group["length"].to_numpy(), capacity)
        return group.assign(sequence_id=group["_group"] * 2**32 + bins, offset=offsets).drop(columns="_group")

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("_group").applyInPandas(packed, f"{fields}, sequence_id long, offset long")


def groups_for(docs: DataFrame, capacity: int, text: str = "text", group_pieces: int = GROUP_PIECES) -> int:
    """How many groups hold about ``group_pieces`` pieces each: a document has one piece and one more per ``capacity`` bytes at most."""
    rows, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(f"`{text}`")), F.lit(0))).first()
    return max(1, -(-(rows + size // capacity) // group_pieces))


def packed_documents(docs: DataFrame, tokenizer: str, *, capacity: int = 4096, end_id: int = 1, text: str = "text", with_ids: bool = False) -> DataFrame:
    """Encode, cut and pack whole documents: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A null text is an empty one, which is its end id alone.  ``ids_crc32`` is the checksum of the little-endian
    unsigned 32-bit ids; ``with_ids`` adds these ``ids`` themselves, ready to be laid side by side in their sequences.
    """
    pieces = token_pieces(docs, tokenizer, most=capacity, end_id=end_id, text=text)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), *(["ids"] if with_ids else []))
    return pack_pieces(pieces, capacity, groups_for(docs, capacity, text, GROUP_PIECES_WITH_IDS if with_ids else GROUP_PIECES))
