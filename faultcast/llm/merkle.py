"""Fingerprints of whole texts as Merkle trees over passages and sections.

A text is cut into passages (up to a line break or sentence end, long ones every 64 bytes), and runs of
passages form sections whose ends depend on the passages themselves, so an edit moves no other section.
The root covers every byte: equal roots mean equal texts.  Where roots differ, differing section hashes and
then passage codes lead to the edit.

Written form: ``root/section:passages/section:passages...`` with a root of 32 hex digits, sections of 8
and 4 characters for each passage.
"""

from __future__ import annotations

import re
from base64 import b64encode
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.llm.texts import slices

PASSAGE = re.compile(rb"[^\n.!?]{1,64}[\n.!?]*|[\n.!?]+")
CODE = 4
SECTION_PASSAGES = 8
PARTITION_BYTES = 64 << 20


def tree(text: bytes) -> str:
    """The fingerprint of a text (UTF-8)."""
    sections, passages, codes = [], [], []
    for passage in PASSAGE.findall(text):
        leaf = blake2b(passage, digest_size=16).digest()
        passages.append(leaf)
        codes.append(leaf[:3])
        if leaf[3] % SECTION_PASSAGES == 0:
            sections.append((blake2b(b"".join(passages), digest_size=16).digest(), b"".join(codes)))
            passages, codes = [], []
    if passages:
        sections.append((blake2b(b"".join(passages), digest_size=16).digest(), b"".join(codes)))
    root = blake2b(b"".join(s for s, _ in sections), digest_size=16).hexdigest()
    # "-" and "_" keep the separator "/" free
    return "/".join([root, *(f"{s[:4].hex()}:{b64encode(c, b'-_').decode()}" for s, c in sections)])


def _passages(section: str) -> list[str]:
    codes = section.partition(":")[2]
    return [codes[i : i + CODE] for i in range(0, len(codes), CODE)]


def differing_passages(one: str, other: str) -> tuple[Counter, Counter]:
    """Passage codes that only one of two fingerprints has; sections they share are never opened."""
    a, b = Counter(one.split("/")[1:]), Counter(other.split("/")[1:])
    a, b = (Counter(code for section in left.elements() for code in _passages(section)) for left in (a - b, b - a))
    return a - b, b - a


def likeness(one: str, other: str) -> float:
    """Shared passages over all passages of both, 0 to 1; 1 only for equal texts, 0 if one alone is empty."""
    if one[:32] == other[:32]:
        return 1.0
    n = sum(sum(map(len, (s.partition(":")[2] for s in f.split("/")[1:]))) for f in (one, other)) // CODE
    only_one, only_other = differing_passages(one, other)
    return min((n - only_one.total() - only_other.total()) / n, 1 - 1e-9)


def with_next(docs: DataFrame, work: Callable[[str, str], tuple], returns: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id and what ``work(text, next_text)`` returns, for every document and the one after it by ``doc_id``.

    The last document is followed by the first.  Documents are cut into ranges of ids, one partition each,
    so each text is moved once; the first of a range also goes to the end of the range before it.  A null
    text is an empty one, a null id comes first, and rows that share an id are ordered by text.
    """
    lowest = np.iinfo(np.int64).min  # stands for a null id
    at, body = F.coalesce(F.col(f"`{doc_id}`").cast("long"), F.lit(lowest)), F.coalesce(F.col(f"`{text}`"), F.lit(""))
    source = docs.select(at.alias("_at"), body.alias("_text"))
    size = source.agg(F.coalesce(F.sum(F.octet_length("_text")), F.lit(0))).first()[0]
    parts = max(-(-size // PARTITION_BYTES), source.sparkSession.sparkContext.defaultParallelism, 2)
    found = source.agg(F.percentile_approx("_at", [i / parts for i in range(1, parts)], 100 * parts)).first()[0]
    cuts = np.array(sorted(set(found or [])), np.int64)
    part = F.pandas_udf(lambda ids: pd.Series(np.searchsorted(cuts, ids, side="right").astype(np.int32)), "int")
    firsts = source.select("_at", part("_at").alias("_part")).groupBy("_part").agg(F.min("_at")).orderBy("_part").collect()
    # at most one row for each range: its first id also goes to the range before
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(cuts, ids, side="right")
        return pd.Series([[p, before[i]] if i in before else [p] for i, p in zip(ids, own.tolist())])

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[int, str] | None = None
        ended = False
        for batch in slices(batches, "_text"):
            rows = []
            for key, body, guest in zip(*(batch.column(c).to_pylist() for c in ("_at", "_text", "_guest"))):
                if held and not ended:
                    rows.append((None if held[0] == lowest else held[0], *work(held[1], body)))
                ended, held = ended or bool(guest), (key, body)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=[str(i) for i in range(len(rows[0]))]).rename_columns(names)

    schema = f"doc_id long, {returns}"
    names = [f.split()[0] for f in schema.split(", ")]
    dealt = source.select("*", F.posexplode(places("_at")).alias("_guest", "_part")).repartitionById(int(parts), "_part")
    return dealt.sortWithinPartitions("_guest", "_at", "_text").select("_at", "_text", "_guest").mapInArrow(paired, schema)


def compare_edits(text: str, following: str) -> tuple[int, str, str, str, float, float]:
    """Fingerprint a text, the same with its last half overwritten from the next text, and compare the three."""
    half = len(text) // 2
    edited = (text[: len(text) - half] + following[:half]).encode()
    own, changed = tree(text.encode()), tree(edited)
    return len(text), sha256(edited).hexdigest(), own, changed, likeness(own, changed), likeness(own, tree(following.encode()))


def edit_report(docs: DataFrame, text: str = "text") -> DataFrame:
    """How far do fingerprints show an edit?  One row per document, as ``compare_edits`` returns it."""
    return with_next(docs, compare_edits, "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double", text=text)
