"""Token ids of whole texts, by a public tokenizer that drops white space between words."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultcast.llm.texts import as_bytes, slices

WORD_TOKENIZER = "word_bpe_49k.json"
CACHED_WORDS = 600_000
ID = np.dtype("<u4")


def tokenizer_file(name: str = WORD_TOKENIZER, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts word by word and remembers the words.

    The tokenizer drops white space and no token spans it, so the ids of a text are those of its words in
    turn.  Words of Latin letters, digits and punctuation fall apart further, into runs of letters, single
    digits and runs of punctuation, which the tokenizer's own merges encode; any other word takes the
    tokenizer's full way.  The memory is emptied when it holds ``CACHED_WORDS`` words, which bounds it.
    """

    # Apostrophes (contractions) and "<" (special tokens) are left to the full way.
    PLAIN = re.compile(r"""(?:[A-Za-zÀ-ÖØ-öø-ÿ0-9!"#$%&()*+,\-./:;=>?@\[\]\\^_`{|}~])+""")
    PART = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]|[^A-Za-zÀ-ÖØ-öø-ÿ0-9]+")

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.as_bytes = str.maketrans({chr(c): level.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)})
        self.known: dict[bytes, bytes] = {}

    def _merged(self, part: str) -> bytes:
        tokens = self.merges.tokenize(part if part.isascii() else part.translate(self.as_bytes))
        return struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])

    def _part(self, part: str) -> bytes:
        """Ids of a part, which are those of the same letters as a word of their own: one memory serves both."""
        key = part.encode()
        ids = self.known.get(key)
        if ids is None:
            ids = self.known[key] = self._merged(part)
        return ids

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if word.isalpha():  # ASCII letters alone
            return self._merged(text.lower())
        if self.PLAIN.fullmatch(text):
            text = text.lower()
            return self._merged(text) if text.isalpha() else b"".join(map(self._part, self.PART.findall(text)))
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: Iterable[bytes | None]) -> Iterator[bytes]:
        """Little-endian unsigned 32-bit ids of each text; none for null."""
        for text in texts:
            # case makes no difference, but for the special tokens' own names
            found = (text if b"<|" in text else text.lower()).split() if text else []
            if len(self.known) > CACHED_WORDS:
                self.known = {}
            for word in set(found).difference(self.known):
                self.known[word] = self._word(word)
            yield b"".join(map(self.known.__getitem__, found))


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker, which serves many tasks."""
    return WordEncoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, *, most: int, end_id: int | None, doc_id: str = "doc_id", text: str = "text", dtype: np.dtype = ID) -> DataFrame:
    """Encode every document, end it with ``end_id`` and cut it into pieces of ``most`` ids, the last maybe shorter.

    Returns doc_id, piece (from 0), start (ids of the document before it), length and ids (binary, numbers of ``dtype``).
    A null or empty text is its end id alone, or no piece when there is none.
    """
    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), as_bytes(f"`{text}`").alias("text"))
    schema = pa.schema([pa.field("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
    end = b"" if end_id is None else np.array([end_id], ID).tobytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        width = dtype.itemsize
        step = most * width
        for batch in slices(batches, "text"):
            rows = []
            for key, ids in zip(pc.cast(batch.column("doc_id"), pa.int64()).to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                ids += end
                if dtype != ID:
                    ids = np.frombuffer(ids, ID).astype(dtype).tobytes()
                rows += [(key, n, at // width, len(cut) // width, cut) for n, at in enumerate(range(0, len(ids), step)) for cut in [ids[at : at + step]]]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return source.mapInArrow(encoded, "doc_id long, piece int, start long, length long, ids binary")
