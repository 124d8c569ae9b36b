"""Allow and block rules for URLs, matched all at once by a bit-parallel automaton.

Every rule is a glob over the canonical URL (lower-case host, then path).  All rules are packed side by side
into the bits of a few 64-bit words.  One Shift-And step per character then advances all of them together:
a bit moves on where the character fits the next place of its rule, and stays where a wildcard allows it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = 64


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is ``host/path``; it fits the host and its subdomains and every path that starts so.

    ``*`` stands for any run of characters and ``?`` for one; before the first ``/`` neither crosses a ``/``.
    """

    verdict: str
    pattern: str


class GlobAutomaton:
    """Multiword Shift-And masks of many rules.  ``match`` gives each URL the longest rule that fits it."""

    def __init__(self, rules: Sequence[UrlRule]):
        # the longest rule first, equal lengths as given: the first match is then the winner
        self.rules = sorted(rules, key=lambda r: -len(r.pattern))
        places = [self._places(r.pattern) for r in self.rules]
        self.alphabet = np.array(sorted({ord("/")} | {ord(c) for p in places for c, _, _ in p if c}), np.uint32)
        n_bits = sum(len(p) for p in places)
        self.n_words = max(1, -(-n_bits // WORD))
        classes = len(self.alphabet) + 1  # the last class is every other character
        step = np.zeros((classes, self.n_words * WORD), bool)
        stay = np.zeros_like(step)
        start = np.zeros(self.n_words * WORD, bool)
        slash = int(np.searchsorted(self.alphabet, ord("/")))
        self.last = np.zeros(len(self.rules), np.int64)
        bit = 0
        for i, rule in enumerate(places):
            start[bit] = True
            for k, (char, loops, in_host) in enumerate(rule):
                if k:  # the first place is the state before any character
                    if char:
                        step[int(np.searchsorted(self.alphabet, ord(char))), bit] = True
                    else:
                        step[:, bit] = True
                        step[slash, bit] = not in_host
                if loops:
                    stay[:, bit] = True
                    stay[slash, bit] = not in_host
                bit += 1
            self.last[i] = bit - 1
        pack = lambda bits: np.packbits(bits, axis=-1, bitorder="little").view("<u8")
        self.step, self.stay, self.start = pack(step), pack(stay), pack(start)

    @staticmethod
    def _places(pattern: str) -> list[tuple[str, bool, bool]]:
        """(character or '' for any, whether a wildcard follows, whether still in the host) per place."""
        places: list[tuple[str, bool, bool]] = [("", True, True)]  # a subdomain may stand in front
        in_host = True
        for char in f".{pattern}*":
            if char == "*":
                before, _, _ = places[-1]
                places[-1] = (before, True, in_host)
            else:
                in_host = in_host and char != "/"
                places.append(("" if char == "?" else char, False, in_host))
        return places

    def match(self, urls: Sequence[str]) -> np.ndarray:
        """Index into ``rules`` of each canonical URL's winner, or -1."""
        if not len(urls) or not self.rules:
            return np.full(len(urls), -1)
        coded = [("." + u).encode("utf-32-le", "surrogatepass") for u in urls]
        lengths = np.array([len(c) // 4 for c in coded])
        order = np.argsort(-lengths, kind="stable")
        chars = np.frombuffer(b"".join(coded), "<u4")
        at = np.searchsorted(self.alphabet, chars)
        known = self.alphabet[np.minimum(at, len(self.alphabet) - 1)] == chars
        classes = np.where(known, at, len(self.alphabet))
        first = (np.cumsum(lengths) - lengths)[order]
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
        state = np.tile(self.start, (len(urls), 1))
        for i, n in enumerate(running):  # the n longest URLs have a character number i
            c = classes[first[:n] + i]
            moved = state[:n] << np.uint64(1)
            moved[:, 1:] |= state[:n, :-1] >> np.uint64(WORD - 1)
            state[:n] = (moved & self.step[c]) | (state[:n] & self.stay[c])
        hits = (state[:, self.last // WORD] >> (self.last % WORD).astype(np.uint64)) & np.uint64(1)
        won = np.where(hits.any(axis=1), hits.argmax(axis=1), -1)
        out = np.empty(len(urls), np.int64)
        out[order] = won
        return out


def url_host(url: str) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.col(url), "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(F.col(url), "://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    The longest fitting rule decides; of equally long ones, the first given.  A URL that no rule fits, a null
    URL and text without ``://`` get a null rule and the ``default`` verdict.  Columns of these four names
    that the table already has are replaced; rows are neither dropped nor joined.
    """
    automaton = GlobAutomaton(rules)

    @F.pandas_udf("rule string, verdict string")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([r.pattern for r in automaton.rules] + [None], object)
        verdicts = np.array([r.verdict for r in automaton.rules] + [default], object)
        for canonical in batches:
            won = automaton.match(canonical.tolist())
            yield pd.DataFrame({"rule": names[won], "verdict": verdicts[won]})

    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict") or c == url]
    found = pages.select(*[F.col(f"`{c}`") for c in kept], url_host(f"`{url}`").alias("host"), url_path(f"`{url}`").alias("path"))
    found = found.withColumn("_judged", judged(F.concat("host", "path")))
    return found.select("*", "_judged.rule", "_judged.verdict").drop("_judged")
