"""Shared pieces of the text operators: stored steps, words and word hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from farebox.session import run_folder

# ASCII white space, the only characters that separate words here.
SPACES = " \t\n\x0b\x0c\r"

# Odd multiplier of the polynomial window hashes, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    The step is then computed once, survives lost executors, and its size is
    known to the planner, which decides from it whether a join may broadcast.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; NULL gives no bytes.  ``bytes.split()`` then splits at SPACES."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def byte_of_letter() -> dict[str, int]:
    """Byte that each letter of a byte-level vocabulary stands for: printable ones themselves, the rest from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class WordHashes(dict):
    """64-bit hashes of words, remembered between the texts that one task reads."""

    LIMIT = 300_000

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def powers(base: int, n: int, _cache: dict = {}) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i < n."""
    have = _cache.get(base)
    if have is None or len(have) < n:
        factors = np.full(max(n, 4096), base, np.uint64)
        factors[0] = 1
        have = _cache[base] = np.multiply.accumulate(factors)
    return have[:n]


def run_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the word sequence ``[start, end)`` for each pair; equal sequences hash alike anywhere."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers(BASE, len(hashes)), out=sums[1:])
    return (sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(hashes) + 1)[starts]


def covered_words(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """True for each of ``n`` words inside a window of ``length`` words that begins at one of ``starts``."""
    edge = np.zeros(n + 1, np.int64)
    edge[starts] += 1
    edge[np.minimum(starts + length, n)] -= 1
    return np.cumsum(edge[:n]) > 0
