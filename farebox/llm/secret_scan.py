"""Find secrets in texts: known forms of credentials, and strings that look random.

Long strings of token characters are candidates.  A window slides over each,
and the Shannon entropy of the characters in it tells random strings from names
and paths.  The counts in the window, and the sum that the entropy needs,
change by one character in and one out.  Each character class has its own
threshold, as hexadecimal digits carry fewer bits than base-64 ones.  Strings
with harmless well-known forms are allowed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
MIN_ASSIGNED = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
MIN_ACCESS = 18
HEX = re.compile(r"[0-9a-f]{16,}")

WINDOW = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")


class CharacterClass(NamedTuple):
    """Strings of one alphabet, with what a window of random characters holds at least."""

    run: re.Pattern[str]
    min_bits: float
    needs: tuple[re.Pattern[str], ...]


DIGIT, UPPER, LOWER = map(re.compile, ("[0-9]", "[A-Z]", "[a-z]"))
CLASSES = (
    CharacterClass(re.compile(rf"[0-9a-f]{{{WINDOW},}}|[0-9A-F]{{{WINDOW},}}"), 3.0, (DIGIT, re.compile("[A-Fa-f]"))),
    CharacterClass(CANDIDATE, 3.7, (DIGIT, UPPER, LOWER)),
)

# Forms of long strings that are no secrets: unique ids, published digests, names made of words, the alphabet in order.
ALLOWED = tuple(map(re.compile, (
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    r"sha(?:1|256|384|512)-[A-Za-z0-9+/]+=*",
    r"(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4})(?:[/_=+-]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4}))*[/_=+-]*",
    r".*(?:abcdefghijkl|ABCDEFGHIJKL|0123456789).*",
)))

# c * log2(c) for every count of a character in a window.
PARTS = [0.0, *(c * math.log2(c) for c in range(1, WINDOW + 1))]


def window_entropies(text: str) -> Iterator[float]:
    """Shannon entropy, in bits a character, of every window of WINDOW characters, first to last."""
    counts: dict[str, int] = {}
    total = 0.0
    for at, letter in enumerate(text):
        if at >= WINDOW:
            gone = text[at - WINDOW]
            count = counts[gone]
            counts[gone] = count - 1
            total += PARTS[count - 1] - PARTS[count]
        count = counts.get(letter, 0)
        counts[letter] = count + 1
        total += PARTS[count + 1] - PARTS[count]
        if at >= WINDOW - 1:
            yield math.log2(WINDOW) - total / WINDOW


def looks_random(text: str, kind: CharacterClass) -> bool:
    """True if some window has the entropy of its class and the needed sorts of characters."""
    return any(bits >= kind.min_bits and all(need.search(text, at, at + WINDOW) for need in kind.needs)
               for at, bits in enumerate(window_entropies(text)))


def is_allowed(text: str, allowed: frozenset[str] = frozenset()) -> bool:
    return text in allowed or any(form.fullmatch(text) for form in ALLOWED)


def random_spans(text: str, allowed: frozenset[str] = frozenset()) -> Iterator[tuple[int, int]]:
    """Candidate strings, or runs of one class inside them, that look random and are not allowed."""
    for candidate in CANDIDATE.finditer(text):
        if is_allowed(candidate[0], allowed):
            continue
        for kind in CLASSES:
            found = [run.span() for run in kind.run.finditer(text, *candidate.span())
                     if not is_allowed(run[0], allowed) and looks_random(run[0], kind)]
            if found:
                yield from found
                break


def secret_spans(text: str, allowed: frozenset[str] = frozenset()) -> list[tuple[int, str, int]]:
    """(start, kind, end) of all secrets of a text by start, then in the order of KINDS."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= MIN_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found += [(start, 3, end) for start, end in random_spans(text, allowed)]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 allowed: Iterable[str] = ()) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points) of every document.

    ``allowed`` are strings that count as harmless though they look random;
    they don't excuse the known forms of credentials.  NULL and empty texts
    have no spans; repeated rows stay repeated.
    """
    harmless = frozenset(allowed)
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [[{"kind": kind, "start": start, "end": end} for start, kind, end in secret_spans(text, harmless)]
                    if text else [] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, spans)], ["doc_id", "spans"])

    return source.mapInArrow(found, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, "
                                    "spans array<struct<kind:string,start:int,end:int>>")


def redact(docs: DataFrame, text_column: str = "text", allowed: Iterable[str] = ()) -> DataFrame:
    """``docs`` with every secret replaced by ``<secret>``; spans that overlap become one.

    Other columns, NULL texts and repeated rows stay as they are.
    """
    harmless, at = frozenset(allowed), docs.columns.index(text_column)

    def clean(text: str) -> str:
        parts, end = [], 0
        for start, _, to in secret_spans(text, harmless):
            if start >= end:
                parts += [text[end:start], "<secret>"]
            end = max(end, to)
        return "".join([*parts, text[end:]])

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text and clean(text) for text in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(cleaned, docs.schema)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
