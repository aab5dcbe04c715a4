"""Align the tokens of two tokenizers, and tell how reliably their tokens go together.

Places where tokens of both tokenizers end cut a text into groups.  A stretch
of a text is summed up by a fragment: tokens before the first such place, the
closed groups, and tokens after the last one.  Fragments of neighbouring
stretches join, in any order of joining, to the fragment of both (they are a
monoid).  Words of ordinary texts are closed on both sides, so each different
word is aligned once.  Very long documents are cut into byte ranges that
different tasks align, and a tree of joins puts their fragments together.
"""

from __future__ import annotations

import hashlib
import json
import os
import pickle
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import byte_of_letter, stored
from farebox.operators.relational import lookup_join

# Bytes of one range of a long document; longer texts are cut.
CHUNK_BYTES = 1 << 16
# Fragments that one task joins at each level of the tree.
FAN_IN = 8
# Rows of a document's token pairs kept together; they share one list of pairs and its counts.
SLICE_PAIRS = 500_000
# Words that a task remembers between texts.
KNOWN_WORDS = 100_000

# How the byte-level tokenizer parts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Neither tokenizer joins what stands before a space to the space, when other text surrounds it.
WORD_START = re.compile(r"(?<=\S)(?= \S)")
PLAIN_CUT = re.compile(rb"[0-9A-Za-z](?= [0-9A-Za-z])")
SPACE_MARK = "▁"

ALIGNED = ("slice long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<int>, "
           "times array<int>, codes array<long>, documents array<long>")


class Tokenizers(NamedTuple):
    """Contents of a byte-level BPE file (A) and of a SentencePiece model (B)."""

    a: str
    b: bytes


def read_tokenizers(folder: str | None = None, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model") -> Tokenizers:
    """Both files of ``folder`` (by default the one TOKENIZER_DIR names)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, a), encoding="utf-8") as first, open(os.path.join(folder, b), "rb") as second:
        return Tokenizers(first.read(), second.read())


class Tokens(NamedTuple):
    """Token ids and the byte offsets where the tokens end."""

    ids: np.ndarray
    ends: np.ndarray

    def part(self, first: int, last: int) -> Tokens:
        return Tokens(self.ids[first:last], self.ends[first:last])

    def then(self, other: Tokens) -> Tokens:
        return Tokens(np.concatenate([self.ids, other.ids]), np.concatenate([self.ends, other.ends]))


NO_TOKENS = Tokens(np.array([], np.int64), np.array([], np.int64))


class Encoder:
    """Tokens of both tokenizers, with the bytes that each token stands for."""

    def __init__(self, tokenizers: Tokenizers):
        import sentencepiece
        import tiktoken
        spec = json.loads(tokenizers.a)
        special = {token["content"] for token in spec["added_tokens"]}
        letters = byte_of_letter()
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.first = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.b)
        self.bytes_a = {i: token for token, i in ranks.items()}
        pieces = map(self.second.id_to_piece, range(self.second.get_piece_size()))
        self.bytes_b = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace(SPACE_MARK, " ").encode()
                        for i, piece in enumerate(pieces)]
        self.length_a = np.zeros(max(self.bytes_a) + 1, np.int64)
        self.length_a[list(self.bytes_a)] = list(map(len, self.bytes_a.values()))
        self.length_b = np.array(list(map(len, self.bytes_b)), np.int64)

    def tokens(self, texts: list[str]) -> tuple[Tokens, Tokens] | None:
        """Tokens of ``texts`` put together; None if they don't spell the texts.

        Each text begins with a space, which the second tokenizer adds itself.
        """
        whole = "".join(texts)
        ids_a = self.first.encode_ordinary(whole)
        ids_b = [i for ids in self.second.encode([text[1:] for text in texts], num_threads=1) for i in ids]
        spelled = whole.encode()
        if b"".join(map(self.bytes_a.__getitem__, ids_a)) != spelled or b"".join(map(self.bytes_b.__getitem__, ids_b)) != spelled:
            return None
        a, b = np.array(ids_a, np.int64), np.array(ids_b, np.int64)
        return Tokens(a, np.cumsum(self.length_a[a])), Tokens(b, np.cumsum(self.length_b[b]))


@lru_cache(maxsize=1)
def encoder(tokenizers: Tokenizers) -> Encoder:
    """The tokenizers of this Python worker; Spark reuses workers, so later tasks profit."""
    return Encoder(tokenizers)


def linked_pairs(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Ids (A in the upper half) of every pair of tokens that share bytes, and where the shared bytes end.

    Between two neighbouring token ends lies exactly one such pair.
    """
    ends = np.union1d(a.ends, b.ends)
    return a.ids[np.searchsorted(a.ends, ends)] << 32 | b.ids[np.searchsorted(b.ends, ends)], ends


def group_names(a: Tokens, b: Tokens) -> tuple[list[str], np.ndarray]:
    """Tokens by group, with the marks of ``a1,a2|b1;`` behind them, and where the groups end.

    The tokens begin and end together.
    """
    ends = np.intersect1d(a.ends, b.ends, assume_unique=True)
    groups = [np.searchsorted(ends, tokens.ends) for tokens in (a, b)]
    marks = np.concatenate([np.where(ends[group] == tokens.ends, last, 0)
                            for group, tokens, last in zip(groups, (a, b), (1, 2))])
    order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
    return [f"{token}{',|;'[mark]}" for token, mark in
            zip(np.concatenate([a.ids, b.ids])[order].tolist(), marks[order].tolist())], ends


class Closed(NamedTuple):
    """Sums over neighbouring groups, and their texts with ``;`` behind each."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    pairs: np.ndarray

    def then(self, other: Closed) -> Closed:
        return Closed(self.n_a + other.n_a, self.n_b + other.n_b, self.n_groups + other.n_groups,
                      self.groups + other.groups, np.concatenate([self.pairs, other.pairs]))


def close(a: Tokens, b: Tokens) -> Closed:
    """Groups of tokens that begin and end together."""
    names, ends = group_names(a, b)
    return Closed(len(a.ids), len(b.ids), len(ends), "".join(names), linked_pairs(a, b)[0])


class Fragment(NamedTuple):
    """A stretch of a text: tokens up to the first common end, groups, and tokens after the last common end.

    ``groups`` is None while no common end is known; all tokens are then in the head.
    """

    head: tuple[Tokens, Tokens]
    groups: Closed | None
    tail: tuple[Tokens, Tokens]


EMPTY = Fragment((NO_TOKENS, NO_TOKENS), None, (NO_TOKENS, NO_TOKENS))


def fragment(a: Tokens, b: Tokens) -> Fragment:
    common = np.intersect1d(a.ends, b.ends, assume_unique=True)
    if not len(common):
        return Fragment((a, b), None, EMPTY.tail)
    first, last = ([int(np.searchsorted(x.ends, common[i])) + 1 for x in (a, b)] for i in (0, -1))
    return Fragment((a.part(0, first[0]), b.part(0, first[1])),
                    close(a.part(first[0], last[0]), b.part(first[1], last[1])),
                    (a.part(last[0], None), b.part(last[1], None)))


def join(left: Fragment, right: Fragment) -> Fragment:
    """Fragment of two neighbouring stretches; associative, with EMPTY as its neutral element."""
    if left.groups is None:
        met = fragment(*(x.then(y) for x, y in zip(left.head, right.head)))
        return met if right.groups is None else Fragment(met.head, met.groups.then(right.groups), right.tail)
    met = fragment(*(x.then(y) for x, y in zip(left.tail, right.head)))
    if met.groups is None:
        return Fragment(left.head, left.groups, met.head)
    groups = left.groups.then(close(*met.head)).then(met.groups)
    return Fragment(left.head, groups, met.tail) if right.groups is None else Fragment(
        left.head, groups.then(right.groups), right.tail)


def whole(text: Fragment) -> Closed:
    """Groups of a whole text, whose head begins together."""
    return close(*text.head).then(text.groups)


class Words(dict):
    """Alignment of every word met so far, by number."""

    def __init__(self, encode: Encoder):
        self.encode = encode
        self._start()

    def _start(self) -> None:
        self.clear()
        self.texts: list[str | None] = []
        # One row a word: tokens of A, tokens of B, groups, pairs, place of the first pair.
        self.sums = np.zeros((0, 5), np.int64)
        # Numbers of each word's pairs, and the pair of each number.
        self.pairs = np.array([], np.int32)
        self.codes = np.array([], np.int64)
        self.numbers: dict[int, int] = {}

    def _number(self, pairs: np.ndarray) -> np.ndarray:
        codes, places = np.unique(pairs, return_inverse=True)
        known = self.numbers
        numbers = np.array([known.setdefault(code, len(known)) for code in codes.tolist()], np.int32)
        self.codes = np.concatenate([self.codes, codes[numbers >= len(self.codes)]])
        return numbers[places]

    def _add(self, words: list[str], sums: np.ndarray, texts: list[str | None], pairs: np.ndarray) -> None:
        first = len(self.pairs) + np.cumsum(sums[:, 3]) - sums[:, 3]
        self.update(zip(words, range(len(self.texts), len(self.texts) + len(words))))
        self.texts += texts
        self.sums = np.concatenate([self.sums, np.column_stack([sums, first])])
        self.pairs = np.concatenate([self.pairs, self._number(pairs)])

    def _align(self, words: list[str]) -> None:
        found = self.encode.tokens(words)
        if found is None:
            if len(words) > 1:
                # A word that its tokens don't spell is found by halves.
                self._align(words[:len(words) // 2])
                self._align(words[len(words) // 2:])
            else:
                self._add(words, np.zeros((1, 4), np.int64), [None], np.array([], np.int64))
            return
        a, b = found
        pairs, links = linked_pairs(a, b)
        names, closed = group_names(a, b)
        edges = np.concatenate([[0], np.cumsum([len(word.encode()) for word in words])])
        places = [np.searchsorted(ends, edges, "right") for ends in (a.ends, b.ends, closed, links)]
        at = (places[0] + places[1]).tolist()
        self._add(words, np.column_stack([np.diff(place) for place in places]),
                  ["".join(names[i:j]) for i, j in zip(at, at[1:])], pairs)

    def learn(self, texts: list[list[str]]) -> None:
        """Align the words that are new, all at once."""
        if len(self) > KNOWN_WORDS:
            self._start()
        new = set().union(*texts).difference(self)
        # A word that ends a text in white space would run into the next one.
        plain = [word for word in new if not word[-1].isspace()]
        for at in range(0, len(plain), 20_000):
            self._align(plain[at:at + 20_000])
        for word in new.difference(plain):
            self._align([word])


class Slices:
    """Record batches of aligned documents that share a list of token pairs."""

    def __init__(self, kind: int):
        self.number = kind << 56 | TaskContext.get().partitionId() << 24
        self.rows: list[tuple] = []
        self.codes: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: pa.Scalar, sums: tuple[int, int, int, int], digest: str, codes: np.ndarray, times: np.ndarray) -> None:
        """``codes`` are the document's different pairs, with how often each occurs."""
        self.rows.append((doc_id, *sums, digest, times))
        self.codes.append(codes)
        self.size += len(codes) + 1

    def take(self, id_type: pa.DataType) -> pa.RecordBatch:
        """All rows so far, and one more with the slice's pairs and the number of documents that hold each."""
        every = np.concatenate(self.codes) if self.codes else np.array([], np.int64)
        known, places, documents = np.unique(every, return_inverse=True, return_counts=True)
        edges = np.concatenate([[0], np.cumsum(list(map(len, self.codes)))]).astype(np.int32)
        ids, *sums, digests, times = zip(*self.rows)
        last = pa.array(np.append(edges, edges[-1]))
        shared = pa.array(np.append(np.zeros(len(edges), np.int32), np.int32(len(known))))
        hidden = pa.array([True] * len(self.rows) + [False])

        def for_slice(values: np.ndarray) -> pa.ListArray:
            return pa.ListArray.from_arrays(shared, pa.array(values, pa.int64()), mask=hidden)
        batch = pa.RecordBatch.from_arrays(
            [pa.array([*(x.as_py() for x in ids), None], id_type), pa.array(np.full(len(ids) + 1, self.number)),
             *(pa.array([*column, None], pa.int64()) for column in sums), pa.array([*digests, None], pa.string()),
             pa.ListArray.from_arrays(last, pa.array(places.astype(np.int32))),
             pa.ListArray.from_arrays(last, pa.array(np.concatenate([*times, np.array([], np.int32)]).astype(np.int32))),
             for_slice(known), for_slice(documents)], ["doc_id", *(c.split()[0] for c in ALIGNED.split(", "))])
        self.number += 1
        self.rows, self.codes, self.size = [], [], 0
        return batch


def _pairs_of_documents(words: Words, numbers: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Different pairs and their occurrences for each of up to 1,000 short documents, given its words' numbers."""
    lengths = np.array(list(map(len, numbers)))
    used, times = np.unique(np.repeat(np.arange(len(numbers)), lengths) << 32 | np.concatenate(numbers), return_counts=True)
    document, word = used >> 32, used & 0xFFFFFFFF
    size, first = words.sums[word, 3], words.sums[word, 4]
    places = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
    # Document, pair and occurrences share one number, which sorts fastest.
    held = np.repeat(document << 52 | times, size) | words.pairs[places].astype(np.int64) << 24
    held.sort()
    starts = np.flatnonzero(np.diff(held >> 24, prepend=-1))
    often = np.add.reduceat(held & 0xFFFFFF, starts) if len(starts) else held
    held = held[starts] >> 24
    edges = np.searchsorted(held >> 28, np.arange(len(numbers) + 1))
    for a, b in zip(edges, edges[1:]):
        yield words.codes[held[a:b] & 0xFFFFFFF], often[a:b]


def groups_digest(groups: str) -> str:
    return hashlib.sha256(groups[:-1].encode()).hexdigest()


NOTHING = ((0, 0, 0, 0), "", np.array([], np.int64), np.array([], np.int32))


def align_short(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Aligned documents (doc_id, text), word by word."""
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, slices, id_type = Words(encoder(tokenizers)), Slices(0), None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                texts = [WORD_START.split(" " + text) if text else [] for text in some.column(1).to_pylist()]
                words.learn(texts)
                numbers = [np.fromiter(map(words.__getitem__, text), np.int64, len(text)) for text in texts]
                for doc_id, used, (codes, times) in zip(some.column(0), numbers, _pairs_of_documents(words, numbers)):
                    groups = list(map(words.texts.__getitem__, used.tolist()))
                    if not groups or None in groups:
                        slices.add(doc_id, *NOTHING)
                    else:
                        slices.add(doc_id, tuple(words.sums[used, :4].sum(axis=0).tolist()),
                                   groups_digest("".join(groups)), codes, times)
                if slices.size > SLICE_PAIRS:
                    yield slices.take(id_type)
        if slices.rows:
            yield slices.take(id_type)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(aligned, f"doc_id {kind}, {ALIGNED}")


def _last_cut(text: bytes, end: int) -> int:
    """Last place up to ``end`` where both tokenizers part the text."""
    reach = 1024
    while True:
        start = max(0, end - reach)
        cuts = [match.end() for match in PLAIN_CUT.finditer(text, start, min(end + 2, len(text)))]
        if cuts or not start:
            return max((cut for cut in cuts if cut <= end), default=0)
        reach *= 4


def byte_ranges(text: bytes, size: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Ranges [first, last) of about ``size`` bytes, each with a stretch around it that begins at ``start``.

    The stretch reaches from one place where both tokenizers part the text to
    another, so it gives the tokens of the whole text.  A run without such a
    place is not cut more than once.
    """
    edges, cuts = [0], [0]
    for edge in range(size, len(text), size):
        cut = _last_cut(text, edge)
        if cut > edges[-1]:
            edges.append(edge)
            cuts.append(cut)
    for first, last, start in zip(edges, [*edges[1:], len(text)], cuts):
        after = PLAIN_CUT.search(text, last - 1) if last < len(text) else None
        yield first, last, start, text[start:after.end() if after else len(text)]


def fragment_of_range(encode: Encoder, first: int, last: int, start: int, stretch: str) -> Fragment | None:
    """Fragment of the tokens that begin in [first, last); None if the tokens don't spell the text."""
    found = encode.tokens([stretch])
    if found is None:
        return None
    owned = []
    for tokens in found:
        begins = start + np.concatenate([[0], tokens.ends[:-1]])
        here = (begins >= first) & (begins < last)
        owned.append(Tokens(tokens.ids[here], start + tokens.ends[here]))
    return fragment(*owned)


def align_long(docs: DataFrame, tokenizers: Tokenizers, chunk_bytes: int = CHUNK_BYTES, fan_in: int = FAN_IN) -> DataFrame:
    """Aligned documents (doc_id, text), cut into byte ranges that are joined by a tree."""
    rows = stored(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), "long-texts")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, text in zip(batch["row"], batch["text"]):
                for at, part in enumerate(byte_ranges(b" " + text.encode(), chunk_bytes)):
                    yield pd.DataFrame([(row, at, *part[:3], part[3].decode())],
                                       columns=["row", "at", "first", "last", "start", "stretch"])

    def begin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizers)
        for batch in batches:
            parts = [pickle.dumps(fragment_of_range(encode, *part)) for part in
                     zip(batch["first"], batch["last"], batch["start"], batch["stretch"])]
            yield pd.DataFrame({"row": batch["row"], "at": batch["at"], "part": parts})

    def joined(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        parts = [pickle.loads(part) for part in group.sort_values("at")["part"]]
        result = None if any(part is None for part in parts) else reduce(join, parts, EMPTY)
        return pd.DataFrame({"row": [key[0]], "at": [key[1]], "part": [pickle.dumps(result)]})

    kinds = "row long, at int, part binary"
    ranges = rows.select("row", "text").mapInPandas(cut, "row long, at int, first long, last long, start long, stretch string")
    parts = stored(ranges.repartition("row", "at").mapInPandas(begin, kinds), "text-fragments")
    most = parts.agg(F.max("at")).first()[0] or 0
    while most:
        parts = parts.withColumn("into", F.floor(F.col("at") / fan_in).cast("int")).groupBy("row", "into").applyInPandas(joined, kinds)
        most //= fan_in

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices, id_type = Slices(1), None
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc_id, part in zip(batch.column(0), batch.column(1).to_pylist()):
                text = pickle.loads(part)
                if text is None:
                    slices.add(doc_id, *NOTHING)
                else:
                    groups = whole(text)
                    slices.add(doc_id, (groups.n_a, groups.n_b, groups.n_groups, len(groups.pairs)),
                               groups_digest(groups.groups), *np.unique(groups.pairs, return_counts=True))
                if slices.size > SLICE_PAIRS:
                    yield slices.take(id_type)
        if slices.rows:
            yield slices.take(id_type)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (rows.select("doc_id", "row").join(parts, "row").select("doc_id", "part")
            .mapInArrow(finished, f"doc_id {kind}, {ALIGNED}"))


def _with_counts(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Sums over each document's links, from the counts of its slice's pairs."""
    order = np.argsort(counts["place"].to_numpy())
    count, best = counts["count"].to_numpy()[order], counts["best"].to_numpy(zero_copy_only=False)[order]
    pairs, times = (documents[c].combine_chunks() for c in ("pairs", "times"))
    places, often = (x.flatten().to_numpy().astype(np.int64) for x in (pairs, times))
    edges = np.concatenate([[0], np.cumsum(pairs.value_lengths().to_numpy())])

    def summed(values: np.ndarray) -> pa.Array:
        sums = np.concatenate([[0], np.cumsum(values)]).astype(np.int64)
        return pa.array(sums[edges[1:]] - sums[edges[:-1]])
    light = documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
    return light.append_column("n_best", summed(often * best[places])).append_column("count_sum", summed(often * count[places]))


def align_tokens(docs: DataFrame, tokenizers: Tokenizers, id_column: str = "doc_id", text_column: str = "text",
                 chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum`` of every document.

    A link is a pair of tokens, one of each tokenizer, that share bytes; a
    pair's count is the number of documents with it.  ``n_best`` counts the
    links whose count is the highest of their A token, ``count_sum`` adds the
    counts of all links.  NULL and empty texts, and texts that the tokens don't
    spell, have no tokens, sums of 0 and an empty digest.  Repeated rows each
    count as a document.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    is_long = F.coalesce(F.octet_length("text") > chunk_bytes, F.lit(False))
    aligned = stored(align_short(source.where(~is_long), tokenizers)
                     .union(align_long(source.where(is_long), tokenizers, chunk_bytes)), "aligned-texts")
    held = (aligned.where("codes is not null")
            .select("slice", F.posexplode(F.arrays_zip("codes", "documents")).alias("place", "pair"))
            .select("slice", "place", F.col("pair.codes").alias("code"), F.col("pair.documents").alias("documents")))
    counts = stored(held.groupBy("code").agg(F.sum("documents").alias("count"))
                    .withColumn("token", F.shiftright("code", 32)), "pair-counts")
    most = counts.groupBy("token").agg(F.max("count").alias("most"))
    rated = lookup_join(counts, most, "token", "inner").select("code", "count", (F.col("count") == F.col("most")).alias("best"))
    known = held.join(rated, "code").select(F.col("slice").alias("counted"), "place", "count", "best")
    kind = source.schema["doc_id"].dataType.simpleString()
    return (aligned.where("codes is null").groupBy("slice").cogroup(known.groupBy("counted")).applyInArrow(
        _with_counts, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                      "n_best long, count_sum long"))
