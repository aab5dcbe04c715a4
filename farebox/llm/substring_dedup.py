"""Exact removal of long passages that an earlier document already has.

Every run of at least WINDOW words that also stands in a document with a
smaller id is removed.  Cheap hashes find which earlier documents can hold such
a passage; suffix automata of these reference documents then decide.

1. Each document's windows are gathered into segments that share an anchor (the
   smallest hash of a short word run in them).  Equal windows have equal
   anchors, so only segments with an anchor of two or more documents go on.
2. Equal segments are merged; the windows of the remaining, different segments
   tell which document is the first to have each window.
3. Each document is joined to its reference documents, long ones in overlapping
   shards.  A suffix automaton of the shard gives the matching statistics of
   the document, and matches of at least WINDOW words become removed spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import WordHashes, as_bytes, covered_words, run_hashes, stored

WINDOW = 50
# Words in the short runs that serve as anchors.
ANCHOR_WORDS = 16
# Words of a reference document in one automaton; neighbouring shards share WINDOW - 1 words.
SHARD_WORDS = 50_000

SEGMENT = "struct<anchor:long,content:long,first:int,last:int>"


class SuffixAutomaton:
    """Recognises every run of words of one reference text."""

    def __init__(self, words: list[bytes]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        last = 0
        for word in words:
            last = self._extend(last, word)

    def _state(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        new = self._state(self.length[last] + 1, 0, {})
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            if self.length[target] != self.length[at] + 1:
                copy = self._state(self.length[at] + 1, self.link[target], dict(self.next[target]))
                while at >= 0 and self.next[at].get(word) == target:
                    self.next[at][word] = copy
                    at = self.link[at]
                self.link[target] = copy
                target = copy
            self.link[new] = target
        return new

    def spans(self, words: list[bytes], least: int) -> list[tuple[int, int]]:
        """Maximal spans [start, end) of ``words`` covered by matches of at least ``least`` words."""
        following, link, longest = self.next, self.link, self.length
        found: list[list[int]] = []
        state = length = 0
        for end, word in enumerate(words, 1):
            while (target := following[state].get(word)) is None and state:
                state = link[state]
                length = longest[state]
            if target is None:
                length = 0
                continue
            state = target
            length += 1
            if length >= least:
                if found and end - length <= found[-1][1]:
                    found[-1][1] = end
                    found[-1][0] = min(found[-1][0], end - length)
                else:
                    found.append([end - length, end])
        return [(a, b) for a, b in found]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    reach, least = 1, values
    while reach * 2 <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def _segments(hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, first and last window start of each segment."""
    short = min(ANCHOR_WORDS, window)
    starts = np.arange(len(hashes) - short + 1)
    anchors = _sliding_minimum(run_hashes(hashes, starts, starts + short), window - short + 1)
    cuts = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    first = np.concatenate([[0], cuts])
    last = np.concatenate([cuts, [len(anchors)]]) - 1
    return anchors[first], run_hashes(hashes, first, last + window), first, last


def scan(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, row_key, n_words, text_key, segments`` for ``docs`` (doc_id, row_key, text).

    ``text_key`` is the SHA-256 of the words joined by one space.
    """
    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            counts, keys, lengths, parts = [], [], [], []
            for text in as_bytes(batch.column(2)):
                words = text.split()
                counts.append(len(words))
                keys.append(hashlib.sha256(b" ".join(words)).hexdigest())
                if len(words) >= window:
                    parts.append(_segments(known.of(words), window))
                lengths.append(len(parts[-1][0]) if len(words) >= window else 0)
            columns = [np.concatenate(x) for x in zip(*parts)] or [np.array([], np.uint64)] * 2 + [np.array([], int)] * 2
            items = pa.StructArray.from_arrays(
                [pa.array(columns[0].view(np.int64)), pa.array(columns[1].view(np.int64)),
                 pa.array(columns[2].astype(np.int32)), pa.array(columns[3].astype(np.int32))],
                ["anchor", "content", "first", "last"])
            offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(counts, pa.int64()), pa.array(keys, pa.string()),
                 pa.ListArray.from_arrays(offsets, items)], ["doc_id", "row_key", "n_words", "text_key", "segments"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "row_key", "text").mapInArrow(
        scanned, f"doc_id {kind}, row_key long, n_words long, text_key string, segments array<{SEGMENT}>")


def _window_hashes(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Hash of every window of the given segments: (doc_id, window_hash)."""
    known = WordHashes()
    for batch in batches:
        for row, (text, spans) in enumerate(zip(as_bytes(batch.column(1)), batch.column(2).to_pylist())):
            hashes = known.of(text.split())
            starts = np.unique(np.concatenate([np.arange(s["first"], s["last"] + 1) for s in spans]))
            values = run_hashes(hashes, starts, starts + window).view(np.int64)
            owner = batch.column(0).take(pa.array(np.full(len(values), row)))
            yield pa.RecordBatch.from_arrays([owner, pa.array(values)], ["doc_id", "window_hash"])


def segment_owners(segments: DataFrame) -> DataFrame:
    """The first document with each different segment: ``anchor, content, doc_id, row_key, first, last``."""
    return (segments.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "row_key", "first", "last")).alias("owner"))
            .select("anchor", "content", "owner.*"))


def reference_links(segments: DataFrame, owners: DataFrame, texts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id`` and ``reference`` (an earlier document that is the first with some of its windows).

    ``segments`` (doc_id, row_key, anchor, content, first, last) are those whose
    anchor several documents have, ``owners`` the first document with each, and
    ``texts`` (doc_id, text, owned) the documents with the segments they own.
    """
    content = ["anchor", "content"]
    copies = (segments.select("doc_id", *content).join(owners.select(*content, F.col("doc_id").alias("reference")), content)
              .where("reference < doc_id").select("doc_id", "reference").distinct())
    kind = texts.schema["doc_id"].dataType.simpleString()
    windows = stored(texts.where("owned is not null").select("doc_id", "text", "owned").mapInArrow(
        lambda batches: _window_hashes(batches, window), f"doc_id {kind}, window_hash long"), "window-hashes")
    # Stored, so that the join has a shuffle of its own, in which a very common window is split over tasks.
    first = stored(windows.groupBy("window_hash").agg(F.min("doc_id").alias("reference"), F.max("doc_id").alias("other"))
                   .where("reference < other").drop("other"), "first-windows")
    shared = windows.join(first, "window_hash").where("reference < doc_id").select("doc_id", "reference").distinct()
    return copies.union(shared).distinct()


def _matched(batches: Iterator[pd.DataFrame], window: int) -> Iterator[pd.DataFrame]:
    """Spans of each text that its reference shard holds; rows of one shard share its automaton."""
    shard, automaton = None, None
    for batch in batches:
        spans = []
        for reference, text in zip(batch["shard_text"], batch["text"]):
            if reference != shard:
                shard, automaton = reference, SuffixAutomaton(reference.encode().split())
            spans.append([{"start": a, "end": b} for a, b in automaton.spans(text.encode().split(), window)])
        yield pd.DataFrame({"doc_id": batch["doc_id"], "row_key": batch["row_key"], "spans": spans})


def _shards(text: pd.Series, window: int) -> pd.Series:
    def cut(value: str) -> list[str]:
        words = value.encode().split()
        return [b" ".join(words[at:at + SHARD_WORDS + window - 1]).decode()
                for at in range(0, max(1, len(words) - window + 1), SHARD_WORDS)]
    return text.map(cut)


def repeated_spans(docs: DataFrame, scanned: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, row_key, text, spans``: the word spans to remove from each document that has any."""
    segments = (scanned.where("doc_id is not null").select("doc_id", "row_key", F.explode("segments").alias("s"))
                .select("doc_id", "row_key", "s.*"))
    anchors = (segments.groupBy("anchor").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
               .where("least < most").select("anchor"))
    shared = stored(segments.join(anchors, "anchor"), "shared-segments")
    owners = stored(segment_owners(shared), "segment-owners")
    # Texts are picked together with the segments they own, so that both uses need one shuffle of them.
    row = ["doc_id", "row_key"]
    picked = shared.select(*row).distinct().join(
        owners.groupBy(*row).agg(F.collect_list(F.struct("first", "last")).alias("owned")), row, "left")
    picked = stored(docs.select(*row, "text").join(picked, row), "shared-texts")
    links = stored(reference_links(shared, owners, picked, window), "reference-links")
    texts = picked.drop("owned")

    shards = F.pandas_udf(lambda text: _shards(text, window), "array<string>")
    references = (texts.join(links.select("reference").distinct(), F.col("doc_id") == F.col("reference"), "left_semi")
                  .select(F.col("doc_id").alias("reference"), F.posexplode(shards("text")).alias("shard", "shard_text")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    spans = (links.join(texts, "doc_id").join(references, "reference").sortWithinPartitions("reference", "shard")
             .select("doc_id", "row_key", "text", "shard_text")
             .mapInPandas(lambda batches: _matched(batches, window),
                          f"doc_id {kind}, row_key long, spans array<struct<start:int,end:int>>")
             .where(F.size("spans") > 0)
             .groupBy("doc_id", "row_key").agg(F.flatten(F.collect_list("spans")).alias("spans")))
    # Texts are dealt out by id alone, as for the links, so that they are shuffled once.  A comparison
    # that takes NULL adds no filter to the scan, which would make it another one.
    same = F.coalesce(F.col("row_key").bitwiseXOR(F.col("span_key")), F.lit(0)) == 0
    return texts.join(spans.withColumnRenamed("row_key", "span_key"), "doc_id").where(same).drop("span_key")


def _without(words: list[bytes], spans: list[dict]) -> list[bytes]:
    removed = np.zeros(len(words), bool)
    for span in spans:
        removed[span["start"]:span["end"]] = True
    return [word for word, gone in zip(words, removed) if not gone]


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_key`` of every document, and ``kept_text`` where words were removed.

    ``kept_key`` is the SHA-256 of the words kept, joined by one space, and
    ``kept_text`` these words.  Windows are judged on the input.  NULL texts
    have no words.  Rows without an id are kept whole and are no reference;
    rows that share an id do not count as earlier than each other.
    """
    # The hash of the text tells rows apart that share an id.
    source = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("row_key"), F.col(text_column).alias("text"))
    scanned = stored(scan(source, window), "segments")

    def cleaned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                words = text.encode().split()
                kept = b" ".join(_without(words, spans))
                rows.append((doc_id, hashlib.sha256(b" ".join(words)).hexdigest(), len(words) - len(kept.split()),
                             hashlib.sha256(kept).hexdigest(), kept.decode()))
            yield pd.DataFrame(rows, columns=["doc_id", "text_key", "n_removed", "kept_key", "kept_text"])

    kind = source.schema["doc_id"].dataType.simpleString()
    changed = repeated_spans(source, scanned, window).mapInPandas(
        cleaned, f"doc_id {kind}, text_key string, n_removed long, kept_key string, kept_text string")
    # Two different texts under one id are told apart by their words.
    changed = changed.dropDuplicates(["doc_id", "text_key"])
    return (scanned.select("doc_id", "n_words", "text_key").join(changed, ["doc_id", "text_key"], "left")
            .select("doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
                    F.coalesce("kept_key", "text_key").alias("kept_key"), "kept_text"))
