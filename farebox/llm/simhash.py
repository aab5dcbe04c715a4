"""SimHash near-duplicate groups, found with pivot distance tables.

Texts become 64-bit fingerprints.  Equal fingerprints are merged first, so a
text copied a million times takes part once.  Fingerprints that may lie within
the distance limit agree on some blocks of bits and meet in small groups.  In a
group, a table of distances to fixed reference fingerprints (the pivots)
discards most pairs: by the triangle inequality, two fingerprints within r bits
differ by at most r in every coordinate.  Survivors are verified bit by bit,
and linked fingerprints form components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import as_bytes, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
PIVOTS = 24
# Fingerprints compared in one piece; larger groups are split into pairs of chunks.
CHUNK = 2048

PIVOT_FINGERPRINTS = np.random.default_rng(64).integers(0, 2**64, PIVOTS, np.uint64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, ASCII letters in lower case.

    A bit is set when more than half of the shingle hashes have it.  A text
    with fewer words is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = len(words) - shingle_words + 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], HASH_SEED)
                          for a, b in zip(starts[:n].tolist(), ends[shingle_words - 1:].tolist())), "<u8", n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65536):
        bits = np.unpackbits(hashes[at:at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``fingerprint`` (the 64 bits as a signed long) of every document."""
    source = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_key"),
                         F.col(text_column).alias("text"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(text, shingle_words) for text in as_bytes(batch.column(2))], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(values.view(np.int64))],
                                             ["doc_id", "text_key", "fingerprint"])

    return source.mapInArrow(hashed, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, text_key long, fingerprint long")


def _block_keys(fingerprint_column: Column, max_bits: int) -> Column:
    """Array of (block set, bits in these blocks); fingerprints within the limit share at least one.

    With two more blocks than bits may differ, at least two blocks are equal.
    """
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    masks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    pairs = [x | y for x, y in combinations(masks, 2)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in pairs]
    return F.array(*(F.struct(F.lit(i).alias("blocks"), fingerprint_column.bitwiseAND(F.lit(mask)).alias("bits"))
                     for i, mask in enumerate(signed)))


def _near_pairs(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within ``max_bits``, by the pivot table of ``values``."""
    table = np.bitwise_count(values[:, None] ^ PIVOT_FINGERPRINTS).astype(np.int8)
    order = np.argsort(table[:, 0], kind="stable")
    values, table = values[order], table[order]
    stop = np.searchsorted(table[:, 0], table[:, 0] + max_bits, "right")
    left, right = [], []
    for at in range(0, len(values), 256):
        rows = np.arange(at, min(at + 256, len(values)))
        columns = np.arange(at, stop[rows[-1]])
        near = np.abs(table[rows, 1][:, None] - table[columns, 1]) <= max_bits
        near &= columns > rows[:, None]
        a, b = np.nonzero(near)
        a, b = rows[a], columns[b]
        for pivot in range(PIVOTS):
            keep = np.abs(table[a, pivot] - table[b, pivot]) <= max_bits
            a, b = a[keep], b[keep]
        verified = np.bitwise_count(values[a] ^ values[b]) <= max_bits
        left.append(a[verified])
        right.append(b[verified])
    return order[np.concatenate(left)], order[np.concatenate(right)]


def _links(values: np.ndarray, ids: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links (id, smallest id reached) that connect whatever is near in one group."""
    a, b = _near_pairs(values, max_bits)
    label = ids.copy()
    while len(a):
        least = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, least)
        np.minimum.at(label, b, least)
        if np.array_equal(before, label):
            break
    moved = label != ids
    return list(zip(ids[moved].tolist(), label[moved].tolist()))


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) between the ids of fingerprints that differ in at most ``max_bits``.

    ``distinct`` has one row (``fingerprint``, ``node``) per fingerprint.  Each
    group returns a spanning set of links, not all its pairs.  A group of more
    than CHUNK fingerprints is dealt over every pair of its chunks, so all its
    pairs are still compared while no task holds the whole group.
    """
    entries = distinct.select("fingerprint", "node",
                              F.explode(_block_keys(F.col("fingerprint"), max_bits)).alias("key")).select(
        "fingerprint", "node", "key.blocks", "key.bits")
    keys = ["blocks", "bits"]
    groups = (entries.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1")
              .select(*keys, F.ceil(F.col("n") / CHUNK).cast("int").alias("chunks")))
    dealt = (entries.join(groups, keys)
             .withColumn("chunk", F.expr("cast(pmod(xxhash64(fingerprint, 7), chunks) as int)"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .groupBy(*keys, F.least("chunk", "other").alias("first"), F.greatest("chunk", "other").alias("second"))
             .agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
             .where(F.size("members") > 1))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def linked(values: pd.Series, nodes: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in _links(np.asarray(v, np.int64).view(np.uint64),
                                                               np.asarray(n, np.int64), max_bits)]
                          for v, n in zip(values, nodes)], dtype=object)

    return (dealt.select(F.explode(linked("members.fingerprint", "members.node")).alias("link"))
            .select("link.a", "link.b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node in ``links`` (a, b).

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours on its smallest one, then its smaller neighbours.  Each step is
    an aggregate and a join, so a node with very many links needs no large group.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "component-links")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    before = state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = large.join(least, "a")
        small = (joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(joined.select("a", "least")).where("a <> b").distinct())
        edges = stored(small, "component-links")
        after = state(edges)
        if after == before:
            break
        before = after
    leaves = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(edges.select("b", "b").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``text_key``, ``fingerprint`` (long), ``component`` and ``component_id`` for every document.

    ``component`` is the smallest fingerprint, and ``component_id`` the smallest
    integer id, among all documents reachable over links of at most ``max_bits``
    differing bits.  NULL and empty texts
    share the fingerprint 0.  A row without an id belongs to the component of
    its fingerprint, and has none if no row there has an id.  Repeated rows
    stay repeated.
    """
    hashed = stored(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    distinct = stored(hashed.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("least_id"))
                      .where("least_id is not null").withColumn("node", F.col("fingerprint")), "distinct-fingerprints")
    linked = distinct.join(connected_components(near_links(distinct, max_bits)), "node")
    ids = linked.groupBy("component").agg(F.min("least_id").alias("component_id"))
    linked = linked.join(ids, "component").select("fingerprint", "component", "component_id")
    named = (distinct.join(linked, "fingerprint", "left")
             .select("fingerprint", F.coalesce("component", "fingerprint").alias("component"),
                     F.coalesce("component_id", "least_id").alias("component_id")))
    return hashed.join(named, "fingerprint", "left").select(
        "doc_id", "text_key", "fingerprint", "component", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest id.

    Texts are judged one by one, also when they share an id: a text goes only
    if another one of its group stays.  Rows without an id all stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits, id_column, text_column).where("doc_id is not null")
    first = groups.where("doc_id = component_id")
    # Several near copies may share the smallest id of their group.
    ties = first.groupBy("component").agg(F.min("text_key").alias("kept"), F.max("text_key").alias("other")).where("kept < other")
    gone = (groups.where("doc_id <> component_id").select("doc_id", "text_key")
            .union(first.join(ties, "component").where("text_key <> kept").select("doc_id", "text_key")).distinct())
    keyed = docs.withColumn("_text_key", F.xxhash64(text_column))
    same = (keyed[id_column] == gone["doc_id"]) & (keyed["_text_key"] == gone["text_key"])
    named = keyed.where(F.col(id_column).isNotNull()).join(gone, same, "left_anti").dropDuplicates([id_column, "_text_key"])
    return named.select(*docs.columns).union(docs.where(F.col(id_column).isNull()))
