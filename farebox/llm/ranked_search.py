"""Exact ranked search: the best documents for each query, by ball trees over sparse vectors.

A document's score is the inner product of a query's term counts with the
document's weighted terms.  Each task puts its documents into a ball tree: every
subtree knows its centroid and the distance of its farthest document, which
bound the score that any document in it can reach.  Subtrees are searched best
first, until no bound reaches the worst document kept.  Bounds are rounded up,
and documents in the leaves are scored in whole numbers, so the result is exact.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import as_bytes, stored

BEST = 20
# Bytes of query text that are searched for in one pass over the documents.
BLOCK_BYTES = 1 << 20
# Documents in a leaf of the tree.
LEAF = 32
# Share by which bounds are raised, far above the rounding error of sums of floats.
SAFETY = 1e-9

# ASCII letters in lower case; ASCII characters other than letters and digits part terms.
TERM_BYTES = bytes(byte if byte >= 0x80 or chr(byte).isalnum() else 0x20 for byte in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


class Queries(NamedTuple):
    """Queries of one pass: their ids, and the numbers and counts of their terms."""

    ids: list
    numbers: dict[bytes, int]
    terms: list[np.ndarray]
    counts: list[np.ndarray]


def read_queries(rows: list[tuple]) -> Queries:
    """Queries from (id, text) rows."""
    counts = [Counter(terms((text or "").encode())) for _, text in rows]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*counts)))}
    return Queries([query for query, _ in rows], numbers,
                   [np.array([numbers[term] for term in count], np.int64) for count in counts],
                   [np.array(list(count.values()), np.int64) for count in counts])


def term_vectors(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms, terms, times`` of every document (doc_id, text) with a term; only ``numbers`` are listed."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, times = [], [], []
            for text in as_bytes(batch.column(1)):
                words = terms(text)
                lengths.append(len(words))
                known = np.array([number for number in map(numbers.get, words) if number is not None], np.int32)
                for parts, part in zip((found, times), np.unique(known, return_counts=True)):
                    parts.append(part.astype(np.int32))
            edges = pa.array(np.concatenate([[0], np.cumsum(list(map(len, found)))]).astype(np.int32))
            some = pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()),
                 *(pa.ListArray.from_arrays(edges, pa.array(np.concatenate([*parts, np.array([], np.int32)]), pa.int32()))
                   for parts in (found, times))], ["doc_id", "n_terms", "terms", "times"])
            yield some.filter(pa.array(np.array(lengths) > 0))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(counted, f"doc_id {kind}, n_terms long, terms array<int>, times array<int>")


class Vectors(NamedTuple):
    """Sparse rows: row i has the terms and values from ``starts[i]`` on.  No row is empty."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(np.append(self.starts, len(self.terms)))[rows]
        starts = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - starts, sizes)
        return Vectors(self.ids[rows], starts, self.terms[places], self.values[places])

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Inner product of each row with a dense vector."""
        return np.add.reduceat(self.values * dense[self.terms], self.starts)


class Ball(NamedTuple):
    """A subtree: the sparse centroid and radius of its weighted rows, and its halves or, in a leaf, its documents."""

    terms: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple[Ball, ...]
    documents: Vectors | None


def build_tree(documents: Vectors, weights: np.ndarray) -> Ball:
    """Ball tree over ``documents``; terms count by their ``weights``, so common ones hardly widen a ball."""
    rows = documents._replace(values=documents.values * weights[documents.terms].astype(float))
    squares = np.add.reduceat(rows.values ** 2, rows.starts)
    centre = np.bincount(rows.terms, rows.values, len(weights)) / len(rows.ids)
    distances = squares - 2 * rows.times(centre) + centre @ centre
    # The sum above loses digits to its largest part; the margin covers them.
    radius = math.sqrt(max(distances.max(), 0) + SAFETY * (squares.max() + centre @ centre))
    held = np.flatnonzero(centre)
    if len(rows.ids) <= LEAF:
        return Ball(held, centre[held], radius, (), documents)
    far = _dense(rows, int(distances.argmax()), len(weights))
    other = _dense(rows, int((squares - 2 * rows.times(far)).argmax()), len(weights))
    order = np.argsort(rows.times(far - other), kind="stable")
    middle = len(order) // 2
    return Ball(held, centre[held], radius, tuple(build_tree(documents.take(part), weights)
                                                  for part in (order[:middle], order[middle:])), None)


def _dense(rows: Vectors, row: int, size: int) -> np.ndarray:
    one, out = rows.take(np.array([row])), np.zeros(size)
    out[one.terms] = one.values
    return out


class Ranking:
    """The best documents met so far for one query: higher scores first, equal ones by smaller id."""

    def __init__(self, size: int):
        self.size = size
        self.kept: list[tuple[int, int]] = []

    def least(self) -> int:
        """Lowest score that can still enter."""
        return self.kept[0][0] if len(self.kept) == self.size else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        good = np.flatnonzero(scores >= self.least())
        for score, doc_id in zip(scores[good].tolist(), ids[good].tolist()):
            entry = (score, -doc_id)
            if len(self.kept) < self.size:
                heapq.heappush(self.kept, entry)
            else:
                heapq.heappushpop(self.kept, entry)


def search(tree: Ball, counts: np.ndarray, weights: np.ndarray, ranking: Ranking) -> int:
    """Add the documents of ``tree`` to ``ranking`` for a query with these term ``counts``; returns the leaves scored."""
    scoring = counts * weights

    def bound(ball: Ball) -> float:
        # Terms that no document of the ball holds add nothing to its scores, so the query is cut to the others.
        held = counts[ball.terms].astype(float)
        return (float(ball.centre @ held) + math.sqrt(held @ held) * ball.radius) * (1 + SAFETY) + 1

    order = [(-bound(tree), 0, tree)]
    number = leaves = 0
    while order and -order[0][0] >= ranking.least():
        ball = heapq.heappop(order)[2]
        if ball.documents is not None:
            ranking.add(ball.documents.ids, ball.documents.times(scoring))
            leaves += 1
        for half in ball.halves:
            number += 1
            heapq.heappush(order, (-bound(half), number, half))
    return leaves


def term_values(lengths: np.ndarray, times: np.ndarray, documents: int, total: int) -> np.ndarray:
    """Value of a term that a document of ``lengths`` terms holds ``times`` times; it grows ever slower with repeats."""
    norm = 75 + 25 * lengths * documents // total
    return 1_000_000_000 * times // (1000 * times + 12 * norm)


def _best_of_task(batches: Iterator[pa.RecordBatch], queries: Queries, weights: np.ndarray, documents: int, total: int,
                  best: int) -> Iterator[pa.RecordBatch]:
    rankings = [Ranking(best) for _ in queries.ids]
    dense = np.zeros(len(weights), np.int64)
    for batch in batches:
        sizes = batch.column(2).value_lengths().to_numpy()
        flat, times = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
        if not len(sizes):
            continue
        lengths = np.repeat(batch.column(1).to_numpy(), sizes)
        tree = build_tree(Vectors(batch.column(0).to_numpy(), np.cumsum(sizes) - sizes, flat,
                                  term_values(lengths, times, documents, total)), weights)
        for held, counts, ranking in zip(queries.terms, queries.counts, rankings):
            dense[held] = counts
            search(tree, dense, weights, ranking)
            dense[held] = 0
    rows = [(query, -doc_id, score) for query, ranking in enumerate(rankings) for score, doc_id in ranking.kept]
    columns = list(zip(*rows)) or [[]] * 3
    yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                     ["query", "doc_id", "score"])


def _search_block(docs: DataFrame, rows: list[tuple], best: int) -> DataFrame:
    """``query, doc_id, score``: the best documents of each task for the queries in ``rows``."""
    queries = read_queries(rows)
    vectors = stored(term_vectors(docs, queries.numbers), "term-vectors")
    sums = vectors.agg(F.count("*").alias("documents"), F.sum("n_terms").alias("terms")).first()
    # One count for each term of the queries at most.
    held = {r.term: r.n for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()}
    weights = np.array([math.floor(1000 * math.log((2 * sums.documents + 2) / (2 * held.get(i, 0) + 1)))
                        for i in range(len(queries.numbers))], np.int64)
    return (vectors.where((F.size("terms") > 0) & F.col("doc_id").isNotNull())
            .select(F.col("doc_id").cast("long"), "n_terms", "terms", "times")
            .mapInArrow(lambda batches: _best_of_task(batches, queries, weights, sums.documents, sums.terms or 1, best),
                        "query int, doc_id long, score long"))


def _first_rows(found: DataFrame, keys: list[str], best: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = BEST, id_column: str = "doc_id", text_column: str = "text",
                   query_column: str = "item_id", query_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents for every query, highest score first.

    Equal scores rank by ascending id, and scores of 0 are left out.  Term
    statistics cover all documents.  Documents without an id count in them but
    are not listed; repeated documents are listed each.  Equal query rows are
    one query, and different texts under one id are ranked apart.  Queries are
    taken in blocks of about ``block_bytes``, each with a pass over the documents.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    asked = queries.select(F.col(query_column).alias("item_id"), F.col(query_text).alias("text")).where("text is not null").distinct()
    blocks = math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes)
    spark, result = docs.sparkSession, None
    kind = asked.schema["item_id"].dataType.simpleString()
    for block in range(blocks):
        rows = [tuple(r) for r in asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()]
        found = _search_block(source, rows, best).withColumn("part", F.spark_partition_id() % 64)
        # First within parts, so that no task gets the candidates of all others.
        ranked = _first_rows(_first_rows(found, ["query", "part"], best), ["query"], best)
        names = spark.createDataFrame([(i, query) for i, (query, _) in enumerate(rows)], f"query int, item_id {kind}")
        named = ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        result = named if result is None else result.union(named)
    return result if result is not None else spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
