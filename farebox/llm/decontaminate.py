"""Find benchmark passages in training documents with a broadcast set of word n-grams.

Every window of WINDOW normalised words of a benchmark item goes into a hash
table; the windows of each document are looked up there and hits are verified
word by word.  All steps are Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.relational import lookup_join

WINDOW = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# ASCII characters other than letters and digits part words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normalised_words(text: Column) -> Column:
    """Words of a text with ASCII letters in lower case; NULL has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _with_run_hashes(words: Column, lengths: list[int]) -> Column:
    """One row with ``words``, and in ``hashes`` for each of ``lengths`` the hash of every run of so many words in order.

    The outer lambda names the words, so that a text is split once and not
    again for each of its runs.
    """
    def of(named: Column, length: int) -> Column:
        starts = F.when(F.size(named) >= length, F.sequence(F.lit(1), F.size(named) - (length - 1)))
        return F.struct(F.lit(length).alias("length"),
                        F.transform(starts, lambda at: F.xxhash64(F.slice(named, at, length))).alias("hashes"))

    def hashed(named: Column) -> Column:
        return F.struct(named.alias("words"), F.array(*(of(named, length) for length in lengths)).alias("runs"))
    return F.inline(F.transform(F.array(words), hashed))


def benchmark_windows(benchmark: DataFrame, item_column: str = "item_id", text_column: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """Distinct word runs (``run``, ``length``, ``run_hash``) with the ``items`` that hold them.

    An item shorter than ``window`` words is one run; one without words has
    none.  The runs of an item without an id count, but it is not listed.
    """
    items = (benchmark.select(F.col(item_column).cast("string").alias("item"),
                              normalised_words(F.col(text_column)).alias("words"))
             .where(F.size("words") > 0)
             .withColumn("length", F.least(F.lit(window), F.size("words"))))
    runs = items.select("item", "length", F.explode(F.expr(
        "transform(sequence(1, size(words) - length + 1), at -> slice(words, at, length))")).alias("run"))
    return runs.groupBy("run", "length").agg(F.collect_set("item").alias("items")).withColumn("run_hash", F.xxhash64("run"))


def _row_key(id_column: str, text_column: str) -> list[Column]:
    """Id and a hash of the text, which tells rows that share an id apart."""
    return [F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_key")]


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           item_column: str = "item_id", window: int = WINDOW) -> DataFrame:
    """``doc_id, text_key, n_hit, items`` of the documents that hold a benchmark window.

    The table of benchmark windows is broadcast after a check of its size; a
    larger one takes a shuffle join.
    """
    runs = benchmark_windows(benchmark, item_column, "text", window)
    # The window itself, and the lengths of items that are shorter.
    lengths = [r.length for r in runs.select("length").distinct().collect()] or [window]

    windows = (docs.select(*_row_key(id_column, text_column),
                           _with_run_hashes(normalised_words(F.col(text_column)), sorted(lengths)))
               .select("doc_id", "text_key", "words", F.explode("runs").alias("run"))
               .select("doc_id", "text_key", "words", "run.length", F.posexplode("run.hashes").alias("at", "run_hash")))
    hits = (lookup_join(windows, runs, ["run_hash", "length"], "inner")
            .where(F.expr("slice(words, at + 1, length)") == F.col("run")))

    covered = F.flatten(F.transform("windows", lambda w: F.sequence(w["at"], w["at"] + w["length"] - 1)))
    return (hits.groupBy("doc_id", "text_key")
            .agg(F.collect_set(F.struct("at", "length")).alias("windows"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select("doc_id", "text_key", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), "items"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every document.

    ``n_hit`` counts the words inside any benchmark window and ``items`` lists
    the benchmark items found, sorted.  NULL texts have no words.  Repeated
    rows stay repeated and get equal results.
    """
    found = contaminated_documents(docs, benchmark, id_column, text_column, item_column, window).select(
        F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"), "n_hit", "items")
    light = docs.select(*_row_key(id_column, text_column),
                        F.size(normalised_words(F.col(text_column))).cast("long").alias("n_words"))
    joined = light.join(found, F.col("doc_id").eqNullSafe(found["hit_id"]) & (F.col("text_key") == found["hit_key"]), "left")
    return joined.select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                         F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         item_column: str = "item_id", window: int = WINDOW) -> DataFrame:
    """The rows of ``docs`` without any benchmark window, with all their columns."""
    found = contaminated_documents(docs, benchmark, id_column, text_column, item_column, window).select(
        F.col("doc_id").alias("hit_id"), F.col("text_key").alias("hit_key"))
    same = docs[id_column].eqNullSafe(found["hit_id"]) & (F.xxhash64(docs[text_column]) == found["hit_key"])
    return docs.join(found, same, "left_anti")
