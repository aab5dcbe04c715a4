"""Host-level quality rules: a document is kept when it passes and its host passes.

Rule failures are counted per host, the failure rates are shrunk with a beta
prior fitted to all hosts, and each host's verdict is joined back to its
documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import WordHashes, as_bytes, covered_words, run_hashes, stored

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
# A host is rejected when more than this share of its documents is expected to fail.
MAX_HOST_FAILURE_RATE = 0.5

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _duplicate_lines(text: bytes) -> int:
    seen: set[bytes] = set()
    repeats = 0
    for line in text.split(b"\n"):
        if line in seen:
            repeats += 1
        elif line.strip():
            seen.add(line)
    return repeats


def _repeated_words(hashes: np.ndarray) -> int:
    n = len(hashes)
    if n <= REPEAT_WINDOW:
        return 0
    starts = np.arange(n - REPEAT_WINDOW + 1)
    windows = run_hashes(hashes, starts, starts + REPEAT_WINDOW)
    order = np.argsort(windows)
    same = np.flatnonzero(np.diff(windows[order]) == 0)
    if not len(same):
        return 0
    repeated = np.unique(np.concatenate([order[same], order[same + 1]]))
    return int(covered_words(repeated, REPEAT_WINDOW, n).sum())


def measure_text(text: bytes, hashes: WordHashes) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, duplicate lines and repeated words of one text."""
    words = text.split()
    joined = b"".join(words)
    return (len(words), len(joined.decode("utf-8", "replace")), len(joined) - len(joined.translate(None, SYMBOLS)),
            _duplicate_lines(text), _repeated_words(hashes.of(words)))


def text_measures(docs: DataFrame, id_column: str = "doc_id", host_column: str = "source",
                  text_column: str = "text") -> DataFrame:
    """One light row per document: ``doc_id``, ``host`` and the measures its rules need.

    A NULL or empty text has no words, so every measure is 0.
    """
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(host_column).cast("string").alias("host"),
                         F.col(text_column).alias("text"))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = [measure_text(text, hashes) for text in as_bytes(batch.column(2))]
            columns = [pa.array(values, pa.int64()) for values in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns],
                                             ["doc_id", "host", *(c.split()[0] for c in MEASURES.split(", "))])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(measured, f"doc_id {kind}, host string, {MEASURES}")


def with_base_rule(measures: DataFrame) -> DataFrame:
    """Add ``base_failed``: too few words, or too many words in repeated windows."""
    return measures.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                               | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Parameters (a, b) of the beta distribution that the hosts' failure rates suggest.

    ``hosts`` has ``n`` documents and ``failed`` ones per host.  The moments
    are weighted by documents; without any spread the prior counts as one
    document at the mean rate.
    """
    rate = F.col("failed") / F.col("n")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count("*").alias("hosts"),
                      F.sum(F.col("n") * rate * rate).alias("squares")).first()
    if not total.n:
        return 0.5, 0.5
    mean = total.failed / total.n
    spread = total.squares / total.n - mean * mean
    # What chance alone adds to the spread of rates with this many documents a host.
    spread -= mean * (1 - mean) * total.hosts / total.n
    strength = mean * (1 - mean) / spread - 1 if spread > 1e-9 else 1000.0
    strength = min(max(strength, 1.0), 1000.0)
    return max(mean * strength, 1e-6), max((1 - mean) * strength, 1e-6)


def judge_hosts(rated: DataFrame, max_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Per host: documents, failures, the shrunken failure rate and whether the host passes.

    A host with few documents stays near the rate of all hosts, so one bad
    page does not condemn it.  A NULL host is a host of its own.
    """
    hosts = rated.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    a, b = beta_prior(hosts)
    rate = (F.col("failed") + F.lit(a)) / (F.col("n") + F.lit(a + b))
    return hosts.select("host", F.col("n").alias("host_documents"), F.col("failed").alias("host_failures"),
                        rate.alias("host_failure_rate"), (rate <= max_failure_rate).alias("host_passes"))


def apply_host_rules(docs: DataFrame, id_column: str = "doc_id", host_column: str = "source",
                     text_column: str = "text", max_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Measures, base rule, host verdict and ``kept`` for every document.

    ``kept`` is false when the base rule fails or the host is rejected.  Every
    input row gives one output row, repeated rows and NULL ids included; an
    empty table gives an empty result.  Other columns of ``docs`` are not read.
    """
    rated = stored(with_base_rule(text_measures(docs, id_column, host_column, text_column)), "text-measures")
    hosts = judge_hosts(rated, max_failure_rate).withColumnRenamed("host", "judged_host")
    judged = rated.join(hosts, F.col("host").eqNullSafe(F.col("judged_host")), "left").drop("judged_host")
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("host_passes"))
