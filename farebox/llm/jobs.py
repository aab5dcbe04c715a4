"""Jobs over the document tables: each applies one operator to a whole table.

``root`` is the folder with the tables (``<root>/<table>.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import decontaminate, disclosure, host_rules, html_template, packing, ranked_search, secret_scan
from farebox.llm import sharding, simhash, substring_dedup, token_alignment, toxicity
from farebox.sources.tables import read_table

SHARDS = 8
# Labelled documents whose hashed id leaves this remainder are held out from the fit.
FOLDS = 5


def page_main_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    texts = html_template.extract_main_text(read_table(spark, root, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_host_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document, with the verdicts of the base rule and of its source."""
    return host_rules.apply_host_rules(read_table(spark, root, "documents"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that an earlier document already has in a long passage."""
    found = substring_dedup.remove_repeats(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.col("kept_key").alias("kept_sha256"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = decontaminate.find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Contiguous shards of near equal bytes over all documents."""
    placed = sharding.balanced_shards(sharding.text_sizes(read_table(spark, root, "documents")), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_disclosures(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts, and a digest of the places."""
    found = disclosure.find_disclosures(read_table(spark, root, "documents"))
    places = F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    base = F.transform(F.filter("spans", lambda s: s["kind"] != "term"), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in disclosure.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
                        F.array_join(places, ",").alias("spans"))


def held_out(doc_id) -> F.Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Model fitted on the labelled documents that are not held out."""
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return toxicity.fit_toxicity(documents, known)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document; labels are used for the fit only."""
    documents = read_table(spark, root, "documents")
    scored = toxicity.score_toxicity(documents, toxicity_model(documents, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, and the places of all."""
    found = secret_scan.find_secrets(read_table(spark, root, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex")]
    known = secret_scan.span_list(F.filter("spans", lambda s: s["kind"] != "random"))
    return found.select("doc_id", *counts, F.sha2(known, 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("spans")).alias("spans"))


def benchmark_rankings(spark: SparkSession, root: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_token_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers go together in every document."""
    return token_alignment.align_tokens(read_table(spark, root, "documents"), token_alignment.read_tokenizers(tokenizer_dir))


def document_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every token piece of every document in packed training sequences."""
    return packing.pack(read_table(spark, root, "documents"), packing.read_tokenizer(tokenizer_dir))
