import random

import corpus_pipeline
import pytest
from tokenizers import Tokenizer

from farebox.llm import packing

WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi", "su", "ta") for b in ("ran", "den", "lit", "mos", "pur") for c in ("a", "el", "ik", "or")]


def prose(seed, n=60):
    """Made-up words in random order: no two seeds give similar texts."""
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture
def corpus(spark, tmp_path):
    """Write the tables of a small corpus and return its folder."""
    def build(documents, labels=(), benchmark=()):
        tables = {"documents": ([(i, text, "en", "a", len(text or "")) for i, text in documents],
                                "doc_id long, text string, lang string, source string, n_chars long"),
                  "labels": (list(labels), "doc_id long, toxic int"),
                  "benchmark": (list(benchmark), "item_id long, text string")}
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)
    return build


def test_each_stage_takes_effect_and_clean_documents_stay(spark, corpus):
    # A made-up insult and a made-up address stand in for real ones.
    toxic = [(i, f"you gromble {prose(i, 8)}") for i in range(60)]
    clean = [(100 + i, prose(100 + i)) for i in range(60)]
    copied, leaked, private = prose(900), prose(901), f"{prose(902)} write to someone@example.org {prose(903)}"
    others = [(200, copied), (201, copied), (202, copied), (210, f"{prose(904)} {leaked} {prose(905)}"), (220, private),
              (230, prose(906, 5000)), (240, None), (241, "")]
    folder = corpus([*toxic, *clean, *others], [(i, int(i < 100)) for i, _ in toxic + clean], [(1, leaked)])
    pieces = corpus_pipeline.run(spark, folder).collect()

    kept = {r.doc_id for r in pieces}
    assert not kept & {i for i, _ in toxic}
    assert {i for i, _ in clean} | {220, 230} <= kept
    assert len(kept & {200, 201, 202}) == 1
    assert 210 not in kept
    assert len(kept & {240, 241}) == 1
    tokenizer = Tokenizer.from_str(packing.read_tokenizer())
    lengths = {i: sum(r.length for r in pieces if r.doc_id == i) for i in kept}
    for i, text in [*clean, (230, prose(906, 5000)), (220, private.replace("someone@example.org", "<email>"))]:
        assert lengths[i] == len(tokenizer.encode(text, add_special_tokens=False).ids) + 1


def test_an_empty_corpus_gives_no_pieces(spark, corpus):
    assert corpus_pipeline.run(spark, corpus([])).count() == 0
