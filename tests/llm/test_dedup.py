import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.llm import simhash, substring_dedup
from farebox.llm.substring_dedup import SuffixAutomaton


def brute_repeats(texts, window):
    """Removed word positions of each text by comparing all windows as lists."""
    first = {}
    for doc_id in sorted(texts):
        words = texts[doc_id].split()
        for at in range(len(words) - window + 1):
            first.setdefault(tuple(words[at:at + window]), doc_id)
    found = {}
    for doc_id, text in texts.items():
        words = text.split()
        found[doc_id] = {i for at in range(len(words) - window + 1)
                         if first[tuple(words[at:at + window])] < doc_id for i in range(at, at + window)}
    return found


def test_repeats_match_brute_force(docs):
    draw = random.Random(5)
    pool = ["".join(draw.choices("abcdef", k=3)) for _ in range(400)]
    passages = [draw.choices(pool, k=n) for n in (55, 70, 49, 120)]
    texts = {}
    for doc_id in range(40):
        parts = [draw.choices(pool, k=draw.randint(0, 60))]
        for passage in draw.sample(passages, draw.randint(0, 3)):
            parts += [passage, draw.choices(pool, k=draw.randint(0, 20))]
        texts[doc_id] = " ".join(w for part in parts for w in part)
    texts[40] = texts[3]
    texts[41] = "same " * 300
    texts[42] = "same " * 120
    expected = brute_repeats(texts, 50)
    assert sum(map(bool, expected.values())) > 10
    got = substring_dedup.remove_repeats(docs(*texts.items())).collect()
    assert len(got) == len(texts)
    for row in got:
        words = texts[row.doc_id].split()
        kept = " ".join(w for i, w in enumerate(words) if i not in expected[row.doc_id])
        assert (row.n_words, row.n_removed) == (len(words), len(expected[row.doc_id]))
        assert row.kept_key == hashlib.sha256(kept.encode()).hexdigest()


def test_texts_that_share_an_id_are_told_apart(docs):
    words = [f"w{i}" for i in range(200)]
    rows = [(1, " ".join(words)), (1, "short"), (1, None), (2, " ".join(words[100:170])), (2, " ".join(words[20:180])), (2, "other")]
    got = sorted((r.doc_id, r.n_words, r.n_removed) for r in substring_dedup.remove_repeats(docs(*rows)).collect())
    assert got == [(1, 0, 0), (1, 1, 0), (1, 200, 0), (2, 1, 0), (2, 70, 70), (2, 160, 160)]


def test_long_references_are_sharded(docs, monkeypatch):
    monkeypatch.setattr(substring_dedup, "SHARD_WORDS", 60)
    words = [f"w{i}" for i in range(300)]
    got = {r.doc_id: r.n_removed for r in substring_dedup.remove_repeats(
        docs((1, " ".join(words)), (2, " ".join(["new", *words[20:260]])))).collect()}
    assert got == {1: 0, 2: 240}


@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=30), st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=30),
       st.integers(1, 6))
@settings(max_examples=200, deadline=None)
def test_automaton_spans(reference, text, least):
    runs = {tuple(reference[i:i + least]) for i in range(len(reference) - least + 1)}
    expected = {i for at in range(len(text) - least + 1) if tuple(text[at:at + least]) in runs for i in range(at, at + least)}
    spans = SuffixAutomaton(reference).spans(text, least)
    assert {i for a, b in spans for i in range(a, b)} == expected


def test_repeats_of_odd_rows(docs, odd_rows):
    got = substring_dedup.remove_repeats(docs(*odd_rows))
    assert got.count() == len(odd_rows)
    assert got.where("n_removed > 0").count() == 0
    assert substring_dedup.remove_repeats(docs()).count() == 0


def test_fingerprint_counts_majority_bits():
    assert simhash.fingerprint(b"") == 0
    assert simhash.fingerprint(b"A b") == simhash.fingerprint(b"a\n b ")
    one, two = (simhash.fingerprint(t) for t in (b"a b c", b"b c d"))
    assert simhash.fingerprint(b"a b c d") == one & two


def test_near_links_find_every_pair(spark, monkeypatch):
    """All pairs within two bits are connected, also when a group is split into chunks."""
    monkeypatch.setattr(simhash, "CHUNK", 16)
    draw = random.Random(3)
    centre = draw.getrandbits(64)
    values = list({centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for _ in range(150)}
                  | {draw.getrandbits(64) for _ in range(50)})
    label = list(range(len(values)))
    for _ in values:
        for i, x in enumerate(values):
            for j, y in enumerate(values):
                if (x ^ y).bit_count() <= 2:
                    label[i] = min(label[i], label[j])
    rows = [(v - (1 << 64) if v >> 63 else v, i) for i, v in enumerate(values)]
    links = simhash.near_links(spark.createDataFrame(rows, "fingerprint long, node long"), 2)
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert [found.get(i, i) for i in range(len(values))] == label


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (5, 5)], "a long, b long")
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_a_text_goes_only_if_another_of_its_group_stays(docs):
    rows = [(1, "the first text of all"), (1, "quite another text here"), (2, "a third text stands alone"), (1, "The First text of all"),
            (3, "quite another text here"), (2, "a third text stands alone"), (4, "A third text stands alone")]
    kept = sorted((r.doc_id, r.text.lower()) for r in simhash.keep_one_of_each(docs(*rows)).collect())
    assert kept == [(1, "quite another text here"), (1, "the first text of all"), (2, "a third text stands alone")]


def test_near_duplicates_of_odd_rows(docs, odd_rows):
    got = simhash.near_duplicates(docs(*odd_rows)).collect()
    assert len(got) == len(odd_rows)
    assert {r.component_id for r in got if r.doc_id in (1, 2, 3)} == {1}
    assert [r.component_id for r in got if r.doc_id is None] == [4]
    kept = simhash.keep_one_of_each(docs(*odd_rows))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 4, 5, 6]
    assert simhash.near_duplicates(docs()).count() == 0
