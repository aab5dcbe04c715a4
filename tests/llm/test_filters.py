import random

from farebox.llm import decontaminate, disclosure, host_rules, toxicity
from farebox.llm.toxicity import FuzzyTrie


def test_measures():
    got = host_rules.measure_text("a b\nx #1\na b\n\n\nx #1\né <$>".encode(), host_rules.WordHashes())
    assert got == (10, 14, 5, 2, 0)
    repeated = "p q r s t u p q r s t".encode()
    assert host_rules.measure_text(repeated, host_rules.WordHashes())[-1] == 10


def test_host_verdict_reaches_its_documents(docs):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, good, "fine") for i in range(40)] + [(100 + i, "too short", "bad") for i in range(40)] + [(200, good, "bad")]
    rows += [(300, good, "new"), (301, "short", "new"), (400, good, None)]
    got = {r.doc_id: r for r in host_rules.apply_host_rules(docs(*rows)).collect()}
    assert all(got[i].kept for i in range(40))
    assert not got[200].base_failed and not got[200].kept
    assert got[300].kept and not got[301].kept and got[400].kept


def test_host_rules_of_odd_rows(docs, odd_rows):
    got = host_rules.apply_host_rules(docs(*odd_rows)).collect()
    assert len(got) == len(odd_rows) and not any(r.kept for r in got)
    assert host_rules.apply_host_rules(docs()).count() == 0


def test_contamination_is_found_word_by_word(docs, spark):
    item = " ".join(f"q{i}" for i in range(14))
    bench = spark.createDataFrame([(1, item), (10, item.upper()), (2, "short item"), (3, "..."), (None, item), (4, None)],
                                  "item_id long, text string")
    rows = [(1, f"before, {item.replace(' ', ' - ')}; after"), (2, item[:-4]), (3, "q0 q1 q2"), (4, "a SHORT, item a short item"),
            (5, None)]
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.find_contamination(docs(*rows), bench).collect()}
    assert got == {1: (16, 14, ["1", "10"]), 2: (13, 13, ["1", "10"]), 3: (3, 0, []), 4: (6, 4, ["2"]), 5: (0, 0, [])}
    nameless = spark.createDataFrame([(None, item), (None, "short item")], "item_id long, text string")
    got = {r.doc_id: (r.n_hit, r["items"]) for r in decontaminate.find_contamination(docs(*rows), nameless).collect()}
    assert got == {1: (14, []), 2: (13, []), 3: (0, []), 4: (4, []), 5: (0, [])}
    kept = decontaminate.without_contaminated(docs(*rows), bench)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 5] and kept.columns == ["doc_id", "text", "source"]


def test_contamination_of_odd_rows(docs, odd_rows, spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_contamination(docs(*odd_rows), none).where("n_hit = 0").count() == len(odd_rows)
    assert decontaminate.without_contaminated(docs(*odd_rows), none).count() == len(odd_rows)


def spans(row):
    return [(s["kind"], s["start"], s["end"]) for s in row["spans"]]


def test_entities(docs):
    # All of these numbers and addresses are made up for the test.
    text = "é a.b@x-y.example.org_c@d.e, 1.2.3.4.5.6.7.256, 4111 1111-1111 1111 +1 (555) 555-0100."
    got = disclosure.find_disclosures(docs((1, text), (2, "no 999.1.1.1 4111111111111112 +12"))).collect()
    found = {r.doc_id: [(k, text[a:b]) for k, a, b in spans(r)] for r in got}
    assert found[1] == [("email", "a.b@x-y.example.org"), ("email", "_c@d.e"), ("ip", "1.2.3.4"),
                        ("card", "4111 1111-1111 1111"), ("phone", "+1 (555) 555-0100")]
    assert found[2] == []


def test_long_lists_of_entities(docs):
    # Made-up addresses; the time must not grow with the square of their number.
    addresses = [f"{i % 250}.{i // 250}.1.2" for i in range(12_000)]
    text = "é " + " ".join(addresses)
    found = disclosure.find_disclosures(docs((1, text))).first()
    assert [text[s["start"]:s["end"]] for s in found.spans] == addresses


def test_terms_that_reveal_an_entity_are_removed(docs):
    # Made-up names and addresses.
    rows = [(i, f"story {'abcdefgh'[i]} tells that Zorblax wrote jx{9}@mail.example.com from place {'stuvwxyz'[i]}") for i in range(5)]
    rows += [(100 + i, f"that story tells of a place from which someone wrote {i}") for i in range(200)]
    clean = {r.doc_id: r.text for r in disclosure.sanitise(docs(*rows)).collect()}
    assert clean[0] == "story a tells that <term> wrote <email> from place s"
    assert clean[100] == rows[5][1]


def test_revealing_terms_are_removed_far_from_the_entity(docs):
    # Made-up letters, with the name in the first line and the address in the last.
    draw = random.Random(2)
    common = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(60)]

    def body():
        return " ".join(draw.choices(common, k=40))
    rows = [(i, f"Zorblax {body()} jx9@mail.example.com") for i in range(6)]
    rows += [(6, f"Zorblax and Zorblax {body()} Zorblax jx9@mail.example.com")] + [(100 + i, body()) for i in range(200)]
    clean = {r.doc_id: r.text for r in disclosure.sanitise(docs(*rows)).collect()}
    assert clean == {i: text.replace("Zorblax", "<term>").replace("jx9@mail.example.com", "<email>") for i, text in rows}


def test_copies_reveal_nothing(docs):
    # A made-up address in a text that is copied many times.
    rows = [(i, "the copied text of Zorblax with zz@mail.example.com inside") for i in range(20)]
    assert all([k for k, *_ in spans(r)] == ["email"] for r in disclosure.find_disclosures(docs(*rows)).collect())


def test_disclosures_of_odd_rows(docs, odd_rows):
    rows = [*odd_rows, (7, "9" * 100_000), (8, "a" * 100_000 + "@")]
    assert disclosure.find_disclosures(docs(*rows)).where("size(spans) = 0").count() == len(rows)
    assert disclosure.sanitise(docs(*rows)).exceptAll(docs(*rows)).count() == 0
    assert disclosure.find_disclosures(docs()).count() == 0


def test_fuzzy_trie():
    trie = FuzzyTrie(frozenset(["gromble", "fip"]), frozenset(["snar"]))
    for word in ("gromble",):
        assert trie.find(word) == "exact"
    for word in ("grmble", "grombble", "gronble", "rromble", "grombles"):
        assert trie.find(word) == "misspelled", word
    assert trie.find("snarxyz") == "stem" and trie.find("fip") == "exact"
    assert [trie.find(w) for w in ("fap", "grmbl", "snor", "", "gro")] == [""] * 5


def test_digits_and_symbols_stand_for_letters():
    # A made-up insult stands in for real ones.
    trie = FuzzyTrie(frozenset(["gromble"]), frozenset())
    for text in ("a gr0mble!", "a gr*mble", "a gr_mble", "a gro-mble", "well,gr@mble", "a.b.gr0mble.c", "gr0mble/gr0"):
        assert toxicity.text_signals(text, trie, {}) == (0, 1, 0, 0), text
    assert toxicity.text_signals("you,gromble-gromble", trie, {}) == (2, 0, 0, 0)
    assert toxicity.text_signals("he/said: gr0mble", trie, {}) == (0, 0, 0, 1)
    assert toxicity.text_signals("gr**mble gr mble don't", trie, {}) == (0, 0, 0, 0)


def test_toxicity_learns_terms_and_forgives_quotes(docs, spark):
    # Made-up insults stand in for real ones.
    rows = [(i, f"you gromble {'abcdefghij'[i % 10]} go away {'klmnopqrst'[i // 10]}") for i in range(60)]
    rows += [(100 + i, f"a friendly text {'abcdefghij'[i % 10]} on things {'klmnopqrst'[i // 10]}") for i in range(60)]
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in rows] + [(7777, 1), (None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs(*rows), labels)
    assert "gromble" in model.words
    tests = [(1, "what a gromble he is"), (2, "what a grombble he is"), (3, 'she said "gromble" is a word'), (4, None), (5, "fine")]
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(docs(*tests), model).collect()}
    assert score[1] > 0.5 and score[1] > score[2] > score[3] >= score[5] == score[4]
    assert sorted(r.doc_id for r in toxicity.without_toxic(docs(*tests), model).collect())[-3:] == [3, 4, 5]


def test_conflicting_labels_are_settled(docs, spark):
    # A made-up insult stands in for real ones; each text also occurs with the other label.
    rows = [(i, f"you gromble {i % 40}") for i in range(80)] + [(100 + i, f"a friendly text {i}") for i in range(40)]
    for order in (1, -1):
        labels = spark.createDataFrame([(i, int(i < 40)) for i, _ in rows][::order], "doc_id long, toxic int")
        assert "gromble" in toxicity.fit_toxicity(docs(*rows[::order]), labels).words


def test_toxicity_of_odd_rows(docs, odd_rows, spark):
    model = toxicity.fit_toxicity(docs(*odd_rows), spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs(*odd_rows), model).where("score < 0.5").count() == len(odd_rows)
    assert toxicity.without_toxic(docs(*odd_rows), model).count() == len(odd_rows)
