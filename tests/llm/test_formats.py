import os
import random
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farebox.llm import html_template, packing, preferences, sharding


def page(body, head="<title>t</title><style>p{}</style><script>var x='</p><p>no</p>';</script>"):
    return f"<!DOCTYPE html><html><head>{head}</head><body>{body}</body></html>"


def test_blocks_of_an_article():
    html = page("""<nav><ul><li><a href="/a">menu</a></ul></nav><!-- <p>hidden</p> --><div class="site-ad x">buy</div>
        <article><h1>Tom &amp; Jerry</h1><p><b>One\n two</b>&nbsp;three<br>four<p>Five<i>six</i><form>mail</form>
        <section id=comments><p>first!</section><p>last</article><footer>foot""")
    assert html_template.main_text(html, frozenset()) == "Tom & Jerry\nOne two three four\nFivesix\nlast"


def test_furniture_inside_an_article():
    for part in ('<div class="comment-list"><p>first!</p></div>', '<div class="site-ad">buy</div>', '<p id="cookie-notice">we use cookies</p>',
                 '<p>One two<span class="advert">buy <span>now</span></span></p>', '<p>One<button><div>Click</div></button> two</p>'):
        text = "" if "One" in part else "<p>One two</p>"
        html = page(f"<article><p>The long story of the day</p>{text}{part}<p>three</p></article>")
        assert html_template.main_text(html, frozenset()) == "The long story of the day\nOne two\nthree", part
    assert html_template.main_text("<article><p>a <button>b</p><p>c</p></article>", frozenset()) == "a\nc"


def test_deeply_nested_labels():
    deep = "<div class='x'>" * 3000 + "story" + "</div>" * 3000
    assert html_template.main_text(page(f"<div class='ad'>buy</div>{deep}"), frozenset()) == "story"
    assert html_template.main_text(page("<div class='ad'>" * 3000 + "buy" + "</div>" * 3000 + "<p>a longer story</p>"), frozenset()) == "a longer story"


def test_pages_that_occur_twice_keep_their_template(spark):
    rows = [(i // 2, f"http://h.example/{i // 2}", page(f"<div><p>Read our daily letter</p></div><div><p>Story {i // 2} of day</p></div>"))
            for i in range(16)]
    got = html_template.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {f"Story {i} of day" for i in range(8)}


def test_labels_of_the_page_do_not_hide_its_text():
    story = "<h1>News</h1><p>The long story of the day</p>"
    for html in (f'<body class="single no-sidebar">{story}', f'<body class="sidebar"><main id="form">{story}</main>',
                 f'<div class="content-with-sidebar">{story}</div><div class="ad">buy</div>',
                 f'<article class="post comments-open comments">{story}<div class="comments">first!</div></article>',
                 f'<div class="widget">{story}<div class="ad">buy</div></div>'):
        assert html_template.main_text(html, frozenset()) == "News\nThe long story of the day", html


def test_template_text_is_removed(spark):
    rows = [(i, f"http://h.example/{i}", page(f"<div><p>Read our daily letter</p></div><div><p>Story {i} of day</p></div>"))
            for i in range(8)]
    rows += [(100, "http://other.example/", page("<p>Read our daily letter</p>")), (101, None, None), (102, "x", ""), (102, "x", "")]
    got = html_template.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    found = {r.page_id: r.text for r in got}
    assert len(got) == len(rows)
    assert found[3] == "Story 3 of day" and found[100] == "Read our daily letter" and found[101] == found[102] == ""


def test_story_outside_the_article_element(spark):
    """Slots hold the main text, also when a short card is the only article element."""
    rows = [(i, f"http://h.example/{i}", page(f"<div><p>Story {i} of the day</p></div><article><p>Read more</p></article>"
                                              "<div><p>All rights reserved</p></div>")) for i in range(8)]
    got = html_template.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"Story {i} of the day" for i in range(8)}
    assert html_template.main_text(rows[0][2], frozenset()).startswith("Story 0 of the day")


def test_copied_articles_are_not_template(spark):
    rows = [(i, f"http://h.example/{i}", page("<article><p>The same long story</p></article>")) for i in range(8)]
    got = html_template.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.text for r in got} == {"The same long story"}


def test_unclosed_markup_ends():
    for html in ("<p>a<script>b", "<p>a<!-- b", "<p>a<b", "<p class='x>a", "<" * 50_000, "<p>" * 20_000 + "a"):
        html_template.main_text(html, frozenset())


def test_preferences_share_their_prompt(spark):
    # Made-up chat turns.
    ask, good, bad = ("user", "2+2?"), ("assistant", "4"), ("assistant", "5")
    rows = [(1, [ask, good], [ask, bad]), (2, [ask, good, ask, good], [ask, good, ask, bad]), (3, [ask, good], [ask, good]),
            (4, [ask], [ask, bad]), (5, None, [ask]), (6, [("user", None)], [("user", None), good])]
    turns = "array<struct<role:string,text:string>>"
    got = {r.id: r for r in preferences.format_preferences(
        spark.createDataFrame(rows, f"id int, chosen {turns}, rejected {turns}")).collect()}
    assert {i: (r.prompt_turns, r.is_preference) for i, r in got.items()} == {
        1: (1, True), 2: (3, True), 3: (2, False), 4: (1, False), 5: (0, False), 6: (1, False)}
    assert got[1].prompt == "<|user|>\n2+2?<|end|>\n"
    assert [tuple(p) for p in got[1].chosen_parts] == [("<|assistant|>\n", False), ("4<|end|>\n", True)]
    assert got[3].chosen_parts == []


def test_conversations_are_ordered(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, None, None)]
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in preferences.conversations(
        spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    assert got == {1: [("user", "a"), ("assistant", "b")], 2: [(None, None)]}


def test_shards_are_contiguous_and_balanced(docs, odd_rows):
    draw = random.Random(1)
    rows = [(i, "é" * draw.randint(0, 300)) for i in range(1000)]
    got = sorted(sharding.balanced_shards(sharding.text_sizes(docs(*rows)), 7).collect(), key=lambda r: r.doc_id)
    assert [r.text_crc32 for r in got] == [zlib.crc32(t.encode()) for _, t in rows]
    by = {s: [r for r in got if r.shard == s] for s in range(7)}
    assert [r.doc_id for s in range(7) for r in by[s]] == list(range(1000))
    assert all([r.slot for r in rows] == list(range(len(rows))) for rows in by.values())
    totals = [sum(r.size for r in rows) for rows in by.values()]
    assert max(totals) - min(totals) <= 2 * 601
    odd = sharding.balanced_shards(sharding.text_sizes(docs(*odd_rows)), 3).collect()
    assert len(odd) == len(odd_rows) and len({(r.shard, r.slot) for r in odd}) == len(odd_rows)
    assert sharding.balanced_shards(sharding.text_sizes(docs()), 3).count() == 0


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30), max_size=12))
@settings(max_examples=150, deadline=None)
def test_fillings_hold_every_piece(histogram):
    plan = packing.plan_fillings(histogram, 40)
    used = {}
    for filling in plan:
        assert sum(filling.lengths) <= 40 and filling.times > 0
        for length in filling.lengths:
            used[length] = used.get(length, 0) + filling.times
    assert used == histogram


def test_completion_beats_best_fit():
    """Best fit takes 6 into the room of 7 left by 13; 4 and 3 fill it."""
    assert sum(f.times for f in packing.plan_fillings({13: 1, 6: 1, 4: 1, 3: 1, 14: 1}, 20)) == 2


def test_completion_looks_at_all_lengths():
    """Many lengths lie between those that fill a sequence and the longest that fit."""
    lengths = {1200: 8, 424: 16, **{n: 2 for n in range(840, 848)}, **{n: 1 for n in range(354, 370, 2)}}
    plan = packing.plan_fillings(lengths)
    assert sum(f.times for f in plan) == 16 and {sum(f.lengths) for f in plan} == {2048}


def fewest_sequences(lengths, capacity):
    """Exact minimum over all subsets: the sequences closed, and the room taken in the last one."""
    best = {0: (0, capacity)}
    for taken in range(1, 1 << len(lengths)):
        options = []
        for i, size in enumerate(lengths):
            if taken >> i & 1:
                n, used = best[taken & ~(1 << i)]
                options.append((n, used + size) if used + size <= capacity else (n + 1, size))
        best[taken] = min(options)
    return best[(1 << len(lengths)) - 1][0]


def test_small_packings_need_the_fewest_sequences():
    draw = random.Random(7)
    cases = [([7, 9, 9, 10, 12, 13, 13, 14], 30)]
    for _ in range(400):
        capacity = draw.randint(10, 40)
        cases.append(([draw.randint(1, capacity) if draw.random() < 0.3 else draw.randint(1, capacity // 2)
                       for _ in range(draw.randint(1, 9))], capacity))
    for lengths, capacity in cases:
        plan = packing.plan_fillings(Counter(lengths), capacity)
        assert sum(f.times for f in plan) == fewest_sequences(lengths, capacity), (lengths, capacity)
        assert sum((Counter(f.lengths) for f in plan for _ in range(f.times)), Counter()) == Counter(lengths)
        assert all(sum(f.lengths) <= capacity for f in plan)


def test_packed_tokens_are_those_of_the_tokenizer(docs, odd_rows):
    file = packing.read_tokenizer()
    rows = [*odd_rows, (50, "It's  A test\n\n" * 900), (51, "don't <|endoftext|> é ''ve 12,5")]
    got = packing.pack(docs(*rows), file, capacity=256).collect()
    tokenizer = Tokenizer.from_str(file)
    for doc_id in (1, 5, 6, 50, 51):
        text = dict((r[0], r[1]) for r in rows)[doc_id] or ""
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        pieces = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in got if r.doc_id == doc_id)
        assert pieces == [(i, at, len(ids[at:at + 256]), zlib.crc32(ids[at:at + 256].tobytes()))
                          for i, at in enumerate(range(0, len(ids), 256))]
    sequences = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 256
    assert len(sequences) <= -(-sum(sequences.values()) // 256) + 1
    assert packing.pack(docs(), file).count() == 0
    assert os.environ["TOKENIZER_DIR"]
