import hashlib
import os
import random
from collections import Counter
from functools import reduce

import numpy as np
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farebox.llm import token_alignment as ta
from farebox.llm.common import byte_of_letter


def brute_tokens(text):
    """(id, first byte, last byte) of both tokenizers over the whole text, or None."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = byte_of_letter()
    encoded = first.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(letters[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    found = []
    for tokens in (a, b):
        if b"".join(t for _, t in tokens) != (" " + text).encode():
            return None
        at, placed = 0, []
        for i, token in tokens:
            placed.append((i, at, at + len(token)))
            at += len(token)
        found.append(placed)
    return found


def brute(rows):
    links, results = {}, {}
    for number, (doc_id, text) in enumerate(rows):
        found = brute_tokens(text) if text else None
        if not found:
            results[number] = (doc_id, 0, 0, 0, 0, "")
            continue
        a, b = found
        links[number] = [(x[0], y[0]) for x in a for y in b if max(x[1], y[1]) < min(x[2], y[2])]
        groups, rest_a, rest_b = [], list(a), list(b)
        for end in sorted({x[2] for x in a} & {y[2] for y in b}):
            groups.append(",".join(str(x[0]) for x in rest_a if x[2] <= end) + "|" + ",".join(str(y[0]) for y in rest_b if y[2] <= end))
            rest_a, rest_b = [x for x in rest_a if x[2] > end], [y for y in rest_b if y[2] > end]
        results[number] = (doc_id, len(a), len(b), len(groups), len(links[number]),
                           hashlib.sha256(";".join(groups).encode()).hexdigest())
    count = Counter(pair for pairs in links.values() for pair in set(pairs))
    most = Counter()
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    return sorted((*map(str, r), sum(count[p] == most[p[0]] for p in links.get(i, [])), sum(count[p] for p in links.get(i, [])))
                  for i, r in results.items())


def collected(df):
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    return sorted((*(str(r[c]) for c in columns), r.n_best, r.count_sum) for r in df.collect())


def test_alignment_matches_brute_force(docs, odd_rows):
    draw = random.Random(4)
    pieces = ["hello", "Tokenizer's", "größer", "x9", "10,000", "\n", "  ", "\t", "don't", "<s>", "<|endoftext|>", "日本語", "　",
              "a▁b", "!?", "\x00", "\xa0", "🙂", "naïve", ".", "\r\n", " "]
    rows = [(i, draw.choice(["", " "]).join(draw.choices(pieces, k=draw.randint(1, 30)))) for i in range(80)]
    rows += [row[:2] for row in odd_rows if len(row[1] or "") < 1000] + [(500, rows[0][1]), (501, "plain " * 40)]
    got = ta.align_tokens(docs(*rows), ta.read_tokenizers())
    assert collected(got) == brute(rows)


def test_long_documents_are_cut_and_joined(docs):
    draw = random.Random(6)
    words = ["alpha", "beta,", "größer", "日本語日本語日本語", "x" * 150, "12345", "isn't", "\n\n", "end."]
    rows = [(i, " ".join(draw.choices(words, k=120))) for i in range(6)] + [(7, "y" * 3000), (8, "a▁ b" * 300), (9, "short text")]
    got = ta.align_tokens(docs(*rows, rows[0]), ta.read_tokenizers(), chunk_bytes=100)
    assert collected(got) == brute([*rows, rows[0]])


def test_alignment_of_an_empty_table(docs):
    assert ta.align_tokens(docs(), ta.read_tokenizers()).count() == 0


@given(st.lists(st.integers(1, 4), min_size=1, max_size=25), st.lists(st.integers(1, 4), min_size=1, max_size=25),
       st.lists(st.integers(0, 60), max_size=6), st.randoms(use_true_random=False))
@settings(max_examples=200, deadline=None)
def test_joining_is_associative(lengths_a, lengths_b, cuts, draw):
    """Any cuts and any order of joining give the groups of the whole text."""
    gap = sum(lengths_a) - sum(lengths_b)
    lengths_a, lengths_b = lengths_a + [-gap] * (gap < 0), lengths_b + [gap] * (gap > 0)
    a, b = (ta.Tokens(np.arange(len(x)) + 10, np.cumsum(x)) for x in (lengths_a, lengths_b))
    edges = [0, *sorted(cuts), sum(lengths_a) + 61]
    parts = []
    for first, last in zip(edges, edges[1:]):
        owned = []
        for tokens, lengths in ((a, lengths_a), (b, lengths_b)):
            begins = tokens.ends - lengths
            here = (begins >= first) & (begins < last)
            owned.append(ta.Tokens(tokens.ids[here], tokens.ends[here]))
        parts.append(ta.fragment(*owned))
    expected = ta.close(a, b)
    for _ in range(3):
        some = list(parts)
        while len(some) > 1:
            at = draw.randrange(len(some) - 1)
            some[at:at + 2] = [ta.join(some[at], some[at + 1])]
        got = ta.whole(reduce(ta.join, some, ta.EMPTY))
        assert got.groups == expected.groups and got.pairs.tolist() == expected.pairs.tolist()
