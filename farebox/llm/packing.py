"""Best-fit packing of token sequences by bin completion.

Only the number of pieces of each length matters for a packing, so the plan is
made on a histogram with one entry for each length up to the capacity.  Two
quick plans fill each bin around the longest piece left.  When the better one
needs more bins than the pieces' total length asks for, branch and bound packs
its least full bins anew: it tries the undominated fillings around the longest
piece, and gives up a branch once its waste exceeds what a better plan may
waste.  The pieces then take their places by their rank among the pieces of
equal length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.common import as_bytes, byte_of_letter, stored

CAPACITY = 2048
# Pieces that branch and bound packs anew, and the choices of a piece for a filling that it looks at, at most.
SEARCH_PIECES = 64
SEARCH_STEPS = 200_000
END_OF_DOCUMENT = 0
PIECES = "piece int, start long, length long, ids_crc32 long, part long, rank_in_part long"


@dataclass(frozen=True)
class Filling:
    """``times`` equal sequences, each holding pieces of the given ``lengths``."""

    lengths: tuple[int, ...]
    times: int


def _completion(room: int, sizes: list[int], counts: Counter) -> tuple[int, ...]:
    """Lengths of pieces that leave the least waste in ``room``.

    ``sizes`` are the lengths left, ascending.  Bit n of a number in ``sums``
    tells whether pieces up to some length can add up to n, so the least waste
    is known before any piece is taken.  Of the sets that reach it, the one
    with the longest pieces is taken: no piece or group of pieces in it could
    give way to a longer piece (the set is undominated).
    """
    sums, fits = [1], (1 << room + 1) - 1
    for size in sizes:
        if size > room:
            break
        reached, left, step = sums[-1], min(counts[size], room // size), 1
        while left:
            step = min(step, left)
            reached |= reached << size * step & fits
            left -= step
            step *= 2
        sums.append(reached)
    total, chosen = sums[-1].bit_length() - 1, []
    for at in range(len(sums) - 1, 0, -1):
        size, left = sizes[at - 1], counts[sizes[at - 1]]
        # As many pieces of this length as leave a sum that the shorter ones reach.
        times = next(n for n in range(min(left, total // size), -1, -1) if sums[at - 1] >> total - n * size & 1)
        chosen += [size] * times
        total -= size * times
    return tuple(chosen)


def _best_fit(room: int, sizes: list[int], counts: Counter) -> tuple[int, ...]:
    """Lengths of pieces for ``room``, each the longest that still fits."""
    chosen: list[int] = []
    for size in reversed(sizes):
        times = min(counts[size], room // size)
        chosen += [size] * times
        room -= size * times
    return tuple(chosen)


def _fill(counts: Counter, capacity: int, complete: Callable[[int, list[int], Counter], tuple[int, ...]]) -> list[Filling]:
    sizes, plan = sorted(counts), []
    while sizes:
        longest = sizes[-1]
        counts[longest] -= 1
        lengths = (longest, *complete(capacity - longest, sizes, counts))
        counts[longest] += 1
        needed = Counter(lengths)
        times = min(counts[size] // n for size, n in needed.items())
        for size, n in needed.items():
            counts[size] -= n * times
        sizes = [size for size in sizes if counts[size]]
        plan.append(Filling(lengths, times))
    return plan


class BinSearch:
    """Branch and bound for a packing of ``sizes`` into fewer than ``bins`` bins.

    ``best`` is the packing with the fewest bins found within ``steps``; None
    if there is none.
    """

    def __init__(self, sizes: list[int], capacity: int, bins: int, steps: int = SEARCH_STEPS):
        self.capacity, self.bins, self.steps = capacity, bins, steps
        self.total = sum(sizes)
        self.best: list[tuple[int, ...]] | None = None
        self.least_waste: dict[tuple[int, ...], int] = {}
        self._search(tuple(sorted(sizes, reverse=True)), 0, [])

    def _fillings(self, room: int, sizes: tuple[int, ...], waste: int) -> list[tuple[int, tuple[int, ...]]]:
        """Undominated fillings that leave at most ``waste`` of ``room``, with what they leave, the fullest first.

        A filling is dominated when a piece outside it fits in the place of
        one or two of its pieces and is longer, or as long as the two
        together: whatever can follow it can also follow the other filling.
        """
        after = [*accumulate(reversed(sizes), initial=0)][::-1]
        found: set[tuple[int, ...]] = set()

        def extend(at: int, left: int, chosen: tuple[int, ...]) -> None:
            self.steps -= 1
            while at < len(sizes) and sizes[at] > left:
                at += 1
            if self.steps < 0 or left - after[at] > waste:
                return
            if at == len(sizes):
                found.add(chosen)
                return
            extend(at + 1, left - sizes[at], (*chosen, sizes[at]))
            other = at
            while other < len(sizes) and sizes[other] == sizes[at]:
                other += 1
            extend(other, left, chosen)

        extend(0, room, ())
        result = []
        for chosen in found:
            left, outside = room - sum(chosen), Counter(sizes) - Counter(chosen)
            pairs = {a + b for i, a in enumerate(chosen) for b in chosen[i + 1:]}
            if not (any(place < size <= place + left for size in outside for place in {0, *chosen})
                    or any(place <= size <= place + left for size in outside for place in pairs)):
                result.append((left, chosen))
        return sorted(result)

    def _allowed(self) -> int:
        """Waste of a packing that needs one bin fewer than the best one."""
        return ((self.bins if self.best is None else len(self.best)) - 1) * self.capacity - self.total

    def _search(self, left: tuple[int, ...], waste: int, done: list[tuple[int, ...]]) -> None:
        if not left:
            self.best = done
            return
        if self.least_waste.get(left, waste + 1) <= waste:
            return
        self.least_waste[left] = waste
        for gap, chosen in self._fillings(self.capacity - left[0], left[1:], self._allowed() - waste):
            if waste + gap > self._allowed():
                return
            filling = (left[0], *chosen)
            rest = Counter(left) - Counter(filling)
            self._search(tuple(sorted(rest.elements(), reverse=True)), waste + gap, [*done, filling])


def _repack(plan: list[Filling], capacity: int, fewest: int) -> list[Filling]:
    """``plan`` with its least full sequences packed anew, if that saves any."""
    plan = sorted(plan, key=lambda filling: sum(filling.lengths))
    while sum(filling.times for filling in plan) > fewest:
        taken, kept, room = [], [], SEARCH_PIECES
        for filling in plan:
            times = min(filling.times, room // len(filling.lengths))
            room -= times * len(filling.lengths)
            taken += [filling.lengths] * times
            kept.append(Filling(filling.lengths, filling.times - times))
        better = BinSearch([size for lengths in taken for size in lengths], capacity, len(taken)).best
        if better is None:
            break
        plan = [filling for filling in kept if filling.times] + [Filling(lengths, n) for lengths, n in Counter(better).items()]
        plan.sort(key=lambda filling: sum(filling.lengths))
    return plan


def plan_fillings(histogram: dict[int, int], capacity: int = CAPACITY) -> list[Filling]:
    """Fillings that together hold every piece counted in ``histogram`` (length to count)."""
    counts = Counter({size: n for size, n in histogram.items() if n > 0})
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"lengths must lie between 1 and {capacity}")
    # Filling each sequence as far as possible can use up short pieces that later ones need; best fit spares them.
    plans = [_fill(counts.copy(), capacity, complete) for complete in (_completion, _best_fit)]
    return _repack(min(plans, key=lambda plan: sum(filling.times for filling in plan)), capacity,
                   -(-sum(size * n for size, n in counts.items()) // capacity))


class LowerCaseWords:
    """Token ids of words of Latin letters in lower case, all in one call.

    In the vocabulary a word's last letter carries an end mark.  Here the mark
    is a byte of its own, which its low rank joins to that letter first.
    """

    END = "\0"
    LETTERS = re.compile("[a-zß-öø-ÿ]+")

    def __init__(self, tokenizer: str):
        import tiktoken
        model = json.loads(tokenizer)["model"]
        suffix, letters = model["end_of_word_suffix"], byte_of_letter()
        ranks = {}
        for token, i in model["vocab"].items():
            plain = token.removesuffix(suffix)
            if all(map(letters.__contains__, plain)):
                ranks[bytes(map(letters.__getitem__, plain)) + self.END.encode() * (plain != token)] = i
        self.encoding = tiktoken.Encoding("words", pat_str=rf"[^{self.END}]+{self.END}", mergeable_ranks=ranks, special_tokens={})
        self.ends_word = np.zeros(max(model["vocab"].values()) + 1, bool)
        self.ends_word[[i for token, i in ranks.items() if token.endswith(self.END.encode())]] = True

    def encode(self, words: list[str]) -> list[bytes]:
        ids = np.array(self.encoding.encode_ordinary("".join(word + self.END for word in words)), "<u4")
        ends, ids = [0, *(4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()], ids.tobytes()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]


class WordTokens(dict):
    """Token ids of words, as little-endian 32-bit bytes, remembered between texts.

    The tokenizer never joins characters across white space, so a text's ids
    are those of its words in order.
    """

    # Words kept from batch to batch; the first ones met are mostly the frequent ones.
    LIMIT = 500_000
    GROUP = 1000
    # Marks at a word's end that the tokenizer parts from its letters.
    MARKS = b".,;:!?"

    def __init__(self, tokenizer: str):
        # Spark gives each task one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.lower_case = LowerCaseWords(tokenizer)
        self[b""] = b""

    def _encode(self, words: list[bytes]) -> None:
        letters = LowerCaseWords.LETTERS.fullmatch
        plain, others = {}, {}
        # No word holds a line break.
        for word, text in zip(words, b"\n".join(words).decode("utf-8", "replace").split("\n")):
            (plain if letters(text) else others)[word] = text
        self.update(zip(plain, self.lower_case.encode(list(plain.values()))))
        words = list(others)
        groups = [words[at:at + self.GROUP] for at in range(0, len(words), self.GROUP)]
        encoded = self.tokenizer.encode_batch([[others[word] for word in group] for group in groups],
                                              is_pretokenized=True, add_special_tokens=False)
        for group, encoding in zip(groups, encoded):
            ids = np.array(encoding.ids, "<u4").tobytes()
            ends = (4 * np.searchsorted(np.array(encoding.word_ids, np.int64), np.arange(len(group) + 1))).tolist()
            self.update(zip(group, (ids[a:b] for a, b in zip(ends, ends[1:]))))

    def learn(self, texts: list[list[bytes]]) -> None:
        """Encode the words that are new, all at once.

        Letters with marks behind them, and capitals, are put together from
        the plain word, which is more often known already.
        """
        for word in list(islice(reversed(self), max(0, len(self) - self.LIMIT))):
            del self[word]
        new = set().union(*texts).difference(self)
        plain, joined = set(), []
        for word in new:
            letters = word.rstrip(self.MARKS)
            lower = letters.lower()
            if letters and lower != word and letters.decode("utf-8", "replace").isalpha():
                joined.append((word, lower, word[len(letters):]))
                plain.update((lower, word[len(letters):]))
            else:
                plain.add(word)
        self._encode([word for word in plain if word not in self])
        self.update((word, self[lower] + self[marks]) for word, lower, marks in joined)


@lru_cache(maxsize=1)
def word_tokens(tokenizer: str) -> WordTokens:
    """The words that this Python worker knows; Spark reuses workers, so later tasks profit."""
    return WordTokens(tokenizer)


def _cut(ids: bytes, capacity: int) -> Iterator[tuple[int, int, int, int]]:
    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
        part = ids[at:at + 4 * capacity]
        yield piece, at // 4, len(part) // 4, zlib.crc32(part)


def token_pieces(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                 capacity: int = CAPACITY) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of each document, an end token included.

    ``tokenizer`` is the text of a tokenizer file.  ``part`` and
    ``rank_in_part`` number the pieces of equal length within each task.  A
    NULL or empty text is the end token alone.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen, part = word_tokens(tokenizer), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                texts = [text.split() for text in as_bytes(some.column(1))]
                known.learn(texts)
                rows, source = [], []
                for i, words in enumerate(texts):
                    for piece in _cut(b"".join([*map(known.__getitem__, words), end]), capacity):
                        rows.append((*piece, part, seen[piece[2]]))
                        seen[piece[2]] += 1
                        source.append(i)
                kinds = [pa.int32(), *[pa.int64()] * 5]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(source, pa.int64())),
                     *(pa.array(values, kind) for values, kind in zip(zip(*rows), kinds))],
                    ["doc_id", *(c.split()[0] for c in PIECES.split(", "))])

    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return source.mapInArrow(pieces, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, {PIECES}")


def _places(plan: list[Filling]) -> tuple[np.ndarray, ...]:
    """For runs of equal-length ranks, in order: length, first rank, first sequence, offset in the sequence."""
    taken, rows, sequence = Counter(), [], 0
    for filling in plan:
        offset = 0
        for size in filling.lengths:
            rows.append((size, taken[size], sequence, offset))
            taken[size] += filling.times
            offset += size
        sequence += filling.times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return tuple(table.T)


def pack(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
         capacity: int = CAPACITY) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Each input row is packed, repeated rows and NULL ids included; an empty
    table needs no sequence.
    """
    pieces = stored(token_pieces(docs, tokenizer, id_column, text_column, capacity), "token-pieces")
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    # At most one count for each length up to the capacity.
    plan = plan_fillings({r.length: r.n for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()},
                         capacity)
    lengths, ranks, sequences, offsets = _places(plan)
    keys = lengths * (1 << 44) + ranks

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, length.to_numpy() * (1 << 44) + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank.to_numpy() - ranks[at], "offset": offsets[at]})

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_rank"))
    return (pieces.join(starts, ["length", "part"])
            .withColumn("place", place("length", F.col("first_rank") + F.col("rank_in_part")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id", "place.offset"))


def read_tokenizer(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Text of a tokenizer file in ``folder`` (by default the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
