"""Spelling variants: which words differ by one letter, and which spelling they stand for.

Words are arranged in a trie by how often each group of letters occurs in them. One
edit adds a letter to one group, takes one from another, or both, so a word finds all
its neighbours by walking the trie with one surplus and one deficit to spend. Words at
the leaves it reaches are then compared letter by letter.

The upper levels of the trie are walked by Spark: a word is sent to every subtree its
budget reaches, and subtrees that get too many words are split by further levels. The
lower levels are walked inside tasks, a subtree at a time.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import groupby, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import ROWS_AT_ONCE, bytes_column, stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")

# Letters counted together, by frequency in European languages; all others form the last group.
GROUPS = ("e", "n", "a", "i", "t", "r", "s", "o", "dl", "uc", "hm", "gpb")
# How many groups tell subtrees apart, at first and after each split; tasks walk the rest.
LEVELS = (0, 5, 9, 12)
_FIRST = tuple(group[0] for group in GROUPS)
_GROUP_OF = str.maketrans({letter: group[0] for group in GROUPS for letter in group[1:]})

# What an edit changes in the counts, in the order a word spends it. A pair is found
# from the word whose first differing count is lower, so it is found once.
BUDGET = (1, -1)


def word_counts(docs: DataFrame, text_col: str = "text", *, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """``word, n``: runs of Latin letters, A-Z in lower case, and how often they occur in all texts.

    Shorter and rarer words are left out. A null text has no words; repeated rows
    count again.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()

        def out() -> pa.RecordBatch:
            words = [w for w in seen if len(w) >= least_length]
            return pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([seen[w] for w in words], pa.int64())], names=["word", "n"])

        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                for text in bytes_column(batch.slice(start, ROWS_AT_ONCE), "text"):
                    if text:
                        seen.update(LETTERS.findall(text.lower().decode()))
                if len(seen) > MOST_WORDS:
                    yield out()
                    seen.clear()
        yield out()

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


# Distinct words a task holds before it hands on their counts.
MOST_WORDS = 200_000


def letter_counts(word: str) -> tuple[int, ...]:
    """How many letters of each group a word has."""
    counts = [*map(word.translate(_GROUP_OF).count, _FIRST)]
    return *counts, len(word) - sum(counts)


def _letter_counts(word: Column) -> Column:
    counts = [F.length(word) - F.length(F.translate(word, g, "")) for g in GROUPS]
    return F.array(*counts, F.length(F.translate(word, "".join(GROUPS), "")))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


class _Leaf:
    """Words with equal letter counts, looked up by either half, one of which an edit leaves alone."""

    def __init__(self, length: int):
        self.head, self.tail = length // 2, -((length + 1) // 2)
        self.heads, self.tails = defaultdict(list), defaultdict(list)

    def add(self, word: str, n: int) -> None:
        self.heads[word[:self.head]].append((word, n))
        self.tails[word[self.tail:]].append((word, n))

    def near(self, word: str) -> set[tuple[str, int]]:
        found = [*self.heads.get(word[:self.head], ()), *self.tails.get(word[self.tail:], ())]
        return {x for x in found if one_edit_apart(word, x[0])} if found else set()


def _reach(node, counts: tuple[int, ...], spent: int) -> Iterator[tuple[_Leaf, int]]:
    """Leaves below ``node`` whose counts differ from ``counts`` by what is left of the budget."""
    if not counts:
        yield node, spent
        return
    for change in (0, *BUDGET[spent:spent + 1]):
        below = node.get(counts[0] + change)
        if below is not None:
            yield from _reach(below, counts[1:], spent + abs(change))


def _search(level: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Near pairs in each subtree. Its own words (nothing spent) come before its visitors."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("subtree", "spent", "word", "n")))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, subtree in groupby(rows(batches), key=lambda r: r[0]):
            trie, known = {}, {}
            for spent, group in groupby(subtree, key=lambda r: r[1]):
                if spent == 0:
                    group = list(group)
                    for _, _, word, n in group:
                        *path, last = letter_counts(word)[level:]
                        node = trie
                        for count in path:
                            node = node.setdefault(count, {})
                        if last not in node:
                            node[last] = _Leaf(len(word))
                        node[last].add(word, n)
                if not trie:
                    break
                for _, _, word, n in group:
                    counts = letter_counts(word)[level:]
                    if (spent, counts) not in known:
                        known[spent, counts] = list(_reach(trie, counts, spent))
                    for leaf, left in known[spent, counts]:
                        for near, near_n in leaf.near(word):
                            if left or word < near:
                                yield word, n, near, near_n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for pair in pairs(batches):
            out.append(pair)
            if len(out) == 10_000:
                yield _pair_batch(out)
                out = []
        if out:
            yield _pair_batch(out)

    return run


def _pair_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = pa.string(), pa.int64(), pa.string(), pa.int64()
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["a", "a_n", "b", "b_n"])


def _walk(rows: DataFrame, low: int, high: int) -> DataFrame:
    """Send words down the levels from ``low`` to ``high``, to all subtrees their budget reaches."""
    steps = []
    for changes in product((0, *BUDGET), repeat=high - low):
        made = tuple(c for c in changes if c)
        steps += [(spent, spent + len(made), list(changes)) for spent in range(len(BUDGET) + 1)
                  if BUDGET[spent:spent + len(made)] == made]
    step = F.array(*[F.struct(F.lit(a).alias("before"), F.lit(b).alias("after"), F.array(*map(F.lit, c)).alias("changes"))
                     for a, b, c in steps])
    counts = _letter_counts(F.col("word"))
    moved = rows.withColumn("counts", F.slice(counts, low + 1, high - low)).withColumn("step", F.explode(step)).where(
        F.col("step.before") == F.col("spent"))
    reached = F.zip_with("counts", "step.changes", lambda a, b: a + b)
    return moved.withColumn("reached", reached).where(~F.exists("reached", lambda c: c < 0)).select(
        F.xxhash64("subtree", "reached").alias("subtree"), F.col("step.after").alias("spent"), "word", "n")


def near_pairs(words: DataFrame, *, crowd: int = 200_000) -> DataFrame:
    """``a, a_n, b, b_n``: every pair of different words one edit apart, once each.

    ``words`` has distinct words and their counts (``word, n``). Subtrees that more
    than ``crowd`` words reach are split by further letter groups.
    """
    rows = words.select(F.lit(0).cast("long").alias("subtree"), F.lit(0).alias("spent"), "word", "n")
    found = None
    for low, high in zip(LEVELS, LEVELS[1:]):
        rows = stored(_walk(rows, low, high), "spelling-subtrees")
        crowded = rows.groupBy("subtree").agg(F.count(F.lit(1)).alias("size"), F.min("spent").alias("least")).where(
            (F.col("size") > crowd) & (F.col("least") == 0)).select("subtree")
        crowded = stored(crowded, "spelling-crowded")
        last = high == LEVELS[-1] or crowded.isEmpty()
        here = rows if last else rows.join(crowded, "subtree", "left_anti")
        pairs = here.repartition("subtree").sortWithinPartitions("subtree", "spent").mapInArrow(
            _search(high), "a string, a_n long, b string, b_n long")
        found = pairs if found is None else found.unionByName(pairs)
        if last:
            return found
        rows = rows.join(crowded, "subtree", "left_semi")


def _roots(links: DataFrame) -> DataFrame:
    """``word, root``: where following ``form`` from word to word ends.

    Forms grow more frequent along the way, so there are no circles and few steps;
    each round doubles the steps taken.
    """
    while True:
        ahead = links.select(F.col("word").alias("form"), F.col("form").alias("next"))
        step = stored(links.join(ahead, "form", "left"), "spelling-roots")
        links = step.select("word", F.coalesce("next", "form").alias("form"))
        if step.where("next is not null").isEmpty():
            return links.withColumnRenamed("form", "root")


def variants(words: DataFrame, *, times: int = 5, crowd: int = 200_000) -> DataFrame:
    """The usual spelling of every word: ``word, n, n_near, form, form_n, root``.

    Takes distinct words with their counts (``word, n``). ``n_near`` counts the words one
    edit away. ``form`` is the most frequent of them (of equals, the first by code
    point) if it occurs at least ``times`` as often as the word, else null. ``root`` is
    where following forms ends, the word itself if it has none. No words give no rows.
    """
    words = stored(words.select("word", "n"), "spelling-words")
    both = near_pairs(words, crowd=crowd).select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))).alias("p"))
    best = both.groupBy("p.word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("p.near_n")).alias("rank"), F.col("p.near"))).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n"))
    usual = F.col("near_n") >= times * F.col("n")
    found = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n")), "spelling-forms")
    roots = _roots(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
