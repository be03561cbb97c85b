"""Periodic runs: stretches of a text where the same few words come round again and again.

Every run repeats a root that is a Lyndon word, smaller than all its rotations, under
one of two opposite word orders. The longest Lyndon words starting at each place are
therefore all the candidates there are. Each is extended to both sides as far as the
words repeat, which takes constant time per candidate with suffix trees of the text
and of its reversal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.common import bytes_column, map_rows

END = -1  # ends a sequence; smaller than every word under both orders


class SuffixTree:
    """Ukkonen's suffix tree of a list of numbers of which the last, END, occurs once.

    Leaves are made in the order of the suffixes they stand for.
    """

    def __init__(self, text: list[int]):
        self.text, size = text, len(text)
        self.starts, self.stops, self.below = starts, stops, below = [0], [0], [{}]
        self.leaves = leaves = []
        links = [0]
        node = edge = length = waiting = 0

        def add(start: int, stop: int, children: dict | None) -> int:
            starts.append(start)
            stops.append(stop)
            below.append(children)
            links.append(0)
            return len(starts) - 1

        for i, symbol in enumerate(text):
            waiting += 1
            made = 0
            while waiting:
                if not length:
                    edge = i
                child = below[node].get(text[edge])
                if child is None:
                    leaf = below[node][text[edge]] = add(i, size, None)
                    leaves.append(leaf)
                    if made:
                        links[made] = node
                    made = 0
                else:
                    start = starts[child]
                    span = stops[child] - start
                    if length >= span:
                        edge, length, node = edge + span, length - span, child
                        continue
                    if text[start + length] == symbol:
                        length += 1
                        if made:
                            links[made] = node
                        break
                    split = below[node][text[edge]] = add(start, start + length, {text[start + length]: child})
                    starts[child] = start + length
                    leaf = below[split][symbol] = add(i, size, None)
                    leaves.append(leaf)
                    if made:
                        links[made] = split
                    made = split
                waiting -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1

    def ranks(self, ascending: bool) -> list[int]:
        """The place of every suffix among all, with words in ascending or descending order."""
        place, ranks = {leaf: i for i, leaf in enumerate(self.leaves)}, [0] * len(self.leaves)
        stack, rank = [0], 0
        while stack:
            node = stack.pop()
            children = self.below[node]
            if children is None:
                ranks[place[node]] = rank
                rank += 1
            else:
                # The last one pushed is visited first, and END always comes first.
                order = sorted(children, reverse=ascending)
                if END in children:
                    order.remove(END)
                    order.append(END)
                stack.extend(children[s] for s in order)
        return ranks

    def extensions(self) -> CommonExtensions:
        return CommonExtensions(self)


class CommonExtensions:
    """How far any two suffixes agree: the depth of their leaves' lowest common ancestor.

    That is the least depth between the two leaves on an Euler tour of the tree, looked
    up in a table of minima over spans of 1, 2, 4, ... visits.
    """

    def __init__(self, tree: SuffixTree):
        tour, first = [], [0] * len(tree.starts)
        stack = [(0, 0)]
        while stack:
            node, depth = stack.pop()
            if node >= 0:
                first[node] = len(tour)
                children = tree.below[node]
                for child in children.values() if children else ():
                    stack.append((-1, depth))  # back at this node after each child
                    stack.append((child, depth + tree.stops[child] - tree.starts[child]))
            tour.append(depth)
        self.at = np.array(first, np.int32)[tree.leaves]
        self.minima = [np.array(tour, np.int32)]
        while 2 ** len(self.minima) <= len(tour):
            half, last = 2 ** (len(self.minima) - 1), self.minima[-1]
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Lengths of the longest common prefixes of suffixes ``a`` and ``b``, all different."""
        low, high = np.minimum(self.at[a], self.at[b]), np.maximum(self.at[a], self.at[b]) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            on = level == k
            out[on] = np.minimum(self.minima[k][low[on]], self.minima[k][high[on] - 2 ** k])
        return out


def _next_smaller(ranks: list[int]) -> np.ndarray:
    """For every suffix but the last, the next one that is smaller; what lies between is a Lyndon word."""
    out, stack = [0] * len(ranks), []
    for i, rank in enumerate(ranks):
        while stack and ranks[stack[-1]] > rank:
            out[stack.pop()] = i
        stack.append(i)
    return np.array(out[:-1])


def runs_of(words: list[int], least: int) -> np.ndarray:
    """All runs in a list of numbers from 0, as sorted rows of start, period and length.

    A run has at least ``least`` words and two periods, and can't be extended.
    """
    n = len(words)
    tree = SuffixTree([*words, END])
    a = np.tile(np.arange(n), 2)
    b = np.concatenate([_next_smaller(tree.ranks(ascending)) for ascending in (True, False)])
    stop = b + tree.extensions()(a, b)
    del tree
    start = a - SuffixTree([*words[::-1], END]).extensions()(n - a, n - b)
    found = np.column_stack([start, b - a, stop - start])
    return np.unique(found[found[:, 2] >= np.maximum(least, 2 * found[:, 1])], axis=0)


def _recurring(words: np.ndarray, least: int, rounds: int = 8) -> Iterator[tuple[int, np.ndarray]]:
    """Stretches (start, words) that can hold a run, in which every word occurs again.

    A word that occurs once in a stretch lies in no run, so the stretch falls apart there.
    """
    todo = [(0, words, rounds)]
    while todo:
        start, part, left = todo.pop()
        if len(part) < least:
            continue
        _, dense, counts = np.unique(part, return_inverse=True, return_counts=True)
        cuts = np.flatnonzero(counts[dense] == 1)
        if not len(cuts) or not left:
            yield start, dense
            continue
        edges = [-1, *cuts.tolist(), len(part)]
        todo.extend((start + a + 1, part[a + 1:b], left - 1) for a, b in zip(edges, edges[1:]) if b - a > least)


def document_runs(words: list[bytes], least: int) -> np.ndarray:
    """All runs of a text's words, as sorted rows of start, period and length."""
    known: dict[bytes, int] = {}
    numbers = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
    found = [runs_of(part.tolist(), least) + [start, 0, 0] for start, part in _recurring(numbers, least)]
    if not found:
        return np.empty((0, 3), np.int64)
    found = np.concatenate(found)
    return found[np.lexsort((found[:, 1], found[:, 0]))]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, least: int = 12) -> DataFrame:
    """Periodic runs of every text, and the text with only one period left of each.

    Words are separated by ASCII white space. Returns one row per input row: ``id``,
    ``runs`` (start, length and period in words, by start, then period), ``longest``
    (of equals the first; null without runs) and ``collapsed``, the words left, joined
    by single spaces. A null text has no words. The suffix trees of one text are held
    in memory, some 500 bytes for each word that recurs near itself.
    """

    def rows(batch: pa.RecordBatch) -> dict:
        out = {"id": batch.column("id"), "runs": [], "longest": [], "collapsed": []}
        for text in bytes_column(batch, "text"):
            words = text.split() if text else []
            runs = document_runs(words, least)
            if len(runs):
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 1], 1)
                np.add.at(change, runs[:, 0] + runs[:, 2], -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
            found = [{"start": s, "length": n, "period": p} for s, p, n in runs.tolist()]
            out["runs"].append(found)
            out["longest"].append(max(found, key=lambda r: r["length"], default=None))
            out["collapsed"].append(b" ".join(words).decode())
        return out

    run = "struct<start:long,length:long,period:long>"
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(texts, rows, f"id {kind}, runs array<{run}>, longest {run}, collapsed string")
