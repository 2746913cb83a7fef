"""Periodic runs: stretches of a text that repeat with a fixed period.

The suffix automaton of the words has a state for every set of places at which
a phrase ends; its links form a tree. Reading the text once more, each word
colours the path from its prefix's state to the root, as a link-cut tree does
when it accesses a node. The path falls into segments that were coloured
together before. Such a segment tells where the phrases on it last ended and
the longest of them. If that end is nearer than the phrase is long, phrase and
distance make a repetition: a square, and with every word that follows suit a
longer run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.hashing import mixed, text_slices, window_hashes, word_hashes

LEAST_WORDS = 24
LEAST_POWER = 3         # a run holds its period so many times


def build_automaton(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of a row of words: longest phrase and link of every
    state (the start is state 1, 0 stands for none), and each prefix's state."""
    longest, link, moves, prefixes = [0, 0], [0, 0], [{}, {}], []
    last = 1
    for word in words:
        state = len(longest)
        longest.append(longest[last] + 1)
        link.append(1)
        moves.append({})
        at = last
        while at and word not in moves[at]:
            moves[at][word] = state
            at = link[at]
        if at:
            target = moves[at][word]
            if longest[target] == longest[at] + 1:
                link[state] = target
            else:
                copy = len(longest)
                longest.append(longest[at] + 1)
                link.append(link[target])
                moves.append(moves[target].copy())
                while at and moves[at].get(word) == target:
                    moves[at][word] = copy
                    at = link[at]
                link[target] = link[state] = copy
        prefixes.append(state)
        last = state
    return longest, link, prefixes


class LinkTree:
    """A rooted tree whose paths to the root are coloured one by one.

    Nodes coloured together form a path, kept as a splay tree in order of
    depth; its root knows the colour and the node above the path.
    """

    def __init__(self, parents: list[int]):
        self.up = parents[:]
        self.upper = [0] * len(parents)
        self.lower = [0] * len(parents)
        self.colour = [-1] * len(parents)

    def _splay(self, node: int) -> None:
        """Make a node the root of its splay tree."""
        up, upper, lower, colour = self.up, self.upper, self.lower, self.colour
        while True:
            parent = up[node]
            if not parent or (upper[parent] != node and lower[parent] != node):
                return
            above = up[parent]
            inner = above and (upper[above] == parent or lower[above] == parent)
            if inner and (upper[above] == parent) == (upper[parent] == node):
                self._rotate(parent)
            elif inner:
                self._rotate(node)
            self._rotate(node)
            colour[node] = colour[above if inner else parent]       # the last one was the root

    def _rotate(self, node: int) -> None:
        up, upper, lower = self.up, self.upper, self.lower
        parent = up[node]
        above = up[parent]
        if upper[parent] == node:
            child = upper[parent] = lower[node]
            lower[node] = parent
        else:
            child = lower[parent] = upper[node]
            upper[node] = parent
        if child:
            up[child] = parent
        if upper[above] == parent:
            upper[above] = node
        elif lower[above] == parent:
            lower[above] = node
        up[parent], up[node] = node, above

    def access(self, node: int, colour: int) -> list[tuple[int, int]]:
        """Colour the path from a node to the root. Gives the lowest node and
        the former colour of every segment; -1 is no colour."""
        below, found = 0, []
        while node:
            self._splay(node)
            found.append((node, self.colour[node]))
            cut = self.lower[node]
            if cut:
                self.colour[cut] = self.colour[node]
            self.lower[node] = below
            below, node = node, self.up[node]
        self.colour[below] = colour
        return found


def find_runs(words: list[int], least: int = LEAST_WORDS, power: int = LEAST_POWER) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of at least ``least`` words and ``power``
    (2 or more) periods, by start, then period. A run can't be extended, and its
    period is the smallest it has."""
    longest, links, prefixes = build_automaton(words)
    tree, ends = LinkTree(links), {}
    for end, state in enumerate(prefixes):
        for node, before in tree.access(state, end):
            period = end - before
            length = longest[node] + period
            if before >= 0 and length >= least and length >= power * period:
                ends[end + 1 - length, period] = end + 1
    return sorted((start, end - start, period) for (start, period), end in ends.items())


def _repeated_stretches(part: pa.RecordBatch, least: int, power: int) -> dict[int, list[tuple[int, int]]]:
    """Per text the stretches of words that can hold runs.

    A run without its last period is a phrase that comes again one period
    later. All windows of a run's words therefore occur twice, if they are no
    longer than the shortest such phrase. Other words needn't be looked at.
    """
    width = least - least // power
    words, before = word_hashes(part["text"])
    n_words = np.diff(before)
    doc = np.repeat(np.arange(part.num_rows), n_words)
    at = np.flatnonzero(np.arange(len(words)) + width <= before[1:][doc])
    marks = mixed(window_hashes(words, width)[at] + doc[at].astype(np.uint64))
    order = np.argsort(marks)
    same = marks[order][1:] == marks[order][:-1]
    twice = at[order[np.append(same, False) | np.insert(same, 0, False)]] if len(at) else at
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, twice, 1)
    np.add.at(change, twice + width, -1)
    inside = np.concatenate([[False], np.cumsum(change)[:-1] > 0, [False]])
    begins = np.flatnonzero(inside[1:] & ~inside[:-1])
    stops = np.flatnonzero(~inside[1:] & inside[:-1])
    found: dict[int, list[tuple[int, int]]] = {}
    for start, stop in zip(begins.tolist(), stops.tolist()):
        # Stretches of neighbouring texts may touch.
        for i in range(doc[start], doc[stop - 1] + 1):
            first, end = max(start, before[i]), min(stop, before[i + 1])
            if end - first >= least:
                found.setdefault(i, []).append((int(first - before[i]), int(end - before[i])))
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, with only the first period of each run."""
    kept, at = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[at:max(at, start)]
        at = max(at, end)
    return b" ".join(kept + words[at:] if runs else words)


def mark_runs(docs: DataFrame, least: int = LEAST_WORDS, power: int = LEAST_POWER) -> DataFrame:
    """Find the periodic runs of every whole text of ``docs`` (doc_id, text).

    Gives one row per document: doc_id, runs (start, length, period; words are
    numbered from 0) and collapsed, the text's words joined by one space with
    one period left of each run. Null and empty texts have no words. Repeated
    rows each give a row; other columns are left out.
    """
    fields = ["start", "length", "period"]
    runs_type = pa.list_(pa.struct([(name, pa.int64()) for name in fields]))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                stretches = _repeated_stretches(part, least, power)
                all_runs, collapsed = [], []
                for i, text in enumerate(part["text"]):
                    words = (text.as_py() or "").encode().split()
                    runs = []
                    for first, end in stretches.get(i, ()):
                        numbers: dict[bytes, int] = {}
                        found = find_runs([numbers.setdefault(w, len(numbers)) for w in words[first:end]], least, power)
                        runs += [(first + start, length, period) for start, length, period in found]
                    all_runs.append([dict(zip(fields, run)) for run in runs])
                    collapsed.append(collapse(words, runs).decode())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(all_runs, runs_type), pa.array(collapsed, pa.string())],
                    ["doc_id", "runs", "collapsed"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        mark, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def summarise_runs(marked: DataFrame) -> DataFrame:
    """One line per document of ``mark_runs``: the number of runs, the run that
    repeats most often (of equal ones the first, then that of smallest period),
    and digests of all runs and of the collapsed text."""
    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    better = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    best = F.aggregate("runs", none, lambda best, run: F.when(better(best, run), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return marked.withColumn("_best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "_best.start", "_best.length", "_best.period",
        F.floor(1000 * F.col("_best.length") / F.col("_best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
