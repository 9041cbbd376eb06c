"""Periodic runs: stretches of text in which the same words come round again and again."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM = 8  # every 8 neighbouring words of a run come again in it, as runs have 24 words and three periods at least
RUN = "struct<start: long, length: long, period: long>"


class SuffixAutomaton:
    """States of all substrings of a word sequence, with the tree of their suffix links.

    ``state[i]`` is that of the whole prefix ending at word i; state 0 is the empty string.
    """

    def __init__(self, words: list[int]):
        self.length, self.link, self.state = [0], [-1], []
        length, link, following, last = self.length, self.link, [{}], 0
        for word in words:
            new = len(length)
            length.append(length[last] + 1)
            link.append(0)
            following.append({})
            at = last
            while at >= 0 and word not in following[at]:
                following[at][word] = new
                at = link[at]
            if at >= 0:
                target = following[at][word]
                if length[target] > length[at] + 1:
                    copy = len(length)
                    length.append(length[at] + 1)
                    link.append(link[target])
                    following.append(following[target].copy())
                    link[target] = copy
                    while at >= 0 and following[at].get(word) == target:
                        following[at][word] = copy
                        at = link[at]
                    target = copy
                link[new] = target
            self.state.append(new)
            last = new


class LastEnds:
    """Where the strings of each state ended last, kept as coloured paths of the link tree.

    All states on a path share their last end. Each path is a splay tree ordered by depth
    (``left`` holds ancestors), and ``parent`` of its root leads to the path above, so
    recolouring everything between a state and the root costs O(log n) amortised.
    """

    def __init__(self, link: list[int], length: list[int]):
        n = len(link)
        self.parent, self.left, self.right, self.end, self.length = link.copy(), [-1] * n, [-1] * n, [-1] * n, length

    def raise_to_root(self, x: int) -> None:
        """Splay ``x`` to the root of its path's tree, which holds the path's last end."""
        parent, left, right = self.parent, self.left, self.right
        top = x
        while (p := parent[x]) >= 0 and (left[p] == x or right[p] == x):
            g = parent[p]
            top = p
            if g >= 0 and (left[g] == p or right[g] == p):
                top = g
                self.rotate(p if (left[g] == p) == (left[p] == x) else x)
            self.rotate(x)
        self.end[x] = self.end[top]

    def rotate(self, x: int) -> None:
        parent, left, right = self.parent, self.left, self.right
        p = parent[x]
        g = parent[p]
        if left[p] == x:
            moved = left[p] = right[x]
            right[x] = p
        else:
            moved = right[p] = left[x]
            left[x] = p
        if moved >= 0:
            parent[moved] = p
        parent[p], parent[x] = x, g
        if g >= 0:
            if left[g] == p:
                left[g] = x
            elif right[g] == p:
                right[g] = x

    def access(self, state: int, i: int) -> list[tuple[int, int]]:
        """Let word i be the last end of ``state`` and all its suffixes.

        Returns each former last end with the length of the longest suffix that had it.
        """
        parent, right, end = self.parent, self.right, self.end
        found, below, x = [], -1, state
        while x >= 0:
            self.raise_to_root(x)
            if end[x] >= 0:
                found.append((end[x], self.length[x]))
            if right[x] >= 0:  # what is deeper keeps its last end
                end[right[x]] = end[x]
            right[x] = below
            below, x = x, parent[x]
        self.raise_to_root(state)
        end[state] = i
        return found


def runs_of(words: list[int], min_length: int) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) of a word sequence with at least three periods and ``min_length`` words.

    When word i is appended, a suffix that ended last at e repeats at distance i - e. If it is
    at least as long as that distance, it closes a square; the longest suffix with that last
    end tells how far the period reaches back, and later words extend the run.
    """
    automaton, ends = SuffixAutomaton(words), {}
    last = LastEnds(automaton.link, automaton.length)
    for i, state in enumerate(automaton.state):
        for end, length in last.access(state, i):
            period = i - end
            if length >= 2 * period and length + period >= min_length:
                ends[i + 1 - length - period, period] = i
    return [(start, end + 1 - start, period) for (start, period), end in ends.items()]


def repeated_stretches(ids: np.ndarray, min_length: int) -> Iterator[tuple[int, int]]:
    """Stretches (start, end) outside of which no run can lie.

    Each GRAM neighbouring words of a run occur again at a distance of one period, and the
    run holds three periods. So windows that never come again, or only further away than a third of
    their stretch, separate the stretches. Equal hashes of different windows only widen them.
    """
    windows = len(ids) - GRAM + 1
    if windows < min_length - GRAM + 1:
        return
    code = ids.astype(np.uint64) + np.uint64(1)
    for width in (1, 2, 4):
        code = (code[:-width] * np.uint64(0x9E3779B97F4A7C15)) ^ (code[width:] + (code[:-width] >> np.uint64(29)))
    order = np.argsort(code, kind="stable")
    same = code[order[1:]] == code[order[:-1]]
    if not same.any():
        return
    far = np.iinfo(np.int64).max
    gap = np.where(same, np.diff(order), far)
    distance = np.full(windows, far)
    distance[order[1:]] = gap
    distance[order[:-1]] = np.minimum(distance[order[:-1]], gap)
    pending = [(0, windows)]
    while pending:
        low, high = pending.pop()
        near = np.concatenate([[False], distance[low:high] <= (high - low + GRAM - 1) // 3, [False]])
        edges = np.flatnonzero(near[1:] != near[:-1]) + low
        for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if end - start + GRAM - 1 < min_length:
                continue
            if (start, end) == (low, high):
                yield start, end + GRAM - 1
            else:
                pending.append((start, end))


def text_runs(text: str | None, min_length: int) -> tuple[list[tuple[int, int, int]], str]:
    """All runs of a whole text by start and period, and its words without the repetitions."""
    words = (text or "").encode("utf-8").split()  # bytes: only ASCII white space separates words
    ids = np.fromiter(map({}.setdefault, words, count()), np.int64, len(words))
    runs = []
    for start, end in repeated_stretches(ids, min_length):
        runs += [(start + at, length, period) for at, length, period in runs_of(ids[start:end].tolist(), min_length)]
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return sorted(runs, key=lambda run: (run[0], run[2])), b" ".join(words).decode("utf-8")


def periodic_runs(documents: DataFrame, min_length: int = 24) -> DataFrame:
    """doc_id, its ``runs`` and the ``collapsed`` text with one period of each, per document row.

    Words are runs of anything but ASCII white space. A run is a stretch of at least
    ``min_length`` (24 or more) words in which words one period apart are equal, with at
    least three periods, that can't be extended; its period is the smallest. A word goes if
    any run holds it after its first period. Texts without words, nulls included, have no
    runs and an empty text. Each row is handled by itself, repeated ones too.
    """
    if min_length < 3 * GRAM:
        raise ValueError(f"min_length must be at least {3 * GRAM}")

    @F.pandas_udf(f"runs array<{RUN}>, collapsed string")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            told = [text_runs(t, min_length) for t in texts]
            yield pd.DataFrame({
                "runs": [[dict(zip(("start", "length", "period"), run)) for run in runs] for runs, _ in told],
                "collapsed": [text for _, text in told],
            })

    return documents.select("doc_id", found("text").alias("found")).select("doc_id", "found.runs", "found.collapsed")


def strongest(runs: Column) -> Column:
    """The run with the greatest length by period, compared exactly; the first of equals; null without runs."""
    better = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.aggregate(runs, F.lit(None).cast(RUN), lambda best, run: F.when(better(best, run), run).otherwise(best))


def run_report(documents: DataFrame) -> DataFrame:
    """Per document its number of runs, the strongest one, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    told = periodic_runs(documents).withColumn("best", strongest(F.col("runs")))
    return told.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
