"""Repeated passages from prefix-partitioned suffix trees over words.

A suffix tree holds all suffixes of all texts; an inner node is a passage that
occurs more than once, as long as the node is deep. One tree over a whole corpus
fits no machine, but suffixes with different beginnings never meet below the root.
So suffixes are split by their first words into groups that fit in memory, taking
as many words as it needs: a common beginning is split further by its next word,
rare ones are kept together. Every group gives a subtree of its own, built by
sorting its suffixes and comparing neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aquastat.llm.shared_windows import Units, remove_repeats
from aquastat.llm.text_arrays import spread, text_buffer, word_bounds, word_hashes

LENGTH = 35
ANCHOR = 4
GROUP = 50_000  # suffixes in a subtree


def prefix_groups(words: np.ndarray, suffixes: np.ndarray, length: int, limit: int = GROUP) -> Iterator[np.ndarray]:
    """Splits suffixes (places in `words`) into groups of at most `limit` by variable-length prefixes.

    Suffixes with the same first `length` words stay in one group, whatever its size.
    """
    waiting = [(suffixes, 0)]
    while waiting:
        group, depth = waiting.pop()
        if len(group) <= limit or depth == length:
            yield group
            continue
        word = words[group + depth]
        order = np.argsort(word, kind="stable")
        group, word = group[order], word[order]
        bounds = np.concatenate([[0], np.flatnonzero(word[1:] != word[:-1]) + 1, [len(group)]])
        at = 0
        while at < len(bounds) - 1:  # as many whole prefixes as fit
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + limit, "right")) - 1)
            part = group[bounds[at] : bounds[to]]
            waiting.append((part, depth + 1))
            at = to


def deep_nodes(words: np.ndarray, suffixes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Leaves below the inner nodes of a subtree that are at least `depth` words deep.

    Returns the suffixes in tree order, and for each the number of the topmost
    such node above it, or -1.
    """
    labels = np.ascontiguousarray(words[suffixes[:, None] + np.arange(depth)], ">u4")
    order = np.argsort(labels.view(f"S{4 * depth}").ravel(), kind="stable")
    labels = labels[order]
    # Suffixes are leaves in sorted order; two neighbours part at the depth of their common node.
    together = np.concatenate([[False], (labels[1:] == labels[:-1]).all(1), [False]])
    inside = together[:-1] | together[1:]
    return suffixes[order], np.where(inside, np.cumsum(~together[:-1]) - 1, -1)


def _solver(length: int):
    def solve(strings: pa.Array, copies: np.ndarray, windows: np.ndarray) -> np.ndarray:
        data, ends = text_buffer(strings)
        data, ends = data[ends[0] : ends[-1]], ends - ends[0]
        starts, stops, before = word_bounds(data, ends)
        words = np.unique(word_hashes(data, starts, stops), return_inverse=True)[1] + 1
        suffixes = spread(before[:-1], windows)
        again = np.zeros(len(words), bool)
        for group in prefix_groups(words, suffixes, length):
            leaves, node = deep_nodes(words, group, length)
            again[leaves[node >= 0]] = True
        # A string that is alone here may still occur in several documents.
        return again[suffixes] | (np.repeat(copies, windows) > 1)

    return solve


def remove_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """All rows of `docs` without the words that repeated passages cover.

    Adds n_words, n_removed, n_passages (separate removed runs) and `kept_text`,
    the remaining words joined by one space. A word goes if some passage of
    `length` words that covers it also starts anywhere else in the table, in the
    same document too. Words are compared as they are; white space between them
    does not matter. All passages are judged on the input.

    A null text has no words. Repeated rows repeat each other's passages. Rows
    without an id are treated like all others. Input columns with the added
    names are replaced. An empty table gives an empty one.
    """
    return remove_repeats(
        docs, text, doc_id, Units(words=True, length=length, anchor=ANCHOR), _solver(length), ("n_words", "n_removed", "n_passages", "kept_text")
    )
