"""Brute-force reference implementations of the operators in pure Python."""

import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def repeated_word_positions(words, size, counts):
    """Return the positions of words covered by a window that occurs more than once."""
    repeated_starts = (
        start for start, window in enumerate(windows(words, size)) if counts[window] > 1
    )
    return {start + offset for start in repeated_starts for offset in range(size)}


def remove_repeated_windows(texts, size):
    """Return the words of each text that are not covered by a repeated window."""
    counts = Counter(window for text in texts for window in windows(split(text), size))
    repeated_positions = [
        repeated_word_positions(split(text), size, counts) for text in texts
    ]
    return [
        [word for position, word in enumerate(split(text)) if position not in positions]
        for text, positions in zip(texts, repeated_positions)
    ]


def shingles(text, size):
    words = split((text or "").translate(_LOWER))
    return set(windows(words, min(size, len(words)))) if words else set()


def connected_components(num_nodes, edges):
    """Return each node's connected component as a set, in node order."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return components


def smallest_id(ids, group):
    return min((ids[node] for node in group if ids[node] is not None), default=None)


def jaccard_groups(rows, shingle_size, threshold, count_links=False):
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1], shingle_size) for row in rows]
    min_similarity = Fraction(str(threshold))
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and overlap
        >= min_similarity * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    results = (
        (
            ids[node],
            len(shingle_sets[node]),
            smallest_id(ids, group),
            len(group),
            degrees[node],
        )
        for node, group in enumerate(connected_components(len(rows), edges))
    )
    return Counter(row if count_links else row[:-1] for row in results)


def text_counts(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    num_repeated_words = len(
        repeated_word_positions(words, 3, Counter(windows(words, 3)))
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        num_repeated_words,
        len(words) < 50 or 2 * num_repeated_words > len(words),
    )


def collect_row_counts(df, *columns):
    """Collect the rows of a DataFrame into a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
