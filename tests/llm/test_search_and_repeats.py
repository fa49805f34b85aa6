"""Lexical search, repeated passages and periodic runs against brute-force versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from quarry.llm import lexical_search, periodic_runs, repeated_passages

TERMS = re.compile(lexical_search.TERM)


def folded_terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERMS.findall(text or "")]


def ranking(docs, items, places=10):
    """Every document scored for every item, straight from the formula."""
    uses = [(d, collections.Counter(folded_terms(t))) for d, t in docs]
    sizes = [sum(c.values()) for _, c in uses]
    count, total = sum(n > 0 for n in sizes), sum(sizes)
    frequency = collections.Counter(t for _, c in uses for t in c)
    out = []
    for item, text in items:
        scored = []
        for (doc, own), n in zip(uses, sizes):
            size = 25 + 75 * n * count // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * frequency[t] + 1)))
                        * (10**9 * own[t] // (1000 * own[t] + 8 * size)) for t in folded_terms(text) if t in own)
            if score > 0:
                scored.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scored)[:places], 1)]
    return out


def covered_spans(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """Spans of bytes under strings that begin more than once, by counting all of them."""
    uses = collections.Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for text in texts:
        inside = {j for i in range(len(text) - length + 1) if uses[text[i:i + length]] > 1 for j in range(i, i + length)}
        begins = sorted(i for i in inside if i - 1 not in inside)
        out.append(list(zip(begins, sorted(i + 1 for i in inside if i + 1 not in inside))))
    return out


def test_passages_that_begin_at_their_sampled_place():
    found = repeated_passages.induce(np.array([5, 5]), [b"", b""], [b"x" * 40] * 2, 40)
    assert [(distance, places.tolist()) for distance, places in found] == [(0, [0, 1])]


def runs_by_comparison(own: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(own) // 2 + 1):
        i = 0
        while i + period < len(own):
            begin = i
            while i + period < len(own) and own[i] == own[i + period]:
                i += 1
            if i - begin + period >= max(12, 2 * period):
                found.setdefault((begin, i - begin + period), period)
            i += 1
    return sorted(((b, n, p) for (b, n), p in found.items()), key=lambda r: (r[0], r[2]))
