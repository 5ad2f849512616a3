"""Removal of repeated passages against a count of every window."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from pedalstat.llm import repeats
from tests.llm.odd_rows import documents, odd_texts


def brute_force(rows, window):
    words = [(i, (t or "").encode().split()) for i, t, *_ in rows]
    seen = Counter(tuple(w[k : k + window]) for _, w in words for k in range(len(w) - window + 1))
    out = []
    for i, w in words:
        gone = {p for k in range(len(w) - window + 1) if seen[tuple(w[k : k + window])] > 1 for p in range(k, k + window)}
        out.append((i, len(w), len(gone), b" ".join(x for p, x in enumerate(w) if p not in gone).decode()))
    return sorted(out, key=str)


def passages(seed):
    """Texts that share passages of all lengths around a window, at shifting places."""
    pick = random.Random(seed)
    word = lambda: f"w{pick.randrange(500)}"
    shared = [[word() for _ in range(n)] for n in (6, 7, 8, 9, 13, 14, 30)]
    rows = []
    for i in range(120):
        text = []
        for _ in range(pick.randrange(5)):
            text += [word() for _ in range(pick.randrange(12))] + pick.choice(shared)[pick.randrange(3) :]
        rows.append((i, " ".join(text)))
    return rows + [(200, rows[7][1]), (201, rows[7][1]), (202, "a " * 40)]


@pytest.mark.parametrize("window", [7, 8])
def test_equals_a_count_of_all_windows(spark, monkeypatch, window):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 2000)
    rows = passages(window)
    found = repeats.remove_repeats(documents(spark, rows), window).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows, window)


def test_odd_rows(spark):
    rows = odd_texts() + [(8, " ".join(map(str, range(40)))), (8, " ".join(map(str, range(40))))]
    found = repeats.remove_repeats(documents(spark, rows)).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows, 35)


def test_empty_table(spark):
    assert repeats.remove_repeats(documents(spark, [(1, "a")]).where("false")).count() == 0


def test_run_hashes_tell_sequences_apart():
    words = np.arange(100, dtype=np.uint64) % 7
    for length in (1, 2, 5, 18, 35):
        hashes = repeats.run_hashes(words, length)
        assert len(hashes) == 100 - length + 1
        assert len(set(hashes.tolist())) == len({tuple(words[i : i + length]) for i in range(len(hashes))})
