"""Periodic runs agree with trying every start and period, and collapse to their first period."""

from __future__ import annotations

import random

import numpy as np

from tillroll.llm import periodic


def all_runs(words: list[int], least: int) -> list[tuple[int, int, int]]:
    n, found = len(words), []
    for start in range(n):
        for period in range(1, (n - start) // 2 + 1):
            if start and words[start - 1] == words[start - 1 + period]:
                continue
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            run = words[start:end]
            smaller = any(run[k:] == run[:-k] for k in range(1, period))
            if len(run) >= max(least, 2 * period) and not smaller:
                found.append((start, len(run), period))
    return sorted(found)


def test_runs_match_trying_all():
    rng = random.Random(0)
    for _ in range(400):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(50))]
        words += (words[: rng.randrange(1, 6)] * 8)[: rng.randrange(5, 30)] + words[:5]
        for least in (12, 4, 1):
            assert periodic.find_runs(np.array(words, int), least) == all_runs(words, least)


def test_a_long_text_of_one_word():
    assert periodic.find_runs(np.zeros(200_000, int)) == [(0, 200_000, 1)]


def test_odd_texts(spark):
    loop = "a b c " * 5  # made-up text
    texts = [None, "", " \n\t", "one two", f"x {loop}y", f"x {loop}y", "é é\x0bz " * 8, "w " * 12]
    rows = [(None if i == 1 else i, t, "clash") for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    got = periodic.periodic_runs(frame).collect()
    assert [r.doc_id for r in got] == [r[0] for r in rows]
    assert [[tuple(q) for q in r.runs] for r in got] == [[], [], [], [], [(1, 15, 3)], [(1, 15, 3)], [(0, 16, 2)], [(0, 12, 1)]]
    assert [r.collapsed for r in got] == ["", "", "", "one two", "x a b c y", "x a b c y", "é é z", "w"]
    digests = periodic.run_digests(periodic.periodic_runs(frame)).collect()
    assert [(r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in digests[3:5]] == [(0, None, None, None, None), (1, 1, 15, 3, 5000)]
    assert periodic.run_digests(periodic.periodic_runs(frame.limit(0))).count() == 0
