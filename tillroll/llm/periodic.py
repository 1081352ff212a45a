"""Periodic runs: stretches of a text whose words repeat with a fixed period, as looping generators and templates write.

The suffixes of each text's word sequence are sorted, and neighbours are united in the order of decreasing common
prefix, as Kruskal's algorithm adds edges. Each class keeps its positions in order. Where a union makes two positions
neighbours and their distance is at most the common prefix, the text repeats itself from the first one with that
distance as its smallest period. Every run shows up this way at its first word.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import textbytes as tb

LEAST_WORDS = 12
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def suffix_order(word: np.ndarray) -> np.ndarray:
    """Positions of `word` (whole numbers) in the order of the suffixes that start there, by prefix doubling."""
    n, span = len(word), 1
    order = np.argsort(word, kind="stable")
    rank, slots = np.empty(n, np.int64), np.arange(n)
    key = word[order]
    while len(slots):
        new = np.append(True, key[1:] != key[:-1])
        rank[order[slots]] = slots[new][np.cumsum(new) - 1]
        slots = slots[~(new & np.append(new[1:], True))]  # suffixes that still share their first `span` words
        place = order[slots]
        further = np.append(rank, -1)[np.minimum(place + span, n)]
        key = rank[place] * (n + 1) + further + 1
        by_key = np.argsort(key, kind="stable")
        order[slots], key = place[by_key], key[by_key]
        span *= 2
    return order


def common_prefixes(word: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Common words of each suffix in `order` with the one before it; a suffix shares all but one word of its predecessor's."""
    before = np.full(len(word), -1)
    before[order[1:]] = order[:-1]
    n, words, shared, common = len(word), word.tolist(), [], 0
    for place, other in enumerate(before.tolist()):
        if other < 0:
            common = 0
        else:
            most = n - max(place, other)
            while common < most and words[place + common] == words[other + common]:
                common += 1
        shared.append(common)
        common -= common > 0
    return np.array(shared, np.int64)[order]


def find_runs(word: np.ndarray, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in `word` of at least `least` words and two periods, by start and period.

    A run with period q has q or more and `least` - q or more words in common with itself q words on, so unions over
    fewer than half of `least` words cannot show one and are left out.
    """
    if not len(word):
        return []
    order = suffix_order(word)
    common = common_prefixes(word, order)
    edges = np.flatnonzero(common >= max(1, (least + 1) // 2))
    edges = edges[np.argsort(-common[edges], kind="stable")]
    words, runs, home = word.tolist(), [], {}
    for one, other, shared in zip(order[edges - 1].tolist(), order[edges].tolist(), common[edges].tolist()):
        large, small = home.get(one) or [one], home.get(other) or [other]
        if len(large) < len(small):
            large, small = small, large
        home[large[0]] = large
        for place in small:
            insort(large, place)
            home[place] = large
        moved = set(small)
        for place in small:
            at = bisect_left(large, place)
            for near in large[max(at - 1, 0) : at + 2]:
                if near in moved:
                    continue  # the place itself, or a neighbour from before this union
                first, period = min(near, place), abs(near - place)
                if period <= shared and period + shared >= least and (first == 0 or words[first - 1] != words[first + period - 1]):
                    runs.append((first, period + shared, period))
    return sorted(runs)


def _texts_with_repeats(text: np.ndarray, hashes: np.ndarray, per_text: np.ndarray, width: int) -> np.ndarray:
    """Marks the texts in which some passage of `width` words stands twice."""
    start = tb.window_starts(per_text, width)
    keys = tb.mix(tb.range_hashes(hashes, start, start + width) + tb.mix(text[start].astype(np.uint64)))
    order = np.argsort(keys)
    marked = np.zeros(len(per_text), bool)
    marked[text[start[order[1:][keys[order][1:] == keys[order][:-1]]]]] = True
    return marked


def _joined(data: np.ndarray, offsets: np.ndarray, words: tb.Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    start, end, text = words.start[kept], words.end[kept], words.text[kept]
    inside = np.cumsum(np.bincount(start, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1))[:-1] > 0
    gaps = end[:-1][text[1:] == text[:-1]]  # the byte after a word that is not its text's last one is white space
    data = data.copy()
    data[gaps], inside[gaps] = 32, True
    ends = np.append(0, np.cumsum(inside))[offsets]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[inside])])


def _collapse(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[pa.Array, pa.Array]:
    """Runs of each text, and the text without their repetitions."""
    words = tb.split_words(data, offsets)
    hashes, text, per_text = tb.word_hashes(words), words.text, words.per_text
    ahead = np.append(0, np.cumsum(per_text))
    found, owner, surplus = [], [], np.zeros(len(text) + 1, np.int64)
    for t in np.flatnonzero(_texts_with_repeats(text, hashes, per_text, max(1, (least + 1) // 2))).tolist():
        first = ahead[t]
        runs = find_runs(np.unique(hashes[first : ahead[t + 1]], return_inverse=True)[1], least)
        for start, length, period in runs:
            surplus[first + start + period] += 1
            surplus[first + start + length] -= 1
        found += runs
        owner += [t] * len(runs)
    ends = np.append(0, np.cumsum(np.bincount(np.array(owner, np.int64), minlength=len(per_text))))
    columns = np.array(found, np.int64).reshape(-1, 3).T
    runs = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(RUN))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), _joined(data, offsets, words, np.cumsum(surplus)[:-1] == 0)


def periodic_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Find the runs of every text of `docs` (doc_id, text): doc_id, runs and collapsed, one output row per input row.

    A run is a stretch of words, as long as it can be, in which words `period` apart are equal; it holds at least
    `least_words` words and two periods. `runs` lists start (word number from 0), length and period, all in words. In
    `collapsed` each run keeps its first period only, and the words left are joined by single spaces.

    Words are separated by ASCII white space. A null or empty text has no runs and an empty `collapsed`. Repeated rows
    and null ids are kept. Other columns are ignored. One text is worked on by one task, in time and memory that grow
    little faster than its length.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tb.text_buffers(batch.column("text"))
            for lo, hi, part, at in tb.pieces(data, offsets):
                runs, collapsed = _collapse(part, at, least_words)
                ids = batch.column("doc_id").slice(lo, hi - lo)
                yield pa.RecordBatch.from_arrays([ids, runs, collapsed.cast(pa.string())], ["doc_id", "runs", "collapsed"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {id_type}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(work, result)


def _numbers(run: Column) -> Column:
    return F.concat_ws(",", *(run[c].cast("string") for c in ("start", "length", "period")))


def run_digests(found: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest run (the first of equals) with its exponent, and digests of runs and text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(_numbers(r), F.lit("\n"))), "")
    top = found.withColumn("top", longest)
    start, length, period = -F.col("top")["col2"], F.col("top")["length"], -F.col("top")["col3"]
    return top.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
