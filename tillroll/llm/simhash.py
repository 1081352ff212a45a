"""SimHash near-duplicate detection over a hierarchical index in Gray order.

Fingerprints that differ in at most d bits agree in at least two of d + 2 bit blocks, so every two equal blocks deal
them into cells. Inside a cell they are sorted by Gray rank, where neighbours share long bit patterns. Runs of
neighbours are factored into nodes that hold the bits their members share, level upon level. A search goes down
pairs of nodes and drops whole groups once their shared bits already differ too often.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import textbytes as tb
from tillroll.functions.components import components
from tillroll.workspace import materialize

SEED = 42
FANOUT = 8
#: Node pairs expanded at once, and fingerprints indexed at once, within a task.
STEP, RUN = 1 << 20, 1 << 17


def fingerprint(text: bytes, shingle: int) -> int:
    """64-bit SimHash of a UTF-8 text: words split at ASCII white space, A-Z lowered, repeated shingles counted."""
    words = text.lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])[:n].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], SEED) for i, j in zip(starts, (ends[-n:] - 1).tolist())], np.uint64)
    bits = sum(np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64) for part in np.split(hashes, range(1 << 16, n, 1 << 16)))
    return int(np.packbits(2 * bits > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a long) of every document; a null or blank text has fingerprint zero."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tb.text_buffers(batch.column("text"))
            found = [fingerprint(data[i:j].tobytes(), shingle) for i, j in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Hierarchy over fingerprints sorted by cell and Gray rank; nodes never span two cells."""

    def __init__(self, cells: np.ndarray, codes: np.ndarray):
        self.levels = [(codes, codes, None, None)]  # bits set in all members, bits set in any, first and past-last child
        while len(cells) and (cells[1:] == cells[:-1]).any():
            new = np.append(True, cells[1:] != cells[:-1])
            heads = np.flatnonzero(new)
            within = np.arange(len(cells)) - heads[np.cumsum(new) - 1]
            first = np.flatnonzero(within % FANOUT == 0)
            every, some = self.levels[-1][:2]
            self.levels.append((np.bitwise_and.reduceat(every, first), np.bitwise_or.reduceat(some, first), first, np.append(first[1:], len(cells))))
            cells = cells[first]

    def links(self, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions in one cell whose fingerprints differ in at most `most` bits."""
        top = np.arange(len(self.levels[-1][0]))
        if len(self.levels) > 1:
            yield from self._descend(len(self.levels) - 1, top, top, most)

    def _descend(self, level: int, a: np.ndarray, b: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        _, _, first, last = self.levels[level]
        every, some = self.levels[level - 1][:2]
        wide = last[b] - first[b]
        size = (last[a] - first[a]) * wide
        for k in range(0, len(a), STEP // FANOUT**2):
            part = slice(k, k + STEP // FANOUT**2)
            pair = np.repeat(np.arange(len(a))[part], size[part])
            at = np.arange(len(pair)) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
            x, y = first[a[pair]] + at // wide[pair], first[b[pair]] + at % wide[pair]
            ordered = x < y if level == 1 else x <= y
            x, y = x[ordered], y[ordered]
            near = np.bitwise_count((every[x] & ~some[y]) | (every[y] & ~some[x])) <= most
            if near.any():
                yield from [(x[near], y[near])] if level == 1 else self._descend(level - 1, x[near], y[near], most)


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Unite the sets of each pair; `parent` holds every position's smallest united position."""
    while True:
        x, y = parent[a], parent[b]
        apart = x != y
        if not apart.any():
            return parent
        a, b = a[apart], b[apart]
        np.minimum.at(parent, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
        while (parent[parent] != parent).any():
            parent = parent[parent]


def _cell_links(cells: np.ndarray, codes: np.ndarray, ids: np.ndarray, most: int) -> pa.RecordBatch:
    order = np.lexsort((gray_rank(codes), cells))
    cells, codes, ids = cells[order], codes[order], ids[order]
    parent = np.arange(len(ids))
    for a, b in GrayIndex(cells, codes).links(most):
        parent = _join(parent, a, b)
    tied = np.flatnonzero(parent != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[parent[tied]])], ["a", "b"])


def near_links(codes: DataFrame, most: int = 3, tile: int = 4096) -> DataFrame:
    """Links (a, b) that join all ids of `codes` (id, fingerprint; fingerprints distinct) at most `most` bits apart.

    The links connect exactly what the full pair list would connect, but a cell of m fingerprints gives fewer than
    m of them. Fingerprints are cut into `most` + 2 blocks of bits. Two of them at most `most` bits apart agree in two
    blocks at least, so a cell holds those that share two blocks. A cell of over `tile` members is cut into tiles, one
    for each two of its parts. Tasks read cell by cell, so none has to hold more than a few of them.
    """
    edges = [64 * k // (most + 2) for k in range(most + 3)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    signed = lambda mask: F.lit(mask - (1 << 64) if mask >> 63 else mask)
    blocks = [F.xxhash64(F.lit(k), F.col("fingerprint").bitwiseAND(signed(a | b))) for k, (a, b) in enumerate(combinations(masks, 2))]
    rows = codes.select("id", "fingerprint", F.explode(F.array(*blocks)).alias("cell"))
    crowded = rows.groupBy("cell").agg(F.count("*").alias("n")).where(F.col("n") > tile).select("cell", F.ceil(F.col("n") / tile).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    tiles = (
        rows.join(crowded, "cell", "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .select("id", "fingerprint", "cell", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
        .select("id", "fingerprint", F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for batch in batches:
            held = np.concatenate([held, [batch.column(c).to_numpy() for c in ("cell", "fingerprint", "id")]], 1)
            done = int(np.searchsorted(held[0], held[0, -1])) if held.size else 0  # the last cell can go on
            if done >= RUN:
                yield _cell_links(held[0, :done], held[1, :done].view(np.uint64), held[2, :done], most)
                held = held[:, done:]
        if held.size:
            yield _cell_links(held[0], held[1].view(np.uint64), held[2], most)

    return tiles.repartition("cell").sortWithinPartitions("cell").mapInArrow(work, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = 3) -> DataFrame:
    """Fingerprint and group of every document of `docs` (doc_id, text); one output row per input row.

    Documents are linked where their fingerprints differ in at most `most_bits` bits; `component_id` is the
    smallest doc_id reachable over links. Null, empty and blank texts have fingerprint zero and are linked like any
    other. Repeated rows get equal results. Other columns are ignored.
    """
    marked = materialize(fingerprints(docs, shingle))
    firsts = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    groups = components(near_links(firsts, most_bits))
    named = firsts.join(groups, firsts.id == groups.node, "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
