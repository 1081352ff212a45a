"""SentencePiece encoding and decoding in numpy, with the ids that the model's own library gives.

A text is cut where no piece can cross, and each distinct unit is encoded once. Units of equal length advance
together through a Viterbi pass: substring hashes probe the sorted piece keys, and every end position keeps a
pointer back to the start of its last piece. For a merge (BPE) model the admissible last piece is unique. Two
neighbouring pieces may stand side by side exactly if no merge across their border would have come first, which is
checked by undoing their merges from the latest to the earliest.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

from tillroll.llm import textbytes as tb

SPACE = 0x2581
#: Characters with a smaller code have a row in the table of pairs that no piece holds side by side.
PAIRED = 0x250
#: Distinct units whose pieces a task remembers before it starts afresh.
REMEMBERED = 1 << 19
#: Bytes of a column that are turned into one batch of results.
STEP = 1 << 22
#: Ids that are decoded together.
DECODED = 1 << 17


@dataclass
class Vocabulary:
    """Pieces of a merge model by id: score, last merge (left and right part) and UTF-8 bytes."""

    keys: np.ndarray  # sorted hashes of the pieces that merging can reach
    ids: np.ndarray  # their ids
    score: np.ndarray  # one entry more than ids: a character without a piece
    left: np.ndarray
    right: np.ndarray
    length: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    bytes_at: int  # id of byte 0
    space: int
    spaces: dict[int, list[int]]  # pieces of runs of spaces, by length
    apart: np.ndarray  # whether no piece holds two characters side by side, by their rows


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _rows(codes: np.ndarray) -> np.ndarray:
    """Row of each character in the table of pairs; all from PAIRED - 1 on share the last one."""
    return np.where(codes == SPACE, 32, np.minimum(codes, PAIRED - 1)).astype(np.intp)


def _merge(text: str, scores: dict[str, float]) -> tuple[list[str], tuple[str, str]]:
    """Pieces that merging leaves of a text, and the parts of the last merge: best pairs first, of equals the leftmost."""
    parts, last = list(text), ("", "")
    before, after = list(range(-1, len(parts) - 1)), [*range(1, len(parts)), -1]
    pairs = [(-scores[a + b], i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]
    heapify(pairs)
    while pairs:
        _, i, a, b = heappop(pairs)
        j = after[i]
        if j < 0 or (parts[i], parts[j]) != (a, b):
            continue  # one of the two has been merged since
        last, parts[i], parts[j], after[i] = (a, b), a + b, "", after[j]
        if after[i] >= 0:
            before[after[i]] = i
        for k in (before[i], i):
            if k >= 0 and after[k] >= 0 and parts[k] + parts[after[k]] in scores:
                heappush(pairs, (-scores[parts[k] + parts[after[k]]], k, parts[k], parts[after[k]]))
    return [part for part in parts if part], last


def load(path: str, longest_run: int = 256) -> Vocabulary:
    """Read a SentencePiece BPE model with byte fallback and plain (identity) normalisation.

    Runs of up to `longest_run` spaces are worked out beforehand; longer ones when they occur.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    plain = [i for i in range(n) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    text = {i: model.id_to_piece(i) for i in plain}
    ids, scores = {p: i for i, p in text.items()}, {p: model.get_score(i) for i, p in text.items()}
    if any(chr(SPACE) in p[1:] and p.strip(chr(SPACE)) for p in ids):
        raise ValueError("pieces that cross a space are not supported")
    left, right = np.full(n + 1, -1, np.int32), np.full(n + 1, -1, np.int32)
    reached = []
    for i, piece in text.items():
        parts, last = _merge(piece, scores)
        if len(parts) == 1:
            reached.append(i)
            if len(piece) > 1:
                left[i], right[i] = ids.get(last[0], n), ids.get(last[1], n)
    score = np.full(n + 1, np.inf)
    score[[i for i in reached if len(text[i]) > 1]] = [scores[text[i]] for i in reached if len(text[i]) > 1]
    codes = [_codes(text[i]) for i in reached]
    ends = np.cumsum([len(c) for c in codes])
    codes = np.concatenate(codes)
    keys = tb.range_hashes(codes, np.append(0, ends[:-1]), ends)
    apart = np.ones((PAIRED, PAIRED), bool)
    apart[-1] = apart[:, -1] = False
    row = _rows(codes)
    inner = np.setdiff1d(np.arange(1, len(codes)), ends)
    apart[row[inner - 1], row[inner]] = False
    order = np.argsort(keys)
    length = np.ones(n + 1, np.int32)
    length[reached] = [len(text[i]) for i in reached]
    raw = [text[i].replace(chr(SPACE), " ").encode() if i in text else bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else b"" for i in range(n)]
    spaces = {k: [ids[p] for p in _merge(chr(SPACE) * k, scores)[0]] for k in range(2, longest_run + 1)}
    return Vocabulary(
        keys[order], np.array(reached, np.int32)[order], score, left, right, length,
        np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]), model.piece_to_id("<0x00>"), ids[chr(SPACE)], spaces, apart,
    )


def _ragged(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of every entry, one entry after the other."""
    return np.arange(int(count.sum())) + np.repeat(start - (np.cumsum(count) - count), count)


class Codec:
    """Encoder and decoder for one vocabulary; remembers the pieces of units it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.v = vocabulary
        self.likely = np.zeros(1 << 20, bool)
        self.likely[vocabulary.keys >> np.uint64(44)] = True
        self._forget()

    def _forget(self) -> None:
        self.known, self.start, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, np.int32)

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece of each substring hash, or -1. Most are ruled out by their leading bits before the search."""
        found = np.full(hashes.shape, -1, np.int32)
        likely = np.nonzero(self.likely[hashes >> np.uint64(44)])
        sought = hashes[likely]
        at = np.minimum(np.searchsorted(self.v.keys, sought), len(self.v.keys) - 1)
        found[likely] = np.where(self.v.keys[at] == sought, self.v.ids[at], -1)
        return found

    def _lasting(self, ends: np.ndarray, row: np.ndarray, border: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether pieces a and b, which meet at `border`, stay apart under merging. ends: [unit, end, length] -> piece."""
        v, good = self.v, np.ones(len(row), bool)
        wide, flat = ends.shape[2], ends.ravel()
        at, limit, strict = np.arange(len(row)), np.full(len(row), -np.inf), np.ones(len(row), bool)
        base = (row * ends.shape[1] + border) * wide
        while len(at):
            lb = v.length[b]
            whole = v.length[a] + lb
            joined = np.where(whole < wide, flat[base + lb * wide + np.minimum(whole, wide - 1)], -1)
            s = v.score[joined]
            bad = (joined >= 0) & ((s > limit) | (~strict & (s == limit)))
            good[at[bad]] = False
            sa, sb = v.score[a], v.score[b]
            latest = np.minimum(sa, sb)
            go = np.flatnonzero(~bad & (latest < np.inf))
            at, base, a, b, limit = at[go], base[go], a[go], b[go], latest[go]
            strict = sa[go] < sb[go]  # the later merge is undone; of equal ones the right one came later
            a, b = np.where(strict, v.right[a], a), np.where(strict, b, v.left[b])
        return good

    def _units(self, hashes: tb.RangeHashes, start: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of units of `size` characters: ids in order, one row after the other, and how many in each row."""
        n, widest = len(start), min(size, int(self.v.length.max()))
        ends = np.full((n, size + 1, widest + 1), -1, np.int32)
        for m in range(1, widest + 1):
            first = start[:, None] + np.arange(size - m + 1)
            ends[:, m:, m] = self._find(hashes(first, first + m))
        single = ends[:, 1:, 1]
        single[single < 0] = len(self.v.left) - 1
        last, back = np.zeros((n, size + 1), np.int32), np.zeros((n, size + 1), np.int32)
        for j in range(1, size + 1):
            row, m = np.nonzero(ends[:, j, : j + 1] >= 0)
            piece = ends[row, j, m]
            inner = m < j
            r, k, q = row[inner], m[inner], piece[inner]
            stays = np.ones(len(row), bool)
            stays[inner] = self._lasting(ends, r, j - k, last[r, j - k], q)
            last[row[stays], j], back[row[stays], j] = piece[stays], m[stays]
        used, at = np.zeros((n, size + 1), bool), np.full(n, size)
        rows = np.arange(n)
        while len(rows):
            used[rows, at] = True
            at = at - back[rows, at]
            rows, at = rows[at > 0], at[at > 0]
        return last[used], used.sum(1)

    def _learn(self, codes: np.ndarray, hashes: tb.RangeHashes, keys: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        if len(self.known) + len(keys) > REMEMBERED:
            self._forget()
        missing = len(self.v.left) - 1
        parts = [(self.known, self.count, self.flat)]
        for size in np.unique(end - start):
            for at in np.array_split(chosen := np.flatnonzero(end - start == size), 1 + len(chosen) * int(size) // (1 << 18)):
                pieces, count = self._units(hashes, start[at], int(size))
                if (pieces == missing).any():  # characters without a piece become the bytes of their UTF-8 form
                    place = np.repeat(start[at], count) + self._before(pieces, count)
                    raw = [[self.v.bytes_at + b for b in chr(codes[k]).encode("utf-8", "replace")] if p == missing else [p] for p, k in zip(pieces.tolist(), place)]
                    count = np.bincount(np.repeat(np.arange(len(at)), count), [len(r) for r in raw], len(at)).astype(np.int64)
                    pieces = np.fromiter((p for r in raw for p in r), np.int32)
                parts.append((keys[at], count, pieces))
        known, count, flat = (np.concatenate(x) for x in zip(*parts))
        start = np.concatenate([self.start, len(self.flat) + (np.cumsum(count[len(self.count) :]) - count[len(self.count) :])]).astype(np.int64)
        order = np.argsort(known, kind="stable")
        self.known, self.start, self.count, self.flat = known[order], start[order], count[order], flat

    def _before(self, pieces: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Characters of the unit that stand before each piece."""
        done = np.cumsum(self.v.length[pieces]) - self.v.length[pieces]
        return done - np.repeat(done[np.cumsum(count) - count], count)

    def _piece_ids(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each text has."""
        leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        filled = np.flatnonzero(np.diff(leads))
        if not len(filled):
            return np.zeros(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        codes = np.insert(_codes(data.tobytes().decode()), leads[filled], 32)
        codes[codes == 32] = SPACE
        first = leads[filled] + np.arange(len(filled))
        cut, row = codes == SPACE, _rows(codes)
        cut[1:] |= self.v.apart.ravel()[row[:-1] * PAIRED + row[1:]]
        cut[first] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(codes))
        hashes = tb.RangeHashes(codes)
        keys, example, unit = np.unique(hashes(start, end), return_index=True, return_inverse=True)
        new = np.isin(keys, self.known, assume_unique=True, invert=True)
        if new.any():
            if len(self.known) + new.sum() > REMEMBERED:
                self._forget()
                new[:] = True
            self._learn(codes, hashes, keys[new], start[example[new]], end[example[new]])
        at = np.searchsorted(self.known, keys)[unit]
        count = self.count[at]
        ids = self.flat[_ragged(self.start[at], count)]
        total = np.zeros(len(offsets) - 1, np.int64)
        total[filled] = np.add.reduceat(count, np.searchsorted(start, first))
        bare = ids == self.v.space
        if (bare[1:] & bare[:-1]).any():
            return self._space_runs(ids, total, bare)
        return ids, total

    def _space_runs(self, ids: np.ndarray, total: np.ndarray, bare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace spaces that stand side by side by the pieces of their run."""
        text = np.repeat(np.arange(len(total)), total)
        new = np.ones(len(ids), bool)
        new[1:] = ~(bare[1:] & bare[:-1] & (text[1:] == text[:-1]))
        head = np.flatnonzero(new)
        length = np.diff(np.append(head, len(ids)))
        swaps = {int(i): self._run(int(k)) for i, k in zip(np.flatnonzero(length > 1), length[length > 1])}
        count = np.ones(len(head), np.int64)
        count[list(swaps)] = [len(s) for s in swaps.values()]
        out = np.repeat(ids[head], count)
        at = np.cumsum(count) - count
        for i, s in swaps.items():
            out[at[i] : at[i] + len(s)] = s
        return out, np.bincount(text[head], count, len(total)).astype(np.int64)

    def _run(self, k: int) -> list[int]:
        if k not in self.v.spaces:
            texts = {i: " " * int(self.v.offsets[i + 1] - self.v.offsets[i]) for s in self.v.spaces.values() for i in s} | {self.v.space: " "}
            scores = {t: float(self.v.score[i]) for i, t in texts.items()}
            ids = {t: i for i, t in texts.items()}
            self.v.spaces[k] = [ids[p] for p in _merge(" " * k, scores)[0]]
        return self.v.spaces[k]

    def encode(self, column: pa.Array) -> pa.Array:
        """List of ids for each text; a null text gives an empty list."""
        data, offsets = tb.text_buffers(column)
        ids, total = zip(*(self._piece_ids(part, at) for _, _, part, at in tb.pieces(data, offsets))) if len(column) else ([np.zeros(0, np.int32)], [np.zeros(0, np.int64)])
        ends = np.concatenate([[0], np.cumsum(np.concatenate(total))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))

    def decode(self, column: pa.Array) -> pa.Array:
        """Text of each list of ids; a null list gives an empty text, and bytes that are not UTF-8 become U+FFFD."""
        lists = column.fill_null([]) if column.null_count else column
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        ends = np.append(0, np.cumsum(pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False))).astype(np.int64)
        texts: list[str] = []
        for first, last, part, at in tb.pieces(ids, ends, DECODED):
            start = self.v.offsets[part]
            size = self.v.offsets[part + 1] - start
            raw = self.v.data[_ragged(start, size)].tobytes()
            cuts = np.append(0, np.cumsum(size))[at].tolist()
            texts += [raw[i:j].decode("utf-8", "replace")[1:] for i, j in zip(cuts[:-1], cuts[1:])]
        return pa.array(texts, pa.string())


_codecs: dict[int, Codec] = {}


def _codec(shared) -> Codec:
    """The task process's codec for a broadcast vocabulary."""
    if id(shared) not in _codecs:
        _codecs.clear()
        _codecs[id(shared)] = Codec(shared.value)
    return _codecs[id(shared)]


def _with_column(docs: DataFrame, name: str, kind: DataType, source: str, model: Broadcast[Vocabulary], work: Callable[[Codec, pa.Array], pa.Array]) -> DataFrame:
    """`docs` with a column computed from `source`, a few megabytes of rows at a time."""
    kept = docs.drop(name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            step = max(1, batch.num_rows * STEP // max(batch.column(source).nbytes, 1))
            for lo in range(0, batch.num_rows, step):
                part = batch.slice(lo, step)
                yield pa.RecordBatch.from_arrays([*part.columns, work(codec, part.column(source))], [*part.schema.names, name])

    return kept.mapInArrow(run, StructType([*kept.schema.fields, StructField(name, kind)]))


def encoded(docs: DataFrame, model: Broadcast[Vocabulary], text: str = "text", name: str = "piece_ids") -> DataFrame:
    """`docs` with the ids of its `text` column in the array column `name`, which is replaced if there is one.

    Null and empty texts give an empty array. Repeated rows get equal results.
    """
    return _with_column(docs, name, ArrayType(IntegerType()), text, model, Codec.encode)


def decoded(docs: DataFrame, model: Broadcast[Vocabulary], ids: str = "piece_ids", name: str = "decoded") -> DataFrame:
    """`docs` with the texts of its array column `ids` in the column `name`, which is replaced if there is one.

    The text comes back exactly, except that the character U+2581, the model's own mark for a space, comes back as
    one. A null or empty array gives an empty text.
    """
    return _with_column(docs, name, StringType(), ids, model, Codec.decode)


def shared_model(spark: SparkSession, path: str) -> Broadcast[Vocabulary]:
    """The vocabulary of a model file, read where the job is started and sent to all tasks."""
    return spark.sparkContext.broadcast(load(path))


def default_model() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them restores the text."""
    model = shared_model(spark, model_path or default_model())
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    restored = decoded(encoded(docs, model), model)
    return restored.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))
