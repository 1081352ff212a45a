"""Pseudo-likelihood scores from a bidirectional window network, trained in numpy over the whole corpus.

A small network predicts every word from the words on both sides. Words in order of frequency form classes, and a word
is chosen in three steps, each of which depends on the context: its class, a group of words in the class, and the word
in the group. The product of the three is the probability of the word, and a document scores by the sum of their
logarithms. Neighbours enter the network by their class, adjacent ones also by vectors for their group and word. Words
too rare for the vocabulary have a class of their own, where their hash takes the place of group and word. Every task fits
its own part of the corpus from a common start, and the weighted mean of the fitted networks is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import textbytes as tb
from tillroll.workspace import materialize

#: A class has up to DIGITS groups of DIGITS words. The last class is for the words outside the vocabulary.
CLASSES, DIGITS, HIDDEN = 64, 64, 16
PER_CLASS = DIGITS * DIGITS
RARE = (CLASSES - 1) * PER_CLASS
OUTSIDE = CLASSES * PER_CLASS
SIDES = (-2, -1, 1, 2)
#: The words next to the predicted one, which enter by their own vectors and not by their class alone.
NEXT = slice(1, 3)
#: Words per training step: few while there is much to learn, more after the first EARLY steps.
BATCH, LARGE_BATCH, EARLY = 2048, 1 << 14, 64


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-case word, and the words per text."""
    words = tb.split_words(data, offsets, tb.WORDLIKE)
    return tb.word_hashes(words, tb.lowered(data)).view(np.int64), words.per_text


def _log(share: np.ndarray) -> np.ndarray:
    return np.log(np.maximum(share, 1e-30)).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities of each row's options. Values beyond the limits, where float32 ends, stand for certainty."""
    p = np.exp(np.clip(logits, -80, 80, out=logits), out=logits)
    p /= (p @ np.ones(p.shape[1], p.dtype))[:, None]
    return p


@dataclass
class Vocabulary:
    """Hashes of the words with places of their own and how often each occurs; number and occurrences of all rarer words."""

    words: np.ndarray
    counts: np.ndarray
    rare_words: int = 0
    rare_count: int = 0


def vocabulary(docs: DataFrame) -> Vocabulary:
    """Count all words of all documents. Words from the lowest frequency at which they all find a place get one."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_words(part, at)[0], return_counts=True) for _, _, part, at in tb.pieces(*tb.text_buffers(batch.column("text")))]
            if found:
                words, place = np.unique(np.concatenate([w for w, _ in found]), return_inverse=True)
                total = np.bincount(place, np.concatenate([n for _, n in found]), len(words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(total)], ["word", "n"])

    counted = materialize(docs.select("text").mapInArrow(work, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    sizes = sorted(((r.n, r.words) for r in counted.groupBy("n").agg(F.count("*").alias("words")).collect()), reverse=True)
    held = int(np.searchsorted(np.cumsum([words for _, words in sizes]), RARE, "right"))
    rarer = sizes[held:]
    kept = counted.where(F.col("n") > (rarer[0][0] if rarer else 0)).orderBy(F.desc("n"), "word").toArrow()
    return Vocabulary(kept.column("word").to_numpy(), kept.column("n").to_numpy(), sum(w for _, w in rarer), sum(n * w for n, w in rarer))


@dataclass
class Network:
    """Place of each word of the vocabulary, shares of groups and words before context, and the trained weights."""

    words: np.ndarray
    places: np.ndarray
    group_share: np.ndarray
    word_share: np.ndarray
    sizes: np.ndarray
    rare_share: float
    weights: dict[str, np.ndarray]

    def __post_init__(self) -> None:
        self.unpack(self.pack())

    @classmethod
    def start(cls, known: Vocabulary, seed: int = 0) -> Network:
        """Network before training. The words, most frequent first, fill classes of about equal weight, as far as they have room."""
        n, before = len(known.words), np.append(0, np.cumsum(known.counts))
        places, weight, sizes, lo = np.zeros(n, np.int64), np.zeros(OUTSIDE), np.zeros(CLASSES, np.int64), 0
        for c in range(CLASSES - 1):
            left = CLASSES - 1 - c
            hi = int(np.searchsorted(before, before[lo] + (before[-1] - before[lo]) / left))
            hi = min(max(hi, lo + 1, n - (left - 1) * PER_CLASS), lo + PER_CLASS, n)
            places[lo:hi] = c * PER_CLASS + np.arange(hi - lo)
            sizes[c], lo = hi - lo, hi
        weight[places] = known.counts
        weight[RARE:], sizes[-1] = max(known.rare_count, 1) / PER_CLASS, PER_CLASS
        groups = weight.reshape(-1, DIGITS).sum(1)
        classes = groups.reshape(-1, DIGITS).sum(1)
        group_share = _log(groups.reshape(-1, DIGITS) / np.maximum(classes, 1)[:, None])
        word_share = _log(weight.reshape(-1, DIGITS) / np.maximum(groups, 1e-30)[:, None])
        draw, order = np.random.default_rng(seed).normal, np.argsort(known.words)
        weights = {
            "near": draw(0, 0.3, (len(SIDES), CLASSES + 1, HIDDEN)),
            "side": draw(0, 1, (len(SIDES[NEXT]), HIDDEN)),
            "near_group": draw(0, 0.1, (CLASSES * DIGITS + 1, HIDDEN)),
            "near_word": draw(0, 0.1, (CLASSES * DIGITS + 1, HIDDEN)),
            "base": np.zeros(HIDDEN),
            "out": draw(0, 0.1, (HIDDEN, CLASSES)),
            "prior": np.log((classes + 1) / (classes.sum() + CLASSES)),
            "group": np.zeros((CLASSES, HIDDEN, DIGITS)),
            "word": np.zeros((CLASSES, HIDDEN, DIGITS)),
        }
        rare_share = min(0.0, float(np.log(PER_CLASS / max(known.rare_words, 1))))
        return cls(known.words[order], places[order], group_share, word_share, sizes, rare_share, {k: v.astype(np.float32) for k, v in weights.items()})

    def pack(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def unpack(self, flat: np.ndarray) -> None:
        at = 0
        for k, w in self.weights.items():
            self.weights[k] = flat[at : at + w.size].reshape(w.shape).astype(np.float32)
            at += w.size

    def contexts(self, words: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word, and the places of the words around it; positions beyond the text have a place of their own."""
        own = RARE + (words & (PER_CLASS - 1))
        if len(self.words):
            found = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            own = np.where(self.words[found] == words, self.places[found], own)
        edge = len(SIDES) // 2
        gap = np.repeat(np.arange(len(per_text)) + 1, per_text) * edge
        wide = np.full(len(own) + (len(per_text) + 1) * edge, OUTSIDE)
        position = np.arange(len(own)) + gap
        wide[position] = own
        return own, np.stack([wide[position + s] for s in SIDES])

    def vectors(self, near: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entries of the adjacent words in the tables of groups and words, and their vectors."""
        near = near[NEXT]
        group, word = near // DIGITS, near // PER_CLASS * DIGITS + near % DIGITS
        return group, word, self.weights["near_group"][group] + self.weights["near_word"][word]

    def forward(self, near: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hidden values and class probabilities."""
        w = self.weights
        hidden = np.tanh(sum(w["near"][s][near[s] // PER_CLASS] for s in range(len(SIDES))) + sum(vectors * w["side"][:, None]) + w["base"])
        return hidden, _softmax(hidden @ w["out"] + w["prior"])

    def choices(self, hidden: np.ndarray, own: np.ndarray) -> Iterator[tuple[str, int, np.ndarray, np.ndarray, np.ndarray]]:
        """The choices of group and word in each class: table, class, which words, what they chose, and all probabilities."""
        kind = own // PER_CLASS
        order = np.argsort(kind.astype(np.uint8), kind="stable")
        ends = np.searchsorted(kind[order], np.arange(CLASSES + 1))
        for c in np.flatnonzero(np.diff(ends)):
            rows = order[ends[c] : ends[c + 1]]
            place, values = own[rows], hidden[rows]
            if self.sizes[c] > DIGITS:
                yield "group", c, rows, place // DIGITS % DIGITS, _softmax(values @ self.weights["group"][c] + self.group_share[c])
            if self.sizes[c] > 1:
                yield "word", c, rows, place % DIGITS, _softmax(values @ self.weights["word"][c] + self.word_share[place // DIGITS])

    def step(self, own: np.ndarray, near: np.ndarray, squares: dict[str, np.ndarray], rate: float) -> None:
        """One step of Adagrad on a batch of words."""
        w, n = self.weights, len(own)
        group, word, vectors = self.vectors(near)
        hidden, p = self.forward(near, vectors)
        p[np.arange(n), own // PER_CLASS] -= 1
        p /= n
        grads = {k: np.zeros_like(w[k]) for k in w}
        grads["out"], grads["prior"], back = hidden.T @ p, p.sum(0), p @ w["out"].T
        for table, c, rows, chosen, q in self.choices(hidden, own):
            q[np.arange(len(rows)), chosen] -= 1
            q /= n
            grads[table][c] = hidden[rows].T @ q
            back[rows] += q @ w[table][c].T
        back *= 1 - hidden * hidden
        grads["base"] = back.sum(0)
        marks, at = np.zeros((n, CLASSES + 1), np.float32), np.arange(n)
        for s in range(len(SIDES)):
            marks[at, near[s] // PER_CLASS] = 1
            grads["near"][s] = marks.T @ back
            marks[at, near[s] // PER_CLASS] = 0
        grads["side"] = (back * vectors).sum(1)
        group, word = group.ravel(), word.ravel()
        for k in range(HIDDEN):
            spread = np.outer(w["side"][:, k].astype(float), back[:, k]).ravel()
            grads["near_group"][:, k] = np.bincount(group, spread, len(w["near_group"]))
            grads["near_word"][:, k] = np.bincount(word, spread, len(w["near_word"]))
        for k, g in grads.items():
            squares[k] += g * g
            w[k] -= rate * g / np.sqrt(squares[k])

    def word_logs(self, words: np.ndarray, per_text: np.ndarray) -> np.ndarray:
        """Log-probability of every word given the words around it."""
        own, near = self.contexts(words, per_text)
        logs = np.where(own >= RARE, self.rare_share, 0.0)
        for lo in range(0, len(own), 1 << 14):
            part = slice(lo, lo + (1 << 14))
            hidden, p = self.forward(near[:, part], self.vectors(near[:, part])[2])
            logs[part] += np.log(p[np.arange(len(p)), own[part] // PER_CLASS] + 1e-30)
            for _, _, rows, chosen, q in self.choices(hidden, own[part]):
                logs[lo + rows] += np.log(q[np.arange(len(rows)), chosen] + 1e-30)
        return logs


def fit(docs: DataFrame, rate: float = 0.1) -> Network:
    """Count and fit over all documents of `docs` (text)."""
    net = Network.start(vocabulary(docs))
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own_net = replace(shared.value, weights=dict(shared.value.weights))
        squares, seen, steps = {k: np.full_like(w, 1e-6) for k, w in own_net.weights.items()}, 0, 0
        for batch in batches:
            for _, _, part, at in tb.pieces(*tb.text_buffers(batch.column("text"))):
                own, near = own_net.contexts(*_words(part, at))
                lo = 0
                while lo < len(own):
                    part = slice(lo, lo + (BATCH if steps < EARLY else LARGE_BATCH))
                    own_net.step(own[part], near[:, part], squares, rate)
                    lo, steps = part.stop, steps + 1
                seen += len(own)
        flat = own_net.pack().astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * seen), pa.array(np.full(len(flat), seen))], ["at", "value", "seen"])

    fitted = docs.select("text").mapInArrow(work, "at long, value double, seen long").groupBy("at").agg((F.sum("value") / F.greatest(F.sum("seen"), F.lit(1))).alias("value"), F.sum("seen").alias("seen")).where("seen > 0").orderBy("at").toArrow()
    if len(fitted):
        net.unpack(fitted.column("value").to_numpy())
    return net


def score(docs: DataFrame, net: Network) -> DataFrame:
    """Pseudo-likelihood of every document of `docs` (doc_id, text); one output row per input row.

    Gives n_words, log_likelihood (the sum over all words) and log_per_word, which is null for a text without words,
    null or empty ones included. Repeated rows get equal results. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tb.text_buffers(batch.column("text"))
            for lo, hi, part, at in tb.pieces(data, offsets):
                words, per_text = _words(part, at)
                total = np.bincount(np.repeat(np.arange(hi - lo), per_text), shared.value.word_logs(words, per_text), hi - lo)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(lo, hi - lo), pa.array(per_text.astype(np.int64)), pa.array(total)], ["doc_id", "n_words", "log_likelihood"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, n_words long, log_likelihood double")
    return scored.withColumn("log_per_word", F.try_divide("log_likelihood", "n_words"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network fitted to all of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score(docs, fit(docs))
