"""Toxicity scores from a small bidirectional gated recurrent network, trained and run in numpy.

A word enters as the sum of its own hashed embedding and those of its leading and trailing characters, so unseen
forms of a known stem are recognised. The network reads windows of 32 words that overlap by half, pools each
window's states by attention, and a text scores as its highest window. Fitting follows the same rule: the window
that scores highest answers for its text's label.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import textbytes as tb

BUCKETS, WIDTH, HIDDEN = 1 << 16, 8, 8
BLOCK = 16
LEADING, TRAILING = (3, 4, 5), (3,)
#: Blocks of words that pass through the network together.
STEP = 4096


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word (word, leading and trailing characters) and the words per text."""
    words = tb.split_words(data, offsets, tb.WORDLIKE)
    hashes, start, end = tb.RangeHashes(tb.lowered(data)), words.start, words.end
    found = [hashes(start, end), *(hashes(start, np.minimum(start + k, end)) for k in LEADING), *(hashes(np.maximum(end - k, start), end) for k in TRAILING)]
    salted = [((h >> np.uint64(8)) * np.uint64(2 * k + 3) >> np.uint64(16)) % np.uint64(BUCKETS) for k, h in enumerate(found)]
    return np.stack(salted, axis=1).astype(np.int32), words.per_text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.float32(0.5) * np.tanh(np.float32(0.5) * x) + np.float32(0.5)


def _gru(gates: list[np.ndarray], mask: list[np.ndarray], u: np.ndarray, kept: list | None) -> list[np.ndarray]:
    """States after each word; padding resets the state. Arrays are (unit, window)."""
    h, n = np.zeros((HIDDEN, gates[0].shape[1]), np.float32), HIDDEN
    states = []
    for x, m in zip(gates, mask):
        s = u @ h
        open_ = _sigmoid(x[: 2 * n] + s[: 2 * n])
        z, r = open_[:n], open_[n:]
        new = np.tanh(x[2 * n :] + r * s[2 * n :])
        if kept is not None:
            kept.append((h, z, r, new, s[2 * n :], m))
        h = (new + z * (h - new)) * m
        states.append(h)
    return states


def _gru_gradients(kept: list, u: np.ndarray, out: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Gradients of the gate inputs of each word and of the recurrent weights, given those of the states."""
    du, dh, inputs = np.zeros_like(u), 0, []
    for (h, z, r, new, s, m), d in zip(reversed(kept), reversed(out)):
        d = (d + dh) * m
        dn = d * (1 - z) * (1 - new * new)
        dz, dr = d * (h - new) * z * (1 - z), dn * s * r * (1 - r)
        inputs.append(np.concatenate([dz, dr, dn]))
        back = np.concatenate([dz, dr, dn * r])
        du += back @ h.T
        dh = d * z + u.T @ back
    return inputs[::-1], du


class Network:
    """Embeddings, two recurrent passes, attention pooling and a logistic output."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        h = HIDDEN
        self.p = {
            "embed": draw(0, 0.1, (BUCKETS, WIDTH)),
            "wx": draw(0, 0.5, (WIDTH, 6 * h)),
            "bx": np.tile(np.repeat([1.0, 0.0, 0.0], h), 2),
            "uf": draw(0, 0.3, (3 * h, h)),
            "ub": draw(0, 0.3, (3 * h, h)),
            "v": draw(0, 0.3, 2 * h),
            "w": draw(0, 0.3, 2 * h),
            "b": np.array([-1.0]),
        }
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _pool(self, gates: list[np.ndarray], mask: list[np.ndarray], kept: tuple[list, list] | None = None):
        h = 3 * HIDDEN
        ahead = _gru([g[:h] for g in gates], mask, self.p["uf"], kept and kept[0])
        behind = _gru([g[h:] for g in gates[::-1]], mask[::-1], self.p["ub"], kept and kept[1])[::-1]
        states = np.stack([np.concatenate(x) for x in zip(ahead, behind)])
        weight = np.einsum("tuw,u->tw", states, self.p["v"]) * 4 - 1e4 * (1 - np.stack(mask))
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tuw,tw->uw", states, weight)
        return self.p["w"] @ pooled * 4 + self.p["b"], states, weight, pooled

    def window_logits(self, features: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logit of every window, the first window of each text, and the word slot (block, place) of each word."""
        blocks = np.maximum(1, -(-per_text // BLOCK))
        first = np.cumsum(blocks) - blocks
        slot = np.arange(len(features)) + np.repeat(first * BLOCK - (np.cumsum(per_text) - per_text), per_text)
        total = int(blocks.sum())
        same = np.ones(total, np.float32)
        same[first[1:] - 1] = same[-1] = 0
        logits = np.empty(total, np.float32)
        for lo in range(0, total, STEP):
            hi = min(lo + STEP, total)
            i, j = np.searchsorted(slot, [lo * BLOCK, (hi + 1) * BLOCK])
            place, full = slot[i:j] - lo * BLOCK, np.zeros((hi - lo + 1) * BLOCK, np.float32)
            full[place] = 1
            x = np.zeros((len(full), WIDTH), np.float32)
            x[place] = sum(self.p["embed"][features[i:j, k]] for k in range(features.shape[1]))
            gates = np.ascontiguousarray((x @ self.p["wx"] + self.p["bx"]).reshape(-1, BLOCK, 6 * HIDDEN).transpose(1, 2, 0))
            full = np.ascontiguousarray(full.reshape(-1, BLOCK).T)
            mask = [m[:-1] for m in full] + [m[1:] * same[lo:hi] for m in full]
            logits[lo:hi] = self._pool([g[:, :-1] for g in gates] + [g[:, 1:] for g in gates], mask)[0]
        return logits, first, slot

    def text_logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Highest window logit of each text."""
        logits, first, _ = self.window_logits(*word_features(data, offsets))
        return np.maximum.reduceat(logits, first)

    def gradients(self, rows: np.ndarray, mask: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the log loss over windows: embedding rows (place, window, feature), mask (place, window)."""
        p, h = self.p, 3 * HIDDEN
        x = p["embed"][rows].sum(2) * mask[..., None]
        gates, kept = [g.T for g in x @ p["wx"] + p["bx"]], ([], [])
        logit, states, weight, pooled = self._pool(gates, list(mask), kept)
        d = (_sigmoid(logit) - label) / len(label)
        out = {"w": 4 * (pooled @ d), "b": d.sum(keepdims=True)}
        dpool = 4 * np.outer(p["w"], d)
        dweight = np.einsum("tuw,uw->tw", states, dpool)
        dscore = weight * (dweight - (weight * dweight).sum(0)) * 4
        dstate = weight[:, None] * dpool + dscore[:, None] * p["v"][:, None]
        out["v"] = np.einsum("tuw,tw->u", states, dscore)
        df, out["uf"] = _gru_gradients(kept[0], p["uf"], list(dstate[:, :HIDDEN]))
        db, out["ub"] = _gru_gradients(kept[1], p["ub"], list(dstate[::-1, HIDDEN:]))
        dgate = np.stack([np.concatenate(g).T for g in zip(df, db[::-1])]) * mask[..., None]
        out["wx"], out["bx"] = np.einsum("twi,twg->ig", x, dgate), dgate.sum((0, 1))
        out["embed"] = dgate @ p["wx"].T
        return out


def train(texts: pa.Array, labels: np.ndarray, epochs: int = 6, rate: float = 0.02, batch: int = 32, seed: int = 0) -> Network:
    """Fit a network to texts labelled 0 or 1 with Adam, one window per text and step."""
    net, rng = Network(seed), np.random.default_rng(seed)
    data, offsets = tb.text_buffers(texts)
    ready = []
    for lo, hi, part, at in tb.pieces(data, offsets):
        features, per_text = word_features(part, at)
        ready += zip(np.split(features, np.cumsum(per_text)[:-1]), labels[lo:hi])
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items()}
    step, steps = 0, epochs * -(-len(ready) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(ready))
        for lo in range(0, len(order), batch):
            chosen = [ready[i] for i in order[lo : lo + batch]]
            features, per_text = np.concatenate([f for f, _ in chosen]), np.array([len(f) for f, _ in chosen])
            logits, first, slot = net.window_logits(features, per_text)
            best = np.array([a + np.argmax(logits[a:b]) for a, b in zip(first, np.append(first[1:], len(logits)))])
            places = best * BLOCK + np.arange(2 * BLOCK)[:, None]
            word = np.searchsorted(slot, places)
            word_text = np.append(np.repeat(np.arange(len(chosen)), per_text), -1)
            mask = ((np.append(slot, -1)[word] == places) & (word_text[word] == np.arange(len(chosen)))).astype(np.float32)
            rows = features[np.minimum(word, len(features) - 1)] if len(features) else np.zeros((*places.shape, 1 + len(LEADING) + len(TRAILING)), np.int32)
            grads = net.gradients(rows, mask, np.array([y for _, y in chosen], np.float32))
            step += 1
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, g in grads.items():
                m, s = moments[k]
                at = slice(None)
                if k == "embed":
                    at, where = np.unique(rows[mask > 0], return_inverse=True)
                    full = np.zeros((len(at), WIDTH), np.float32)
                    np.add.at(full, where.reshape(-1, rows.shape[2]), g[mask > 0][:, None])
                    g = full
                m[at] = 0.9 * m[at] + 0.1 * g
                s[at] = 0.99 * s[at] + 0.01 * g * g
                net.p[k][at] -= pace * m[at] / (1 - 0.9**step) / (np.sqrt(s[at] / (1 - 0.99**step)) + 1e-6)
    return net


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a fifth of all, by the checksum of the id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit(docs: DataFrame, labels: DataFrame, most: int = 8000) -> Network:
    """Network fitted to at most `most` labelled documents, drawn by hashed id from those not held out.

    `labels` holds (doc_id, toxic); null labels are skipped, and of conflicting ones the higher counts. Without a usable
    label every text gets the same score, below 0.5.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    drawn = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").repartition(1)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        if len(table):
            net = train(table.column("text"), table.column("toxic").to_numpy().astype(np.float32))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(net.p)], pa.binary())], ["net"])

    net = Network()
    fitted = sample.sortWithinPartitions("doc_id").select("text", "toxic").mapInArrow(work, "net binary").first()
    if fitted:
        net.p = pickle.loads(fitted["net"])
    else:
        net.p["w"][:] = 0
    return net


def scorer(spark: SparkSession, net: Network) -> Callable[[Column | str], Column]:
    """Column function from a text to its toxicity between 0 and 1.

    Null, empty and wordless texts get the score of an empty window.
    """
    model = spark.sparkContext.broadcast(net)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        pieces = tb.pieces(*tb.text_buffers(texts), tb.PIECE_BYTES // 2)
        logits = [model.value.text_logits(part, at).astype(np.float64) for _, _, part, at in pieces]
        return pa.array(1 / (1 + np.exp(-np.concatenate([*logits, np.zeros(0)]))))

    return score


def toxicity(docs: DataFrame, net: Network) -> DataFrame:
    """Score of every document of `docs` (doc_id, text): doc_id, held_out, score (0 to 1), predicted (score >= 0.5).

    Only the text enters a score. Repeated rows get equal results. Other columns are ignored.
    """
    scored = docs.select(F.col("doc_id").cast("long"), scorer(docs.sparkSession, net)("text").alias("score"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a network fitted to the stored labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return toxicity(docs, fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
