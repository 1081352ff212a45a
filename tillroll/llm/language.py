"""Language identification by character models with interpolated Kneser-Ney smoothing.

Each language gets a trigram model over lower-case letters, with one space between words. The models share sorted
arrays of packed character sequences, so that one search finds the log-probabilities for all languages at once. The
language with the lowest cross-entropy per character wins; a text that even the winner finds much stranger than its
own training texts is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import textbytes as tb
from tillroll.llm.toxicity import held_out

BITS, SPACE = np.uint64(21), 32
DISCOUNT = 0.75
_tables: list[np.ndarray] = []


def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point, whether it is a letter, and its lower-case form if that is a single character."""
    if not _tables:
        every = [chr(i) for i in range(0x110000)]
        low = np.arange(0x110000, dtype=np.uint32)
        for i, c in enumerate(every):
            if c.isupper() and len(small := c.lower()) == 1:
                low[i] = ord(small)
        _tables.extend([np.fromiter(map(str.isalpha, every), bool, 0x110000), low])
    return _tables[0], _tables[1]


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of each text with one space before each word and after the last, and where each text starts."""
    letter, low = _characters()
    leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    codes = np.insert(np.where(letter[codes], low[codes], np.uint32(SPACE)), leads[:-1], SPACE)
    first = leads[:-1] + np.arange(len(leads) - 1)
    keep = codes != SPACE
    keep[1:] |= keep[:-1]
    keep[first] = True
    return codes[keep], np.append(np.cumsum(keep)[first] - 1, keep.sum())


def trigrams(codes: np.ndarray) -> np.ndarray:
    """Packed sequence of each character and the two before it; spaces stand before the first."""
    wide = np.concatenate([[SPACE, SPACE], codes]).astype(np.uint64)
    return wide[:-2] << (BITS + BITS) | wide[1:-1] << BITS | wide[2:]


@dataclass
class Models:
    """Log-probabilities of known trigrams, and what is needed to score the others; one column per language."""

    languages: list[str]
    keys: np.ndarray
    logs: np.ndarray
    contexts: np.ndarray  # first two characters of the known trigrams
    spare: np.ndarray  # probability they leave for other characters
    pairs: np.ndarray
    pair_p: np.ndarray
    middles: np.ndarray
    middle_spare: np.ndarray
    singles: np.ndarray
    single_p: np.ndarray
    limit: np.ndarray | None = None  # highest cross-entropy that a language accepts

    def _held(self, keys: np.ndarray, values: np.ndarray, sought: np.ndarray, default: float) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, sought), len(keys) - 1)
        return np.where((keys[at] == sought)[:, None], values[at], default)

    def _backed_off(self, grams: np.ndarray) -> np.ndarray:
        low, last = grams & np.uint64((1 << 42) - 1), grams & np.uint64((1 << 21) - 1)
        single = self._held(self.singles, self.single_p, last, 0) + 1e-6
        pair = self._held(self.pairs, self.pair_p, low, 0) + self._held(self.middles, self.middle_spare, low >> BITS, 1) * single
        return np.log(self._held(self.contexts, self.spare, grams >> BITS, 1) * pair)

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.keys, grams), len(self.keys) - 1)
        out = self.logs[at]
        new = np.flatnonzero(self.keys[at] != grams)
        out[new] = self._backed_off(grams[new])
        return out

    def entropies(self, codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Cross-entropy per character of each text under each language. The first letters see two spaces before them."""
        return np.add.reduceat(-self.log_probabilities(self._own(codes, starts)), starts[:-1]) / np.diff(starts)[:, None]

    @staticmethod
    def _own(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        grams = trigrams(codes)
        grams[starts[:-1]] = (SPACE << 42) | (SPACE << 21) | SPACE  # each text begins with a space
        inside = starts[:-1][np.diff(starts) > 1] + 1
        grams[inside] = np.uint64((SPACE << 42) | (SPACE << 21)) | codes[inside].astype(np.uint64)
        return grams


def _share(keys: np.ndarray, group: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Discounted share of each count within its group, and for each group the share that discounting leaves over."""
    groups, at = np.unique(group, return_inverse=True)
    total, kinds = (np.zeros((len(groups), count.shape[1])) for _ in range(2))
    np.add.at(total, at, count)
    np.add.at(kinds, at, count > 0)
    safe = np.maximum(total, 1)
    return np.maximum(count - DISCOUNT, 0) / safe[at], groups, np.where(total > 0, DISCOUNT * kinds / safe, 1), at


def _continuations(keys: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """In how many different sequences each shorter key ends one."""
    short, at = np.unique(keys, return_inverse=True)
    seen = np.zeros((len(short), count.shape[1]))
    np.add.at(seen, at, count > 0)
    return short, seen


def build(languages: list[str], keys: np.ndarray, count: np.ndarray) -> Models:
    """Models from trigram counts: sorted packed keys, and one column of counts per language."""
    three, contexts, spare, _ = _share(keys, keys >> BITS, count)
    pairs, pair_count = _continuations(keys & np.uint64((1 << 42) - 1), count)
    two, middles, middle_spare, _ = _share(pairs, pairs >> BITS, pair_count)
    singles, single_count = _continuations(pairs & np.uint64((1 << 21) - 1), pair_count)
    one = single_count / np.maximum(single_count.sum(0), 1)
    models = Models(languages, keys, np.zeros(0), contexts, spare, pairs, two, middles, middle_spare, singles, one)
    models.logs = np.log(three + np.exp(models._backed_off(keys))).astype(np.float32)
    return models


def fit(docs: DataFrame, most: int = 2000, least_accepted: float = 0.999, most_languages: int = 1000) -> Models:
    """Learn one model per value of `lang` from documents that are not held out.

    About `most` documents of each language are drawn by hashed id; of over `most_languages` languages, those with
    most documents are learned. A language accepts texts up to the cross-entropy
    that the share `least_accepted` of its own drawn documents stay under, with a margin of a tenth.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "lang", "text")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    sizes = F.broadcast(sizes.orderBy(F.desc("n"), "lang").limit(most_languages))
    drawn = known.join(sizes, "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) * F.col("n") < F.lit(float(most << 30))).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            for name in sorted(set(names)):
                data, offsets = tb.text_buffers(batch.column("text").filter(pa.array(names == name)))
                for _, _, part, at in tb.pieces(data, offsets):
                    grams, n = np.unique(Models._own(*letters(part, at)), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(n)), pa.array(grams.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counts = drawn.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    names = counts.column("lang").to_pylist()
    languages = sorted(set(names))
    if not languages:
        return Models([], *[np.zeros(0)] * 10)
    column = {name: i for i, name in enumerate(languages)}
    keys, at = np.unique(counts.column("gram").to_numpy().view(np.uint64), return_inverse=True)
    table = np.zeros((len(keys), len(languages)))
    table[at, [column[n] for n in names]] = counts.column("n").to_numpy()
    models = build(languages, keys, table)
    own = _scores(drawn.withColumn("doc_id", F.lit(0)), models, "lang").where("lang = own").groupBy("lang")
    limits = {r["lang"]: r["limit"] for r in own.agg(F.percentile_approx("entropy", least_accepted, 1000).alias("limit")).collect()}
    models.limit = np.array([1.1 * limits.get(name, np.inf) for name in languages])
    return models


def _scores(docs: DataFrame, models: Models, own: str | None = None) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = shared.value
        for batch in batches:
            data, offsets = tb.text_buffers(batch.column("text"))
            for lo, hi, part, at in tb.pieces(data, offsets):
                codes, starts = letters(part, at)
                some = np.diff(starts) > 1
                if models.languages:
                    entropy = models.entropies(codes, starts)
                    best = entropy.argmin(1)
                    rank = np.exp(4 * (entropy.min(1)[:, None] - entropy))
                    name, score, lowest = np.array(models.languages, object)[best], 1 / rank.sum(1), entropy.min(1)
                    strange = lowest > models.limit[best] if models.limit is not None else np.zeros(len(best), bool)
                else:
                    some[:], name, score, lowest, strange = False, np.full(hi - lo, None), np.zeros(hi - lo), np.zeros(hi - lo), np.zeros(hi - lo, bool)
                columns = [np.where(some, name, "und"), np.where(some, score, 0.0), np.where(some, lowest, np.nan), strange | ~some]
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(lo, hi - lo) for c in ("doc_id", "own")), pa.array(columns[0], pa.string()), *map(pa.array, columns[1:])], ["doc_id", "own", "lang", "score", "entropy", "rejected"])

    named = docs.select(F.col("doc_id").cast("long"), (F.col(own) if own else F.lit("")).alias("own"), "text")
    return named.mapInArrow(work, "doc_id long, own string, lang string, score double, entropy double, rejected boolean")


def identify(docs: DataFrame, models: Models) -> DataFrame:
    """Language of every document of `docs` (doc_id, text); one output row per input row.

    `lang_pred` is the language with the lowest cross-entropy, or `und` for a text that is null or has no letter (and
    for every text if no language was learned). `score` is the winner's share among the languages, 0 for `und`.
    `rejected` marks texts unlike anything learned. Only the text enters the prediction. Ties go to the name that
    comes first. Other columns are ignored.
    """
    return _scores(docs, models).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "rejected")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by models learned from the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return identify(docs, fit(docs))
