"""Quality rules with cross-document line frequency.

The normalised lines of each text are hashed, and a line that stands in too many different texts of one host (menus,
notices, mottos) is taken as furniture and removed. Each text is then measured: basic counts, repeated lines, repeated
passages and removed words. A document that loses most of its words with those lines is depleted and rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import textbytes as tb
from tillroll.workspace import materialize

SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
PASSAGE_WORDS = 8

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "removed_words")
RESULT = f"struct<{', '.join(f'{c}: long' for c in COUNTS)}, text: string>"


def _grouped(text: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the entries by text and key, and where a new (text, key) starts in that order."""
    both = tb.mix(key + tb.mix(text.astype(np.uint64)))
    order = np.argsort(both, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = both[order][1:] != both[order][:-1]
    return order, new


def _repeat_words(words: tb.Words, hashes: np.ndarray) -> np.ndarray:
    """Per text, the words covered by passages that occur at least twice in it."""
    start = tb.window_starts(words.per_text, PASSAGE_WORDS)
    text = words.text
    if not len(start):
        return np.zeros(len(words.per_text), np.int64)
    order, new = _grouped(text[start], tb.range_hashes(hashes, start, start + PASSAGE_WORDS))
    group = np.cumsum(new) - 1
    repeated = start[order[np.bincount(group)[group] > 1]]
    edges = np.bincount(repeated, minlength=len(text) + 1) - np.bincount(repeated + PASSAGE_WORDS, minlength=len(text) + 1)
    covered = np.cumsum(edges)[: len(text)] > 0
    return np.bincount(text[covered], minlength=len(words.per_text))


def _lines(data: np.ndarray, words: tb.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and past-last word of each line that holds words, and the hash of its words in lower case."""
    line_of = np.searchsorted(np.flatnonzero(data == 10), words.start) + words.text  # texts also end lines
    first = np.flatnonzero(np.diff(line_of, prepend=-1))
    last = np.append(first[1:], len(line_of))[: len(first)]
    return first, last, tb.range_hashes(tb.word_hashes(words, tb.lowered(data)), first, last)


def _measure(data: np.ndarray, offsets: np.ndarray, words: tb.Words, first: np.ndarray) -> list[np.ndarray]:
    n, text = len(offsets) - 1, words.text
    starts_char = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = starts_char[words.end] - starts_char[words.start]
    symbols = np.concatenate([[0], np.cumsum(SYMBOLS[data])])

    line_text = text[first]
    bounds = np.unique(np.concatenate([np.flatnonzero(data == 10), offsets]))
    at = np.searchsorted(bounds, words.start[first], "right") - 1
    begin = np.where(data[np.minimum(bounds[at], max(len(data) - 1, 0))] == 10, bounds[at] + 1, bounds[at]) if len(first) else first
    begin = np.minimum(begin, words.start[first])
    order, new = _grouped(line_text, tb.range_hashes(data, begin, bounds[at + 1] if len(first) else first))
    return [
        words.per_text,
        np.bincount(text, chars, minlength=n).astype(np.int64),
        symbols[offsets[1:]] - symbols[offsets[:-1]],
        np.bincount(line_text[order[~new]], minlength=n),
        _repeat_words(words, tb.word_hashes(words)),
    ]


def _without(texts: pa.Array, text: np.ndarray, number: np.ndarray) -> pa.Array:
    """The texts without some lines, given by text (in order) and number of the line in it."""
    if not len(text):
        return texts
    changed, at = np.unique(text, return_index=True)
    raw, left = texts.view(pa.binary()), []
    for t, numbers in zip(changed.tolist(), np.split(number, at[1:])):
        gone = set(numbers.tolist())
        left.append(b"\n".join(line for k, line in enumerate(raw[t].as_py().split(b"\n")) if k not in gone))
    mask = np.zeros(len(texts), bool)
    mask[changed] = True
    return pc.replace_with_mask(raw, pa.array(mask), pa.array(left, pa.binary())).view(pa.string())


def text_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, site, text_key, lines) of `docs`, with the hashes of the distinct normalised lines of each text."""
    names = ["doc_id", "site", "text_key"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tb.text_buffers(batch.column("text"))
            for lo, hi, part, at in tb.pieces(data, offsets):
                words = tb.split_words(part, at)
                first, _, normal = _lines(part, words)
                text = words.text[first]
                order, new = _grouped(text, normal)
                heads = np.sort(order[new])
                ends = np.concatenate([[0], np.cumsum(np.bincount(text[heads], minlength=hi - lo))])
                lines = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(normal[heads].view(np.int64)))
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(lo, hi - lo) for c in names), lines], [*names, "lines"])

    return docs.select(*names, "text").mapInArrow(work, "doc_id long, site long, text_key long, lines array<long>")


def _judge(texts: pa.Array, frequent: pa.Array) -> pa.Array:
    """Counts of each text, and the text without the lines whose hashes are in `frequent`."""
    data, offsets = tb.text_buffers(texts)
    texts, done = texts.cast(pa.string()), []
    for lo, hi, part, at in tb.pieces(data, offsets):
        words = tb.split_words(part, at)
        first, last, normal = _lines(part, words)
        text, listed = words.text[first], frequent.slice(lo, hi - lo)
        owner = np.repeat(np.arange(hi - lo), pc.fill_null(pc.list_value_length(listed), 0).to_numpy(zero_copy_only=False))
        hashes = listed.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        gone = np.isin(tb.mix(normal + tb.mix(text.astype(np.uint64))), tb.mix(hashes + tb.mix(owner.astype(np.uint64))))
        removed = np.bincount(text[gone], (last - first)[gone], hi - lo).astype(np.int64)
        breaks = np.flatnonzero(part == 10)
        number = np.searchsorted(breaks, words.start[first[gone]]) - np.searchsorted(breaks, at[text[gone]])
        counts = [pa.array(c, pa.int64()) for c in (*_measure(part, at, words, first), removed)]
        done.append(pa.StructArray.from_arrays([*counts, _without(texts.slice(lo, hi - lo), text[gone], number)], [*COUNTS, "text"]))
    return pa.concat_arrays(done) if done else pa.array([], pa.struct([*((c, pa.int64()) for c in COUNTS), ("text", pa.string())]))


def judged(
    docs: DataFrame,
    host: str = "source",
    least_documents: int = 20,
    least_words: int = 20,
    most_removed: float = 0.7,
    most_repeated: float = 0.3,
) -> DataFrame:
    """The rows of `docs` with all their columns in `row`, and what `quality_rules` finds for each."""
    site = F.xxhash64(F.coalesce(F.concat(F.lit("h"), F.col(host).cast("string")), F.lit("")))
    marked = docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("row"), F.col("doc_id").cast("long"), "text", site.alias("site"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    texts = materialize(text_lines(marked).groupBy("site", "text_key").agg(F.min("doc_id").alias("doc_id"), F.first("lines").alias("lines")))
    lines = texts.select("doc_id", "site", "text_key", F.explode("lines").alias("line"))
    frequent = (
        lines.groupBy("site", "line")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "text_key")).alias("first"))
        .where(F.col("n") >= least_documents)
        .select("site", "line", F.col("first.text_key").alias("keeper"))
    )
    removed = (
        lines.join(frequent, ["site", "line"])
        .where(F.col("text_key") != F.col("keeper"))
        .groupBy("site", "text_key")
        .agg(F.collect_list("line").alias("frequent"))
    )
    judge = F.arrow_udf(_judge, RESULT).asNondeterministic()  # so that a filter on its results does not run it twice
    lost, n = F.col("removed_words"), F.col("n_words")
    failed = (n < least_words) | (100 * F.col("n_repeat_words") > round(100 * most_repeated) * n)
    return (
        marked.join(removed, ["site", "text_key"], "left")
        .select("row", "doc_id", judge("text", "frequent").alias("found"))
        .select("row", "doc_id", "found.*")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (lost <= most_removed * n) & (n - lost >= least_words))
    )


def quality_rules(docs: DataFrame, **limits: object) -> DataFrame:
    """Judge every document of `docs` (doc_id, text and the `host` column); one output row per input row.

    `limits` are those of `judged`. A line is removed where it stands in at least `least_documents` different texts of
    a host, however large the host is. Exact copies count as one text, and the text with the smallest doc_id keeps the
    line, so that no content is lost everywhere. `text` is the text without its removed lines; the counts are those of
    the whole text. `base_failed` marks documents with fewer than `least_words` words or with more than
    `most_repeated` of their words in repeated passages. `kept` is false for those, and where the removed lines hold
    more than `most_removed` of the words or leave fewer than `least_words`.

    A null text counts as empty and fails the base rules. Documents without a host form one group. Repeated rows get
    equal results. Other columns are ignored.
    """
    return judged(docs, **limits).select("doc_id", *COUNTS[:-1], "base_failed", "kept", "removed_words", "text")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts, the verdict and the text without frequent lines for every document."""
    return quality_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
