"""Benchmark decontamination by templates.

Numbers, names and units are replaced by typed placeholders, so that a question asked again with other values still
has the same template. Windows of template words are hashed and joined with those of the benchmark. A match then
counts only if its slots are consistent: each benchmark value must stand for one value where the item occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import textbytes as tb
from tillroll.workspace import materialize

NUMBER_WORDS = (
    "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million"
)
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles meter meters metre metres g kg mg lb lbs ounce ounces "
    "pound pounds gram grams ton tons ml l liter liters litre litres gallon gallons second seconds minute minutes "
    "hour hours day days week weeks month months year years cent cents dollar dollars euro euros percent degrees "
    "kmh mph watt watts volt volts"
)
#: Bits of the filter that keeps windows which cannot match out of the join. Its size is fixed.
FILTER_BITS = 1 << 24
NUMBER, NAME, UNIT = np.uint64(1), np.uint64(2), np.uint64(3)


def _listed(words: str) -> np.ndarray:
    data, offsets = tb.text_buffers(pa.array([words]))
    return np.sort(tb.word_hashes(tb.split_words(data, offsets)))


def _template(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each lower-case word, its placeholder type (0: an ordinary word), and the words per text."""
    digit = (data - np.uint8(48)) < 10
    within = tb.WORDLIKE[data]
    within[1:-1] |= ((data[1:-1] == 44) | (data[1:-1] == 46)) & digit[:-2] & digit[2:]
    words = tb.runs(data, within, offsets)
    hashes = tb.word_hashes(words, tb.lowered(data))
    lead, second = data[words.start], data[np.minimum(words.start + 1, max(len(data) - 1, 0))]
    kind = np.zeros(len(hashes), np.uint64)
    kind[((lead - np.uint8(65)) < 26) | ((lead == 0xC3) & ((second - np.uint8(0x80)) < 31))] = NAME
    kind[digit[words.start] | np.isin(hashes, _listed(NUMBER_WORDS))] = NUMBER
    after = np.flatnonzero(kind[:-1] == NUMBER) + 1
    kind[after[np.isin(hashes[after], _listed(UNITS))]] = UNIT
    return hashes, kind, words.per_text


def _windows(data: np.ndarray, offsets: np.ndarray, width: int, wanted: Callable[[np.ndarray], np.ndarray]) -> pa.StructArray:
    """Windows whose hash passes `wanted`: text, first word, hash, and the value in each slot (0: an ordinary word).

    Each place gives the window of plain words and, if at least half of it is ordinary words, that of the template.
    """
    hashes, kind, per_text = _template(data, offsets)
    start = tb.window_starts(per_text, width)
    text_of, first_word = np.repeat(np.arange(len(per_text)), per_text), np.cumsum(per_text) - per_text
    slots = np.concatenate([[0], np.cumsum(kind > 0)])
    open_ = slots[start + width] - slots[start]
    mixed = start[(open_ > 0) & (2 * open_ <= width)]
    rows = []
    for at, values, typed in ((start, hashes, False), (mixed, np.where(kind > 0, kind, hashes), True)):
        found = tb.range_hashes(values, at, at + width)
        keep = wanted(found)
        at = at[keep]
        slot = np.where(kind > 0, hashes, np.uint64(0))[at[:, None] + np.arange(width)] if typed else np.zeros((len(at), width), np.uint64)
        rows.append((text_of[at], at - first_word[text_of[at]], found[keep].view(np.int64), slot.view(np.int64)))
    text, place, found, slot = (np.concatenate(x) for x in zip(*rows))
    slot = pa.ListArray.from_arrays(pa.array(np.arange(len(text) + 1) * width, pa.int32()), pa.array(slot.ravel()))
    return pa.StructArray.from_arrays([pa.array(text), pa.array(place.astype(np.int64)), pa.array(found), slot], ["text", "place", "window", "slots"])


def template_windows(docs: DataFrame, id_column: str, width: int, known: np.ndarray | None = None) -> DataFrame:
    """(id, place, window, slots) of every window of `docs`, or of those that the bit filter `known` may hold."""
    bits = None if known is None else docs.sparkSession.sparkContext.broadcast(known)

    def wanted(found: np.ndarray) -> np.ndarray:
        if bits is None:
            return np.ones(len(found), bool)
        at = found % np.uint64(FILTER_BITS)
        return (bits.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tb.text_buffers(batch.column("text"))
            for lo, hi, part, at in tb.pieces(data, offsets):
                found = _windows(part, at, width, wanted)
                ids = batch.column("id").slice(lo, hi - lo).take(found.field("text"))
                yield pa.RecordBatch.from_arrays([ids, *(found.field(c) for c in ("place", "window", "slots"))], ["id", "place", "window", "slots"])

    return docs.select(F.col(id_column).cast("long").alias("id"), "text").mapInArrow(work, "id long, place long, window long, slots array<long>")


def _filter(windows: DataFrame) -> np.ndarray:
    """Bit filter of fixed size over the window hashes, gathered as at most FILTER_BITS / 32 numbers."""
    place = windows.select(F.col("window").bitwiseAND(F.lit(FILTER_BITS - 1)).cast("int").alias("place"))
    found = place.groupBy(F.shiftright("place", 5).alias("at")).agg(F.expr("bit_or(shiftleft(1L, place & 31))").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    bits[found.column("at").to_numpy()] = found.column("bits").to_numpy().astype(np.uint32)
    return bits.view(np.uint8)


def _parts(matches: DataFrame, width: int) -> DataFrame:
    """Each match once for every `part` of the document in which its item is judged.

    These are the whole document, the plain windows, and the occurrences: matches whose place in the document is
    equally far from that in the item, and runs of matches where it shifts by less than `width` words at a time, as
    it does where a value has more words than the benchmark's. A part names its document, so that parts of documents
    without an id can be joined too.
    """
    shift = F.col("place") - F.col("item_place")
    by_shift = Window.partitionBy("doc_id", "item_id").orderBy("shift")
    jump = F.coalesce((F.col("shift") - F.lag("shift").over(by_shift) >= width).cast("long"), F.lit(0))
    part = lambda kind, number: F.struct(F.lit(kind).alias("kind"), number.cast("long").alias("number"), "doc_id")
    plain = F.when(~F.exists("item_slots", lambda v: v != 0), part("plain", F.lit(0)))
    parts = F.array_compact(F.array(part("document", F.lit(0)), plain, part("shift", F.col("shift")), part("run", F.col("run"))))
    runs = matches.withColumn("shift", shift).withColumn("jump", jump).withColumn("run", F.sum("jump").over(by_shift))
    return runs.select("doc_id", "item_id", "item_place", "item_slots", "slots", F.explode(parts).alias("part"))


def _short_leaks(docs: DataFrame, benchmark: DataFrame, lengths: range) -> Iterator[DataFrame]:
    """Documents that hold an item of so few words verbatim; one pass over them for each of the lengths that occur."""

    @F.arrow_udf("int")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array(_template(*tb.text_buffers(texts))[2].astype(np.int32))

    sized = benchmark.select("item_id", "text", words("text").alias("words"))
    plain = ~F.exists("slots", lambda v: v != 0)
    for (length,) in sized.where(F.col("words").isin(list(lengths))).select("words").distinct().collect():
        items = template_windows(sized.where(F.col("words") == length), "item_id", length).where(plain)
        found = template_windows(docs, "doc_id", length, _filter(items)).where(plain).select(F.col("id").alias("doc_id"), "window").distinct()
        pairs = found.join(items.select(F.col("id").alias("item_id"), "window").distinct(), "window").select("doc_id", "item_id").distinct()
        yield pairs.select("*", F.lit(1.0).alias("coverage"), F.lit(1.0).alias("consistency"))


def leaks(
    docs: DataFrame, benchmark: DataFrame, width: int = 8, least_coverage: float = 0.5, least_consistency: float = 0.8, least_words: int = 4
) -> DataFrame:
    """Benchmark items that stand in documents: one row per (doc_id, item_id).

    `docs` has (doc_id, text) and `benchmark` (item_id, text). `coverage` is the share of the item's word places
    with a window of `width` words in the document, plain or as a template; at least `least_coverage` is needed.
    `consistency` is the share of matched slots that agree with the commonest value for their benchmark value (1
    where the match is verbatim); at least `least_consistency` is needed. Both must hold in the whole document or in
    one occurrence of the item, so that variants with different values do not hide each other. Windows of plain words
    that cover enough of the item need no look at slots. Items with fewer than `width` words match where they stand word
    for word; those with fewer than `least_words` cannot be told from ordinary speech and never match. Null and empty texts have no windows. Repeated rows count
    once, and all rows without a doc_id count as one document. Other columns are ignored.
    """
    items = template_windows(benchmark, "item_id", width)
    sizes = items.groupBy("id").agg(F.countDistinct("place").alias("places"))
    items = items.select(F.col("id").alias("item_id"), F.col("place").alias("item_place"), "window", F.col("slots").alias("item_slots")).distinct()
    found = template_windows(docs, "doc_id", width, _filter(items)).select(F.col("id").alias("doc_id"), "place", "window", "slots").distinct()
    matches = materialize(_parts(found.join(items, "window"), width))
    pair = ["doc_id", "item_id"]
    part = [*pair, "part"]
    covered = matches.groupBy(*part, "item_place").agg(F.lit(1)).groupBy(*part).agg(F.count("*").alias("covered"))
    values = matches.select(*part, F.explode(F.arrays_zip("item_slots", "slots")).alias("v")).where("v.item_slots <> 0")
    agreed = (
        values.groupBy(*part, "v.item_slots", "v.slots")
        .agg(F.count("*").alias("n"))
        .groupBy(*part, "item_slots")
        .agg(F.max("n").alias("most"), F.sum("n").alias("n"))
        .groupBy(*part)
        .agg((F.sum("most") / F.sum("n")).alias("consistency"))
    )
    long_items = (
        covered.join(sizes.withColumnRenamed("id", "item_id"), "item_id")
        .withColumn("coverage", F.col("covered") / F.col("places"))
        .where(F.col("coverage") >= least_coverage)
        .join(agreed.drop("doc_id"), ["item_id", "part"], "left")
        .withColumn("consistency", F.coalesce("consistency", F.lit(1.0)))
        .where(F.col("consistency") >= least_consistency)
        .groupBy(*pair)
        .agg(F.max(F.struct("coverage", "consistency")).alias("best"))
        .select(*pair, "best.*")
    )
    return reduce(DataFrame.unionByName, _short_leaks(docs, benchmark, range(least_words, width)), long_items)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
