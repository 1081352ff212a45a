"""Secret scan: patterns of credentials, and values in credential contexts that would take an attacker many guesses.

A value after words such as "password is" or "Authorization: Bearer" can be a real secret or a placeholder like
"changeme". Its guess cost decides: dynamic programming finds the cheapest way to put the value together from
dictionary words, dates, repeats, keyboard walks and single characters tried by brute force.
"""

from __future__ import annotations

import json
import math
import os
import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "guess")

ASSIGN = re.compile(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGNED = 6

# Names of credentials in English, German, French and Spanish, and verbs that may stand between a name and its value.
NAMES = (
    "password", "passwd", "passphrase", "passcode", "pwd", "secret", "token", "api key", "access key", "private key", "credential",
    "passwort", "kennwort", "schlüssel", "mot de passe", "contraseña",
)
VERBS = ("is", "was", "ist", "lautet", "est", "es")
_NAME = rf"""(?i)(?<![^\W_])(?:{"|".join(n.replace(" ", "[ _-]?") for n in NAMES)})s?["']?"""
_VALUE = r"""["'`]?([^\s"'`<>]+)"""
ASSIGNED = re.compile(rf"{_NAME}\s{{0,4}}[:=]{{1,2}}>?\s{{0,4}}{_VALUE}")
AUTHORIZATION = re.compile(rf"""(?i)authorization["']?\s?[:=]\s?["']?(?:bearer|basic|token)\s{_VALUE}""")
# In prose, only a value with a digit counts: "the password is required" names none.
STATED = re.compile(rf"""{_NAME}\s(?:{"|".join(VERBS)})\s?:?\s(?=\S*[0-9]){_VALUE}""")
# A password inside an address, as in scheme://user:password@host.
ADDRESS = re.compile(r"(?<=://)[^\s:/@]+:([^\s/@]+)@")
_TRAILING = ".,;:!?)]}"
#: Patterns by what stands in lower case in every text that they match; most texts need none of them.
_NAMED = ("pass", "pwd", "secret", "token", "key", "credential", "kennwort", "schl", "contrase")
CONTEXTS = ((ASSIGNED, _NAMED), (AUTHORIZATION, ("authorization",)), (STATED, _NAMED), (ADDRESS, ("://",)))

# Passwords that lists of leaked accounts put first, most frequent first.
COMMON = (
    "password", "123456", "qwerty", "letmein", "welcome", "admin", "iloveyou", "monkey", "dragon", "master",
    "changeme", "secret", "login", "princess", "sunshine", "football", "passwort", "example", "test", "user",
)
# Rows of a keyboard; neighbours in a row, either way, make a walk.
ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "qwertzuiop", "azertyuiop", "abcdefghijklmnopqrstuvwxyz")
NEXT_KEYS = {pair for row in ROWS for line in (row, row[::-1]) for pair in zip(line, line[1:])}
# Signs that often stand for letters.
LOOKALIKES = str.maketrans("@4310$5!7", "aaeiossit")

DATE = re.compile(r"(?:(?:19|20)[0-9]{2}([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12][0-9]|3[01])|(?:0[1-9]|[12][0-9]|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)?[0-9]{2}|(?:19|20)[0-9]{2})")
DATE_GUESSES = math.log10(365 * 100)
YEAR_GUESSES = math.log10(100)
LONGEST_WORD = 20
LONGEST_UNIT = 8
#: Guesses, as a power of ten, that each further part of a value adds, since its place is unknown.
PER_PART = math.log10(2)


def load_words(path: str) -> dict[str, int]:
    """Whole words of a word-level BPE vocabulary file with their rank, after the most common passwords."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    words = [w[:-4] for w in sorted(vocabulary, key=vocabulary.get) if w.endswith("</w>")]
    listed = dict.fromkeys([*COMMON, *(w for w in words if 3 <= len(w) <= LONGEST_WORD and w.isalpha())])
    return {w: rank for rank, w in enumerate(listed, 1)}


def _character(c: str) -> float:
    """Guesses for one character tried by brute force, as a power of ten."""
    if c.isdigit():
        return 1.0
    return math.log10(26 if c.isalpha() and c.isascii() else 33 if c.isascii() else 100)


def _parts(value: str, words: Mapping[str, int]) -> Iterator[tuple[int, int, float]]:
    """(start, end, cost) of the words, dates, keyboard walks and repeats in `value`."""
    lower = value.lower()
    lower = lower if len(lower) == len(value) else value
    plain, n = lower.translate(LOOKALIKES), len(value)
    for i in range(n):
        for j in range(i + 3, min(n, i + LONGEST_WORD) + 1):
            rank = words.get(lower[i:j])
            swapped = rank is None
            if rank := rank or words.get(plain[i:j]):
                styled = value[i:j] != lower[i:j]
                yield i, j, math.log10(rank) + PER_PART * (swapped + styled * (1 if value[i:j].istitle() or value[i:j].isupper() else j - i))
        if date := DATE.match(value, i):
            yield i, date.end(), YEAR_GUESSES if date.end() - i == 4 else DATE_GUESSES
    start = 0
    for i in range(1, n + 1):
        if i == n or (lower[i - 1], lower[i]) not in NEXT_KEYS:
            if i - start >= 3:
                yield start, i, math.log10(2 * sum(map(len, ROWS)) * (i - start))
            start = i
    for unit in range(1, min(LONGEST_UNIT, n // 2) + 1):
        start = 0
        for i in range(unit, n + 1):
            if i == n or value[i] != value[i - unit]:
                times = (i - start) // unit
                if times >= 2 and times * unit >= 3:
                    yield start, start + times * unit, sum(map(_character, value[start : start + unit])) + math.log10(times)
                start = i - unit + 1


def guess_cost(value: str, words: Mapping[str, int]) -> float:
    """Guesses that find `value`, as a power of ten: the cheapest segmentation into known parts and single characters."""
    ending: dict[int, list[tuple[int, float]]] = {}
    for start, end, cost in _parts(value, words):
        ending.setdefault(end, []).append((start, cost))
    best = [0.0]
    for end, c in enumerate(value, 1):
        best.append(min([best[-1] + _character(c), *(best[start] + cost + PER_PART for start, cost in ending.get(end, ()))]))
    return best[-1]


def find_secrets(text: str, words: Mapping[str, int], least_guesses: float) -> list[tuple[str, int, int, float | None]]:
    """(kind, start, end, guesses) of every secret in `text`, by start, then kind; places count code points."""
    lower, found = text.lower(), []
    if any(name in lower for name in _NAMED):
        found += [("assign", *m.span(), guess_cost(m[1], words)) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_ASSIGNED]
    covered = [(start, end) for _, start, end, _ in found]
    found += [("access", *m.span(), None) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), None) for m in HEX.finditer(text)]
    for pattern, hints in CONTEXTS:
        for m in pattern.finditer(text) if any(hint in lower for hint in hints) else ():
            value = m[1].rstrip(_TRAILING)
            start, end = m.start(1), m.start(1) + len(value)
            if value and not any(a <= start and end <= b for a, b in covered):
                cost = guess_cost(value, words)
                if cost >= least_guesses:
                    found.append(("guess", start, end, cost))
                    covered.append((start, end))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secrets(docs: DataFrame, words: Mapping[str, int], least_guesses: float = 9.0) -> DataFrame:
    """Find the secrets of every text of `docs` (doc_id, text): doc_id and secrets, one output row per input row.

    Each secret has a kind, start and past-last code point, and where its context names a credential, `guesses`, the
    power of ten of the guesses it withstands. Kinds: `assign`, a credential's name with an assigned value, weak ones
    too; `access`, an access key id; `hex`, a long hexadecimal string; `guess`, a value in any credential context that
    takes at least 10 ** `least_guesses` guesses and lies in no `assign` span. `words` ranks dictionary words.

    A null or empty text has no secrets. Repeated rows and null ids are kept. Other columns are ignored. Time and memory
    grow in proportion to a text's length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(dict(words))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            found = [
                [dict(zip(("kind", "start", "end", "guesses"), s)) for s in find_secrets(text.as_py() or "", known, least_guesses)]
                for text in batch.column("text")
            ]
            kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("guesses", pa.float64())])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(kind))], ["doc_id", "secrets"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        work, f"doc_id {id_type}, secrets array<struct<kind: string, start: long, end: long, guesses: double>>"
    )


def secret_digests(found: DataFrame) -> DataFrame:
    """Per document: secrets of each pattern, a digest of their places, and all places as text."""
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    patterns = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(F.array_join(F.transform(patterns, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", place), ",").alias("spans"),
    )


def default_words() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_secrets(spark: SparkSession, data_dir: str, words_path: str | None = None) -> DataFrame:
    """Secrets in every document, as counts, digests and places."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return secret_digests(secrets(docs, load_words(words_path or default_words())))
