"""License scan: stretches of normalised text compared with license templates by the Dice coefficient of word bigrams.

A stretch that is alike enough holds most of a template's bigrams, so it holds one of the template's rarest third. Only
around those is anything compared, and only stretches whose length allows the wanted coefficient. Where licenses differ
in few words, such as a version, those words decide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import textbytes as tb

# How notices name each license, by SPDX identifier.
NAMES: dict[str, list[str]] = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "Zlib": ["the zlib License"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0", "the Creative Commons CC0 1.0 Universal Public Domain Dedication"],
}
# Grants and notices as the licenses word them.
GRANTS: dict[str, list[str]] = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
    ],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "BSD-2-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution.",
    ],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials "
        "provided with the distribution. Neither the name of the copyright holder nor the names of its contributors may "
        "be used to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
# The GNU and Creative Commons licenses are named by rule: kind, short name and versions; conditions, versions and scope.
GNU = (("General", "GPL", ("2.0", "3.0")), ("Lesser General", "LGPL", ("2.1", "3.0")), ("Affero General", "AGPL", ("3.0",)))
GNU_GRANT = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
    "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
CONDITIONS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
CREATIVE_COMMONS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
SCOPES = {"3.0": "Unported", "4.0": "International"}
# A notice after one of these words grants nothing, also with one of the others between them ("isn't", "not yet").
NEGATIONS = ("not", "never", "neither", "nor", "isn", "aren")
BETWEEN = ("t", "yet", "currently", "released", "licensed", "distributed", "available")


def license_templates() -> dict[str, list[str]]:
    """Notices and grants of common licenses, by SPDX identifier."""
    names, grants = dict(NAMES), dict(GRANTS)
    for kind, short, versions in GNU:
        for version in versions:
            plain = version.removesuffix(".0")
            names[f"{short}-{version}"] = [f"the GNU {kind} Public License, version {plain}", f"the {short}v{plain}"]
            grants[f"{short}-{version}"] = [GNU_GRANT.format(kind, plain)]
    for code in CREATIVE_COMMONS:
        for version, scope in SCOPES.items():
            conditions = "-".join(CONDITIONS[c] for c in code.split("-"))
            names[f"CC-{code}-{version}"] = [f"CC {code} {version}", f"a Creative Commons {conditions} {version} {scope} License"]
    return {
        spdx: [f"{verb} under {name}." for name in known for verb in ("Released", "Licensed")] + grants.get(spdx, []) + [f"SPDX-License-Identifier: {spdx}"]
        for spdx, known in names.items()
    }


TEMPLATES = license_templates()
#: Templates of different licenses that are at least this alike are told apart by the words that only one of them has.
RIVALS = 0.3


class Template(NamedTuple):
    """A license text as hashed sets: its bigrams, the rarest of them, and per similar template the words of one only."""

    license: str
    grams: np.ndarray
    rare: np.ndarray
    rivals: list[tuple[frozenset[int], frozenset[int]]]


class Bigrams(NamedTuple):
    """Bigrams of lower-case words in order: hash, number of the first word over all texts, and text."""

    gram: np.ndarray
    word: np.ndarray
    text: np.ndarray


#: Text, license, coefficient, first word and past-last word over all texts.
Match = tuple[int, str, float, int, int]


def _bigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[Bigrams, np.ndarray, np.ndarray]:
    """Bigrams, the hash of every word, and the number of each text's first word."""
    words = tb.split_words(data, offsets, tb.WORDLIKE)
    hashes, text = tb.word_hashes(words, tb.lowered(data)), words.text
    at = np.flatnonzero(text[1:] == text[:-1])
    return Bigrams(tb.mix(hashes[at] * np.uint64(3) + hashes[at + 1]), at, text[at]), hashes, np.cumsum(words.per_text) - words.per_text


def _dice(one: set[int], other: set[int]) -> float:
    return 2 * len(one & other) / (len(one) + len(other))


def prepare(templates: Mapping[str, list[str]], least: float) -> list[Template]:
    """Templates with their rarest bigrams; of these, every stretch with a coefficient of at least `least` holds one."""
    listed = []
    for name, texts in templates.items():
        for text in texts:
            grams, words, _ = _bigrams(*tb.text_buffers(pa.array([text])))
            if len(grams.gram):
                listed.append((name, set(grams.gram.tolist()), set(words.tolist())))
    used = Counter(g for _, grams, _ in listed for g in grams)
    found = []
    for name, grams, words in listed:
        missing = int(len(grams) * (1 - least / (2 - least)) + 1e-9)
        rare = sorted(grams, key=lambda g: (used[g], g))[: missing + 1]
        rivals = {(frozenset(words - theirs), frozenset(theirs - words)) for other, others, theirs in listed if other != name and _dice(grams, others) >= RIVALS}
        found.append(Template(name, np.array(sorted(grams), np.uint64), np.array(rare, np.uint64), sorted(rivals, key=str)))
    return found


def _is_meant(template: Template, words: set[int]) -> bool:
    """Whether a stretch has more of the template's own words than of any similar template's."""
    share = lambda own: len(own & words) / len(own) if own else 0.5
    return all(share(own) > share(theirs) for own, theirs in template.rivals)


def _stretches(found: Bigrams, hashes: np.ndarray, templates: list[Template], least: float) -> Iterator[Match]:
    """Each template's matches."""
    rare = np.unique(np.concatenate([t.rare for t in templates]))
    likely = np.zeros(1 << 16, bool)
    likely[rare >> np.uint64(48)] = True
    some = np.flatnonzero(likely[found.gram >> np.uint64(48)])
    some = some[np.isin(found.gram[some], rare)]
    held = set(found.gram[some].tolist())
    for template in templates:
        if held.isdisjoint(template.rare.tolist()):
            continue
        size = len(template.grams)
        reach = int((2 - least) / least * size + 1e-9)
        hits = some[np.isin(found.gram[some], template.rare)]
        for near in np.split(hits, np.flatnonzero((np.diff(hits) > reach) | (np.diff(found.text[hits]) > 0)) + 1):
            text = found.text[near[0]]
            lo = max(near[0] - reach, np.searchsorted(found.text, text))
            hi = min(near[-1] + reach + 1, np.searchsorted(found.text, text, "right"))
            yield from _apart(_around(found, hashes, template, least, int(lo), int(hi), reach), lambda m: (-m[2], m[3] - m[4], m[3]))


def _apart(matches: Iterable[Match], rank: Callable[[Match], tuple]) -> list[Match]:
    """Matches that share no words, the first by `rank` of those that do."""
    best: list[Match] = []
    for m in sorted(matches, key=lambda m: (m[0], *rank(m))):
        if not any(m[3] < b[4] and b[3] < m[4] for b in takewhile(lambda b: b[0] == m[0], reversed(best))):
            best.append(m)
    return best


def _around(found: Bigrams, hashes: np.ndarray, template: Template, least: float, lo: int, hi: int, reach: int) -> Iterator[Match]:
    """For each first bigram between `lo` and `hi`, the stretch with the highest coefficient, the longest of equals."""
    grams, size = found.gram[lo:hi], len(template.grams)
    known = np.isin(grams, template.grams)
    order = np.argsort(grams, kind="stable")
    earlier = np.full(len(grams), -1)
    same = grams[order[1:]] == grams[order[:-1]]
    earlier[order[1:][same]] = order[:-1][same]
    ahead = np.append(0, np.cumsum(known))
    for a in np.flatnonzero(known):
        # Repeated bigrams count once, so a stretch can be longer than `reach`; it then only repeats itself.
        b = min(a + reach, len(grams))
        if 2 * (ahead[b] - ahead[a]) < least / (2 - least) * 2 * size - 1e-9:
            continue
        new = earlier[a:b] < a
        dice = 2 * np.cumsum(new & known[a:b]) / (np.cumsum(new) + size)
        best = dice.max()
        if best >= least - 1e-12:
            first, last = int(found.word[lo + a]), int(found.word[lo + a + np.flatnonzero(dice == best)[-1]]) + 2
            if _is_meant(template, set(hashes[first:last].tolist())):
                yield int(found.text[lo]), template.license, float(best), first, last


def license_scan(docs: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """License texts in `docs` (doc_id, text): one row per license and stretch.

    Gives doc_id, license, dice (at least `least`), and the stretch as first_word and end_word. Of a template's
    overlapping stretches the most alike counts. Where several templates match overlapping words, the longest stretch
    counts, as some licenses are another one with further conditions; of equal ones the most alike, then the license
    that comes first. A notice that is denied ("not released under ...") doesn't count. Words are runs of letters and digits in
    lower case. Null, empty and one-word texts have no bigrams and give no row. Repeated rows give repeated results.
    Other columns are ignored. Time and memory grow in proportion to a text's length.
    """
    known = prepare(templates, least)
    denial, between = (set(_bigrams(*tb.text_buffers(pa.array([" ".join(words)])))[1].tolist()) for words in (NEGATIONS, BETWEEN))
    schema = "doc_id long, license string, dice double, first_word long, end_word long"

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            data, offsets = tb.text_buffers(batch.column("text"))
            for lo, _, part, at in tb.pieces(data, offsets):
                found, hashes, start = _bigrams(part, at)
                matches = _apart(_stretches(found, hashes, known, least), lambda m: (m[3] - m[4], -m[2], m[1], m[3]))
                granted = []
                for m in matches:
                    before = hashes[max(m[3] - 2, start[m[0]]) : m[3]].tolist()[::-1]
                    if not (before and (before[0] in denial or before[0] in between and denial.intersection(before[1:]))):
                        granted.append(m)
                columns = list(zip(*((ids[lo + t], name, dice, a - start[t], b - start[t]) for t, name, dice, a, b in granted))) or [()] * 5
                types = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [f.split()[0] for f in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices and grants in the documents."""
    return license_scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
