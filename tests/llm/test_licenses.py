"""License scan against comparing every stretch with every template, and on notices as projects word them."""

from __future__ import annotations

import random
import re

import pytest

from tillroll.llm import licenses

LEAST = 0.8


def words_of(text):
    return re.findall(r"[a-z0-9]+", (text or "").lower())


def pairs(words):
    return list(zip(words, words[1:]))


def alike(one, other):
    return 2 * len(set(one) & set(other)) / (len(set(one)) + len(set(other)))


def plain_scan(text, templates):
    """Every stretch that starts with a bigram of a template, compared in full."""
    words, listed, found = words_of(text), [(name, words_of(t)) for name, texts in templates.items() for t in texts], []
    grams = pairs(words)

    def apart(matches):
        best = []
        for m in matches:
            if not any(m[2] < d and c < m[3] for _, _, c, d in best):
                best.append(m)
        return best

    for name, own in listed:
        rivals = [set(other) for license, other in listed if license != name and alike(pairs(own), pairs(other)) >= licenses.RIVALS]
        mine, longest = [], int((2 - LEAST) / LEAST * len(set(pairs(own))) + 1e-9)
        for a in range(len(grams)):
            if grams[a] not in pairs(own):
                continue
            dice, end = max((alike(grams[a:b], pairs(own)), b) for b in range(a + 1, min(a + longest, len(grams)) + 1))
            here = set(words[a : end + 1])
            share = lambda w: len(w & here) / len(w) if w else 0.5
            if dice >= LEAST and all(share(set(own) - r) > share(r - set(own)) for r in rivals):
                mine.append((name, round(dice, 9), a, end + 1))
        found += apart(sorted(mine, key=lambda m: (-m[1], m[2] - m[3], m[2])))
    return sorted(apart(sorted(found, key=lambda m: (m[2] - m[3], -m[1], m[0], m[2]))))


def scan(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [[] for _ in texts]
    for r in licenses.license_scan(docs, **options).collect():
        found[r.doc_id].append((r.license, round(r.dice, 9), r.first_word, r.end_word))
    return [sorted(f) for f in found]


def test_scan_matches_comparing_everything(spark):
    rng = random.Random(8)
    draw = lambda least, most: " ".join(rng.choices("abcdefgh", k=rng.randint(least, most)))
    templates = {name: [draw(3, 12), draw(4, 9)] for name in ("P", "Q", "R")}
    texts = [draw(0, 40) for _ in range(150)]
    texts += [f"{draw(0, 9)} {rng.choice(rng.choice(list(templates.values())))} {draw(0, 9)}" for _ in range(150)]
    assert scan(spark, texts, templates=templates) == [plain_scan(text, templates) for text in texts]


NOTICES = {
    "Licensed under the MIT License. All files under the src folder are ours.": {"MIT"},
    "The code is available under the MIT license": {"MIT"},
    "SPDX-License-Identifier: MIT": {"MIT"},
    "SPDX-License-Identifier: LGPL-2.1-or-later": {"LGPL-2.1"},
    "Not released under the MIT License": set(),
    "This is not yet licensed under the MIT License.": set(),
    "This is no toy. It is not cheap. Released under the MIT License.": {"MIT"},
    "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
    "This work is licensed under the GNU General Public License, version 3.": {"GPL-3.0"},
    licenses.GNU_GRANT.format("General", "2").replace("software:", "software;"): {"GPL-2.0"},
    licenses.GNU_GRANT.format("General", "1"): set(),
    licenses.GNU_GRANT.format("Affero General", "3"): {"AGPL-3.0"},
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": {"CC-BY-SA-4.0"},
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": {"CC-BY-4.0"},
    licenses.GRANTS["MPL-2.0"][0]: {"MPL-2.0"},
    licenses.GRANTS["BSD-2-Clause"][0]: {"BSD-2-Clause"},
    licenses.GRANTS["BSD-3-Clause"][0].replace("the copyright holder", "Example Press"): {"BSD-3-Clause"},
    "Licensed under the MIT License. Parts are licensed under the Apache License, Version 2.0.": {"MIT", "Apache-2.0"},
    "Licensed under the terms of the board": set(),
    "": set(),
}


@pytest.mark.parametrize("around", ["", "Some words stand here. "])
def test_notices(spark, around):
    found = scan(spark, [around + text + " " + around for text in NOTICES])
    assert {text: {name for name, *_ in f} for text, f in zip(NOTICES, found)} == NOTICES


def test_every_template_names_its_license(spark):
    texts = [(name, text) for name, listed in licenses.TEMPLATES.items() for text in listed]
    assert [(f[0][0], f[0][1]) for f in scan(spark, [text for _, text in texts])] == [(name, 1.0) for name, _ in texts]
