"""Secret scan: patterns, guess costs and contexts. All credentials here are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

import pytest

from tillroll.llm import secrets


@pytest.fixture(scope="module")
def words():
    return secrets.load_words(secrets.default_words())


def cheapest(value: str, words: dict[str, int]) -> float:
    """The least cost over every way to cut `value`, by trying all sets of cuts."""
    known = {}
    for start, end, cost in secrets._parts(value, words):
        known[start, end] = min(cost, known.get((start, end), cost))
    best = float("inf")
    for cuts in itertools.product([False, True], repeat=len(value) - 1):
        places = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(value)]
        total = 0.0
        for start, end in zip(places, places[1:]):
            tried = secrets._character(value[start]) if end == start + 1 else float("inf")
            total += min(tried, known.get((start, end), float("inf")) + secrets.PER_PART)
        best = min(best, total)
    return best


def test_cost_is_the_cheapest_of_all_segmentations(words):
    rng = random.Random(3)
    for _ in range(60):
        value = "".join(rng.choice(["the", "qwe", "2021", "aa", "X", "7", "-", "p@s", "0312"]) for _ in range(rng.randrange(1, 5)))[:11]
        assert secrets.guess_cost(value, words) == pytest.approx(cheapest(value, words))


def test_random_values_cost_more_than_patterned_ones(words):
    weak = ["password", "P@ssw0rd1", "qwertyuiop", "aaaaaaaaaaaa", "2021-03-04", "abcabcabcabc", "hunter2"]
    assert max(secrets.guess_cost(v, words) for v in weak) < 9 < secrets.guess_cost("Xk9$2mQz!v", words)


def test_contexts(words):
    found = lambda text: [(kind, text[a:b]) for kind, a, b, _ in secrets.find_secrets(text, words, 9.0)]
    assert found("The password is Xk9$2mQz!v.") == [("guess", "Xk9$2mQz!v")]
    assert found("Das Passwort lautet: k8#Lq0!zzP") == [("guess", "k8#Lq0!zzP")]
    assert found("Authorization: Bearer abF93kdkZZ09qLm") == [("guess", "abF93kdkZZ09qLm")]
    assert found("postgres://bob:f8Kd92jsLq@db/x") == [("guess", "f8Kd92jsLq")]
    assert found("the password is required; pwd: changeme; keys are secret") == []
    assert found("token = changeme") == [("assign", "token = changeme")]


def test_patterns_keep_their_places(words):
    rng = random.Random(5)
    bits = ["API_key", "token", "secret", '"', "'", " ", ":", "=", "abc", "AKIA", "ABCD1234" * 2, "0123456789abcdef" * 2, "é🙂", "\n", "ſecret", "A-_/+."]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for _ in range(2000):
        text = "".join(rng.choices(bits, k=rng.randrange(12)))
        want = [("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        got = [s[:3] for s in secrets.find_secrets(text, words, 9.0) if s[0] != "guess"]
        assert got == sorted(want, key=lambda s: (s[1], secrets.KINDS.index(s[0])))


def test_odd_texts(spark, words):
    rows = [(1, None, 0), (None, "", 0), (3, "token=abcdef", 0), (3, "token=abcdef", 0), (4, "token=" + "xY3" * 20_000, 0)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, secrets int")
    got = secrets.secret_digests(secrets.secrets(frame, words)).collect()
    assert [(r.doc_id, r.n_assign, r.spans) for r in got] == [
        (1, 0, ""), (None, 0, ""), (3, 1, "assign:0:12"), (3, 1, "assign:0:12"), (4, 1, "assign:0:60006")
    ]
    assert secrets.secrets(frame.limit(0), words).count() == 0
