"""Operators over whole texts against plain re-computations, on small rows that include odd ones. All texts are made up."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

import corpus_pipeline
from tillroll.functions import components
from tillroll.llm import decontamination, language, licenses, likelihood, quality, simhash, toxicity
from tillroll.llm import textbytes as tb

SCHEMA = "doc_id long, text string, source string, n_words string"  # n_words clashes with a result's column
WORDS = "the river runs past old mills and quiet farms while larks sing over wide green fields near every stone bridge".split()


def rows(texts):
    return [(i, t, "ab"[i % 2] if i % 5 else None, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    made = [" ".join(rng.choices(WORDS, k=rng.randint(1, 80))) for _ in range(60)]
    made += [m.replace("mills", "Mills", 1) + "\nfooter line of the host" for m in made[:30]]
    made += [None, "", " \n\t ", "one", "a b c d e f g h\n" * 6, "é ü *#* <b> | naïve", "word " * 30_000, made[3], made[3]]
    return made


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts_match_a_plain_count(spark, texts):
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    got = {r.doc_id: r for r in quality.quality_rules(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = words_of(text)
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        seen, covered = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7)), set()
        for k in range(len(words) - 7):
            if seen[tuple(words[k : k + 8])] > 1:
                covered.update(range(k, k + 8))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_frequent_lines_deplete_all_but_the_first_document(spark):
    menu = " ".join(f"menu{i}" for i in range(30))
    body = [" ".join(f"w{i}x{k}" for k in range(40)) for i in range(40)]
    docs = spark.createDataFrame([(i, f"{menu}\nown{i}" if i < 20 else b, "site", "") for i, b in enumerate(body)], SCHEMA)
    kept = {r.doc_id for r in quality.quality_rules(docs, least_documents=10).where("kept").collect()}
    assert kept == {0, *range(20, 40)}
    copies = spark.createDataFrame([(i, f"{menu}\nall the same", "site", "") for i in range(30)], SCHEMA)
    assert quality.quality_rules(copies, least_documents=10).where("kept").count() == 30


def test_a_frequent_line_is_found_in_a_host_of_any_size(spark):
    menu = " ".join(f"menu{i}" for i in range(30))
    docs = [(i, f"{menu}\nown{i}" if i < 25 else " ".join(f"w{i}x{k}" for k in range(25)), "site", "") for i in range(3000)]
    got = quality.quality_rules(spark.createDataFrame(docs, SCHEMA)).where("not kept").collect()
    assert {r.doc_id for r in got} == set(range(1, 25))


def test_frequent_lines_are_taken_out_of_the_texts(spark):
    own = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(30)]
    texts = [f"Home | About\n{t}\n\nlast {i}\nhome |  about\nAll rights é reserved" for i, t in enumerate(own)]
    docs = spark.createDataFrame([(i if i else None, t, "site", "x") for i, t in enumerate(texts)] + [(99, None, "site", "x")], SCHEMA)
    got = {r.doc_id: r for r in quality.quality_rules(docs).collect()}
    whole = [i for i in got if i != 99 and got[i].text == texts[i or 0]]
    assert len(whole) == 1 and got[99].text is None
    assert all(got[i].text == f"{own[i or 0]}\n\nlast {i or 0}" and got[i].removed_words == 10 for i in got if i not in (whole[0], 99))
    passed = corpus_pipeline.drop_poor(spark, docs, "")
    assert passed.columns == docs.columns
    assert sorted(r.text for r in passed.collect()) == sorted(r.text for i, r in got.items() if i != 99)


def plain_fingerprint(text):
    words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64)) if hashes else 0


def plain_components(ids, codes, most=3):
    codes, label = np.array(codes, np.uint64), np.array(ids)
    near = [np.flatnonzero(np.bitwise_count(codes ^ c) <= most) for c in codes]
    while True:
        new = np.array([label[n].min() for n in near])
        if (new == label).all():
            return label.tolist()
        label = new


def test_simhash_groups_match_all_pairs(spark, texts):
    docs = spark.createDataFrame(rows(texts), SCHEMA)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    codes = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == [f"{c:016x}" for c in codes]
    assert [got[i].component_id for i in range(len(texts))] == plain_components(range(len(texts)), codes)


@pytest.mark.parametrize("tile", [4096, 64])
def test_crowded_cells_lose_no_link(spark, tile):
    rng = np.random.default_rng(1)
    flip = lambda n: np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64)
    codes = rng.integers(0, 2**63, 9, dtype=np.uint64)[rng.integers(0, 9, 900)] ^ flip(900) ^ flip(900)
    codes = np.unique(np.append(codes, rng.integers(0, 2**63, 300, dtype=np.uint64)))
    frame = spark.createDataFrame(list(enumerate(codes.view(np.int64).tolist())), "id long, fingerprint long")
    found = {r.node: r.component for r in components.components(simhash.near_links(frame, 3, tile)).collect()}
    assert [found.get(i, i) for i in range(len(codes))] == plain_components(range(len(codes)), codes)


def test_leaks_are_found_with_other_values_and_not_in_clean_texts(spark):
    item = "Alice has 12 apples and gives 5 kg of them to Bob before the long winter begins."
    docs = [item, item.replace("Alice", "Maria").replace("12", "30").replace("Bob", "Jon"), "x " + item.lower(), None, "", " ".join(WORDS)]
    docs.append(item.replace("Alice has 12 apples", "Nobody here likes any fruit").replace("long winter begins", "train leaves"))
    bench = spark.createDataFrame([(7, item, 1), (8, "too short", 1), (9, None, 1), (7, item, 1)], "item_id long, text string, doc_id int")
    found = decontamination.leaks(spark.createDataFrame(rows(docs), SCHEMA), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 7), (1, 7), (2, 7)}
    assert decontamination.leaks(spark.createDataFrame([], SCHEMA), bench).count() == 0


def test_slots_must_agree(spark):
    item = "Tom gave 5 pears to Tom and 5 plums to Tom while 5 birds sat near Tom today again"
    mixed = "Ann gave 1 pears to Bob and 2 plums to Cid while 3 birds sat near Dan today again"
    docs = spark.createDataFrame(rows([mixed, item.replace("Tom", "Ann").replace("5", "9")]), SCHEMA)
    found = decontamination.leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [r.doc_id for r in found.collect()] == [1]


def test_variants_of_an_item_do_not_hide_each_other(spark):
    item = "Alice has 12 apples and gives 5 kg of them to Bob before the long winter begins."
    variants = [item.replace("Alice", a).replace("12", b).replace("5", c).replace("Bob", d) for a, b, c, d in (("Maria", "30", "7", "Jon"), ("Eve", "41", "8", "Tim"), ("Zoe", "56", "9", "Max"))]
    docs = [f"{item} {variants[0]}", " ".join(variants), f"{variants[0]} {' '.join(WORDS)} {variants[1]}", " ".join(WORDS)]
    found = decontamination.leaks(spark.createDataFrame(rows(docs), SCHEMA), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.consistency) for r in found.collect()} == {(0, 7, 1.0), (1, 7, 1.0), (2, 7, 1.0)}


def test_stages_select_rows_and_not_ids(spark, tmp_path):
    rng = random.Random(8)
    own = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(40)) for _ in range(5)]
    docs = spark.createDataFrame([(None, own[0], "s", ""), (None, own[1], "s", ""), (3, own[2], "s", ""), (3, own[2], "s", ""), (3, own[3], "s", ""), (2, own[2], "s", ""), (None, own[2], "s", "")], SCHEMA)
    left = lambda frame: sorted((r.doc_id or 0, r.text) for r in frame.collect())
    assert left(corpus_pipeline.drop_near_copies(spark, docs, "")) == sorted([(0, own[0]), (0, own[1]), (2, own[2]), (3, own[3])])
    assert corpus_pipeline.drop_poor(spark, docs, "").count() == 7
    spark.createDataFrame([(1, own[1]), (2, own[3])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert left(corpus_pipeline.drop_leaked(spark, docs, str(tmp_path))) == sorted([(0, own[0]), (0, own[2]), (2, own[2]), (3, own[2]), (3, own[2])])


def test_toxicity_generalises_to_held_out_documents(spark):
    rng = random.Random(2)  # made-up insults: words that begin with "grub"
    docs, labels = [], []
    for i in range(900):
        words = rng.choices(WORDS, k=rng.randint(5, 120))
        if bad := i % 5 == 0:
            words[rng.randrange(len(words))] = "grub" + rng.choice(["ling", "ster", "oid", "ish", "wort"])
        docs.append((i, " ".join(words), "s", ""))
        labels.append((i, int(bad)))
    docs += [(1000, None, "s", ""), (1001, "", "s", "")]
    frame = spark.createDataFrame(docs, SCHEMA)
    net = toxicity.fit(frame, spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = {r.doc_id: r for r in toxicity.toxicity(frame, net).collect()}
    held = [i for i in range(900) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert {i for i, r in got.items() if r.held_out} >= set(held)
    assert sum(got[i].predicted == dict(labels)[i] for i in held) >= 0.97 * len(held)
    assert got[1000].predicted == got[1001].predicted == 0


def test_network_gradients_match_differences():
    net, rng = toxicity.Network(1), np.random.default_rng(0)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    at, mask, label = rng.integers(0, toxicity.BUCKETS, (32, 3, 5)), np.ones((32, 3)), np.array([0, 1, 1.0])
    mask[20:, 1] = 0
    grads = net.gradients(at, mask, label)

    def loss():
        x = net.p["embed"][at].sum(2) * mask[..., None]
        logit = net._pool([g.T for g in x @ net.p["wx"] + net.p["bx"]], list(mask))[0]
        return np.mean(np.log1p(np.exp(logit)) - label * logit)

    for k in ("wx", "bx", "uf", "ub", "v", "w", "b"):
        i = tuple(rng.integers(0, n) for n in net.p[k].shape)
        net.p[k][i] += 1e-4
        up = loss()
        net.p[k][i] -= 2e-4
        assert grads[k][i] == pytest.approx((up - loss()) / 2e-4, rel=1e-3, abs=1e-7)
        net.p[k][i] += 1e-4


def test_languages_are_told_apart(spark):
    rng = random.Random(3)
    other = "der fluss fließt an alten mühlen vorbei und über weiten grünen wiesen singen lerchen".split()
    texts = [(i, " ".join(rng.choices(other if i % 3 == 0 else WORDS, k=30)), "de" if i % 3 == 0 else "en") for i in range(200)]
    frame = spark.createDataFrame([*texts, (900, None, None), (901, "12 .. 3", "en")], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify(frame, language.fit(frame)).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in texts)
    assert got[900].lang_pred == got[901].lang_pred == "und"
    assert {r.lang_pred for r in language.identify(frame, language.fit(frame.limit(0))).collect()} == {"und"}


def test_character_models_are_distributions(spark):
    frame = spark.createDataFrame([(i, " ".join(WORDS[i % 7 :]), "en") for i in range(40)], "doc_id long, text string, lang string")
    models = language.fit(frame)
    ends = models.singles
    for context in models.contexts[:20]:
        p = np.exp(models.log_probabilities((context << language.BITS) | ends))[:, 0]
        assert p.sum() == pytest.approx(1, abs=1e-3)


def test_pseudo_likelihood_uses_both_sides(spark):
    rng = random.Random(5)  # each word in the middle depends on the words before and after it
    docs = [(i, " ".join(f"{a} {a}{b} {b} end" for a, b in ((rng.choice("pqrs"), rng.choice("tuvw")) for _ in range(60)))) for i in range(200)]
    frame = spark.createDataFrame([*docs, (900, None), (901, "...")], "doc_id long, text string")
    net = likelihood.fit(frame)
    got = {r.doc_id: r for r in likelihood.score(frame, net).collect()}
    shuffled = " ".join(rng.sample(docs[0][1].split(), 240))
    mixed = likelihood.score(spark.createDataFrame([(0, shuffled)], "doc_id long, text string"), net).first()
    assert got[0].log_per_word > mixed.log_per_word + 0.5
    assert got[900].n_words == got[901].n_words == 0 and got[900].log_per_word is None
    text = np.frombuffer(docs[0][1].encode(), np.uint8)
    own, near = net.contexts(*likelihood._words(text, np.array([0, len(text)])))
    plain = sum(np.log(plain_word_chances(net, near[:, k])[own[k]]) for k in range(len(own)))
    assert got[0].log_likelihood == pytest.approx(plain, rel=1e-5)


def plain_word_chances(net, near):
    """Probability of every place of the vocabulary between the neighbours `near`, by the definition."""
    w, per_class, digits = net.weights, likelihood.PER_CLASS, likelihood.DIGITS
    total = w["base"].astype(float)
    for s, place in enumerate(near):
        c, group, word = place // per_class, place // digits % digits, place % digits
        total = total + w["near"][s][c]
        if abs(likelihood.SIDES[s]) == 1:
            total = total + w["side"][s - 1] * (w["near_group"][c * digits + group] + w["near_word"][c * digits + word])
    hidden = np.tanh(total)
    share = lambda logits: np.exp(logits) / np.exp(logits).sum()
    classes, chances = share(hidden @ w["out"] + w["prior"]), []
    for c in range(likelihood.CLASSES):
        groups = share(hidden @ w["group"][c] + net.group_share[c]) if net.sizes[c] > digits else np.eye(digits)[0]
        for g in range(digits):
            words = share(hidden @ w["word"][c] + net.word_share[c * digits + g]) if net.sizes[c] > 1 else np.eye(digits)[0]
            chances.append(classes[c] * groups[g] * words)
    return np.concatenate(chances)


def test_pseudo_likelihood_tells_equally_frequent_words_apart(spark):
    rng = random.Random(6)  # 400 equally frequent words, so that classes hold several; each word has one fixed successor
    words = [f"w{k}" for k in range(400)]
    docs = [(i, " ".join(f"{words[k]} {words[k + 1]}" for k in rng.sample(range(0, 400, 2), 200))) for i in range(150)]
    net = likelihood.fit(spark.createDataFrame(docs, "doc_id long, text string"))
    assert max(net.sizes[:-1]) > 1
    together = [w for w, place in zip(net.words, net.places) if place // likelihood.PER_CLASS == 20]
    hashes, per_text = likelihood._words(*tb.text_buffers(pa.array([docs[0][1]])))
    swapped = hashes.copy()
    swapped[hashes == together[0]], swapped[hashes == together[1]] = together[1], together[0]
    assert net.word_logs(hashes, per_text).sum() > net.word_logs(swapped, per_text).sum() + 0.1
    own, near = net.contexts(hashes, per_text)
    assert plain_word_chances(net, near[:, 7]).sum() == pytest.approx(1, abs=1e-4)


def test_words_outside_the_vocabulary_share_what_is_left():
    known = likelihood.Vocabulary(np.arange(5, dtype=np.int64), np.array([9, 5, 5, 2, 2]), rare_words=100_000, rare_count=100_000)
    net = likelihood.Network.start(known)
    own, _ = net.contexts(np.array([0, 4, 77, 4096 + 77]), np.array([4]))
    assert own[0] < likelihood.RARE and own[1] < likelihood.RARE and own[2] == own[3] == likelihood.RARE + 77
    logs = net.word_logs(np.array([0, 77]), np.array([1, 1]))
    assert logs[1] == pytest.approx(-np.log(100_000), abs=0.5) and logs[0] > logs[1]


def test_license_texts_are_found_in_place(spark):
    grant = licenses.TEMPLATES["MIT"][2]
    docs = ["intro words here\nReleased under the MIT License.\nmore", f"{' '.join(WORDS)} {grant.replace('free of charge', 'free')} end", "the license of the software", None, "", "x"]
    found = licenses.license_scan(spark.createDataFrame(rows(docs), SCHEMA)).collect()
    assert {(r.doc_id, r.license) for r in found} == {(0, "MIT"), (1, "MIT")}
    assert [(r.first_word, r.end_word, r.dice) for r in found if r.doc_id == 0] == [(3, 8, 1.0)]


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for result in (quality.quality_rules(empty), simhash.near_duplicates(empty), licenses.license_scan(empty), likelihood.score(empty, likelihood.fit(empty))):
        assert result.count() == 0


def test_words_never_cross_texts():
    data, offsets = tb.text_buffers(pa.array(["ab", "cd e", None, "f"]))
    words = tb.split_words(data, offsets)
    assert words.per_text.tolist() == [1, 2, 0, 1]


def test_leaks_check_slots_without_an_id(spark):
    item = "Tom gave 5 pears to Tom and 5 plums to Tom while 5 birds sat near Tom today again"
    mixed = "Ann gave 1 pears to Bob and 2 plums to Cid while 3 birds sat near Dan today again"
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    for doc_id in (7, None):
        docs = spark.createDataFrame([(doc_id, mixed)], "doc_id long, text string")
        assert decontamination.leaks(docs, bench).count() == 0
        docs = spark.createDataFrame([(doc_id, item)], "doc_id long, text string")
        assert [r.doc_id for r in decontamination.leaks(docs, bench).collect()] == [doc_id]


def test_short_items_match_word_for_word(spark):
    bench = spark.createDataFrame([(1, "What is the capital of Peru?"), (2, "What is 7 times 8?"), (3, "Who am I?"), (4, None)], "item_id long, text string")
    docs = ["Quiz: what is the capital of Peru? Lima.", "what is the capital of Chile", "What is 7 times 8? What is 7 times 8?", "What is 9 times 8?", "who am i?", None, ""]
    found = decontamination.leaks(spark.createDataFrame(rows(docs), SCHEMA), bench).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 1.0, 1.0), (2, 2, 1.0, 1.0)]
