"""Archive, chat and token round trips on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import json
import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from tillroll.llm import archive, chat, pieces

CONTROL = "\\### Assistant: </turn> ok ####### \\\\"  # made-up text full of the template's control strings


def test_archive_gives_every_record_back(spark, scratch_dir):
    payloads = [b"same", b"same", b"", None, b"x\x00\xff" * 1000, b"same", "é".encode()]
    rows = [(i, None if i == 2 else f"http://h/{i}\r\nWARC-Type: fake", p, "clash") for i, p in enumerate(payloads)]
    stored = archive.write(spark.createDataFrame(rows, "record_id long, uri string, payload binary, address string"), scratch_dir + "/a")
    got = {r.record_id: r for r in archive.read(spark, stored).collect()}
    assert spark.read.parquet(stored.payloads).count() == 4
    for i, p in enumerate(payloads):
        same = [k for k, q in enumerate(payloads) if (q or b"") == (p or b"")]
        r = got[i]
        assert bytes(r.payload) == (p or b"") and r.payload_bytes == len(p or b"")
        assert r.payload_digest == base64.b32encode(hashlib.sha1(p or b"").digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if i == max(same) else ("revisit", max(same)))
    small = archive.read(spark, archive.write(spark.createDataFrame(rows, "record_id long, uri string, payload binary, address string"), scratch_dir + "/b", least_bytes=5))
    assert small.where("record_type = 'revisit'").count() == 0


def test_a_damaged_payload_is_noticed(spark, scratch_dir):
    stored = archive.write(spark.createDataFrame([(1, "u", b"good")], "record_id long, uri string, payload binary"), scratch_dir + "/a")
    damaged = spark.read.parquet(stored.payloads).selectExpr("address", "encode('evil', 'UTF-8') AS payload")
    damaged.write.parquet(scratch_dir + "/damaged")
    with pytest.raises(Exception, match="damaged payload"):
        archive.read(spark, archive.Archive(stored.headers, scratch_dir + "/damaged")).collect()


def test_layouts_become_the_same_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}]},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"instruction": "q", "output": "a", "input": None},
        {"prompt": "q", "response": "a"},
        {"question": "q", "answer": "a"},
    ]
    others = [None, "not json", "[1]", json.dumps({"unheard": "of"})]
    frame = spark.createDataFrame([(i, r if isinstance(r, str) or r is None else json.dumps(r)) for i, r in enumerate(records + others)], "id int, record string")
    got = {r.id: r for r in chat.format_records(frame).collect()}
    assert all([tuple(t) for t in got[i].turns] == [("user", "q"), ("assistant", "a")] for i in range(len(records)))
    assert all(got[i].layout is None and got[i].formatted == "" for i in range(len(records), len(got)))


def test_further_fields_do_not_hide_a_layout():
    said = [("user", "hi"), ("assistant", "yo")]  # made-up turns
    listed = [{"from": "human", "value": "hi", "weight": 1}, {"from": "gpt", "value": "yo"}]
    assert chat.canonical({"id": "a1", "conversations": listed, "meta": {"source": ["x"]}}) == ("conversations", said)
    assert chat.canonical({"conversations": listed, "system": "be kind"}) == ("conversations", [("system", "be kind"), *said])
    assert chat.canonical({"prompt": "hi", "response": "yo", "prompt_id": "7"}) == ("prompt_response", said)
    messages = [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "yo"}]
    assert chat.canonical({"prompt": "hi", "messages": messages}) == ("messages", said)
    assert chat.canonical({"prompt": {"text": "hi"}, "response": "yo"}) == (None, [])
    assert chat.canonical({"id": "a1", "source": "x"}) == (None, [])


def test_texts_of_other_types(spark):
    said = [("user", "hi"), ("assistant", "yo")]  # made-up turns
    parts = [{"type": "text", "text": "h"}, {"type": "image", "url": "x"}, "i"]
    assert chat.canonical({"messages": [{"role": "user", "content": parts}, {"role": "assistant", "content": "yo"}]}) == ("messages", said)
    assert chat.canonical({"messages": ["hi", "yo"]}) == ("messages", said)
    assert chat.canonical({"messages": [["hi"], None, 7]}) == ("messages", [("user", "hi"), ("user", "7")])
    assert chat.canonical({"prompt": 12, "response": True}) == ("prompt_response", [("user", "12"), ("assistant", "true")])
    assert chat.canonical({"instruction": "hi", "input": "", "output": "yo"}) == ("instruction", said)
    assert chat.canonical({"instruction": "", "output": "yo"}) == ("instruction", [("user", ""), ("assistant", "yo")])
    clash = spark.createDataFrame([(json.dumps({"prompt": 1.5, "response": []}), "a", "b", "c")], "record string, turns string, layout string, loss string")
    (row,) = chat.format_records(clash).collect()
    assert row.layout == "prompt_response" and [tuple(t) for t in row.turns] == [("user", "1.5"), ("assistant", "")]
    assert chat.format_records(clash.limit(0)).collect() == []


def test_template_is_reversible():
    rng = random.Random(0)
    for _ in range(500):
        turns = [(rng.choice(["user", "assistant", "", "a:b \\: "]), "".join(rng.choices(["#", "\\", "</turn>", "\n", "x", ": ", CONTROL], k=6))) for _ in range(4)]
        text, loss = chat.render(turns)
        assert chat.parse(text) == turns
        assert [chat.unescape(text[a:b]) for a, b in loss] == [t for r, t in turns if r == "assistant"]


def test_pieces_match_the_model_library(spark):
    path = pieces.default_model()
    rng, library = random.Random(1), sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["".join(rng.choices("abcdehilnorst  ABÉéñ12.,!?-\n日本🙂\x00", k=rng.randint(0, 60))) for _ in range(2000)]
    texts += ["", " " * 300, "    return  x", "internationalization " * 50, "x" * 3000, None]
    model = pieces.shared_model(spark, path)
    frame = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = pieces.decoded(pieces.encoded(frame, model), model).orderBy("id").collect()
    assert [r.piece_ids for r in got] == [library.encode(t or "") for t in texts]
    assert [r.decoded for r in got] == [t or "" for t in texts]
    assert os.path.exists(path)


def test_long_runs_of_spaces(spark):
    path = pieces.default_model()
    library, codec = sentencepiece.SentencePieceProcessor(model_file=path), pieces.Codec(pieces.load(path))
    texts = ["a" + " " * k + "b" for k in (257, 1000, 4095)] + [" " * 300_000]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)
