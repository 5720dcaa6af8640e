"""The whole way from documents to training sequences; all texts are made up for the test."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfwise.llm.tokenizer import default_tokenizer

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed, n):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ren", "tus", "ve", "dor"]) for _ in range(rng.randint(2, 4)))
    return " ".join(word() for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    shared = prose(1, 60)
    plain = {i: prose(10 + i, 80 + 5 * i) for i in range(12)}
    long = {20: prose(50, 4000)}
    holders = {30 + i: (prose(60 + i, 70), prose(70 + i, 70)) for i in range(3)}
    copied = prose(90, 300)
    return dict(
        kept=plain | long, shared=shared, holders=holders, copies={40: copied, 41: copied, 42: copied + " "},
        bad={50: None, 51: "", 52: "too short", 53: "buy this now " * 60})


def test_documents_become_sequences(spark, texts, tmp_path):
    passages = {i: f"{a} {texts['shared']} {b}" for i, (a, b) in texts["holders"].items()}
    rows = [(i, t, "en", "web", len(t or "")) for part in (texts["kept"], passages, texts["copies"], texts["bad"])
            for i, t in part.items()]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "piece").collect()

    ids, places = {}, {}
    for p in pieces:
        tokens = np.frombuffer(p.ids, "<u4").tolist()
        assert len(tokens) == p.length <= 2048 and p.start == len(ids.setdefault(p.doc_id, []))
        ids[p.doc_id] += tokens
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for taken in places.values():
        end = 0
        for offset, length in sorted(taken):
            assert offset == end
            end += length
        assert end <= 2048

    encoding = Tokenizer.from_file(default_tokenizer())
    found = {i: encoding.decode(tokens[:-1], skip_special_tokens=False) for i, tokens in ids.items()}
    # One source's mix takes every document once; bad ones and further copies are gone.
    assert found.keys() == {*texts["kept"], *texts["holders"], 40}
    assert {i: found[i] for i in texts["kept"]} == texts["kept"] and found[40].strip() == texts["copies"][40]
    for i, (before, after) in texts["holders"].items():
        # Letters beside the passage go with it where two documents have the same ones there.
        assert len(before + after) - 20 <= len(found[i]) <= len(before + after) + 2
        assert found[i].startswith(before[:-10]) and found[i].endswith(after[10:])
