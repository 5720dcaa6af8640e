"""Operations on documents against brute-force versions; all texts are made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import lengths, mixing, packing, quality, repeats, sentences, simhash
from shelfwise.llm.suffix_array import permuted_common_prefixes, suffix_array
from shelfwise.llm.tokenizer import default_tokenizer, load_encoding, token_ids

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"
WORDS = [f"w{i}" for i in range(400)]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ".", "\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    long = prose(1, 5000)
    shared = prose(2, 80)
    texts = [None, "", "   ", "one", "Two words", long, long, prose(3, 100) + shared, shared + prose(4, 60), "ab" * 400, "é" * 500,
             "same line\n" * 30, prose(5, 12), prose(5, 12), "A < b | c # d " * 20, *[prose(9, 200) + f" {i}" for i in range(30)]]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7]], SCHEMA).repartition(3).cache()  # row 7 is delivered twice


def local(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


def test_fingerprints_and_groups(docs):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {}
    for key, text in local(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {k: (r.fingerprint % 2**64, r.component_id) for k, r in got.items()} == {k: (prints[k], group[k]) for k in prints}
    kept = simhash.keep_one_per_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == sorted({group[k] for k in group}) and kept.columns == docs.columns


def test_one_row_stays_of_each_group_whatever_its_id(spark):
    a, b, c, d = (prose(i, 60) for i in range(20, 24))
    rows = [(1, a), (1, b), (1, b), (2, a), (None, c), (None, c), (None, d), (3, d), (4, None), (5, "")]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(1, a), (1, b), (None, c), (3, d), (4, None)])


@pytest.mark.parametrize("bits", [1, 2, 3, 5])
def test_close_fingerprints_find_every_pair(spark, bits):
    rng = random.Random(bits)
    values = {rng.getrandbits(64) for _ in range(20)}
    for v in list(values):
        values |= {v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for _ in range(4)}
    signed = {v - 2**64 if v >> 63 else v for v in values}
    found = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), bits)
    assert {(r.a, r.b) for r in found.collect()} == {
        (a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= bits}


def test_versions_of_fingerprints_are_never_broadcast(spark):
    pairs = simhash.close_fingerprints(spark.createDataFrame([(1,), (2,), (3,)], "fingerprint bigint").checkpoint())
    assert {tuple(r) for r in pairs.collect()} == {(1, 2), (1, 3), (2, 3)}
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_quality_measurements_policies_and_ablation(docs):
    entries = quality.ledger(docs)
    rows = {r.doc_id: r for r in entries.collect()}
    for key, text in local(docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert (rows[key].n_words, rows[key].word_chars, rows[key].n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
    masked = {k: bool(r.failed & quality.mask(quality.CURRENT)) for k, r in rows.items()}
    assert masked[14] and masked[11] and masked[0] and not masked[5]
    good = quality.keep_good(docs)
    assert {r.doc_id for r in good.collect()} == {k for k, bad in masked.items() if not bad} and good.columns == docs.columns
    effect = {r.rule: r for r in quality.ablation(entries).collect()}
    assert effect["few_words"].failing == sum(r.failed & 1 for r in entries.collect()) >= effect["few_words"].only_this


def test_suffix_array_and_common_prefixes():
    rng = random.Random(0)
    for _ in range(300):
        data = bytes(rng.choices(range(rng.choice([1, 2, 4, 256])), k=rng.randint(1, 50))) * rng.randint(1, 3)
        order = suffix_array(np.frombuffer(data, np.uint8))
        assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
        before, common = permuted_common_prefixes(np.frombuffer(data, np.uint8), order, np.arange(len(data), 0, -1))
        for i in order[1:]:
            a, b = data[i:], data[before[i] :]
            assert common[i] == next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def test_pieces_leave_a_task_in_small_tables():
    texts = pd.DataFrame({"key": range(1200), "digest": 0, "data": [b"%050d" % i for i in range(1200)], "copies": 1})
    tables = list(repeats._cut_pieces(48)(iter([texts])))
    assert max(table["key"].nunique() for table in tables) <= 500
    assert set(pd.concat(tables)["key"]) == set(range(1200))


@pytest.mark.parametrize("array_bytes", [1 << 20, 500])
def test_repeats_match_brute_force(docs, monkeypatch, array_bytes):
    monkeypatch.setattr(repeats, "ARRAY_BYTES", array_bytes)  # small: all shared anchors take the window hashes
    width, texts = 48, local(docs)
    seen = Counter(t.encode()[i : i + width] for _, t in texts if t for i in range(len(t.encode()) - width + 1))
    expected = []
    for key, text in texts:
        data = (text or "").encode()
        gone = {i + k for i in range(len(data) - width + 1) if seen[data[i : i + width]] > 1 for k in range(width)}
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        expected.append((key, len(data), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest()))
    rest = repeats.remove_repeats(docs, width).select("doc_id", "rest.*")
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in rest.collect()]
    assert sorted(got) == sorted(expected)


def test_rows_delivered_many_times_are_read_once(spark):
    rows = [(1, prose(30, 300))] * 40 + [(None, prose(31, 300))] * 40 + [(2, prose(32, 300))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    keyed = docs.select(F.coalesce("doc_id", F.lit(repeats.NO_ID)).alias("key"), F.xxhash64("text").alias("digest"), F.col("text").cast("binary").alias("data"))
    spans = repeats.repeated_spans(keyed, 48).collect()
    assert len(spans) == 2 and all(len(r.firsts) < 300 for r in spans)
    rest = repeats.remove_repeats(docs, 48).select("doc_id", "rest.*").collect()
    assert Counter((r.doc_id, r.n_removed == r.n_bytes, r.n_removed) for r in rest) == Counter(
        (k, k != 2, len(t) if k != 2 else 0) for k, t in rows)


def test_texts_without_ids_are_told_apart(spark):
    texts = spark.range(400_000).select(F.sha2(F.col("id").cast("string"), 512).alias("text"))
    a, b = texts.groupBy(F.hash(F.col("text").cast("binary"))).agg(F.min("text"), F.max("text"), F.count("text").alias("n")).filter("n > 1").first()[1:3]
    rest = repeats.remove_repeats(spark.createDataFrame([(None, a), (None, b), (1, a)], "doc_id bigint, text string"), 48)
    assert sorted((r.rest.n_removed, bytes(r.rest.kept)) for r in rest.collect()) == [(0, b.encode()), (128, b""), (128, b"")]


def test_cleaned_texts_are_valid_and_keep_columns(docs):
    clean = repeats.clean_texts(docs, 48)
    rows = {r.doc_id: r for r in clean.collect()}
    assert clean.columns == docs.columns and 6 not in rows and rows[0].text is None and rows[3].text == "one"
    assert all(r.n_chars == len(r.text or "") for r in rows.values())


def test_cleaning_cuts_each_text_once(docs):
    plan = repeats.clean_texts(docs, 48)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_repeated_passage_goes_everywhere_but_first(spark):
    passage = "The river ran past nine old mills. Nobody had counted them in years. A boy with a red cap tried once. "
    own = [f"Story {i} starts with words like {WORDS[i]} and {WORDS[i + 50]}. It goes on for a while here. Then it ends {i}. " for i in range(6)]
    rows = [(i, own[i] + (passage if i % 2 else "") + f"Last words of {i}.") for i in range(6)] + [(6, None), (7, "")]
    got = {r.doc_id: r for r in sentences.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [got[i].n_removed for i in range(8)] == [0, 0, 0, 3, 0, 3, 0, 0]
    assert got[1].text == rows[1][1] and got[3].text == own[3] + "Last words of 3." and got[6].text is None


def test_long_passages_of_few_sentences_go_too(spark):
    one = " ".join(WORDS[:60]) + ". "
    two = " ".join(WORDS[100:130]) + ". Short end here. "
    tail = " ".join(WORDS[200:230]) + ". And " + " ".join(WORDS[230:260]) + ". "
    han = "".join(chr(0x4E00 + i) + ("。" if i % 20 == 19 else "") for i in range(80))
    texts = [f"Own {i} begins. {p}Own {i} ends." for p in (one, two) for i in (len(p), len(p) + 1)]
    texts += ["It was said that the cut " + tail + "Here ends the first.", "cut " + tail + "There ends the second."]
    texts += ["甲乙丙。" + han + "丁。", "戊己。" + han + "庚辛。"]
    texts += [" ".join(WORDS[300:315]) + "."] * 2 + ["Too short to count."] * 2
    rows = list(enumerate(texts))
    got = {r.doc_id: r for r in sentences.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [got[i].n_removed for i in range(len(rows))] == [0, 1, 0, 2, 0, 1, 0, 4, 0, 1, 0, 0]
    assert got[1].text == texts[1].replace(one, "") and got[3].text == texts[3].replace(two, "") and got[7].text == "戊己。庚辛。"


def test_passages_without_ids_or_under_one_id_stay_once(spark):
    a, b = (" ".join(WORDS[i : i + 40]) + "." for i in (0, 50))
    rows = [(None, a)] * 3 + [(7, b + " One."), (7, b + " Two.")]
    got = sentences.remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter((r.doc_id, r.n_removed) for r in got) == Counter([(None, 0), (None, 1), (None, 1), (7, 0), (7, 1)])


def test_runs_cover_every_stretch_with_enough_words():
    rng = random.Random(8)
    for _ in range(300):
        sizes = [rng.choice([1, 2, 3, 9, 30]) for _ in range(rng.randint(1, 12))]
        runs = sentences.passage_runs(sizes)
        for a in range(len(sizes)):
            for b in range(a + 1, len(sizes) + 1):
                if sum(sizes[a:b]) >= sentences.ENOUGH_WORDS:
                    assert {i + k for i, n in runs if a <= i and i + n <= b for k in range(n)} == set(range(a, b))


def test_mix_meets_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 40), ["a", "b", None, "z"][min(3, rng.randrange(12))]) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows) and all(0 <= r.copies <= 3 for r in got)
    source = {r[0]: r[2] for r in rows}
    size, taken, target = Counter(), Counter(), {}
    for r in got:
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.size * r.copies
        target[source[r.doc_id]] = r.target
    # Share out by weight again and again until no source is above three times its size.
    weight, want, left = {"a": 1, "b": 2, "z": 3, None: 1}, dict.fromkeys(size, 0.0), float(sum(size.values()))
    while left > 1e-6:
        free = [s for s in size if want[s] < 3 * size[s] - 1e-6]
        total = sum(weight[s] for s in free)
        for s in free:
            want[s] += left * weight[s] / total
        left = sum(max(0.0, want[s] - 3 * size[s]) for s in free)
        want = {s: min(want[s], 3.0 * size[s]) for s in want}
    for s in size:
        assert target[s] == pytest.approx(want[s], rel=1e-6) and abs(taken[s] - target[s]) <= 40
    again = {r.doc_id: r.copies for r in mixing.mix_sources(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.copies for r in got}


def test_mix_takes_rows_that_share_an_id_by_their_source(spark):
    rows = [(i, "w " * 10, s) for i in range(200) for s in ("a", "b", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    copies = {(r.doc_id, r.source): r.copies for r in mixing.mix_sources(docs).collect()}
    taken = Counter((r.doc_id, r.source) for r in mixing.take_mix(docs).collect())
    assert taken == {k: n for k, n in copies.items() if n} and len(set(copies.values())) > 1


def test_sentences_of_long_runs_of_marks():
    text = "." * 200_000 + "x ends here?! Next one... Last"
    assert [text[a:b][-9:] for a, b in sentences.sentence_spans(text)] == ["ds here?!", "xt one...", "Last"]


def test_lengths_and_packing_round_trip(docs):
    encoding = load_encoding(default_tokenizer())
    ids = {k: encoding.encode(t or "", allowed_special="all") for k, t in local(docs)}
    sizes = [len(ids[k]) for k, _ in local(docs)]
    for r in lengths.context_totals(lengths.length_histogram(docs, default_tokenizer())).collect():
        assert r.tokens_truncated == sum(min(r.length, n) for n in sizes)
        assert (r.documents_at_least, r.tokens_at_least) == (sum(n >= r.length for n in sizes), sum(n for n in sizes if n >= r.length))
    placed = packing.pack(packing.token_pieces(docs.dropDuplicates(["doc_id"]), default_tokenizer(), 512, with_ids=True), 512).collect()
    bins, back = {}, {}
    for r in sorted(placed, key=lambda r: (r.doc_id, r.piece)):
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.start == len(back.setdefault(r.doc_id, []))
        back[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert back == {k: [*v, 0] for k, v in ids.items()}
    for content in map(sorted, bins.values()):
        assert [a for a, _ in content] == np.cumsum([0, *(n for _, n in content)])[:-1].tolist() and sum(n for _, n in content) <= 512
    pieces = [r.length for r in placed]
    assert len(bins) <= len(packing.best_fit(list(range(len(pieces))), pieces, [], 512))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(none).count() == quality.ledger(none).count() == mixing.mix_sources(none).count() == 0
    assert repeats.remove_repeats(none).count() == sentences.remove_repeated_passages(none).count() == 0
    assert packing.pack(packing.token_pieces(none, default_tokenizer())).count() == 0
    assert lengths.context_totals(lengths.length_histogram(none, default_tokenizer())).count() == 0


def test_clashing_columns(docs):
    extra = docs.withColumns({c: F.lit("x") for c in ("key", "digest", "size", "copies", "failed", "fingerprint", "length", "rest", "data")})
    assert quality.keep_good(extra).columns == simhash.keep_one_per_group(extra).columns == extra.columns
    assert repeats.clean_texts(extra, 48).columns == mixing.take_mix(extra).columns == extra.columns
    assert quality.keep_good(extra).count() and mixing.take_mix(extra).count() and repeats.clean_texts(extra, 48).count()


def test_tokens_of_very_long_white_space():
    for text in (" " * 1_000_000 + "end", "a" + "\n" * 1_000_000, "\t" * 1_000_000):
        ids = token_ids(default_tokenizer(), text)
        assert load_encoding(default_tokenizer()).decode(ids.tolist()) == text


def test_pieces_do_not_depend_on_blocks(monkeypatch):
    data = (prose(8, 3000) + "ab" * 900 + prose(9, 500) * 3).encode()
    windows = lambda: [(start + i, anchor, again) for start, count, anchor, again in zip(*map(np.ndarray.tolist, repeats.pieces(data, 200))) for i in range(count)]
    whole = windows()
    monkeypatch.setattr(repeats, "BLOCK", 700)
    assert windows() == whole and [w[0] for w in whole] == list(range(len(data) - 199))


def test_crossover_improves_on_best_fit():
    before = started = after = 0
    for seed in range(60):
        rng = random.Random(seed)
        lengths = [rng.randint(15, 60) for _ in range(40)]
        first = packing.best_fit(list(range(40)), lengths, [], 100)
        start, found = (packing.evolve(lengths, [first], 100, 1, generations=n) for n in (0, 300))
        assert len(found) <= len(start) <= len(first) and sorted(i for content in found for i in content) == list(range(40))
        assert all(sum(lengths[i] for i in content) <= 100 for content in found)
        before, started, after = before + len(first), started + len(start), after + len(found)
    assert after < min(before, started)  # better than best fit, and than the random packings it starts from


def test_pieces_keep_their_own_columns_and_checksums(spark):
    words = [(i, f"text {i} " * (i * 40), i, "x", 5, 7) for i in range(8)]
    docs = spark.createDataFrame(words, "doc_id bigint, text string, item int, row string, offset int, sequence_id int")
    tokens = packing.token_pieces(docs, default_tokenizer(), 128)
    placed = packing.pack(tokens.join(docs.drop("text"), "doc_id"), 128)
    assert sorted(placed.columns) == sorted([*tokens.columns, "item", "row", "offset", "sequence_id"])
    slow = Tokenizer.from_file(default_tokenizer())
    for r in placed.collect():
        ids = np.array([*slow.encode(words[r.doc_id][1], add_special_tokens=False).ids, 0], "<u4")[r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(ids.tobytes()) and (r.item, r.row) == (r.doc_id, "x")
