"""The training-data operators against brute force, round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import os
import random
import re
import tempfile
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from revmart.llm import bpe, decontaminate, embeddings, jaccard, katz, licenses, lines, quality, records, shards

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
JSON = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = [None, "", " ", "\n\n", "a", "two words", "é中😀 x", "<|endoftext|> it's\t\n  done ", "long " * 5000]


def _words(rng, n, of=400):
    return [f"w{rng.randrange(of)}" for _ in range(n)]


def _docs(spark, texts, ids=None):
    rows = [(i, t, "other") for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, shard string")


def _smallest_reachable(n, links, ids):
    part = list(range(n))
    for _ in range(n):
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    least = {p: min(i for i, q in zip(ids, part) if q == p) for p in part}
    return [least[p] for p in part]


def test_shards_are_even_and_slots_gapless(spark):
    rng = random.Random(1)
    keys = [7] * 300 + [None] * 20 + [rng.randrange(1000) for _ in range(600)]
    sizes = [rng.randrange(1, 50) for _ in keys]
    found = shards.shard_by_size(spark.createDataFrame(list(zip(keys, sizes, keys)), "k int, s int, slot int"), "k", "s", 8).toPandas()
    assert len(found) == len(keys) and list(found.columns) == ["k", "s", "shard", "slot"]
    assert (found.groupby("shard")["s"].sum() - sum(sizes) / 8).abs().max() <= 50
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    nothing = spark.createDataFrame([], "k int, s int")
    assert shards.shard_by_size(nothing, "k", "s", 8).count() == 0


def test_encoding_equals_whole_text_encoding_and_decodes(spark):
    rng = random.Random(2)
    texts = ODD_TEXTS + ["".join(rng.choice(" \n\t'sreA-é中😀1!\r\x1c ") for _ in range(rng.randrange(40))) for _ in range(300)]
    whole = tiktoken.Encoding("ranks", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})
    coded = bpe.encode_documents(_docs(spark, texts), RANKS)
    rows = coded.select("doc_id", "token_ids", bpe.decode_column(coded.token_ids, RANKS).alias("back")).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.token_ids == whole.encode_ordinary(text) and bytes(row.back).decode() == text
        assert "".join(bpe.token_texts(row.token_ids, RANKS)) == text
    both = coded.select("token_ids", bpe.round_trip(coded.text, RANKS).alias("r")).collect()
    assert all(r.token_ids == r.r.token_ids and bytes(r.r.decoded) == b"".join(whole.decode_bytes([t]) for t in r.token_ids) for r in both)


def test_a_word_is_one_piece_whatever_follows_it():
    tokenizer = bpe.tokenizer_from_json(JSON)
    encoder = bpe.PieceEncoder(tokenizer)
    encoder(["a verylongword, a verylongword. a verylongword's verylongword-a\nverylongword;\nverylongword!"])
    assert sum("verylongword" in piece for piece in encoder.known) == 2  # with and without a space before it
    rng = random.Random(4)
    texts = ["".join(rng.choice("aZé'stdlrevm. \n1²½ªµºдßɏʼñ\u0301漢ʰ_-\t") for _ in range(rng.randrange(30))) for _ in range(20000)]
    assert [ids.tolist() for ids in encoder(texts)] == [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def test_records_read_back_in_order_and_notice_damage(spark):
    folder = tempfile.mkdtemp() + "/records"
    records.write_records(_docs(spark, ODD_TEXTS, range(50, 50 - len(ODD_TEXTS), -1)), folder, JSON, file_bytes=9000)
    index = records.with_starts(records.build_index(spark, folder)).orderBy("start").collect()
    assert [r.doc_id for r in index] == sorted(range(50, 50 - len(ODD_TEXTS), -1))
    assert [r.start for r in index] == list(np.cumsum([0] + [r.n_tokens for r in index])[:-1])
    one = records.read_tokens(spark, spark.createDataFrame(index).where("doc_id = 45")).first()
    assert one.token_ids == bpe.tokenizer_from_json(JSON).encode("two words").ids + [0]
    blob = records.frame(b"some data") + b"\n"
    assert bytes(records.unframe(blob, 0)[0]) == b"some data"
    for at in range(len(blob)):
        with pytest.raises(records.DamagedRecord):
            records.unframe(blob[:at] + bytes([blob[at] ^ 1]) + blob[at + 1 :], 0)


def test_groups_are_found_again_only_for_new_links(spark, monkeypatch):
    runs, find = [], jaccard.connected_components
    monkeypatch.setattr(jaccard, "connected_components", lambda *links: runs.append(links) or find(*links))
    words = _words(random.Random(8), 60)
    texts = [" ".join(words), " ".join(words[:-1]), " ".join(reversed(words)), None]
    assert [r.component_id for r in jaccard.near_duplicates(_docs(spark, texts)).orderBy("doc_id").collect()] == [0, 0, 2, 3]
    assert len(runs) == 1
    assert jaccard.near_duplicates(_docs(spark, texts[2:])).where("doc_id = component_id").count() == 2
    assert len(runs) == 1


def test_quality_on_held_out_texts(spark):
    rng = random.Random(3)
    good = [" ".join(_words(rng, 80)) for _ in range(60)]
    bad = [" ".join(w.upper() + "!!" for w in _words(rng, 80)) for _ in range(60)]
    rows = [(t, 1) for t in good[:40]] + [(t, 0) for t in bad[:40]] + [(None, 1), ("", 0), ("x", None)]
    model = quality.fit(spark.createDataFrame(rows, "text string, quality int"))
    docs = _docs(spark, good[40:] + bad[40:] + ODD_TEXTS)
    scores = [r[1] for r in docs.select("doc_id", model.score(docs.text)).orderBy("doc_id").collect()]
    assert min(scores[:20]) > quality.KEEP_SCORE > max(scores[20:40]) and all(0 <= s <= 1 for s in scores)
    unlabelled = quality.fit(spark.createDataFrame([], "text string, quality int"))
    assert unlabelled.score_text(b"any") == pytest.approx(0.5)


def test_short_good_texts_are_kept(spark):
    rng = random.Random(9)
    good = [" ".join(_words(rng, n)) for n in [2, 3, 5, 8, 80, 200] * 40]
    noise = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789 ") for _ in range(600)) for _ in range(120)]
    model = quality.fit(spark.createDataFrame([(t, 1) for t in good] + [(t, 0) for t in noise[:100]], "text string, quality int"))
    score = lambda text: model.score_text(text.encode())
    short = [score(" ".join(_words(rng, rng.randrange(2, 9)))) for _ in range(50)]
    assert min(short) >= quality.KEEP_SCORE > max(map(score, noise[100:]))
    assert model.score_text(None) == model.score_text(b"") == 0


def test_common_lines_go_and_come_back(spark):
    texts = [f"own {i}\n Shared LINE \n\nrare {i % 20}\nshared line" for i in range(12)] + [None, "", "shared line"]
    docs = _docs(spark, texts)
    index = lines.LineIndex.empty(spark, min_docs=10).add(docs)
    cleaned = {r.doc_id: r for r in index.clean(docs).collect()}
    assert cleaned[3].text == "own 3\n\nrare 3" and (cleaned[3].n_lines, cleaned[3].n_dropped) == (5, 2)
    assert (cleaned[12].text, cleaned[13].text, cleaned[14].text) == (None, "", "")
    fewer = index.remove(docs.where("doc_id < 5"))
    assert fewer.clean(docs).where("n_dropped > 0").count() == 0
    again = fewer.add(docs.where("doc_id < 5"))
    assert sorted(again.clean(docs).collect(), key=str) == sorted(cleaned.values(), key=str)
    assert lines.drop_common_lines(docs.limit(0)).count() == 0


def test_shared_passages_go_from_short_texts_while_copies_keep_their_lines(spark):
    rng = random.Random(10)
    passage = " ".join(_words(rng, 14))
    own = [" ".join(_words(rng, 8, 10**6)) for _ in range(12)]
    page = [" ".join(_words(rng, 30, 10**6)) for _ in range(5)]
    copies = ["\n".join([*page, f"copy {i}"]) for i in range(12)] + ["\n".join(page)] * 12
    docs = _docs(spark, [f"{passage}\n{text}" for text in own] + [f"{text}\n{passage}" for text in copies])
    cleaned = corpus_pipeline.drop_repeated_lines(spark, docs, "").orderBy("doc_id").collect()
    assert [row.text for row in cleaned] == own + copies


def test_cuckoo_filter_forgets_only_what_it_is_told():
    keys = np.random.default_rng(4).integers(-(2**63), 2**63, 3000)
    held = lines.CuckooFilter()
    held.add(keys)
    held = lines.CuckooFilter(held.to_bytes())
    assert held.contains(keys).all()
    held.remove(keys[:1500])
    assert held.contains(keys[1500:]).all() and held.contains(keys[:1500]).mean() < 0.02


def test_keys_that_stay_survive_removals_from_a_grown_filter():
    keys = np.random.default_rng(2).integers(-(2**63), 2**63 - 1, 40000)
    held = lines.CuckooFilter()
    for part in np.split(keys, 40):
        held.add(part)
    assert len(held.tables) > 2
    was, stay = np.full(len(keys), True), np.arange(len(keys)) % 2 == 0
    held = held.changed(keys, was, stay)
    assert held.contains(keys[stay]).all() and held.contains(keys[~stay]).mean() < 0.02


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    first = _words(rng, 120)
    texts = ODD_TEXTS + [" ".join(_words(rng, 60)) for _ in range(20)] + [" ".join(first).upper()] * 15
    for _ in range(60):
        copy = list(first)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(120)] = "new"
        texts.append(" ".join(copy))
        texts.append(" ".join(copy[rng.randrange(20) : 120 - rng.randrange(20)]))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    links = [(a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = list(zip(range(len(sets)), map(len, sets), _smallest_reachable(len(sets), links, range(len(sets)))))
    assert sorted(map(tuple, jaccard.near_duplicates(_docs(spark, texts)).collect())) == want
    assert jaccard.near_duplicates(_docs(spark, [None])).first()[1:] == (0, 0)


def test_more_text_makes_more_fragments_each_with_its_own_task(spark, monkeypatch):
    rng = random.Random(6)
    docs = _docs(spark, [" ".join(_words(rng, 50)) for _ in range(20)] * 2).selectExpr("doc_id as row", "text")
    sets = lambda df: sorted((r.row, r.n, r.set_key, sorted(r.shingles)) for r in df.collect())
    want = sets(jaccard.repeating_shingles(docs))
    monkeypatch.setattr(jaccard, "FRAGMENT_BYTES", 100)
    found = jaccard.repeating_shingles(docs)
    assert sets(found) == want
    rows = found.select("row", F.spark_partition_id()).collect()
    assert len({part for _, part in rows}) == len(rows) == 40


def test_embedding_links_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(6, 16))
    vectors = [list(map(float, centres[i % 6] + rng.normal(size=16) * 0.22)) for i in range(120)] + [[1.0] * 16] * 9
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    units = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    links = [(a, b) for a, b in combinations(range(len(vectors)), 2) if near[a, b]]
    want = list(zip(range(len(vectors)), near.sum(1) - 1, _smallest_reachable(len(vectors), links, range(len(vectors)))))
    want += [(i, 0, i) for i in range(len(vectors), len(vectors) + len(odd))]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id bigint, embedding array<double>")
    assert sorted(map(tuple, embeddings.link_embeddings(rows).collect())) == want
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 5)
    monkeypatch.setattr(embeddings, "GROUP_BLOCKS", 2)
    monkeypatch.setattr(embeddings, "LEAST_GROUPS", 3)
    assert sorted(map(tuple, embeddings.link_embeddings(rows).collect())) == want


def test_blocks_of_embeddings_meet_without_being_shuffled(spark, capsys):
    packed = spark.createDataFrame([(b, 2, 1, bytes([b]), b"", b"") for b in range(4)] + [(0, 3, 1, b"x", b"", b"")], embeddings.PACKED)
    pairs = embeddings.meetings(packed)
    pairs.explain()
    assert "Exchange" not in capsys.readouterr().out
    met = sorted((bytes(r.ids), r.other_ids and bytes(r.other_ids)) for r in pairs.select("ids", "other_ids").collect() if r.other_ids)
    assert met == [(bytes([a]), bytes([b])) for a, b in combinations(range(4), 2)]
    assert pairs.where("other_ids is null").count() == 5


def test_leaks_are_found_and_clean_texts_left_alone(spark):
    rng = random.Random(7)
    items = [" ".join(_words(rng, n, 10**6)) for n in (3, 20, 45, 60)]
    around = lambda text: " ".join([*_words(rng, 30), text, *_words(rng, 30)])
    one_word_off = items[3].split()
    one_word_off[30] = "changed"
    texts = [around(items[1].upper()), around(" ".join(one_word_off)), around(items[0]), around(" ".join(items[2].split()[:20])), around(""), *ODD_TEXTS]
    benchmark = spark.createDataFrame([*enumerate(items), (9, None), (10, "")], "item_id bigint, text string")
    docs = _docs(spark, texts)
    found = {r[0]: [(x.item_id, x.start_word) for x in r[1]] for r in docs.select("doc_id", decontaminate.leaks(docs.text, benchmark)).collect()}
    assert found == {i: [] for i in range(len(texts))} | {0: [(1, 30)], 1: [(3, 30)], 2: [(0, 30)]}


def test_licences_by_ordered_sentences():
    scan = licenses.LicenseScanner()
    s = licenses.SENTENCES
    mit = f"Some tool\n{s['mit-grant']}:\n\n{s['mit-notice']}.\n{s['mit-warranty']}.".replace("software and", "software\n   and")
    assert [x["license"] for x in scan(mit)] == ["MIT"]
    assert [x["license"] for x in scan("Intro. Licensed under CC BY-NC 4.0.\nReleased under the MIT License.")] == ["CC-BY-NC-4.0", "MIT"]
    assert scan(s["mit-notice"] + ". " + s["mit-grant"] + ":") == scan("We released under the MIT License terms") == scan(None) == scan("") == []


def test_notices_of_common_licences():
    scan = licenses.LicenseScanner()
    s = licenses.SENTENCES

    def found(*sentences):
        return [x["license"] for x in scan("Some file\n\n" + ";\n".join(s.get(x, x) for x in sentences) + ".\nOther text.")]

    # The organisation is made up for the test.
    names = s["bsd-names"].replace(licenses.NAME, "Example Works, Inc.")
    assert found("bsd-grant", "bsd-source", "bsd-binary", names) == ["BSD-3-Clause"]
    assert found("bsd-grant", "bsd-source", "bsd-binary") == ["BSD-2-Clause"]
    assert found("lgpl-free", "lgpl21-terms") == ["LGPL-2.1-or-later"] and found("gpl-free", "agpl3-terms") == ["AGPL-3.0-or-later"]
    assert found("gpl-free", "gpl3-terms") == ["GPL-3.0-or-later"] and found("mpl2-notice") == ["MPL-2.0"]
    assert found("isc-grant") == found("isc-grant-and") == ["ISC"] and found("0bsd-grant") == ["0BSD"]
    assert found("unlicense") == ["Unlicense"] and found("cc0-dedicated") == ["CC0-1.0"]
    assert found(s["cc0-waived"].replace(licenses.NAME, "A. Writer")) == ["CC0-1.0"]


def test_language_model_sums_to_one_and_beats_single_words(spark):
    rng = random.Random(8)
    sentence = lambda: " ".join(w for _ in range(20) for w in rng.choice([("a", "b"), ("c", "d"), ("e", f"rare{rng.randrange(50)}")]))
    texts = [sentence() for _ in range(80)] + [None]
    model = katz.train(_docs(spark, texts).select("text"), tempfile.mkdtemp() + "/model")
    counts = Counter(w for t in texts for w in [*(t or "").split(), None])
    assert (model.n_tokens, model.n_words) == (sum(counts.values()), len(counts))
    logs, shares = {}, {2: 1 / (model.n_tokens + model.n_words + 1)}  # 2 stands for an unseen word
    for row in model.tables.collect():
        keys = np.frombuffer(row["keys"], np.uint64)
        logs |= {(row["kind"], k): x for k, x in zip(keys.tolist(), np.frombuffer(row["logs"], np.float32).tolist())}
        if row["kind"] == katz.WORDS:
            shares |= {k: (n + 1) * shares[2] for k, n in zip(keys.tolist(), np.frombuffer(row["counts"], f"u{len(row['counts']) // len(keys)}").tolist())}
    every = np.array(list(shares), np.uint64)
    for before in set(shares) - {2}:
        pairs = katz.pair_keys(np.full(len(every), before, np.uint64), every).tolist()
        assert sum(shares[b] * 10 ** (logs[katz.WORDS, before] + logs.get((katz.PAIRS, p), 0)) for b, p in zip(shares, pairs)) == pytest.approx(1)
    fresh = katz.score(_docs(spark, [sentence() for _ in range(10)] + [None]), model).toPandas()
    assert fresh["score"].sum() > fresh["base_score"].sum() and fresh["n_tokens"].min() == 1


def test_language_model_knows_the_pairs_of_rare_words(spark):
    texts = [" ".join(f"x{i} y{i}" for i in range(n, n + 50)) for n in range(0, 40_000, 50)] * 2
    model = katz.train(_docs(spark, texts).select("text"), tempfile.mkdtemp() + "/model")
    seen, mixed = (r.score for r in katz.score(_docs(spark, ["x5 y5", "x5 y7"]), model).orderBy("doc_id").collect())
    assert seen > mixed + 1
