"""Each corpus operator against a brute-force version on small made-up rows."""

from __future__ import annotations

import os
from hashlib import sha256
from zlib import crc32

import numpy as np
import xxhash
from llm.corpus_rows import documents, made_up_texts, words_of

from trafficlens.llm import bpe, decontamination, embeddings, licences, sharding, simhash, token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def components(n, linked):
    label = list(range(n))
    for _ in range(n):
        for a, b in linked:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_shards_are_gapless_and_grow_into_the_new_one(spark):
    tree = sharding.shard_tree(5)
    docs = documents(spark, [f"text {i}" for i in range(400)] + [None])
    rows = sharding.assign_shards(docs, tree, sharding.add_shard(tree, 5)).collect()
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 40 < len(slots) < 130
    assert all(r.grown_shard in (r.shard, 5) for r in rows) and any(r.grown_shard == 5 for r in rows)
    null = next(r for r in rows if r.doc_id == 400)
    assert (null["size"], null.text_crc32) == (1, 0)
    assert sharding.assign_shards(documents(spark, empty=True), tree).count() == 0


def test_stream_of_pieces_encodes_like_the_whole_text():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(TOKENIZER)
    vocabulary = bpe.Vocabulary(open(TOKENIZER, encoding="utf-8").read())
    rng = np.random.default_rng(1)
    parts = ["a", "the", " ", "  ", "\n", "'re", "'", "!!", "é", "漢字", "🙂", "12", "<|endoftext|>", "<|end", "\x1c", " "]
    for i in range(300):
        text = "".join(rng.choice(parts, rng.integers(0, 60)))
        text += str(rng.choice(["ab", "!", " ", "漢", "1"])) * int(rng.integers(0, 2000)) + "".join(rng.choice(parts, 5))
        encoder, decoder, ids, at = bpe.StreamingEncoder(vocabulary, 1), bpe.StreamingDecoder(vocabulary), b"", 0
        while at < len(text):
            step = int(rng.integers(1, 500))
            ids += encoder.push(text[at:at + step])
            at += step
        ids += encoder.finish()
        assert np.frombuffer(ids, "<i4").tolist() == whole.encode(text, add_special_tokens=False).ids
        half = len(ids) // 8 * 4
        assert decoder.push(ids[:half]) + decoder.push(ids[half:], final=True) == text


def test_round_trip_and_token_files(spark, tmp_path):
    from tokenizers import Tokenizer

    whole, docs, texts = Tokenizer.from_file(TOKENIZER), documents(spark), made_up_texts()
    ids = [whole.encode(t or "", add_special_tokens=False).ids for t in texts]
    for r in bpe.round_trip(docs, TOKENIZER).collect():
        assert r.n_tokens == len(ids[r.doc_id]) and r["items"] == "own"
        assert r.ids_sha256 == sha256(",".join(map(str, ids[r.doc_id])).encode()).hexdigest()
        assert r.decoded_sha256 == sha256((texts[r.doc_id] or "").encode()).hexdigest()
    token_files.write_token_files(docs, str(tmp_path / "tokens"), TOKENIZER, 2, files=3)
    start = 0
    for r in token_files.read_token_files(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect():
        want = np.array([*ids[r.doc_id], 2], "<i4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(want), crc32(want.tobytes()))
        start += len(want)


def test_token_files_are_read_once(spark, tmp_path):
    token_files.write_token_files(documents(spark, made_up_texts(40)), str(tmp_path / "tokens"), TOKENIZER, 2, files=3)
    rows = token_files.read_token_files(spark, str(tmp_path / "tokens"))
    rows.collect()
    final = rows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("Scan orc") == final.count("ReusedExchange") == 1


def test_words_and_their_punctuation_encode_like_the_whole_text():
    # Made up: letters, digits, marks and quotes in every order that the split pattern tells apart.
    parts = ["word", "Ünï", "12", ",", "'s", "'", "...", "-", "ª", "\u0301", "x'll"]
    text = " ".join(a + b + c for a in parts for b in parts for c in parts)
    encoder = bpe.StreamingEncoder(bpe.Vocabulary(open(TOKENIZER, encoding="utf-8").read()))
    ids = np.frombuffer(b"".join(bpe.encode_pieces(encoder, text)), "<i4").tolist()
    assert ids == encoder.vocabulary.tokenizer.encode(text, add_special_tokens=False).ids


def test_fingerprints_and_groups(spark):
    import re

    def print_of(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        h = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]), 42) for i in range(max(len(w) - 2, 1))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    texts = made_up_texts()
    prints = [print_of(t) for t in texts]
    close = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    label = components(len(texts), close)
    for r in simhash.near_duplicates(documents(spark)).collect():
        assert (r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", label[r.doc_id])
    assert simhash.near_duplicates(documents(spark, empty=True)).count() == 0


def test_crowded_index_entries_keep_their_links(spark, monkeypatch):
    rng = np.random.default_rng(2)
    values = {int(x) for x in rng.integers(0, 1 << 12, 150)} | {(1 << 63) - 5, 1 << 40}
    prints = sorted(values)
    want = components(len(prints), [(i, j) for i in range(len(prints)) for j in range(i)
                                    if (prints[i] ^ prints[j]).bit_count() <= 2])
    monkeypatch.setattr(simhash, "PAIRWISE", 3)
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    place = {p: i for i, p in enumerate(prints)}
    assert all((r.a ^ r.b).bit_count() <= 2 for r in links)
    assert components(len(prints), [(place[r.a], place[r.b]) for r in links]) == want


def test_benchmark_passages(spark):
    texts = made_up_texts()
    long = words_of(texts[11])
    items = [(1, " ".join(long[100:125])), (2, "One two"), (3, None), (4, "..."), (5, " ".join(long[110:122])), (5, "nowhere")]
    tests = spark.createDataFrame(items, "item_id long, text string")
    for r in decontamination.mark_contamination(documents(spark), tests).collect():
        w, hit, found = words_of(texts[r.doc_id]), set(), set()
        for item, body in items:
            t = words_of(body)
            n = min(10, len(t))
            for i in range(len(t) - n + 1 if t else 0):
                for at in (k for k in range(len(w) - n + 1) if w[k:k + n] == t[i:i + n]):
                    hit.update(range(at, at + n))
                    found.add(str(item))
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(found))
    whole = {r.doc_id: r for r in decontamination.mark_contamination(documents(spark), tests).collect()}
    in_passes = decontamination.mark_contamination(documents(spark), tests, most=20)
    assert {r.doc_id: r for r in in_passes.collect()} == whole
    kept = decontamination.remove_contaminated(documents(spark), tests)
    assert kept.columns == documents(spark).columns and {r.doc_id for r in kept.collect()}.isdisjoint({5, 11})
    assert decontamination.remove_contaminated(documents(spark), tests.limit(0)).count() == len(texts)


def test_licences(spark):
    rows = {r.doc_id: r for r in licences.scan(documents(spark)).collect()}
    assert len(rows) == len(made_up_texts())
    found = rows[13]
    assert (found.n_base, found.first_word, found.last_word) == (4, 2, 10)
    assert found.base_labels == "apache,cc-by,mit" and rows[0].labels == "" and rows[0].score == 0
    near = documents(spark, ["Permission is hereby granted, free of charge, to some person obtaining a copy of this software",
                             "licensed under the GNU General Public License, version 2"])
    assert [r.labels for r in licences.scan(near).orderBy("doc_id").collect()] == ["mit", "gpl,gpl-2.0"]


def test_licences_of_repeated_documents(spark, monkeypatch):
    """Each copy has the result of its text alone, also without an id."""
    monkeypatch.setattr(licences, "COPIES_AT_ONCE", 2)
    phrase, half = "under the MIT license", "permission is hereby granted free of charge to any person"
    rows = [(1, phrase), (1, phrase), (1, half), (1, half), (None, phrase), (None, phrase), (None, phrase), (None, None), (2, half)]
    got = licences.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_base, r.base_labels, r.labels) for r in got) == sorted(
        (i or 0, len(words_of(t)), int(t == phrase), "mit" * (t == phrase), "mit" * (t == phrase)) for i, t in rows)


def test_similar_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 24))
    vectors = [(c + 0.12 * rng.standard_normal(24)).tolist() for c in centres for _ in range(5)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [], [1.0, 2.0], vectors[0], [2 * x for x in vectors[0]]]
    rows = [(i, v, 1) for i, v in enumerate(vectors + odd)]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, kept int"))
    usable = [i for i, v, _ in rows if v and len(v) == 24 and None not in v and np.isfinite(v).all() and any(v)]
    unit = {i: np.array(rows[i][1]) / np.linalg.norm(rows[i][1]) for i in usable}
    links = [(i, j) for i in usable for j in usable if j < i and unit[i] @ unit[j] >= 0.9]
    label = components(len(rows), links)
    right = 0
    for r in got.collect():
        assert r.kept == (r.vec_id == r.component_id)
        right += (r.n_links, r.component_id) == (sum(r.vec_id in x for x in links), label[r.vec_id])
    assert right >= 0.98 * len(rows)


def test_similar_vectors_without_an_id_of_their_own(spark):
    rows = [(None, [1.0, 0.0, 0.0]), (None, [1.0, 0.1, 0.0]), (3, [1.0, 0.0, 0.1]),
            (7, [0.0, 1.0, 0.0]), (7, [0.0, 1.0, 0.1]), (None, [0.0, 0.0, 1.0])]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [
        (None, 2, 3, False), (None, 2, 3, False), (3, 2, 3, True), (7, 1, 7, True), (7, 1, 7, True), (None, 0, None, True)]))


def test_similar_vectors_of_extreme_size(spark):
    rows = [(1, [1e200, 0.0]), (2, [1e200, 9e199]), (3, [1e200, 1e199]), (4, [0.0, 1e-170]), (5, [1e-171, 1e-170])]
    got = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r.vec_id: r.component_id for r in got.collect()} == {1: 1, 2: 2, 3: 1, 4: 4, 5: 4}
