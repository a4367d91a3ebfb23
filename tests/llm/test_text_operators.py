"""Licences, contamination, mixing, tokens, toxicity and languages on small texts."""

import os
import re
import zlib
from types import SimpleNamespace

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from texts import prose, rows_by_id

from reviewrec.llm import contamination, licences, mixing, toxicity
from reviewrec.llm.languages import fit_languages, identify_languages, keep_identified
from reviewrec.llm.pieces import PieceEncoder, tokenizer_json
from reviewrec.llm.token_counts import token_counts
from reviewrec.llm.token_files import read_token_files, write_token_files
from reviewrec.llm.wavelet import WaveletMatrix

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def places(text, phrase):
    found, phrase = words(text), phrase.split()
    return [i for i in range(len(found)) if found[i : i + len(phrase)] == phrase]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_licences(documents, odd_texts):
    texts = [
        *odd_texts, "All rights reserved. CC-BY cc by", "GNU General Public License, version 3", "licensed under the Apache License 2.0",
        "all rights", "reserved", "ÀALL rights reserved", "cc cc by by", "All\nRights...Reserved " * 3,
    ]
    got = rows_by_id(licences.licences(documents(texts)))
    for i, text in enumerate(texts):
        found = {rule.label: places(text, rule.text) for rule in licences.PHRASES}
        starts = sorted(start for starts in found.values() for start in starts)
        row = got[i]
        assert (row["n_words"], row["n_base"]) == (len(words(text)), len(starts))
        assert (row["first_word"], row["last_word"]) == ((starts[0], starts[-1]) if starts else (None, None))
        base = [label for label in sorted(found) if found[label]]
        assert row["base_labels"] == ",".join(base) and set(base) <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1 and (row["score"] > 0.99) >= bool(starts)
    assert "apache-2.0" in got[len(odd_texts) + 2]["labels"]
    assert licences.licences(documents([])).count() == 0


def test_contamination(spark, documents, odd_texts):
    items = [(1, prose(1, 30)), (2, "short item"), (3, ""), (4, None), (10, prose(1, 30)), (5, prose(2, 10))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    quote = " ".join(prose(1, 30).split()[5:17])
    texts = [*odd_texts, f"x {quote.upper()}! y", "a short, item", "short", " ".join(quote.split()[:9]), prose(2, 10) + " " + prose(2, 10), *odd_texts]
    got = rows_by_id(contamination.benchmark_matches(documents(texts), benchmark).withColumn("n_hit", contamination.words_hit("spans")))
    for i, text in enumerate(texts):
        found, hit, ids = words(text), set(), set()
        for item, item_text in items:
            parts = words(item_text)
            n = min(10, len(parts))
            for window in {tuple(parts[j : j + n]) for j in range(len(parts) - n + 1)} if parts else ():
                for start in range(len(found) - n + 1):
                    if tuple(found[start : start + n]) == window:
                        ids.add(str(item))
                        hit.update(range(start, start + n))
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(found), len(hit), sorted(ids))
    kept = contamination.decontaminate(documents(texts), benchmark)
    assert kept.columns == documents([]).columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i in got if not got[i]["n_hit"]}


def test_longest_match_is_each_documents_own(spark, documents):
    item = prose(1, 60).split()
    texts = [" ".join(["x", *item[:12], "y"]), " ".join(item[5:45]), " ".join(item), prose(2), " ".join([*item[:11], "z", *item[20:50]])]
    benchmark = spark.createDataFrame([("one", " ".join(item)), ("two", " ".join(item[:3]))], "item_id string, text string")
    got = rows_by_id(contamination.benchmark_matches(documents(texts), benchmark))
    assert [got[i]["longest_match"] for i in range(5)] == [12, 40, 60, 0, 30]


def test_mix(documents):
    texts = [prose(i, 5 + i % 50) for i in range(400)] + ["", None]
    sources = [("a" if i % 3 else "b") if i % 20 else None for i in range(400)]
    docs = documents(texts, source=sources)
    got = mixing.mix(docs).collect()
    assert len(got) == len(texts)
    size = {}
    for i, text in enumerate(texts):
        source = sources[i] if i < len(sources) else "a"
        size[source] = size.get(source, 0) + len((text or "").split())
    weight = {"a": 1, "b": 2, None: 3}
    taken = {s: sum(r["taken"] for r in got if r["source"] == s) for s in size}
    target = {r["source"]: r["target"] for r in got}
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6
    assert target[None] == 3 * size[None] and abs(target["b"] - min(2 * target["a"], 3 * size["b"])) < 1e-6 and weight
    for source in size:
        assert abs(taken[source] - target[source]) <= 5
    assert all(len(r["positions"]) == r["copies"] <= 3 and r["taken"] == r["copies"] * r["size"] for r in got)
    assert all(0 <= p <= 1 for r in got for p in r["positions"])
    assert sorted(map(repr, mixing.mix(docs.repartition(7)).collect())) == sorted(map(repr, got))
    order = mixing.apply_mix(docs, mixing.mix(docs))
    assert order.count() == sum(r["copies"] for r in got) and order.columns == docs.columns
    assert mixing.mix(documents([])).count() == 0


def test_mix_of_very_many_blocks(documents, monkeypatch):
    # As many blocks as millions of documents have.
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 1)
    texts = ["word " * (1 + i % 7) for i in range(6000)]
    got = mixing.mix(documents(texts)).collect()
    assert len(got) == len(texts) and sum(r["taken"] for r in got) == sum(r["size"] for r in got)


def test_pipeline_mixes_very_many_blocks(spark, documents, monkeypatch, tmp_path):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 1)
    path = str(tmp_path / "documents")
    documents(["word " * (1 + i % 7) for i in range(6000)]).write.parquet(path)
    docs = spark.read.parquet(path)
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert sorted(mixed.collect()) == sorted(docs.collect())


def test_mix_passes_over_documents_that_are_too_long(documents):
    # In each source one document holds most of the words.
    sizes = [[900 + 50 * s] + [3 + (s + i) % 9 for i in range(120)] for s in range(6)]
    texts = ["word " * size for source in sizes for size in source]
    got = mixing.mix(documents(texts, source=[f"s{s}" for s, source in enumerate(sizes) for _ in source])).collect()
    for s in range(6):
        rows = [r for r in got if r["source"] == f"s{s}"]
        assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) <= 3
        assert all(len(r["positions"]) == r["copies"] <= 3 for r in rows)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_the_whole_text(name, odd_texts):
    encoder = PieceEncoder(tokenizer_json(tokenizer(name)), max_words=50)
    # Spaces, line ends and special strings in all the places where they could matter.
    texts = [*odd_texts, " lead", "trail ", "a  b", "a \n b", "x<|endoftext|> y", "it's 'S", "\xa0a b　", "é ́x", prose(1)]
    for text, ids, count in zip(texts, encoder.encode(texts), encoder.counts(texts)):
        whole = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == whole and count == len(whole)


def test_encoder_forgets_rare_words_first():
    encoder = PieceEncoder(tokenizer_json(tokenizer("byte_bpe_50k.json")), max_words=50)
    for i in range(20):
        list(encoder.encode([f"the usual words {' '.join(f'rare{i}x{j}' for j in range(10))} the usual words"]))
    assert {"the", "usual", "words"} <= set(encoder.index) and len(encoder.index) <= 80


def test_encoder_gives_unused_memory_back(monkeypatch):
    encoder, released = PieceEncoder(tokenizer_json(tokenizer("byte_bpe_50k.json"))), []
    monkeypatch.setattr(pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: released.append(True)))
    assert len(list(encoder.encode([prose(1), None]))) == len(encoder.counts([prose(1), None])) == 2
    assert len(released) == 2


def test_token_counts_use_the_cache(spark, documents, odd_texts, tmp_path, monkeypatch):
    path, cache = tokenizer("word_bpe_49k.json"), str(tmp_path / "counts")
    docs = documents([*odd_texts, *odd_texts, prose(5)])
    encoder = PieceEncoder(tokenizer_json(path))
    expected = {r["doc_id"]: len(encoder.tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) for r in docs.collect()}
    assert {i: r["n_tokens"] for i, r in rows_by_id(token_counts(docs, path, cache)).items()} == expected
    stored = spark.read.parquet(cache).count()
    assert stored == len({r["text"] or "" for r in docs.collect()})
    assert {i: r["n_tokens"] for i, r in rows_by_id(token_counts(docs, path, cache)).items()} == expected
    assert spark.read.parquet(cache).count() == stored


def test_token_files(spark, documents, odd_texts, tmp_path):
    path, out = tokenizer("byte_bpe_50k.json"), str(tmp_path / "tokens")
    texts = [*odd_texts, prose(1), prose(1)]
    write_token_files(documents(texts).repartition(4), path, out)
    got, start = rows_by_id(read_token_files(spark, out)), 0
    encoder = PieceEncoder(tokenizer_json(path))
    for i, text in enumerate(texts):
        ids = np.array([*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    write_token_files(documents([]), path, str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_token_files_keep_the_training_order(spark, documents, tmp_path):
    docs = documents([prose(i, 5 + i % 7) for i in range(60)], source=["a" if i % 3 else "b" for i in range(60)])
    path = str(tmp_path / "mixed")
    mixing.apply_mix(docs, mixing.mix(docs)).write.parquet(path)
    parts = sorted(name for name in os.listdir(path) if name.startswith("part-"))
    expected = [r["doc_id"] for name in parts for r in spark.read.parquet(f"{path}/{name}").coalesce(1).collect()]
    assert expected != sorted(expected)
    index = corpus_pipeline.write_tokens(spark, spark.read.parquet(path), "")
    assert [r["doc_id"] for r in index.orderBy("start").collect()] == expected


@pytest.mark.parametrize("length, top", [(0, 5), (1, 1), (513, 2), (1024, 9), (3000, 70_000), (600, 1)])
def test_wavelet_matrix(length, top):
    tokens = np.random.default_rng(length).integers(0, top, length)
    matrix = WaveletMatrix(length, WaveletMatrix.pack(tokens))
    assert matrix.unpack().tolist() == tokens.tolist()
    for place in range(0, length, 97):
        token = int(tokens[place])
        before = int((tokens[:place] == token).sum())
        assert matrix.access(place) == token and matrix.count(token, place) == before and matrix.find(token, before) == place
    assert matrix.count(999_999) == 0


def test_subsequence_kernel_by_definition():
    from itertools import combinations

    for a, b in [(b"idiot", b"i.dioot"), (b"moron", b"moron"), (b"abc", b"xyz"), (b"aaaa", b"aaa")]:
        expected = sum(
            toxicity.GAP ** (i[-1] - i[0] + j[-1] - j[0] + 2)
            for i in combinations(range(len(a)), 3)
            for j in combinations(range(len(b)), 3)
            if [a[x] for x in i] == [b[x] for x in j]
        )
        got = toxicity.subsequence_kernel(toxicity._matrix([a]), toxicity._matrix([b]))[0]
        assert abs(got - expected) <= 1e-4 * max(1, expected)


def test_toxicity(spark, documents, odd_texts):
    # Invented sentences with mild insults.
    texts = [f"{prose(i)}. You {('idiot', 'moron')[i // 4 % 2]} {prose(i + 900, 3)}." if i % 4 == 0 else prose(i) for i in range(240)]
    rows = [(text, int(i % 4 == 0)) for i, text in enumerate(texts)] + [(None, 1), ("x", None), ("", 0)]
    labels = spark.createDataFrame([(i, toxic) for i, (_, toxic) in enumerate(rows)] + [(None, 1)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(documents([text for text, _ in rows]), labels)
    new = [*odd_texts, f"{prose(501)} idiot, {prose(502)}", f"{prose(503)} MORRON {prose(504)}", prose(505)]
    scores = {i: r["score"] for i, r in rows_by_id(toxicity.score_toxicity(documents(new), model)).items()}
    n = len(odd_texts)
    assert scores[n] >= 0.7 and scores[n + 1] > max(scores[i] for i in (*range(n), n + 2)) and scores[n + 2] < 0.5
    untrained = toxicity.fit_toxicity(documents([]), labels.limit(0))
    assert toxicity.score_toxicity(documents(["x"]), untrained).first()["score"] < 0.5


def test_toxicity_learns_a_large_vocabulary(spark, documents):
    # Made-up insults, thirty of them.
    draw = np.random.default_rng(3)
    insults = ["".join(draw.choice(list("bcdfgklmnprtvz")) + draw.choice(list("aeiou")) for _ in range(4)) for _ in range(30)]
    texts = [f"{prose(i, 20)} {insults[i % 30]} {prose(i + 5000, 3)}" for i in range(450)] + [prose(i + 9000, 20) for i in range(900)]
    labels = spark.createDataFrame([(i, int(i < 450)) for i in range(len(texts))], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(documents(texts), labels)
    new = [f"{prose(i + 20_000)} {insult}" for i, insult in enumerate(insults)] + [prose(i + 30_000) for i in range(30)]
    scores = rows_by_id(toxicity.score_toxicity(documents(new), model))
    assert [scores[i]["score"] >= 0.7 for i in range(60)] == [True] * 30 + [False] * 30


def test_languages(documents, odd_texts):
    german, english = "der große Fluß trägt Schiffe über Land", "the wide river carries ships across land"
    docs = documents([german, english] * 20 + ["x"], lang=["de", "en"] * 20 + [None])
    filters = fit_languages(docs)
    new = documents([*odd_texts, "große Schiffe", "wide ships", "123 ...", None])
    got = rows_by_id(identify_languages(new, filters))
    n = len(odd_texts)
    assert (got[n]["lang_pred"], got[n + 1]["lang_pred"]) == ("de", "en")
    unknown = {i for i in got if got[i]["lang_pred"] == "und"}
    assert unknown == {0, 1, 2, 7, n + 2, n + 3} and all(0 <= r["score"] <= 1 for r in got.values())
    assert {r["doc_id"] for r in keep_identified(new, filters).collect()} == set(got) - unknown
    assert rows_by_id(identify_languages(documents(["x"]), fit_languages(documents([]))))[0]["lang_pred"] == "und"
