"""Exact and near duplicates and shared passages against brute force."""

import hashlib
import random
from itertools import combinations

from texts import prose, rows_by_id

from reviewrec.llm import near_duplicates as near
from reviewrec.llm.common import ASCII_LOWER
from reviewrec.llm.exact_duplicates import exact_duplicates
from reviewrec.llm.passages import chunk_ends, repeated_passages


def low(text):
    return (text or "").encode().translate(ASCII_LOWER)


def test_exact_duplicates(documents, odd_texts):
    texts = [*odd_texts, "Same Text", "same text", "É", "é", *["copied often"] * 40, "", None]
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(low(text), []).append(i)
    for keep, best in (("largest", max), ("smallest", min)):
        got = rows_by_id(exact_duplicates(documents(texts), keep))
        for i, text in enumerate(texts):
            group = groups[low(text)]
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (best(group), len(group), i == best(group))
            assert got[i]["text_sha256"] == hashlib.sha256(low(text)).hexdigest()


def test_exact_duplicates_of_nothing(documents):
    assert exact_duplicates(documents([])).count() == 0


def shingle_set(text, size):
    words = low(text).split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected_components(texts, size):
    sets = [shingle_set(text, size) for text in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            first, second = sorted((root(a), root(b)))
            parent[second] = first
    return [root(i) for i in range(len(texts))], [len(s) for s in sets]


def edited(text, changes, seed):
    draw, words = random.Random(seed), text.split()
    for i in draw.sample(range(len(words)), changes):
        words[i] = f"new{draw.random()}"
    return " ".join(words)


def test_near_duplicates(documents, odd_texts):
    # One large family of copies with few and many changes, and some pairs.
    texts = [*odd_texts, "word", *[edited(prose(1, 200), n % 9, n) for n in range(60)]]
    texts += [t for n in range(20) for t in (prose(n + 50, 80), edited(prose(n + 50, 80), n % 6, n).upper())]
    components, sizes = expected_components(texts, 4)
    got = rows_by_id(near.near_duplicates(documents(texts), size=4))
    assert [got[i]["component_id"] for i in range(len(texts))] == components
    assert [got[i]["n_shingles"] for i in range(len(texts))] == sizes
    assert all(got[i]["kept"] == (components[i] == i) for i in range(len(texts)))


def test_near_duplicates_made_of_shared_passages(documents):
    # Every passage is in about half of the documents, and only few documents agree in nearly all passages.
    draw = random.Random(5)
    texts = [" ".join(prose(1000 + 2 * part + draw.randrange(2), 20) for part in range(12)) for _ in range(250)]
    components, _ = expected_components(texts, 4)
    assert 20 < sum(c != i for i, c in enumerate(components)) < 200
    got = rows_by_id(near.near_duplicates(documents(texts), size=4))
    assert [got[i]["component_id"] for i in range(len(texts))] == components


def test_near_duplicates_of_nothing(documents):
    assert near.near_duplicates(documents([])).count() == 0


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(1, 2)], "a bigint, b bigint")
    got = {r["id"]: r["component"] for r in near.connected(links).collect()}
    assert got == {1: 1, 2: 1} | {i: 10 for i in range(10, 61)}


def test_chunks_survive_insertions():
    text = prose(3, 400).encode()
    ends, shifted = chunk_ends(text), chunk_ends(b"some words before it " + text)
    assert ends[-1] == len(text)
    assert len({int(e) + 21 for e in ends} - {int(e) for e in shifted}) <= 1


def test_shared_passages(documents, odd_texts):
    passage = prose(9, 60)
    texts = [*odd_texts, f"{prose(11)} {passage} {prose(12)}", prose(13), f"{prose(14)} and {passage}", *odd_texts]
    got = repeated_passages(documents(texts)).collect()
    first, second = len(odd_texts), len(odd_texts) + 2
    found = [r for r in got if r["doc_id"] == second]
    assert len(found) == 1 and found[0]["first_doc_id"] == first
    covered = texts[second].encode()[found[0]["start_byte"] : found[0]["end_byte"]].decode()
    assert covered in passage and len(covered) > len(passage) / 2
    # The very long text is repeated too; nothing else is.
    assert {r["doc_id"] for r in got} == {second, second + 7}
    assert repeated_passages(documents([])).count() == 0


def test_every_passage_of_fifty_words_is_found(documents):
    passages = [prose(n, 50) for n in range(40)] + ["repeated " * 60, "so " * 200]
    texts = [f"{prose(100 + n, 9)} {p} {prose(200 + n, 9)}" for n, p in enumerate(passages)]
    texts += [f"{prose(300 + n, 30)} {p} {prose(400 + n, 30)}" for n, p in enumerate(passages)]
    found = {(r["doc_id"], r["first_doc_id"]) for r in repeated_passages(documents(texts)).collect()}
    assert found == {(len(passages) + n, n) for n in range(len(passages))}
