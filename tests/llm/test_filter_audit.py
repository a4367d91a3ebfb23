from itertools import permutations

from reviewrec.llm.filter_audit import audit_filters, text_failures

SCHEMA = "doc_id bigint, text string, source string, good string, docs int"


def fails_of(rows, text, doc_id):
    words = (text or "").split()
    found = set()
    if len(words) < 200:
        found.add("A")
    if 100 * len(set(words)) < 50 * len(words):
        found.add("B")
    if 100 * sum("A" <= c <= "Z" for c in text or "") > 2 * len(text or ""):
        found.add("C")
    if set("#$%&*|") & set(text or ""):
        found.add("D")
    if doc_id is not None and any(other is not None and other < doc_id and (same or "") == (text or "") for other, same, _ in rows):
        found.add("E")
    return found


def brute_force(rows, labels):
    parts = {}
    for doc_id, text, source in rows:
        parts.setdefault(source or "", []).append((fails_of(rows, text, doc_id), *labels.get(doc_id, (None, None))))
    expected = {}
    for part, docs in parts.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                total[name] += len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in d[0] for d in docs) - len(gone), sum(d[0] == {name} for d in docs),
                    sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone),
                ]
        for (p, order, step), values in expected.items():
            if p == part:
                values.append(total[order[step - 1]])
    return expected


def test_equals_applying_the_filters(spark):
    long = " ".join(f"w{i}" for i in range(250))
    texts = [long, "same " * 300, long + " $", "ABC " + long, "short", None, "", long, "SHOUT " * 250, long + " |", "x" * 50_000, " \x0b\x1c é"]
    rows = [(i, text, "ab"[i % 2]) for i, text in enumerate(texts * 2)]
    # Made-up odd rows: no source, no id, and one id on several rows.
    rows += [(100, long, None), (101, "short", ""), (None, long, "a"), (None, "new", "b"), (0, long, "b"), (0, long, "b"), (0, "short", "a")]
    labels = {i: (i % 3 - 1, None if i % 5 == 0 else i % 2) for i in range(0, 30, 2)}
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    marks = spark.createDataFrame([(i, *marks) for i, marks in labels.items()] + [(None, 1, 1)], "doc_id bigint, quality int, toxic int")
    found = audit_filters(docs, marks).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in found} == brute_force(rows, labels)
    assert len(found) == 3 * 600


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert audit_filters(docs, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).collect() == []


def test_white_space_is_ascii_only():
    text = " ".join(f"w{i}" for i in range(199))
    assert text_failures(text.encode()) & 1
    assert text_failures((text + "\x0bnew").encode()) & 1 == 0
    assert text_failures((text + " new\x1cmore").encode()) & 1
