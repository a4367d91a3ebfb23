"""Review-line parsing checked against a plain-Python reading of the same rules."""

import json
import re

import pytest

from support import data_dir
from reviewrec.plans import reviews
from reviewrec.sources.reviews import parse_reviews

STRINGS = ("asin", "reviewerID", "reviewerName", "reviewText", "summary", "image")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


class Bad(Exception):
    pass


def _reject_constant(name):
    raise ValueError(name)


def expected(line, lenient=False):
    """The parsed review as a dict, or None when the line is dropped."""
    if line is None or not line.strip(" \t\r\n"):
        return None
    try:
        obj = json.loads(line, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    try:
        for f in STRINGS:
            v = obj.get(f)
            out[f] = v if v is None or isinstance(v, str) else ("json", v)
        v = obj.get("overall")
        if v is not None and (isinstance(v, (bool, str)) or not isinstance(v, (int, float))):
            raise Bad
        out["overall"] = None if v is None else float(v)
        v = obj.get("unixReviewTime")
        if v is not None and (isinstance(v, bool) or not isinstance(v, int) or not LONG_MIN <= v <= LONG_MAX):
            raise Bad
        out["unixReviewTime"] = v
        v = obj.get("verified")
        if v is not None and not isinstance(v, bool):
            raise Bad
        out["verified"] = v
        v = obj.get("vote")
        if v is None:
            out["vote"] = None
        elif isinstance(v, int) and not isinstance(v, bool) and INT_MIN <= v <= INT_MAX:
            out["vote"] = v
        elif lenient and isinstance(v, str):
            t = v.replace(",", "")
            out["vote"] = int(t) if re.fullmatch(r"[+-]?[0-9]+", t) and INT_MIN <= int(t) <= INT_MAX else None
        else:
            raise Bad
        v = obj.get("style")
        if v is not None and not isinstance(v, dict):
            raise Bad
        out["style"] = None if v is None else {k: (x if x is None or isinstance(x, str) else ("json", x)) for k, x in v.items()}
    except Bad:
        return None
    return out


def same_value(exp, got):
    if isinstance(exp, tuple) and exp and exp[0] == "json":
        return got is not None and json.loads(got) == exp[1]
    if isinstance(exp, float) and isinstance(got, float) and exp != exp:
        return got != got
    return exp == got


def check(rows, lines, lenient):
    want = {}
    for fn, no, value in lines:
        e = expected(value, lenient)
        if e is not None:
            want.setdefault((fn, no), []).append(e)
    got = {}
    for r in rows:
        got.setdefault((r["file_name"], r["line_no"]), []).append(r.asDict())
    assert set(got) == set(want)
    for key, exp_list in want.items():
        assert len(got[key]) == len(exp_list)
        g, e = got[key][0], exp_list[0]
        for f, v in e.items():
            if f == "style" and v is not None:
                assert set(g["style"]) == set(v)
                for k in v:
                    assert same_value(v[k], g["style"][k]), (key, f, k)
            else:
                assert same_value(v, g[f]), (key, f, v, g[f])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("lenient", [False, True])
def test_parse_matches_python_reading(spark, scale, lenient):
    d = data_dir(scale)
    job = reviews.parse_reviews_lenient_vote if lenient else reviews.parse_reviews
    rows = job(spark, d).collect()
    lines = [tuple(r) for r in spark.read.parquet(f"{d}/review_lines.parquet").collect()]
    check(rows, lines, lenient)


def test_survival_does_not_depend_on_projection(spark):
    d = data_dir("odd")
    parsed = reviews.parse_reviews(spark, d)
    assert parsed.count() == len(parsed.collect()) == parsed.select("asin").count()


# Made-up review lines for the test, covering each conversion rule.
HAND_LINES = [
    '{"asin": "A", "vote": 2}',
    '{"asin": "B", "vote": "2"}',
    '{"asin": "C", "vote": "1,234"}',
    '{"asin": "D", "vote": 2.5}',
    '{"asin": "E", "overall": "5.0"}',
    '{"asin": "F", "overall": 5}',
    '{"asin": "G", "reviewText": ["a", "b"]}',
    '{"asin": "H", "style": {"Size:": " L", "n": 3, "z": null}}',
    '{"asin": "I", "style": "x"}',
    '{"asin": "J"',
    "",
    "   ",
    '  {"asin": "K", "verified": "true"}  ',
    '{"asin": "L", "extra": 1}\r',
    '{"asin": "M", "vote": "abc"}',
    "[1, 2]",
    '{"asin": "N"} trailing',
]


@pytest.mark.parametrize("lenient", [False, True])
def test_hand_written_lines(spark, lenient):
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(HAND_LINES)], "file_name string, line_no bigint, value string")
    rows = parse_reviews(df, lenient_vote=lenient, keep=("file_name", "line_no")).collect()
    check(rows, [("f", i + 1, v) for i, v in enumerate(HAND_LINES)], lenient)
    kept = {r["asin"] for r in rows}
    assert kept >= {"A", "F", "G", "H", "L"}
    assert not kept & {"D", "E", "I", "J", "K", "N"}
    assert ("B" in kept) == lenient and ("C" in kept) == lenient and ("M" in kept) == lenient
