"""The end-to-end job from raw lines to recommendations."""

from pyspark.sql import functions as F

from support import data_dir
from reviewrec.plans import pipelines, reviews


def test_reviews_to_recommendations(spark):
    d = data_dir("sf0.01")
    out = pipelines.reviews_to_recommendations(spark, d, n=600)
    rows = out.collect()
    sample_users = {
        r["reviewerID"]
        for r in reviews.ingest_and_sample(spark, d, n=600).select("reviewerID").filter(F.col("reviewerID").isNotNull()).collect()
    }
    assert {r["user_id"] for r in rows} == sample_users
    per_user = {}
    for r in rows:
        per_user.setdefault(r["user_id"], []).append(r)
    for user, rs in per_user.items():
        statuses = {r["status"] for r in rs}
        assert len(statuses) == 1
        if statuses == {"ok"}:
            assert sorted(r["rank"] for r in rs) == list(range(1, len(rs) + 1)) and len(rs) <= 3
            assert all(r["score"] is not None and 0 <= r["match_pct"] <= 100 for r in rs)
        else:
            assert len(rs) == 1 and rs[0]["rank"] is None
