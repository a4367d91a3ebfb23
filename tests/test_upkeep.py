"""Erasing reviewers, replacing the model in service, and documents in other formats."""

import math
from collections import Counter

import pytest
from support import data_dir
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reviewrec import tables
from reviewrec.plans import features, ratings, reviews, upkeep
from reviewrec.sources import landings, models


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_erasing_twice_changes_nothing_more(spark, tmp_path):
    d = data_dir("odd")
    first = {r["table_name"]: r for r in upkeep.erase_reviewers(spark, d, str(tmp_path / "one")).collect()}
    assert first.keys() == set(upkeep.TABLES) and first["reviews"]["erased"] > 0
    for name in upkeep.TABLES:
        kept, before = tables.read(spark, str(tmp_path / "one"), name), tables.read(spark, d, name)
        assert kept.columns == before.columns and kept.count() == first[name]["rows_left"]
    asked = upkeep.decode_requests(tables.read(spark, d, "request_log").filter("topic_partition = 0")).select("user_id").distinct().dropna()
    left = {name: tables.read(spark, str(tmp_path / "one"), name) for name in upkeep.TABLES}
    again = upkeep.without_reviewers(left, asked)
    assert {name: df.count() for name, df in again.items()} == {name: r["rows_left"] for name, r in first.items()}


def test_only_a_better_model_goes_into_service(spark, tmp_path):
    rows = spark.createDataFrame([(1, 1, 4), (1, 1, 4), (2, 1, 2), (9, 1, 5), (1, 9, 5)], "reviewerID_index bigint, asin_index bigint, overall int")

    def side(values):
        return spark.createDataFrame([(i, [v]) for i, v in values], "id bigint, features array<float>")

    good, bad = (side([(1, 4.0), (2, 2.0)]), side([(1, 1.0)])), (side([(1, 1.0), (2, 2.0), (9, 1.0)]), side([(1, 1.0), (9, 1.0)]))
    def compare(present, new):
        return {r[0]: tuple(r)[1:] for r in upkeep.compare_models(rows, present, new).collect()}

    assert compare(bad, good) == {"present": (3, pytest.approx(math.sqrt(6)), False), "new": (3, 0.0, True)}
    assert compare(good, bad)["present"] == (3, 0.0, True)
    assert compare(good, good) == {"present": (3, 0.0, True), "new": (3, 0.0, False)}
    assert compare(good, (side([]), side([]))) == {"present": (0, None, True), "new": (0, None, False)}

    service = str(tmp_path / "service")
    assert upkeep.model_in_service(spark, service) is None
    for path in ("/models/a", "/models/b"):
        upkeep.put_in_service(spark, service, path)
        assert upkeep.model_in_service(spark, service) == path


def test_promoted_model_is_saved(spark, tmp_path):
    service, path = str(tmp_path / "service"), str(tmp_path / "model")
    report = {r["model"]: r for r in upkeep.promote_model(spark, data_dir("sf0.001"), service, path).collect()}
    assert report["new"]["scored_rows"] == report["present"]["scored_rows"] > 0
    assert report["new"]["in_service"] != report["present"]["in_service"]
    assert models.load_bundle(spark, path).user_factors.count() > 0
    assert upkeep.model_in_service(spark, service) == (path if report["new"]["in_service"] else None)


def test_documents_hold_the_feature_rows(spark, tmp_path):
    d, path = data_dir("sf0.01"), str(tmp_path / "documents")
    built = features.build_features(spark, d)
    stored = features.store_feature_documents(spark, d, "json", path)
    assert [f.dataType.simpleString() for f in stored.schema] == ["string", "string", "int", "int", "int"]
    assert bag(stored) == bag(built)
    first = open(next((tmp_path / "documents").glob("*.json"))).readline()
    assert set(spark.createDataFrame([(first,)], "v string").select(F.json_object_keys("v")).first()[0]) == set(stored.columns)
    with pytest.raises(AnalysisException):
        features.store_feature_documents(spark, d, "json", path)
    assert bag(features.read_documents(spark, features.Store(path, "json"))) == bag(built)


def test_documents_keep_ids_exactly(spark, tmp_path):
    # Made-up ids that a careless format would change.
    rows = [("0012", " Aé ", 5, 1, 2), ("0012", " Aé ", 5, 1, 2), ("null", 'a"b\\c\n', 1, 3, 4), ("1e5", "", 2, 5, 6)]
    df = spark.createDataFrame(rows, features.read_documents.__globals__["DOCUMENT_SCHEMA"])
    store = features.Store(str(tmp_path / "documents"), "json")
    features.write_documents(df, store)
    assert bag(features.read_documents(spark, store)) == Counter(rows)


def test_built_features_follow_the_reviews(spark):
    d = data_dir("sf0.01")
    built = features.build_features(spark, d)
    usable = features.usable_ratings(tables.read(spark, d, "reviews"), keep_nan=False)
    users = {r["user_id"]: r["user_idx"] for r in features.fit_user_dictionary_on(usable).collect()}
    items = {r["item_id"]: r["item_idx"] for r in features.fit_item_dictionary_on(usable).collect()}
    rows = built.collect()
    assert all((r["asin_index"], r["reviewerID_index"]) == (items[r["asin"]], users[r["reviewerID"]]) for r in rows)
    rated = usable.withColumn("overall", F.col("overall").cast("int")).select("asin", "reviewerID", "overall")
    others = rated.join(usable.select("asin").limit(0), "asin", "left_anti").filter("overall != 5")
    assert Counter((r["asin"], r["reviewerID"], r["overall"]) for r in rows if r["overall"] != 5) == bag(others)
    assert not Counter((r["asin"], r["reviewerID"], r["overall"]) for r in rows) - bag(rated)
    assert sum(r["overall"] == 5 for r in rows) < 0.7 * ratings.split_by_class(spark, d).filter("side = 'majority'").count()


def test_ingested_reviews_are_the_parsed_lines(spark):
    d = data_dir("odd")
    key = lambda df: Counter(map(repr, df.drop("file_name", "line_no").collect()))
    assert key(reviews.ingest_reviews(spark, d)) == key(reviews.parse_reviews(spark, d))


def test_live_ratings_equal_one_run_over_all_files(spark, tmp_path):
    d, path = data_dir("odd"), str(tmp_path / "store")
    lines = tables.read(spark, d, "landed_lines")
    for _ in range(3):
        landings.load_landings(lines, path, step_files=2, steps=1)
        seen = landings.read_loaded(spark, path)
        rated = seen.filter("asin is not null and overall is not null and not isnan(overall)")
        expected = {r["asin"]: (r["n"], r["mean"]) for r in rated.groupBy("asin").agg(F.count("*").alias("n"), F.avg("overall").alias("mean")).collect()}
        got = {r["asin"]: (r["reviews"], r["average_rating"]) for r in landings.read_product_ratings(spark, path).collect()}
        assert got.keys() == expected.keys() and all(got[a] == pytest.approx(expected[a]) for a in got)
    once = {r["asin"]: r["reviews"] for r in reviews.live_product_ratings(spark, d).collect()}
    assert once == {r["asin"]: r["reviews"] for r in reviews.live_product_ratings(spark, d, path).collect()}
