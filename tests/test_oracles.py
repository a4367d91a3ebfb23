"""Each job compared with SQL (DuckDB) stating its result over the same tables."""

import pytest

from support import data_dir, duck, duck_rows, same_bag, spark_rows
from reviewrec.plans import features, model, ratings, reviews, serving, upkeep

CASES = {
    "fit_user_dictionary": (features.fit_user_dictionary, features.FIT_USER_DICTIONARY_SQL),
    "fit_item_dictionary": (features.fit_item_dictionary, features.FIT_ITEM_DICTIONARY_SQL),
    "encode_ids": (features.encode_ids, features.ENCODE_IDS_SQL),
    "resolve_users": (features.resolve_users, features.RESOLVE_USERS_SQL),
    "features_for_items": (features.features_for_items, features.FEATURES_FOR_ITEMS_SQL),
    "decode_items": (features.decode_items, features.DECODE_ITEMS_SQL),
    "check_feature_dictionary": (features.check_feature_dictionary, features.CHECK_FEATURE_DICTIONARY_SQL),
    "write_feature_store": (features.write_feature_store, features.WRITE_FEATURE_STORE_SQL),
    "review_columns": (reviews.review_columns, reviews.REVIEW_COLUMNS_SQL),
    "write_review_store": (reviews.write_review_store, reviews.WRITE_REVIEW_STORE_SQL),
    "read_reviews_with_item": (reviews.read_reviews_with_item, reviews.READ_REVIEWS_WITH_ITEM_SQL),
    "require_fields": (reviews.require_fields, reviews.REQUIRE_FIELDS_SQL),
    "to_ratings": (reviews.to_ratings, reviews.TO_RATINGS_SQL),
    "write_sample": (reviews.write_sample, reviews.WRITE_SAMPLE_SQL),
    "cast_features": (reviews.cast_features, reviews.CAST_FEATURES_SQL),
    "rename_style_fields": (reviews.rename_style_fields, reviews.RENAME_STYLE_FIELDS_SQL),
    "split_by_class": (ratings.split_by_class, ratings.SPLIT_BY_CLASS_SQL),
    "combine_classes": (ratings.combine_classes, ratings.COMBINE_CLASSES_SQL),
    "imbalance_ratio": (ratings.imbalance_ratio, ratings.IMBALANCE_RATIO_SQL),
    "rating_distribution": (ratings.rating_distribution, ratings.RATING_DISTRIBUTION_SQL),
    "predict_ratings": (model.predict_ratings, model.PREDICT_RATINGS_SQL),
    "predict_drop_cold": (model.predict_drop_cold, model.PREDICT_DROP_COLD_SQL),
    "rmse_saved_model": (model.rmse_saved_model, model.RMSE_SAVED_MODEL_SQL),
    "cold_start_report": (model.cold_start_report, model.COLD_START_REPORT_SQL),
    "top_items": (model.top_items, model.TOP_ITEMS_SQL),
    "top_items_all_users": (model.top_items_all_users, model.TOP_ITEMS_ALL_USERS_SQL),
    "save_model": (model.save_model, model.SAVE_MODEL_SQL),
    "unzip_recommendations": (model.unzip_recommendations, model.UNZIP_RECOMMENDATIONS_SQL),
    "recommend_one_user": (serving.recommend_one_user, serving.RECOMMEND_ONE_USER_SQL),
    "decode_requests": (serving.decode_requests, serving.DECODE_REQUESTS_SQL),
    "recommend_users": (serving.recommend_users, serving.RECOMMEND_USERS_SQL),
    "request_status_counts": (serving.request_status_counts, serving.REQUEST_STATUS_COUNTS_SQL),
    "recommend_from_saved_model": (serving.recommend_from_saved_model, serving.RECOMMEND_FROM_SAVED_MODEL_SQL),
    "audit_responses": (serving.audit_responses, serving.AUDIT_RESPONSES_SQL),
    "similar_products": (model.similar_products, model.SIMILAR_PRODUCTS_SQL),
    "recommendation_reach": (model.recommendation_reach, model.RECOMMENDATION_REACH_SQL),
    "explain_recommendations": (model.explain_recommendations, model.EXPLAIN_RECOMMENDATIONS_SQL),
    "erase_reviewers": (upkeep.erase_reviewers, upkeep.ERASE_REVIEWERS_SQL),
    "current_ratings": (reviews.current_ratings, reviews.CURRENT_RATINGS_SQL),
    "match_percent": (serving.match_percent, serving.MATCH_PERCENT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_result_sql(spark, name, scale):
    job, sql = CASES[name]
    d = data_dir(scale)
    df = job(spark, d)
    cols, expected = duck_rows(duck(d), sql)
    assert df.columns == cols
    got = spark_rows(df)
    assert len(got) == len(expected)
    assert same_bag(got, expected)
