"""The command-line runner and the cluster settings helper."""

from support import data_dir
from reviewrec.__main__ import jobs, main, parameter
from reviewrec.config import cluster_settings, new_location


def test_cli_runs_a_job_to_parquet(spark):
    out = new_location(spark, "test-cli")
    main(["fit_item_dictionary", data_dir("sf0.001"), out])
    got = spark.read.parquet(out)
    assert got.columns == ["item_id", "rows", "item_idx"]
    assert sorted(r["item_idx"] for r in got.collect()) == list(range(got.count()))


def test_cli_passes_parameters(spark):
    out = new_location(spark, "test-cli")
    main(["sample_n", data_dir("sf0.001"), out, "--set", "n=7", "--set", "seed=3"])
    assert spark.read.parquet(out).count() == 7
    assert parameter("path=/models/7") == ("path", "/models/7") and parameter("ids=['a=b']") == ("ids", ["a=b"])


def test_cli_lists_only_jobs_over_a_tables_folder():
    names = set(jobs())
    assert {"recommend_users", "build_features", "parse_reviews", "serve_requests"} <= names
    assert "read_sample" not in names and "load_model" not in names


def test_cluster_settings_size_partitions():
    assert cluster_settings()["spark.sql.shuffle.partitions"] == "200"
    assert cluster_settings(10 * 2**40)["spark.sql.shuffle.partitions"] == "40960"
    assert cluster_settings(10**18)["spark.sql.shuffle.partitions"] == "65536"
    assert cluster_settings()["spark.sql.adaptive.skewJoin.enabled"] == "true"
