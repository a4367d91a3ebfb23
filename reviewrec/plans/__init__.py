"""Jobs over a folder of tables.

Each job takes a SparkSession and the folder that holds the engine's tables
(``reviews``, ``review_lines``, ``features``, ``user_factors``,
``item_factors``, ``request_log``, ``response_log``, one Parquet dataset
each) and returns a DataFrame.  Jobs that write a store, a sample, a model
or a stream's output put it in a new location under the shared checkpoint
folder and return what they wrote, read back.
"""
