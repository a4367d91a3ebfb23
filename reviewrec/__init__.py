"""reviewrec: a Spark-native review and recommendation engine.

Raw JSON reviews are parsed, stored and sampled; reviewer and product ids are
encoded with fitted dictionaries; five-star ratings are undersampled; a
non-negative matrix-factorisation model is trained with MLlib and evaluated;
and recommendations are served to tables of users or to a stream of request
messages.  Every step is a function from DataFrames to DataFrames, so Catalyst
plans it and the cluster runs it.

Packages:

* ``functions``  column expressions (seeded draws, JSON messages, scores)
* ``operators``  DataFrame-to-DataFrame building blocks
* ``sources``    stores, review parsing and the model bundle
* ``streaming``  Structured Streaming jobs over request/response channels
* ``plans``      jobs over a folder of tables, composed from the above
"""

__version__ = "0.1.0"
