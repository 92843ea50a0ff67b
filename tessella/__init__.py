"""tessella: class-balanced dataset curation and federated training on Spark DataFrames.

The package is organised the way a Spark job is:

* ``sources``   - declared-schema readers and writers (index, attempt log, image store,
                  tensor files, model checkpoints).
* ``functions`` - Column expressions and small per-row helpers (seeded hash, URL host,
                  PNG decoding, the numpy learner used inside training tasks).
* ``operators`` - DataFrame -> DataFrame building blocks (sampling, backfill, sharding,
                  delta merging, scoring, training rounds).
* ``plans``     - end-to-end jobs that read the tables of a data folder and return a
                  DataFrame, with DuckDB SQL that states the same result where it can.
* ``streaming`` - Structured Streaming versions of the ingest and merge jobs.
"""

__version__ = "0.1.0"
