"""DataFrame -> DataFrame building blocks: sampling, backfill, sharding, merging, scoring, training."""
