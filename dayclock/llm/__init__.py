"""Preparing text corpora for model training: filters, near-duplicate removal,
decontamination, mixing, sharding and chat formatting as Spark jobs."""
