"""The shipped workloads: each query is a function of (spark, data folder)."""
