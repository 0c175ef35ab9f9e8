"""Individual pipeline steps exposed as standalone queries for tracing the lineage of stored values.

Each query applies one of the transformations used to build the tables to an entire feed, and returns
its inputs alongside its outputs. ``data_dir`` contains either raw feeds or a persisted mart.
"""
