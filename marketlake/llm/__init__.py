"""Preparing text corpora for language-model training: filters, near-duplicate search,
scoring, tokenisation, packing and sharding, each a function of DataFrames."""
