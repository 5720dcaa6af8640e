"""Preparing text corpora for language-model training.

One module per operation; each takes DataFrames and returns a DataFrame. The
entry points that read tables from a folder are in ``queries``.
"""
