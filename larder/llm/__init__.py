"""Preparing text corpora for language-model training, as Spark jobs over whole tables.

Each module holds one operator with a general interface on DataFrames; :mod:`larder.llm.jobs`
runs them over a folder of landed tables. Nothing outside this package imports it.
"""
