"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function that takes DataFrames and returns a DataFrame.
``queries`` applies the operators to whole tables.
"""
