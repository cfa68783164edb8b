"""Preparation of text corpora for language-model training.

Each module holds one operator: a function from DataFrames to DataFrames.
``jobs`` applies them to whole tables.
"""
