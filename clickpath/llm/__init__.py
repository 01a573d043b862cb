"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames;
``queries.py`` applies them to whole tables of a data folder.
"""
