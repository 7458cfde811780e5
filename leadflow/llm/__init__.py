"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames of documents, conversations or web
pages; :mod:`leadflow.llm.queries` applies them to whole tables.
"""
