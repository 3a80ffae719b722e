"""Preparing text corpora for language-model training.

Every operator takes DataFrames (a row per document, with ``doc_id`` and
``text``) and returns DataFrames; :mod:`tickvault.llm.queries` applies them to
the tables of a data folder. A null text counts as an empty one, rows with
equal or null ids are handled row by row, and columns an operator does not
need are ignored.
"""
