"""Preparing text corpora for language-model training.

Each module holds one operator over a table of documents, web pages or vectors; `jobs` applies them
to the tables of a folder. Texts may be null (read as empty), empty or very long, rows may repeat,
tables may be empty, and columns an operator does not name are ignored or carried along unchanged.
"""
