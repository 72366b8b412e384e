"""Preparing text corpora for training language models.

Each module holds one operator on a table of documents (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``); ``runs`` reads the tables of a data folder
and applies them with production parameters.  Nothing else in the library
imports this package.

Modules whose work is done in Python run it over Arrow batches, a bounded
slice of text at a time, so executors need this package on their Python path
(``spark-submit --py-files``).
"""
