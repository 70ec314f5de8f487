"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``) or web pages; :mod:`voxstar.llm.jobs` applies them to whole tables.
"""
