"""Preparation of text corpora for language-model training: filtering, deduplication, packing, sharding, encoding.

Every operator takes and returns DataFrames of documents with at least
``doc_id`` (long) and ``text`` (string). ``ledgerlake.llm.queries`` runs them
on a folder of tables.
"""
