"""Corpus preparation for training data: scans, deduplication, tokenizing, packing, search.

Every module holds one operator on DataFrames with its own general interface;
``queries`` applies the operators to the tables of a corpus folder.  Documents
are rows with a ``doc_id`` and a ``text``; any other column is left alone.
"""
