"""Corpus preparation for language-model training: deduplication, filtering,
decontamination and tokenisation of a table of documents (doc_id, text, ...).

Each module holds one operator on DataFrames; :mod:`.queries` applies them to
the tables of a folder.  Nothing outside this subpackage imports it.
"""
