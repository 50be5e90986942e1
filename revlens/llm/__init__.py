"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id, text, ...``)
and states how it treats nulls, empty texts, ties and repeated rows.
``revlens.llm.jobs`` applies the operators to a folder of tables.
"""
