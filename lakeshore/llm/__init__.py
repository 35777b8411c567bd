"""Training-data operators: filters, de-duplication, sharding and packing of text corpora.

Every operator works on a table with an id column and a text column (``doc_id`` and ``text``
unless named otherwise) and is independent of the retail packages of the library.
"""
