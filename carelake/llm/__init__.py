"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents, pages or conversations;
`queries` applies them, with production settings, to a folder of Parquet tables.
"""
