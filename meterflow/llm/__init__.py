"""Preparation of text corpora for training language models.

Every operator takes a DataFrame of documents and returns a DataFrame; the
``*_query`` functions apply one with its production settings to the tables of
a folder.
"""
