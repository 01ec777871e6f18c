"""Preparation of text corpora for training language models.

Each module holds one operator on a table of documents (or vectors):
language identification, exact and near-duplicate removal, personal data,
secrets, licences, toxicity, tokenisation, sequence packing and nearest
neighbours. ``queries`` applies each of them to the tables of a folder.
"""
