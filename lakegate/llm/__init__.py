"""Preparation of text corpora for training language models.

Each module holds one operator and the job that applies it to a folder of
tables.  Nothing outside this subpackage depends on it.
"""
