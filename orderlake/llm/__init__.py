"""Operators that prepare text for training language models.

Each module holds one operator that takes a DataFrame and returns one; the
jobs that apply them to a folder of tables are in :mod:`orderlake.llm.jobs`.
Texts are processed whole, Arrow batch by Arrow batch, and only models and
lookup tables of a bounded size are broadcast.
"""
