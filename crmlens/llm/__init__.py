"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents, web pages or
conversations; :mod:`crmlens.llm.jobs` applies them to the tables of a folder.
Tokenizer files are passed by path and read on the executors.
"""
