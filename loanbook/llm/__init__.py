"""Operators that prepare a text corpus for training language models.

Every operator takes DataFrames and returns DataFrames; `documents` has the columns
doc_id (unique), text, lang, source and n_chars. Extra columns are ignored.
"""
