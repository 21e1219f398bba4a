"""Operators that prepare text corpora for language model training.

Each operator takes and returns DataFrames. Documents have an integer ``doc_id`` and a string ``text``. Other columns
are ignored regardless of name, and functions that filter or edit documents pass them through unchanged.
"""

from touchline.session import register_pickle_by_value

register_pickle_by_value(__name__)
