"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a string ``text``.
Unless its own documentation says otherwise:

* it returns one row per input row, including duplicates, and no rows for empty input;
* null text is treated as an empty string, and text is never truncated, regardless of length;
* other columns pass through, except that an output column overwrites one with the same name.
"""
