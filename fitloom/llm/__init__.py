"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with a ``text`` column and, where rows reference each other, an
integer ``doc_id``. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, so duplicates are preserved and empty input gives empty output;
- other columns pass through unchanged, including nulls, unless overwritten by an output column of the same name.
"""
