"""Operators that prepare a text corpus for training language models.

They follow the same conventions:

- A *report* function returns one row per input row, with the ID and the report columns. Other columns are ignored.
- A *filter* function preserves the input columns, regardless of their names.
- IDs may be null or duplicated. Rows with the same ID but different texts are different documents.
- Texts are never truncated, and empty input produces empty output.

Nothing else in the library imports this package.
"""
