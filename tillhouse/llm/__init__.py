"""Operators that prepare a text corpus for training language models.

All operators take documents with `doc_id` and `text` columns and follow these conventions:

- Null text is treated as an empty string. A null `doc_id` is a valid ID and sorts first.
- IDs need not be unique. A document is identified by its ID and text together, and rows that
  match on both are duplicates.
- Extra columns never affect the result, regardless of their names. Operators that filter or
  transform documents pass them through.
- Empty input produces an empty result with the usual schema.
"""
