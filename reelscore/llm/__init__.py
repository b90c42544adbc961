"""Operators that turn raw text into training data for language models.

No other part of the library imports this package. Its operators follow these conventions:

- A documents table has an integer `doc_id` and a `text` column. Both are nullable, and duplicate
  rows are allowed. Null text is treated as an empty string.
- Documents are ordered by id, nulls last, with ties broken by a hash of the text. Rows with the
  same id and text get the same result.
- An operator that adds columns overwrites input columns of the same name and leaves the rest
  unchanged. An operator with its own output schema ignores the columns it does not need.
- Empty input gives an empty result with the usual schema.
"""
