"""Operators that prepare a text corpus for language model training.

Document tables have `doc_id` (an integer) and `text`; vector tables have `vec_id` and `embedding`.
All other columns are ignored, regardless of name. Unless an operator documents otherwise:

- Null text is treated as an empty string.
- Each document is processed whole, so task memory scales with the longest document.
- Models and tokenizers are column functions that return a value for every row, regardless of ID.
- Cross-row operators identify rows by ID. They drop rows with a null ID and deduplicate by ID,
  keeping the row with the maximum text or vector value.
"""
