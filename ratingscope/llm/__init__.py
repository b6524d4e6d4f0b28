"""Text corpus preprocessing for language-model training: filtering, deduplication and packing.

Text operators take a DataFrame with an integer `doc_id` and a string `text`. They handle edge
cases consistently:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- Documents are ordered by id, nulls last. Different texts with the same id are distinct documents,
  ordered by a hash of the text.
- Duplicate rows (same id and text) count as one document, and each row receives the same result.
- Extra columns may contain any data. Operators that add columns pass them through, overwriting
  them on a name collision. Operators that return their own schema ignore them.
- Empty input produces an empty result with the usual schema.
"""
