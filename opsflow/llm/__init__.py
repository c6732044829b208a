"""Text preprocessing operators for language model training.

Each operator takes a DataFrame with `doc_id` and `text` columns and follows these rules:

- Rows with a null `doc_id` are dropped.
- Rows are deduplicated by `doc_id`, keeping the maximum `text` value.
- Null text is treated as an empty string. Text is processed in full, regardless of length.
- Ties are broken by the lowest `doc_id`.
- Other columns have no effect, regardless of name, and empty input produces an empty result.
"""
