"""Text corpus preparation for language-model training: filtering, deduplication, mixing and tokenisation.

All operators follow these conventions:

- A document is a row with an integer `doc_id` and a `text`. Null text is treated as empty.
- Other columns pass through unchanged, unless a result column of the same name overwrites them.
- Deduplication keeps the copy with the smallest id. Null ids sort last.
- Rows with the same id and content are treated as one document and all receive the same result.
- Empty input produces an empty result with the usual schema.
"""
