"""Text corpus preprocessing for language model training: filtering, deduplication and tokenization.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` and follows these rules:

- It returns one row per input row, so empty input produces an empty result.
- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- A *document* is a distinct (id, text) pair. Duplicate rows count as one document and all get the same result.
- Null ids are kept and sort last.
- Other columns are never read, so their names cannot collide. The ``drop_*`` functions pass them through unchanged.
"""
