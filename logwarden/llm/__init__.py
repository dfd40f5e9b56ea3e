"""Prepare a text corpus for language-model training.

The operators take a DataFrame of documents with the columns ``doc_id`` and ``text``. Unless an operator
documents otherwise, these conventions apply:

- Null text is treated as empty. Texts are never truncated, regardless of length.
- Other columns pass through. An input column with the same name as a result column is overwritten.
- Rows with the same ``doc_id`` and ``text`` count as one document; each row gets that document's result.
- When an operator keeps the earliest document, it picks the lowest ``doc_id``. Null ids sort last, and
  ties are broken by a hash of the text.
- Empty input produces empty output.
- Offsets are zero-based and count code points; ``end`` is exclusive.
"""
