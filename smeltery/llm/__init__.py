"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer `doc_id` and a `text`. Unless its
docstring says otherwise:

- Null text is treated as empty, and text of any length is processed without truncation.
- A null or duplicate `doc_id` is passed through. Rows with the same id and text are treated as one
  document, and each of them gets that document's result.
- Reports ignore all other columns, and filters return them unchanged, regardless of name.
- Empty input produces an empty DataFrame with the usual schema.
"""
