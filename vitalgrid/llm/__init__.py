"""Operators that turn a text corpus into training data for language models.

Every operator takes a DataFrame with the columns `doc_id` and `text`. Unless documented otherwise:

- Words are delimited by ASCII whitespace, and null text is treated as an empty string.
- Texts are never truncated. An empty input produces an empty result.
- Documents are ordered by `doc_id`, nulls last, with ties broken by a digest of the text.
- Rows with the same id and text count as one document, and each row gets that document's result.
- Other columns are never read. When passed through, they are overwritten by any result column
  with the same name.
"""
