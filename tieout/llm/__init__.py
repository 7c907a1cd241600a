"""Operators that turn a table of documents into training data for language models.

Documents are rows with a ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- null text is treated as empty, text is never truncated, and empty input produces an empty result;
- every row gets its own result, including duplicate rows and rows with a null or non-unique id;
- other columns are ignored regardless of their names. Operators that return documents pass them through, overwriting
  only those with the same name as a column the operator adds.
"""
