"""Operators that turn a raw text corpus into training data for language models.

Every operator takes a DataFrame with the columns ``doc_id`` (bigint) and ``text``. Null text is
treated as empty, and long text is never truncated. Other columns do not affect the result.
Columns added by an operator overwrite input columns of the same name.
"""
