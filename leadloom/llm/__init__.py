"""Operators that prepare a text corpus for training a language model.

Most take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and return the
same rows with additional columns. Unless an operator documents otherwise:

* Null text is treated as empty, and text is never truncated.
* A null ``doc_id`` sorts last. Rows with the same id but different text are distinct documents.
* Duplicate rows (same id and text) are all kept and get the same result.
* Empty input returns an empty result with the usual schema.
* Other columns pass through, unless overwritten by an output column of the same name.
"""
