"""Operators that turn a table of documents into training data for language models.

Documents have an integer ``doc_id`` and a ``text``; some operators also read ``lang`` and ``source``.
The following conventions apply to every operator unless its docstring says otherwise:

- Null text is treated as an empty string, and text is never truncated.
- A null language or source forms a separate group.
- IDs may be null or duplicated. Each input row is a separate document with its own result.
- Empty input produces an empty result with the usual schema.
- Extra columns may have any name. When they are passed through, an output column overwrites one of the same name.

Words, lines and texts are compared by 64-bit hash, so "exact" means exact up to hash collisions.
Operators that pass text to Python limit the session's Arrow batches to 8 MB, unless a limit is already set.
"""
