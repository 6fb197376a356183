"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Documents are rows with ``doc_id`` and ``text``. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is always processed in full.
- A document is identified by both its id and its text, so null and duplicate ids are allowed.
- Other columns are passed through without being read. One with the same name as an output column is overwritten.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written to the shared directory, so losing an executor only reruns that executor's tasks.
"""
