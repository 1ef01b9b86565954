"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Unless documented otherwise:

- null text is treated as an empty string, and each text is always processed in full;
- every input row produces one output row, including duplicates and rows with a null id;
- other columns pass through, but a result column overwrites an input column of the same name;
- empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""
