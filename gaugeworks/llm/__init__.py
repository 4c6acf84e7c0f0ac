"""Operators that prepare a text corpus for training language models.

They take a DataFrame with `doc_id` and `text`. Unless documented otherwise:

- null text is treated as an empty string, and text length is limited only by a single task's memory;
- each input row produces one output row, including duplicate rows and rows with a null id;
- empty input produces an empty result with the usual schema;
- extra columns pass through unchanged, unless an output column of the same name replaces them.
"""
