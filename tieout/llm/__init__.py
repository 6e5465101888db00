"""Operators that prepare a text corpus for training language models.

Documents require the columns `doc_id` and `text`; pages require `page_id`, `url` and `html`. Extra
columns may have any name. Output columns overwrite existing columns of the same name, and empty
input produces an empty result with the same output schema. `queries` applies each operator to a
directory of tables.
"""
