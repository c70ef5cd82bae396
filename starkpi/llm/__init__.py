"""Text preprocessing for language model training: filtering, deduplication, scoring, formatting and packing.

Operators take DataFrames and read only their documented columns; extra columns have no effect, regardless of
name. Documents require a unique, non-null integer `doc_id` and a `text` column. Unless an operator documents
otherwise, null text is treated as an empty string, and empty input returns an empty result with the usual schema.
`starkpi.llm.jobs` applies each operator to a directory of tables.
"""
