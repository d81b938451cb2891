"""Text preprocessing for language model training: extract, filter, deduplicate, pack and shard.

Operators take a DataFrame with a `text` column and, where a row identifier is needed, an integer
`doc_id`. Unless documented otherwise, null text is treated as empty, each input row produces one
output row, and other columns pass through. An output column replaces an input column of the same
name. Nothing else in the library depends on this package.
"""
