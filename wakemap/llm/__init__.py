"""Text corpus preparation for language-model training: filtering, deduplication, mixing, tokenising and sharding.

The operators share these conventions:

* A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
* Null text is treated as an empty string, and an empty input produces an empty result with the usual schema.
* Every input row produces its own output row, including duplicate rows.
* Operators that add columns preserve all others, and overwrite any input column named like an output column.
"""
