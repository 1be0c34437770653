"""Prepare text corpora for language-model training: score, filter, deduplicate, redact and tokenize.

Operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

* null text is treated as empty, and texts are never truncated;
* empty input produces an empty result with the usual schema;
* operators that report on documents ignore all other columns, and operators that filter or rewrite documents pass
  them through unchanged, so extra columns never cause name collisions.

Nothing else in the library depends on this package.
"""
