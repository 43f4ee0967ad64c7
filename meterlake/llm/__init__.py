"""Text preparation for language-model training: filtering, deduplication, scanning, mixing, scoring and tokenization.

A *corpus* is any DataFrame with an integer ``doc_id`` and a string ``text``. All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated on read.
- Rows are never dropped for a null or duplicate ``doc_id``. Rows with the same id and text get the same results.
- An empty corpus produces an empty result with the usual schema.
- Extra columns never cause name collisions. *Reporting* operators ignore them and return ``doc_id`` with their
  result columns; *rewriting* operators return exactly the input columns.

Nothing else in the library imports this package.
"""
