"""Operators that prepare training data for language models.

Text operators read `doc_id` and `text`. Unless documented otherwise:

- Null text is treated as an empty string, and long texts are never truncated.
- A null `doc_id` sorts last.
- Extra columns never collide with internal ones. Operators that return documents preserve them.
- Empty input produces an empty result.
"""
