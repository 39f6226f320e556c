"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer `doc_id` and a `text`. Unless documented otherwise, an operator
returns every input row, including duplicates, with its result columns added. A result column
overwrites an input column of the same name; all other columns pass through unchanged. Empty input
produces an empty result.

Words, shingles and lines are compared by hashes of about 64 bits. Intermediate tables are written
to the shared directory of `skyripple.session`, so they survive executor loss.
"""
