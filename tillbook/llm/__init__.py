"""Operators that prepare text for training language models.

Most take *documents*: a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an
operator documents otherwise, edge cases are handled as follows:

- Null text is treated as empty. Text is never truncated, regardless of length.
- Rows with the same id and text are duplicates of one document, and each gets the same result.
  Rows with the same id but different text are distinct documents.
- Null ids are preserved and sort last when ordering by id.
- Extra columns are ignored regardless of name. Functions that return documents preserve them.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
