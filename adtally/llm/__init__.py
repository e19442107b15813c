"""Prepare text corpora for language-model training: filtering, deduplication and packing.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented
otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string. A null ``doc_id`` is treated as a regular id.
- Every row is a separate document, even if it duplicates another row or its id.
- Other columns are passed through; output columns overwrite input columns of the same name.
- Empty input produces an empty result with the usual schema.
- Texts are read in full. A task processes a few megabytes at a time, or a single longer text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
