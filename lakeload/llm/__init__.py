"""Prepare text corpora for language model training.

Documents are rows with an integer id and a text. Unless an operator documents otherwise:

- Null text is treated as empty, and texts of any length are processed without truncation.
- Row-level operators return a result for every row, including duplicate rows and rows with a
  null id.
- Cross-document operators ignore rows with a null id and deduplicate by id, keeping the row with
  the lexicographically greatest text.
- An empty table produces an empty result with the usual schema.
- Extra columns never affect an operator, regardless of their names. An output column replaces any
  existing column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
