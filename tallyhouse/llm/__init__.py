"""Operators that turn a raw corpus into training data for language models.

They take DataFrames with the following columns and ignore any others, regardless of name:

- documents: `doc_id` (an integer) and `text`; some operators also read `lang` or `source`;
- embeddings: `vec_id` (an integer) and `embedding` (an array of numbers);
- pages: `page_id` and `url`.

Each module ends with a `(spark, source_dir)` entry point that applies its operator to a whole table.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
