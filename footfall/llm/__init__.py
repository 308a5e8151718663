"""Prepare LLM training data from a web crawl: extract, filter, deduplicate and pack.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. The
following conventions apply to all of them; each operator's docstring covers its own specifics:

* Null text is treated as an empty string. Text is processed in full, regardless of length.
* Empty input produces an empty result with the usual schema.
* Additional columns may have any name and content. They are passed through unchanged, except that
  an output column replaces an input column of the same name.
* Operators that evaluate documents independently return a result for every row, regardless of id.
  Operators that compare documents first deduplicate by id (``frames.deduplicate_by_doc_id``) and
  leave rows with a null id unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
