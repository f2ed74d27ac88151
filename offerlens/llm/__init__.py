"""Prepare text corpora for training language models: filter, deduplicate, tokenize and pack.

Operators take a DataFrame of documents with a ``text`` column and, if they compare or order
documents, an integer ``doc_id`` column. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- ``doc_id`` may be null or duplicated. Null ids sort last.
- Empty input produces an empty result with the usual schema.
- Operators that add columns preserve all other input columns, regardless of name. An input column
  with the same name as an output column is overwritten.

Multi-pass operators run eagerly and materialize intermediate results under
``spark.checkpoint.dir``, so only running tasks need to be retried when an executor is lost.
"""

from offerlens.session import register_pickle_by_value

register_pickle_by_value(__name__)
