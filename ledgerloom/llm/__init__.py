"""Prepare a text corpus for training: filtering, deduplication, redaction, mixing, packing and storage.

A document is a row with `doc_id` (long) and `text`; some operators also read `lang` or `source`. A word is a run
of characters other than ASCII whitespace. Every operator accepts nulls, empty and very long texts, duplicate rows
and empty tables, and documents how it handles them. Extra columns may have any name: when an operator passes
them through, an output column replaces any input column of the same name.

Multi-pass operators run eagerly and materialize intermediate results under `spark.checkpoint.dir`, so losing
an executor only requires rerunning that executor's tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
