"""Preparing text corpora for language-model training, as Spark jobs.

Each module is one operator over DataFrames: near-duplicate and repeated-text
removal, quality rules, tokenised binary files, web archives, packing,
conversation formatting and a small neural language model. `queries` applies
each to a whole table of a data folder.
"""

import sys

from gridwatch.session import ship_by_value

# Executors then run this code without the package being installed there.
ship_by_value(sys.modules[__name__])
