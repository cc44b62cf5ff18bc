"""Operators that prepare a text corpus for language model training. The rest of the library does not depend on them.

Unless documented otherwise, an operator treats null text as empty, replaces invalid UTF-8 with U+FFFD, processes
each text in full, returns one row per input row, and overwrites input columns that share a name with an output column.
"""

from blotter.session import register_pickle_by_value

register_pickle_by_value(__name__)
