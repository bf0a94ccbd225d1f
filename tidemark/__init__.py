"""tidemark: market risk, portfolio and signal analytics as Spark DataFrame jobs.

Every operator takes and returns long DataFrames keyed by ``(symbol, trade_date)``
(or by portfolio, model, pair) so that one plan covers any number of symbols.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions that run on executors (grouped pandas functions) are shipped by
# value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
