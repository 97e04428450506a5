"""matchmart: football fixtures and betting odds analytics on Spark.

Raw JSON snapshots from a fixture feed and an odds feed are loaded into
append-only raw tables, typed and deduplicated into staging relations,
linked across feeds by team names, and turned into match facts, team form,
daily statistics, market-versus-result comparisons, data checks and
alias diagnostics.  Every model is a function from DataFrames to a
DataFrame, so Spark plans and executes the whole composition.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run on executors (the vectorised scorer, the per-price
# stream state) are shipped with their code, so executors need not have this
# package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
