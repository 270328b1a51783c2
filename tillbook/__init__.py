"""tillbook: bookkeeping and rent-billing analytics as Spark DataFrame jobs.

Operators are pure functions from DataFrames to DataFrames; "now" is always an explicit
``as_of`` argument, money is exact ``decimal(18,2)``, and the business day is the text
prefix of the entered date. ``tillbook.plans.jobs`` runs each job over a folder of
stored tables.
"""

import sys

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Send this package's functions to Python workers by value.

    The ordered folds and the streaming state functions run in Spark's Python workers;
    pickling them by value means executors need no installed copy of the package.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
