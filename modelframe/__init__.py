"""Apply language models to tables with PySpark.

``jobs`` contains the runnable entry points, which are thin wrappers around the
DataFrame transformations in ``operators`` and ``streaming``. The pluggable model
implementations are in ``models``.
"""

__version__ = "0.1.0"
