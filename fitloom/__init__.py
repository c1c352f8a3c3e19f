"""Profile, clean, encode, model and evaluate large tables with PySpark.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations, ``models``
contains everything fitted to data, ``sources`` reads and writes files, and ``plans`` and ``streaming``
compose these into end-to-end batch and streaming jobs.
"""

__version__ = "0.1.0"
