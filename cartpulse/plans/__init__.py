"""The shop's business logic and batch jobs, one package per domain.

Each module contains DataFrame transformations, which the streaming jobs reuse, and batch jobs.
Jobs take `spark` as their first argument, read a data directory or warehouse, and can be run from
the command line.
"""

import datetime

# Default split between the history and the prediction week in the predictive jobs.
DEFAULT_CUTOFF = datetime.date(2024, 1, 29)
