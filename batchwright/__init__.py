"""Plan outreach batches from CRM data and build the CRM's bulk-import files, on Spark."""

import sys

from pyspark import cloudpickle

from batchwright.errors import BatchPlanError, BatchwrightError, InputError
from batchwright.session import build_session
from batchwright.settings import BatchRule, ExportSettings
from batchwright.sources.tables import Tables
from batchwright.storage.folders import staging_scope

__all__ = [
    "BatchPlanError",
    "BatchRule",
    "BatchwrightError",
    "ExportSettings",
    "InputError",
    "Tables",
    "build_session",
    "staging_scope",
]

# Pickle this package by value so that the few functions that run in Python workers are serialized
# with the task, and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
