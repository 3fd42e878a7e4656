"""Make Python task code importable on executors.

Functions passed to ``mapInPandas`` or ``applyInPandas`` are pickled by
reference to their module; an executor without this package installed
could not load them.  Modules holding such functions register themselves
here so that cloudpickle ships their code by value instead.
"""

from __future__ import annotations

import sys


def ship_by_value(module_name: str) -> None:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
