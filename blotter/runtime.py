"""Making Python code that runs inside Spark tasks importable there."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(*functions) -> None:
    """Send this package's code (and the modules of ``functions``) to Python workers by value.

    Functions are normally pickled by reference, which needs the package
    installed on every executor. Registering the package by value serialises
    the code with each task instead, so a job also runs where only the driver
    has the package.
    """
    cloudpickle.register_pickle_by_value(sys.modules["blotter"])
    for fn in functions:
        module = sys.modules.get(getattr(fn, "__module__", "") or "")
        name = getattr(module, "__name__", "")
        if module is not None and name not in ("__main__", "builtins") and not name.startswith("blotter"):
            if not name.startswith(("pyspark", "pandas", "numpy", "pyarrow")):
                cloudpickle.register_pickle_by_value(module)
