"""Index of all plans, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paintflow.plans import (
    analytics,
    checks,
    defects,
    devices,
    master_data,
    reports,
    tracking,
    warehouse,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in (
        tracking,
        devices,
        master_data,
        defects,
        warehouse,
        reports,
        checks,
        analytics,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
