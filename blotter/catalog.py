"""Job registry: the public ``(spark, source_dir, ...)`` functions in the job packages, by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

from blotter import plans, streaming

Job = Callable[..., DataFrame]


def _discover_jobs(package: ModuleType) -> Iterator[tuple[str, Job]]:
    for module_info in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module_info.name
            )
            if is_module_function and not name.startswith("_"):
                if list(inspect.signature(member).parameters)[:2] == [
                    "spark",
                    "source_dir",
                ]:
                    yield name, member


JOBS: dict[str, Job] = dict([*_discover_jobs(plans), *_discover_jobs(streaming)])
