"""Objects that one Python worker process keeps from task to task.

Task functions travel to the executors by value, so their module globals are
made anew for every task. Tokenizers and word caches are costly to build; they
are kept here for as long as Spark reuses the worker process.
"""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Hashable
from typing import Any

_HOLDER = "_benthica_worker_objects"


def kept(key: Hashable, make: Callable[[], Any]) -> Any:
    """The worker's object under ``key``, made on first use."""
    holder = sys.modules.setdefault(_HOLDER, types.ModuleType(_HOLDER))
    objects = holder.__dict__.setdefault("objects", {})
    if key not in objects:
        objects[key] = make()
    return objects[key]


from benthica.functions.tasks import ship_with_tasks

ship_with_tasks(__name__)
