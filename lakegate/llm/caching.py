"""What a Python worker remembers from one batch to the next.

Spark reuses workers, so whatever a module keeps would outlive its stage and
fill the executor's memory while later ones run.  Here a worker keeps what
belongs to one source only and forgets it when another is asked for.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_source: Any = None
_made: dict[Callable, Any] = {}


def remembered(source: Any, make: Callable[[Any], Any]) -> Any:
    """``make(source)``, made once in this worker as long as the source stays the same."""
    global _source
    if source is not _source:
        _made.clear()
        _source = source
    if make not in _made:
        _made[make] = make(source)
    return _made[make]
