"""Memory of the Python workers, which Spark keeps for later tasks."""

from __future__ import annotations

import ctypes


def give_back() -> None:
    """Returns freed memory to the system.

    The C library keeps most of what large arrays leave, so an idle worker would hold it beside
    the executor's own memory. Systems whose library has no such call do without.
    """
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
