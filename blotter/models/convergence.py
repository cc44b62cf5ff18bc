"""Convergence checks for iterative fits. A fit that does not reach its tolerance raises instead of returning."""

from __future__ import annotations

from collections.abc import Iterator

from blotter.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_STEPS = 1_000


class NotConvergedError(ArithmeticError):
    """Raised when a fit does not reach its convergence tolerance."""


def iterate_or_raise(model_name: str) -> Iterator[int]:
    """Yield ``MAX_STEPS`` iteration indices, then raise ``NotConvergedError``. Callers exit the loop on convergence."""
    yield from range(MAX_STEPS)
    raise NotConvergedError(f"{model_name} did not converge in {MAX_STEPS} steps")
