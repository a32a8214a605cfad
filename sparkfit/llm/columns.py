"""Callers' columns, whatever they are called."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame


def keeps_columns(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let ``operator`` name its working columns ``_...`` although its input may hold columns of such names.

    Those of the input are called otherwise while the operator works, also where
    an argument names one, and come back under their own names.
    """

    @wraps(operator)
    def run(docs: DataFrame, *args, **named) -> DataFrame:
        aside = {name: f"given {name}" for name in docs.columns if name.startswith("_")}
        if not aside:
            return operator(docs, *args, **named)

        def known_as(value):
            return aside.get(value, value) if isinstance(value, str) else value

        done = operator(
            docs.withColumnsRenamed(aside), *map(known_as, args), **{key: known_as(value) for key, value in named.items()}
        )
        return done.withColumnsRenamed({inner: name for name, inner in aside.items()})

    return run
