"""Registry for looking up jobs and reports by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from homeworth.plans import (
    address_models,
    error_geography,
    evaluation,
    exploration,
    features,
    locations,
    quality,
    street_network,
    zones,
)

_REPORT_MODULES = (
    quality,
    exploration,
    zones,
    locations,
    street_network,
    features,
    address_models,
    evaluation,
    error_geography,
)


def get_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the ``(spark, data_dir)`` functions in each report module's ``__all__``, keyed by name."""
    return dict(
        sorted(
            (name, getattr(module, name))
            for module in _REPORT_MODULES
            for name in module.__all__
        )
    )
