"""Programs that can be submitted as they are and take their locations from the environment."""

from __future__ import annotations

import os

from ..plans.layers import Layers

# Layer and the environment variable that locates it.
LOCATIONS = {"raw": "BRONZE_BUCKET", "silver": "SILVER_BUCKET", "gold": "GOLD_BUCKET"}


def configured_layers(*names: str) -> Layers:
    """The named layers' locations from the environment; fails before any work when one is missing.

    ``TABLE_FORMAT`` names the table format (parquet unless set).
    """
    missing = [LOCATIONS[n] for n in names if not os.environ.get(LOCATIONS[n])]
    if missing:
        raise SystemExit(f"not set in the environment: {', '.join(missing)}")
    return Layers(**{layer: os.environ.get(variable, "") for layer, variable in LOCATIONS.items()},
                  fmt=os.environ.get("TABLE_FORMAT", "parquet"))
