"""Joining a fact to its dimensions.

Dimensions are small next to the fact, so each is broadcast after a
row-count check (``small_side``); a dimension past the bound falls back to
a shuffled join.  Only the dimensions a report needs are joined: the
inner joins double as filters on orphaned keys, so an unneeded dimension
would change the result as well as cost a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmart.operators.keys import small_side
from starmart.sources.tables import Star

DIMENSION_KEYS = {
    "dim_fecha": "fecha_key",
    "dim_estado": "estado_key",
    "dim_madre": "madre_key",
    "dim_tipo_parto": "tipo_parto_key",
}


def star_join(star: Star, dims: Sequence[str], how: str = "inner") -> DataFrame:
    """The fact joined on its keys to the named dimensions."""
    tables = star.tables()
    out = star.fact
    for name in dims:
        key = DIMENSION_KEYS[name]
        dim = tables[name]
        out = out.join(small_side(dim), key, how)
    return out
