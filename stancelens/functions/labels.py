"""Stance class codes and their display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four stance classes, in code order.
CLASSES = (-1, 0, 1, 2)

# Display label of each stance code (French, spelling kept as published):
# -1 does not believe, 0 no opinion, 1 believes, 2 relays news.
OPINION_LABELS = {
    -1: "Ne croit pas au réchauffement climatique",
    0: "Sans opinion",
    1: "Croit au réchauffement climatique",
    2: "Relaie des faits d'acutalité à propos du réchauffement climatique",
}

# Column-name suffix of each class in wide (pivoted) tables.
CLASS_SUFFIX = {-1: "m1", 0: "0", 1: "1", 2: "2"}


def opinion_label(code: Column | str, labels: dict | None = None, default: str | None = None) -> Column:
    """Display label of a stance code; unknown codes and NULL give ``default``."""
    code = F.col(code) if isinstance(code, str) else code
    labels = OPINION_LABELS if labels is None else labels
    expr = None
    for k, v in labels.items():
        expr = F.when(code == F.lit(k), F.lit(v)) if expr is None else expr.when(code == F.lit(k), F.lit(v))
    if expr is None:
        return F.lit(default).cast("string")
    return expr.otherwise(F.lit(default).cast("string"))
