"""Sample identifier rules.

A summary id is a specimen id plus a lab suffix (``2024AB-00123-S12``); controls are
named ``CONPOS-…`` / ``CONNEG-…``. The canonical id keys every per-sample join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from isolake.functions.text import _col

CONTROL_PREFIX = "CON"
SPECIMEN_ID_LENGTH = 12


def is_control(c) -> Column:
    return _col(c).startswith(CONTROL_PREFIX)


def wgs_id(c) -> Column:
    """Canonical specimen id: a control keeps the text before its first '-',
    anything else its first 12 characters."""
    c = _col(c)
    return F.when(is_control(c), F.substring_index(c, "-", 1)).otherwise(
        F.substring(c, 1, SPECIMEN_ID_LENGTH)
    )


def id_pieces(c) -> Column:
    """Pieces of an id split on every '-' and '_', empty pieces dropped."""
    return F.filter(F.split(_col(c), "[-_]"), lambda x: x != "")


def archived_sample_id(c) -> Column:
    """Short sample id of the archived workflow: five or more pieces keep the first
    two joined by '-', exactly four keep the first, otherwise the whole id."""
    c = _col(c)
    p = id_pieces(c)
    n = F.size(p)
    return (
        F.when(n >= 5, F.concat_ws("-", F.element_at(p, 1), F.element_at(p, 2)))
        .when(n == 4, F.element_at(p, 1))
        .otherwise(c)
    )
