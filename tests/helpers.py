"""Small helpers shared by the tests: building judgments rows and comparing results."""

from __future__ import annotations

import datetime
import decimal
import math

from contrail import schema as S


def judgments_df(spark, rows: list[dict]):
    """A judgments DataFrame from partial rows; missing columns are null."""
    names = S.JUDGMENTS.names
    full = []
    for i, r in enumerate(rows):
        row = {n: None for n in names}
        row.update({"judgment_id": i + 1, "unit_id": i + 1, "worker_id": 1})
        row.update(r)
        if row.get("_trust") is not None and not isinstance(row["_trust"], decimal.Decimal):
            row["_trust"] = decimal.Decimal(str(row["_trust"]))
        full.append(tuple(row[n] for n in names))
    return spark.createDataFrame(full, S.JUDGMENTS)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def norm(v):
    if v is None:
        return ("N",)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", round(v, 9))
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return ("t", v.isoformat())
    return ("v", v)


def as_multiset(rows) -> list:
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)
