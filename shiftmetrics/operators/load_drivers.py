"""How staffing, weekday and month move the incidents per hour, each with the others held fixed."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TERMS = ("workers", *(f"weekday_{d}" for d in range(2, 8)), *(f"month_{m}" for m in range(2, 13)))


def whole_groups(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``keys``, regrouped so that no group is parted."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if len(rows):
            last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1)
            yield rows[~last]
            held = rows[last]
    if held is not None:
        yield held


def cross_products(staffed: DataFrame) -> tuple[np.ndarray, int, int]:
    """Sums of products of all terms and the load, less their means per team and hour; slots; teams' hours.

    Each task adds up its own slots, so that only one small table per task is left to add. Slots are
    sorted as they are, and spread into terms a few at a time.
    """
    keys, size = ["no_team", "team", "hour"], len(TERMS) + 1
    rows = staffed.select(F.col("team_id").isNull().alias("no_team"), F.coalesce("team_id", F.lit(0)).alias("team"), "hour",
                          F.col("workers").cast("double").alias("workers"), F.weekday("date").alias("weekday"),
                          F.month("date").alias("month"), F.col("incidents").cast("double").alias("incidents"))

    def add(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, slots, groups = np.zeros((size, size)), 0, 0
        for part in whole_groups(batches, keys):
            weekday, month = part["weekday"].to_numpy(), part["month"].to_numpy()
            values = np.column_stack([part["workers"], *(weekday == d - 1 for d in range(2, 8)),
                                      *(month == m for m in range(2, 13)), part["incidents"]]).astype(float)
            starts = np.flatnonzero(~part.duplicated(keys).to_numpy())
            if len(starts):
                counts = np.diff(np.append(starts, len(part)))
                values -= np.repeat(np.add.reduceat(values, starts) / counts[:, None], counts, axis=0)
            total, slots, groups = total + values.T @ values, slots + len(part), groups + len(starts)
        yield pd.DataFrame({"place": range(total.size + 2), "value": [*total.ravel(), slots, groups]})

    dealt = rows.repartition(*keys).sortWithinPartitions(*keys)
    sums = dict(dealt.mapInPandas(add, "place int, value double").groupBy("place").agg(F.sum("value")).collect())
    values = np.array([sums.get(i, 0.0) for i in range(size**2 + 2)])
    return values[:-2].reshape(size, -1), int(values[-2]), int(values[-1])


def fitted(products: np.ndarray, slots: int, groups: int) -> list[tuple[float | None, float | None]]:
    """Least-squares effect and standard error of every term; None where the data leave them open."""
    inner, outer, total = products[:-1, :-1], products[:-1, -1], products[-1, -1]
    scale = np.sqrt(np.where(np.diag(inner) > 1e-9, np.diag(inner), np.inf))
    sizes, axes = np.linalg.eigh(inner / np.outer(scale, scale))
    sure = sizes > 1e-9
    inverse = (axes[:, sure] / sizes[sure]) @ axes[:, sure].T / np.outer(scale, scale)
    effects = inverse @ outer
    open_terms = np.isinf(scale) | ((axes[:, ~sure] ** 2).sum(axis=1) > 1e-9)
    freedom = slots - groups - int(sure.sum())
    variance = max(total - effects @ outer, 0.0) / freedom if freedom > 0 else None
    return [(None, None) if unknown else (float(e), None if variance is None else float(np.sqrt(variance * v)))
            for e, v, unknown in zip(effects, np.diag(inverse), open_terms)]


def load_drivers(staffed: DataFrame) -> DataFrame:
    """Effect of workers, weekday and month on a slot's incidents, from one fit over all teams.

    ``staffed`` holds incidents and workers per team, date and hour. Every team and hour has a constant of
    its own; Monday and January are what the other weekdays and months are compared with. An effect that the
    data leave undetermined is NULL. Always one row per term.
    """
    rows = [(term, *found) for term, found in zip(TERMS, fitted(*cross_products(staffed)))]
    return staffed.sparkSession.createDataFrame(rows, "term string, effect double, std_error double")
