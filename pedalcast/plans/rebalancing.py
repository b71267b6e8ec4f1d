"""Plan the nightly bike transfers that cover each station's demand for the next day."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, expr, inline, struct

from pedalcast.functions.aggregates import sum_columns
from pedalcast.functions.geo import is_valid_coordinate
from pedalcast.operators.columns import union_by_name
from pedalcast.operators.nearest import find_candidate_sites
from pedalcast.plans.stations import STATION_KEY
from pedalcast.workspace import materialize

_NIGHT_KEY = ["place_id", "ride_day"]
_MOVE_COLUMNS = [
    *_NIGHT_KEY,
    "from_station_id",
    "to_station_id",
    "n_bikes",
    "distance_m",
]


def plan_moves(
    flow: DataFrame, positions: DataFrame, max_distance_m: int = 1000
) -> DataFrame:
    """Cover nightly deficits from surpluses within `max_distance_m`, nearest pair first, and the rest from the depot.

    `flow` and `positions` come from the `stations` module. Depot rows have null `from_station_id` and `distance_m`.
    Every station receives exactly its deficit and supplies at most its surplus.
    """
    balances_df = materialize(compute_overnight_balances(flow))
    surplus_df = balances_df.filter("balance > 0").selectExpr(
        *_NIGHT_KEY, "station_id AS from_station_id", "balance AS spare"
    )
    deficit_df = balances_df.filter("balance < 0").selectExpr(
        *_NIGHT_KEY, "station_id AS to_station_id", "-balance AS n_bikes"
    )
    pairs_df = surplus_df.join(
        _find_nearby_pairs(positions, max_distance_m), ["place_id", "from_station_id"]
    )
    moves_df = materialize(
        _allocate_greedily(pairs_df.join(deficit_df, [*_NIGHT_KEY, "to_station_id"]))
    )

    received_df = moves_df.selectExpr(
        *_NIGHT_KEY, "to_station_id", "-n_bikes AS n_bikes"
    )
    unmet_demand_df = (
        deficit_df.unionByName(received_df)
        .groupBy(*_NIGHT_KEY, "to_station_id")
        .agg(*sum_columns("n_bikes"))
    )
    return union_by_name(moves_df, unmet_demand_df.filter("n_bikes > 0"))


def compute_overnight_balances(flow: DataFrame) -> DataFrame:
    """Compute each station's balance the night before `ride_day`: the previous day's closing stock minus demand."""
    demand = struct("ride_day", (-col("bikes_needed")).alias("balance"))
    supply = struct(
        date_add("ride_day", 1).alias("ride_day"),
        expr("bikes_needed + net_flow AS balance"),
    )
    return (
        flow.select(*STATION_KEY, inline(array(demand, supply)))
        .groupBy(*STATION_KEY, "ride_day")
        .agg(*sum_columns("balance"))
    )


def _find_nearby_pairs(positions: DataFrame, max_distance_m: int) -> DataFrame:
    sites_df = materialize(
        positions.filter(is_valid_coordinate(col("latitude"), col("longitude")))
    )
    endpoint_dfs = (
        sites_df.withColumnRenamed("station_id", id_col)
        for id_col in ("from_station_id", "to_station_id")
    )
    candidates_df = find_candidate_sites(
        *endpoint_dfs, ["place_id"], "to_station_id", (max_distance_m + 1) / 1000
    )
    distance_m = F.round(col("km") * 1000).cast("int").alias("distance_m")
    return candidates_df.select(
        "place_id", "from_station_id", "to_station_id", distance_m
    ).filter(col("distance_m") <= max_distance_m)


def _allocate_greedily(pairs_df: DataFrame) -> DataFrame:
    """Allocate bikes to each night's pairs in order, tracking station balances since each move affects later ones."""

    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_key, remaining = None, {}
        for batch in batches:
            allocations = []
            for *night_key, from_station, to_station, deficit, _, surplus in zip(
                *batch.to_pydict().values(), strict=True
            ):
                if night_key != current_key:
                    current_key, remaining = night_key, {}
                allocations.append(
                    min(
                        remaining.setdefault(from_station, surplus),
                        remaining.setdefault(to_station, deficit),
                    )
                )
                remaining[from_station] -= allocations[-1]
                remaining[to_station] -= allocations[-1]
            allocated_batch = batch.set_column(
                _MOVE_COLUMNS.index("n_bikes"),
                "n_bikes",
                pa.array(allocations, pa.int64()),
            )
            yield allocated_batch.select(_MOVE_COLUMNS)

    order_cols = ["distance_m", "from_station_id", "to_station_id"]
    sorted_df = (
        pairs_df.select(*_MOVE_COLUMNS, "spare")
        .repartition(*_NIGHT_KEY)
        .sortWithinPartitions(*_NIGHT_KEY, *order_cols)
    )
    return sorted_df.mapInArrow(
        allocate_partition, sorted_df.select(_MOVE_COLUMNS).schema.toNullable()
    ).filter("n_bikes > 0")
