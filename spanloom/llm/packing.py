"""Best-fit packing of token pieces into sequences, by a grouping genetic algorithm on islands.

The pieces are dealt at random into pools of bounded size, each of which has the corpus's own mix
of lengths. Several islands, each a group of its own, evolve packings of the same pool. Between
epochs a shuffle takes every island's best packing to the next island of the ring. Only lengths
travel to the islands, and all random choices are seeded, so a repeated task gives the same result.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    explode,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spanloom.llm.corpus import unique_column_name
from spanloom.llm.islands import Island
from spanloom.runtime.scratch import stage_and_count
from spanloom.runtime.session import shuffle_partitions

_INDIVIDUAL_SCHEMA = (
    "pool bigint, island int, sizes array<bigint>, packing array<bigint>, cost double"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """How hard to search. An island stops early once it reaches its pool's lower bound."""

    pool_pieces: int = 8192
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children_per_epoch: int = 30
    seed: int = 0


def _make_epoch_function(
    number: int, capacity: int, plan: EvolutionConfig
) -> Callable[[pa.Table], pa.Table]:
    def evolve(rows: pa.Table) -> pa.Table:
        pool = rows["pool"][0].as_py()
        home = rows["island"][0].as_py()
        sizes = rows["sizes"][0].values.to_numpy()
        island = Island(
            sizes, capacity, np.random.default_rng([plan.seed, pool, home, number])
        )
        if number:
            arrivals = (packing.values.to_numpy() for packing in rows["packing"])
            population = sorted(arrivals, key=np.ndarray.tobytes)
        else:
            population = island.found(plan.population)
        population = island.evolve(population, plan.population, plan.children_per_epoch)
        homes = [home] * len(population) + [(home + 1) % plan.islands]
        population.append(population[0])
        return pa.table(
            {
                "pool": [pool] * len(homes),
                "island": pa.array(homes, pa.int32()),
                "sizes": [sizes] * len(homes),
                "packing": population,
                "cost": [island.cost(packing) for packing in population],
            }
        )

    return evolve


def _assign_placements(
    items: DataFrame, count: int, capacity: int, plan: EvolutionConfig
) -> DataFrame:
    """Turn (`item`, `size`) into (`item`, `sequence_id`, `offset`)."""
    n_pools = count // plan.pool_pieces + 1
    tasks = min(n_pools * plan.islands, shuffle_partitions(items.sparkSession))
    pools = items.groupBy(pmod(xxhash64("item"), lit(n_pools)).alias("pool")).agg(
        sort_array(collect_list(struct("size", "item"))).alias("items")
    )
    ring = explode(sequence(lit(0), lit(plan.islands - 1)))
    individuals = pools.select(
        "pool", ring.alias("island"), col("items.size").alias("sizes")
    )
    for number in range(plan.epochs):
        islands = individuals.repartition(tasks, "pool", "island").groupBy(
            "pool", "island"
        )
        individuals = islands.applyInArrow(
            _make_epoch_function(number, capacity, plan), _INDIVIDUAL_SCHEMA
        )
    best = individuals.groupBy("pool").agg(
        F.min(struct("cost", "packing")).alias("best")
    )

    so_far = Window.partitionBy("pool", "bin").orderBy("items.item")
    return (
        pools.join(best.selectExpr("pool", "best.packing AS bin"), "pool")
        .select("pool", inline(arrays_zip("items", "bin")))
        .select(
            "items.item",
            first("items.item").over(so_far).alias("sequence_id"),
            (F.sum("items.size").over(so_far) - col("items.size")).alias("offset"),
        )
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, plan: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length`, filling few sequences of `capacity`.

    Every row is placed once, repeated rows included, and the offsets of a sequence run from 0
    without gaps. A row whose length is null or not between 1 and `capacity` cannot be placed and
    gets nulls. The two columns replace any of the same name; all others pass through.
    """
    if min(capacity, plan.pool_pieces, plan.islands, plan.epochs, plan.population) < 1:
        raise ValueError("The capacity and the sizes of the search must be positive")
    item = unique_column_name(pieces, "item")
    has_room = f"length BETWEEN 1 AND {capacity - 1}"
    numbered = pieces.withColumn(item, monotonically_increasing_id())
    pieces, count = stage_and_count(
        numbered.drop("sequence_id", "offset"), "pieces", has_room
    )
    items = pieces.filter(has_room).selectExpr(
        f"{item} AS item", "bigint(length) AS size"
    )
    places = _assign_placements(items, count, capacity, plan).withColumnRenamed(
        "item", item
    )
    is_full = col("length") == capacity
    alone = {
        "sequence_id": when(is_full, col(item)).otherwise(col("sequence_id")),
        "offset": when(is_full, 0).otherwise(col("offset")),
    }
    return pieces.join(places, item, "left").withColumns(alone).drop(item)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its `token_ids`, and `piece_offsets` for attention masks.

    Pieces with a null `sequence_id` were not placed and are left out. Pieces of repeated documents
    each have their own place. Other columns are dropped, and no pieces give no sequences.
    """
    in_order = sort_array(collect_list(struct("offset", "token_ids")))
    placed = packed.filter("sequence_id IS NOT NULL")
    sequences = placed.groupBy("sequence_id").agg(in_order.alias("pieces"))
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
        "pieces.offset AS piece_offsets",
    )
