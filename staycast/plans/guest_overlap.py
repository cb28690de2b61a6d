"""Hotels that share their guests: recommendations from what guests visited.

Two hotels are alike if many of their guests are the same people. Listing every two
hotels of a guest would fill the disk, as some guests visit very many hotels. So each
guest's hotels travel as one list, and the tasks that receive it count shared guests
in memory: each task has a part of the hotels and meets all their guests.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.operators.topk import top_k_ranked
from staycast.sources.tables import ensure_checkpoint_dir

#: Counts that one task holds at most, of four bytes each: its hotels times all hotels.
COUNTS_PER_TASK = 1 << 24
#: Parts that the hotels are dealt into at least.
LEAST_PARTS = 12

ALSO_VISITED_HOTELS_SQL = """
WITH visits AS (
  SELECT DISTINCT hotel_id, user_id FROM stays WHERE hotel_id IS NOT NULL AND user_id IS NOT NULL
), sizes AS (
  SELECT hotel_id, count(*) AS guests FROM visits GROUP BY hotel_id
), pairs AS (
  SELECT a.hotel_id, b.hotel_id AS other_id, count(*) AS shared_guests
  FROM visits a JOIN visits b ON a.user_id = b.user_id AND a.hotel_id <> b.hotel_id GROUP BY ALL
), alike AS (
  SELECT p.*, shared_guests / (s.guests + o.guests - shared_guests)::DOUBLE AS similarity
  FROM pairs p JOIN sizes s ON s.hotel_id = p.hotel_id JOIN sizes o ON o.hotel_id = p.other_id
)
SELECT *, CAST(rank() OVER (PARTITION BY hotel_id ORDER BY similarity DESC) AS INTEGER) AS rankings
FROM alike QUALIFY rankings <= 10
"""


def also_visited_hotels(stays: DataFrame, k: int = 10, many_hotels: int | None = None) -> DataFrame:
    """For each hotel, the other hotels ranked up to ``k`` by how much their guests overlap.

    Columns: ``hotel_id, other_id, shared_guests, similarity, rankings``. Ties share a
    rank. Guests are distinct users; rows without a hotel or a user are left out, and
    so are hotels without a common guest. A task counts for about ``many_hotels`` hotels
    (by default as many as fit its memory), which changes the work, not the result.
    """
    ensure_checkpoint_dir(stays.sparkSession)
    visits = stays.where("hotel_id is not null and user_id is not null").select("hotel_id", "user_id").distinct()
    visits = visits.checkpoint()
    sizes = visits.groupBy("hotel_id").agg(F.count("*").alias("guests"))
    n_hotels = sizes.count()
    many_hotels = many_hotels or min(COUNTS_PER_TASK // max(n_hotels, 1), -(-n_hotels // LEAST_PARTS))
    parts = -(-n_hotels // max(many_hotels, 1)) or 1

    def part(hotel):
        return F.pmod(F.xxhash64(hotel), F.lit(parts)).cast("int")

    # One row for each hotel.
    hotels = sizes.withColumn("part", part("hotel_id")).toPandas().sort_values("hotel_id")
    guests = visits.groupBy("user_id").agg(F.collect_list("hotel_id").alias("hotels")).where(F.size("hotels") > 1)
    dealt = guests.select("hotels", F.explode(F.array_distinct(F.transform("hotels", part))).alias("part"))
    alike = dealt.repartitionById(parts, "part").mapInArrow(
        _nearest_partners(*(hotels[c].to_numpy() for c in ("hotel_id", "guests", "part")), k),
        "hotel_id long, other_id long, shared_guests long, similarity double",
    )
    return top_k_ranked(alike, F.desc("similarity"), k, ["hotel_id"])


def _nearest_partners(ids: np.ndarray, guests: np.ndarray, part: np.ndarray, k: int) -> Callable:
    """A function that counts shared guests and keeps each hotel's ``k`` most similar partners, with ties.

    ``ids`` are all hotels in order, with their number of ``guests`` and their ``part``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = defaultdict(lambda: np.zeros(len(ids), np.int32))
        for batch in batches:
            lists = batch.column("hotels")
            lengths = lists.value_lengths().to_numpy()
            places = np.searchsorted(ids, lists.flatten().to_numpy())
            ends = np.repeat(np.cumsum(lengths), lengths)
            own = part[places] == np.repeat(batch.column("part").to_numpy(), lengths)
            starts = (ends - np.repeat(lengths, lengths))[own]
            for hotel, start, end in zip(places[own].tolist(), starts.tolist(), ends[own].tolist()):
                shared[hotel][places[start:end]] += 1
        for hotel, counts in shared.items():
            counts[hotel] = 0
            others = np.flatnonzero(counts)
            both = counts[others].astype(np.int64)
            similarity = both / (guests[hotel] + guests[others] - both)
            if len(others) > k:
                best = similarity >= np.partition(similarity, -k)[-k]
                others, both, similarity = others[best], both[best], similarity[best]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(others), ids[hotel])), pa.array(ids[others]), pa.array(both), pa.array(similarity)],
                names=["hotel_id", "other_id", "shared_guests", "similarity"],
            )

    return count
