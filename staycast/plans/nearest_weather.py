"""The temperature on check-in days, from the nearest hotel that has one.

Hotels lie on a sphere in space, cut into cubes. A hotel without a temperature looks
for one in its own and the adjoining cubes. Whatever lies outside them is farther away
than one edge, so a find within that distance is the nearest. Hotels without one look
again with larger cubes, until a cube holds the whole sphere. In space there is no date
line and there are no poles to take care of.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staycast.functions.dates import parse_day
from staycast.plans.sql import day_sql
from staycast.sources.tables import ensure_checkpoint_dir

EARTH_KM = 6371.0
#: Edge of the smallest cubes in km, and how much larger they get each time.
FIRST_EDGE_KM, WIDER = 20.0, 4

_DISTANCE = """2 * 6371 * asin(sqrt(least(1, pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
    + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2))))"""

NEAREST_WEATHER_SQL = f"""
WITH wanted AS (
  SELECT DISTINCT hotel_id, {day_sql('srch_ci')} AS checkin_day FROM stays
  WHERE hotel_id IS NOT NULL AND {day_sql('srch_ci')} IS NOT NULL
), temperatures AS (
  SELECT id, {day_sql('wthr_date')} AS day, avg(avg_tmpr_c) AS temperature FROM hotel_weather
  WHERE avg_tmpr_c IS NOT NULL AND NOT isnan(avg_tmpr_c) AND {day_sql('wthr_date')} IS NOT NULL GROUP BY ALL
), positions AS (
  SELECT id, min((latitude, longitude)) AS p FROM hotel_weather
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY id
), placed AS (
  SELECT id, p[1] AS lat, p[2] AS lon FROM positions
), found AS (
  SELECT w.hotel_id, w.checkin_day, t.id AS source_id, 0.0::DOUBLE AS distance_km, t.temperature
  FROM wanted w JOIN temperatures t ON t.id = w.hotel_id AND t.day = w.checkin_day
  UNION ALL
  SELECT w.hotel_id, w.checkin_day, t.id, {_DISTANCE.format(a='h', b='s')} AS distance_km, t.temperature
  FROM wanted w JOIN placed h ON h.id = w.hotel_id JOIN temperatures t ON t.day = w.checkin_day JOIN placed s ON s.id = t.id
  WHERE (w.hotel_id, w.checkin_day) NOT IN (SELECT (id, day) FROM temperatures)
), nearest AS (
  SELECT * FROM found
  QUALIFY row_number() OVER (PARTITION BY hotel_id, checkin_day ORDER BY distance_km, source_id) = 1
)
SELECT hotel_id, checkin_day, source_id, distance_km, temperature FROM wanted LEFT JOIN nearest USING (hotel_id, checkin_day)
"""


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance of two positions in degrees."""
    across = F.pow(F.sin(F.radians(other_lat - lat) / 2), 2)
    along = F.pow(F.sin(F.radians(other_lon - lon) / 2), 2)
    part = across + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * along
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def hotel_positions(weather: DataFrame) -> DataFrame:
    """``id``, ``lat`` and ``lon`` of every hotel with a possible position, its smallest."""
    placed = weather.where("latitude between -90 and 90 and longitude between -180 and 180")
    first = placed.groupBy("id").agg(F.min(F.struct("latitude", "longitude")).alias("p"))
    return first.select("id", F.col("p.latitude").alias("lat"), F.col("p.longitude").alias("lon"))


def _cube(lat: Column, lon: Column, edge_km: float) -> list[Column]:
    """The three numbers of the cube that holds a position."""
    flat, up = F.cos(F.radians(lat)), F.sin(F.radians(lat))
    places = flat * F.cos(F.radians(lon)), flat * F.sin(F.radians(lon)), up
    return [F.floor((p + 1) * EARTH_KM / edge_km) for p in places]


def nearest_sources(wanted: DataFrame, sources: DataFrame, first_edge_km: float = FIRST_EDGE_KM) -> DataFrame:
    """For every row of ``wanted`` the nearest source of its day; the smallest id of equally near ones.

    ``wanted`` holds ``hotel_id, day, lat, lon``, ``sources`` ``id, day, lat, lon,
    temperature``. Rows whose day has no source are missing in the result: ``hotel_id,
    day, source_id, distance_km, temperature``.
    """
    # Of hotels at one position only the smallest id can be chosen.
    first = sources.groupBy("day", "lat", "lon").agg(F.min(F.struct("id", "temperature")).alias("s")).checkpoint()
    open_ = wanted.join(first.select("day").distinct(), "day", "left_semi").checkpoint()
    edge, results = first_edge_km, []
    near = F.array(*(F.lit(step).cast("long") for step in (-1, 0, 1)))
    while not open_.isEmpty():
        last = edge > 2 * EARTH_KM
        names = ["x", "y", "z"]
        held = first.select("day", F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"), "s", *(c.alias(n) for c, n in zip(_cube(F.col("lat"), F.col("lon"), edge), names)))
        looking = open_.select("*", *(c.alias(n) for c, n in zip(_cube(F.col("lat"), F.col("lon"), edge), names)))
        for name in names:
            looking = looking.withColumn("step", F.explode(near)).withColumn(name, F.col(name) + F.col("step")).drop("step")
        distance = distance_km(F.col("lat"), F.col("lon"), F.col("s_lat"), F.col("s_lon"))
        choice = F.struct(distance.alias("distance_km"), F.col("s.id").alias("source_id"), F.col("s.temperature").alias("temperature"))
        found = looking.join(held, ["day", *names]).groupBy("hotel_id", "day").agg(F.min(choice).alias("found"))
        # A straight line of one edge is shorter than the way over the ground, so this is on the safe side.
        sure = found if last else found.where(F.col("found.distance_km") < edge * 0.999999)
        sure = sure.select("hotel_id", "day", "found.*").checkpoint()
        results.append(sure)
        open_ = open_.join(sure, ["hotel_id", "day"], "left_anti").checkpoint()
        edge *= WIDER
    if not results:
        empty = "hotel_id long, day date, source_id long, distance_km double, temperature double"
        return wanted.sparkSession.createDataFrame([], empty)
    whole = results[0]
    for more in results[1:]:
        whole = whole.unionByName(more)
    return whole


def nearest_weather(stays: DataFrame, weather: DataFrame) -> DataFrame:
    """A temperature for every hotel and check-in day, from the hotel itself or the nearest one with any.

    Columns: ``hotel_id, checkin_day, source_id, distance_km, temperature``. A hotel's day
    temperature is the mean of its readings. The last three are NULL if no hotel has a
    temperature that day, or if the hotel has neither a temperature nor a position.
    """
    ensure_checkpoint_dir(stays.sparkSession)
    wanted = stays.select("hotel_id", parse_day("srch_ci").alias("day")).where("hotel_id is not null and day is not null")
    readings = weather.select("id", parse_day("wthr_date").alias("day"), "avg_tmpr_c")
    readings = readings.where("day is not null and avg_tmpr_c is not null and not isnan(avg_tmpr_c)")
    means = readings.groupBy("id", "day").agg(F.avg("avg_tmpr_c").alias("temperature")).checkpoint()
    own = means.withColumnRenamed("id", "hotel_id")
    days = wanted.distinct().join(own, ["hotel_id", "day"], "left").checkpoint()

    positions = hotel_positions(weather).checkpoint()
    without = days.where("temperature is null").join(positions.withColumnRenamed("id", "hotel_id"), "hotel_id")
    found = nearest_sources(without.select("hotel_id", "day", "lat", "lon"), means.join(positions, "id"))
    own_day = days.where("temperature is not null").select(
        "hotel_id", "day", F.col("hotel_id").alias("source_id"), F.lit(0.0).alias("distance_km"), "temperature"
    )
    known = own_day.unionByName(found)
    return days.select("hotel_id", "day").join(known, ["hotel_id", "day"], "left").withColumnRenamed("day", "checkin_day")
