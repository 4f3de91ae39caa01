"""Aftershocks and their main events, by windows of distance and time that grow with magnitude.

Finding the main event of each aftershock is a join on ranges. Space and time are cut into
cells, shorter ones where events crowd. An event is sent to its own cell and, as a possible
main event, to the others that its windows reach; these are few, as strong events are rare
and weak ones have small windows. Each cell is then searched from its strongest event on.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakelake import domain, schemas
from quakelake.functions.geo import great_circle_km
from quakelake.operators import windows
from quakelake.operators.joins import broadcast_if_small

cloudpickle.register_pickle_by_value(windows)

REPLICA, PRINCIPAL, UNCLASSIFIED = "replica", "principal", "sin clasificar"
KM_PER_DEGREE = math.pi * domain.EARTH_RADIUS_KM / 180
#: Cells are one degree wide and so many seconds long.
CELL_SECONDS = 120 * 86400
#: Events that are searched together, about; cells with more are cut into shorter ones.
EVENTS_TOGETHER = 20_000
WITH_MAIN_EVENT = (
    "fecha_local date, hora_local string, latitud double, longitud double, magnitud double, "
    "principal_fecha date, principal_hora string, principal_latitud double, principal_longitud double, principal_magnitud double"
)


def window_seconds(magnitude: Column) -> Column:
    """Whole seconds that cover the time in which an event of this magnitude has aftershocks."""
    days = F.when(magnitude >= windows.LONG_WINDOW_MAGNITUDE, windows.long_window_days(magnitude)).otherwise(windows.short_window_days(magnitude))
    return F.floor(days * 86400) + 1


def local_second(date: str, time: str) -> Column:
    """Seconds since 1970 in local time of a date and a time of day."""
    part = lambda i: F.split(time, ":")[i].try_cast("int")
    return F.datediff(date, F.lit("1970-01-01").cast("date")).cast("long") * 86400 + part(0) * 3600 + part(1) * 60 + part(2)


def known_events(silver: DataFrame) -> DataFrame:
    """Key and magnitude of each event, whether its time and magnitude class are known, and its second since 1970 in local time."""
    known = (F.col("hora_del_dia") != -1) & (F.col("clasificacion_magnitud") != domain.NO_MAGNITUDE_CLASS)
    return silver.select(*schemas.EVENT_KEY, "magnitud", F.coalesce(known, F.lit(False)).alias("known"), local_second("fecha_local", "hora_local").alias("instante"))


def in_cells(events: DataFrame) -> DataFrame:
    """Events once for each cell that their windows reach; ``own`` marks the cell in which they lie.

    Degrees of longitude are measured at the valid latitude that is furthest from the equator.
    """
    own = {"cell_t": F.floor(F.col("instante") / CELL_SECONDS), "cell_y": F.floor("latitud"), "cell_x": F.floor("longitud")}
    crowded = events.groupBy(*[cell.alias(name) for name, cell in own.items()]).agg(F.ceil(F.count(F.lit(1)) / EVENTS_TOGETHER).alias("parts")).where("parts > 1")
    widest = math.cos(math.radians(max(abs(domain.LAT_MIN), abs(domain.LAT_MAX)) + 2))
    degrees = windows.window_km(F.col("magnitud")) * (1.01 / KM_PER_DEGREE)
    until = F.col("instante") + window_seconds(F.col("magnitud"))
    cells = lambda low, high: F.explode(F.sequence(F.floor(low), F.floor(high)))
    reached = (
        events.withColumn("cell_t", cells(F.col("instante") / CELL_SECONDS, until / CELL_SECONDS))
        .withColumn("cell_y", cells(F.col("latitud") - degrees, F.col("latitud") + degrees))
        .withColumn("cell_x", cells(F.col("longitud") - degrees / widest, F.col("longitud") + degrees / widest))
        .join(F.broadcast(crowded), list(own), "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
    )
    part = lambda second: F.floor((second - F.col("cell_t") * CELL_SECONDS) * F.col("parts") / CELL_SECONDS)
    first = F.greatest(part(F.col("instante")), F.lit(0))
    cut = reached.withColumn("part", F.explode(F.sequence(first, F.least(part(until), F.col("parts") - 1))))
    lies = (F.col("part") == part(F.col("instante"))) & (F.col("cell_t") == own["cell_t"]) & (F.col("cell_y") == own["cell_y"]) & (F.col("cell_x") == own["cell_x"])
    return cut.select(*schemas.EVENT_KEY, "magnitud", "instante", lies.alias("own"), F.xxhash64(*own, "part").alias("cell"))


def with_main_events(events: DataFrame) -> DataFrame:
    """Each event with the strongest event (principal) in whose windows it lies, or with nulls.

    Equal magnitudes go to the earliest event, then the lowest latitude, longitude and time text.
    """
    groups = events.count() // EVENTS_TOGETHER + 1
    search = lambda rows: windows.name_main_events(rows, domain.EARTH_RADIUS_KM)
    return in_cells(events).groupBy(F.pmod("cell", F.lit(groups)).alias("group")).applyInArrow(search, WITH_MAIN_EVENT)


def decluster(silver: DataFrame) -> DataFrame:
    """Every event as an aftershock (replica) with its main event, as a main event (principal) or as not classified."""
    events = known_events(silver)
    placed = F.col("known") & F.col("instante").isNotNull() & F.col("latitud").isNotNull() & F.col("longitud").isNotNull()
    searched = with_main_events(events.where(placed).drop("known")).withColumn("known", F.lit(True))
    rows = searched.unionByName(events.where(~placed).drop("instante"), allowMissingColumns=True)
    kind = F.when(F.col("principal_magnitud").isNotNull(), REPLICA).when(F.col("known"), PRINCIPAL).otherwise(UNCLASSIFIED)
    return rows.select(*schemas.EVENT_KEY, "magnitud", kind.alias("tipo"), *[f"principal_{name}" for name in ("fecha", "hora", "latitud", "longitud", "magnitud")])


def main_of_sequence(replicas: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """For each aftershock that has aftershocks itself (event): the main event of its whole sequence (root).

    ``replicas`` has an event and the one it names (main), as structs. Each pass replaces the event named
    by the one that that event names, which halves all chains; ``keep`` stores a pass and returns it.
    Main events are stronger than their aftershocks, so no chain closes and a few passes are enough.
    """
    named = replicas.select(F.col("main").alias("event")).distinct()
    links = keep(replicas.join(named, "event", "left_semi").select("event", F.col("main").alias("root")))
    while True:
        further = links.select(F.col("event").alias("root"), F.col("root").alias("next"))
        stepped = keep(links.join(further, "root", "left").select("event", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        links = stepped.drop("moved")
        if stepped.where("moved").isEmpty():
            return links


def sequences(declustered: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Each main event with the size, duration and reach of its sequence, aftershocks of aftershocks included.

    Only events that both are and have aftershocks take part in following the chains. ``keep`` stores
    an intermediate table and returns it as read back.
    """
    names = {"fecha_local": "fecha", "hora_local": "hora", "latitud": "latitud", "longitud": "longitud", "magnitud": "magnitud"}
    event = F.struct(*names).alias("event")
    main = F.struct(*[F.col(f"principal_{source}").alias(name) for name, source in names.items()]).alias("main")
    replicas = keep(declustered.where(F.col("tipo") == REPLICA).select(event, main))
    roots = main_of_sequence(replicas, keep).withColumnRenamed("event", "main")
    of_root = replicas.join(broadcast_if_small(roots), "main", "left").withColumn("direct", F.col("root").isNull()).withColumn("root", F.coalesce("root", "main"))
    days = (local_second("event.fecha_local", "event.hora_local") - local_second("root.fecha_local", "root.hora_local")) / 86400
    return (
        of_root.groupBy("root")
        .agg(
            F.count(F.lit(1)).alias("replicas"),
            F.count_if("direct").alias("replicas_directas"),
            F.max("event.magnitud").alias("magnitud_replica"),
            F.max(days).alias("duracion_dias"),
            F.max(great_circle_km(F.col("event.latitud"), F.col("event.longitud"), F.col("root.latitud"), F.col("root.longitud"))).alias("distancia_max_km"),
        )
        .select("root.*", "replicas", "replicas_directas", "magnitud_replica", "duracion_dias", "distancia_max_km")
    )
