"""The same person across bookings, by any id that two bookings share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aeroframe import schemas
from aeroframe.functions.text import strip_space
from aeroframe.operators.double_bookings import known_uci
from aeroframe.operators.flatten import explode_leaves
from aeroframe.operators.graph import connected_components
from aeroframe.operators.profiling import ascii_upper
from aeroframe.session import checkpointed

TR = schemas.TRAVEL_RECORD_PATH


def listed_people(events: DataFrame) -> DataFrame:
    """Different combinations of record, passenger number, passenger id and customer id; an id that identifies nobody is null."""
    leaves = {"tattoo": "tattoo", "uci": "uci", "crid": "crid"}
    entries = explode_leaves(events, f"{TR}.passengersList", leaves, {"record_locator": F.col(f"{TR}.recordLocator")})
    crid = ascii_upper(strip_space(F.col("crid")))
    return entries.where("record_locator IS NOT NULL AND tattoo IS NOT NULL").select(
        "record_locator", "tattoo", known_uci(F.col("uci")).alias("uci"), F.when(crid != "", crid).alias("crid")
    ).distinct()


def passenger_identities(events: DataFrame) -> DataFrame:
    """The person behind every passenger number of every record: smallest ids, and number of ``bookings``.

    Entries belong to one person if they share record and number, or one of the
    ids, directly or through others. Each entry is linked to the first one with the
    same id, so an id shared by many entries costs one link for each and not one per pair.
    """
    people = checkpointed(listed_people(events).withColumn("entry", F.monotonically_increasing_id()))
    # The first letter keeps the three kinds of keys apart; a place starts with a brace.
    keys = F.array(F.to_json(F.struct("record_locator", "tattoo")), F.concat(F.lit("u"), "uci"), F.concat(F.lit("c"), "crid"))
    shared = people.select("entry", F.explode(keys).alias("key")).where("key IS NOT NULL")
    first = F.min("entry").over(Window.partitionBy("key"))
    links = checkpointed(shared.select(F.col("entry").alias("src"), first.alias("dst")).where("src != dst").distinct())
    persons = connected_components(links.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), links)
    # An entry without a link is a person of its own.
    found = people.join(persons.withColumnRenamed("id", "entry"), "entry", "left").withColumn("label", F.coalesce("label", "entry"))
    # Bookings are counted in two steps, so that a person with very many fills no task.
    named = checkpointed(found.groupBy("label", "record_locator", "tattoo").agg(F.min("uci").alias("uci"), F.min("crid").alias("crid")))
    bookings = named.groupBy("label", "record_locator").agg(F.min("uci").alias("uci"), F.min("crid").alias("crid"))
    summary = bookings.groupBy("label").agg(F.min("uci").alias("person_uci"), F.min("crid").alias("person_crid"), F.count(F.lit(1)).alias("bookings"))
    return named.select("record_locator", "tattoo", "label").join(summary, "label").drop("label")
