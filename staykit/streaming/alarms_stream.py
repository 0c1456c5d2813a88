"""Alarms for vital signs that stay abnormal, raised while monitor readings stream in.

Each micro-batch does three things:

1. It keeps the latest delivery of the readings that it brings. A later delivery may correct
   a reading's values, its time or its stay; then the stay that it leaves hears of it too.
2. It finds the spells of the stays concerned anew, from all their readings. Spells are first
   looked for within weeks and then joined across them, which spreads a long stay over many tasks.
3. It writes what changed: new alarms, alarms that go on, and alarms that a late reading took back.

Every batch has its own folders and reads only those of earlier ones. One that runs again after
a stop replaces its folders, so no alarm is lost or raised twice. Readings are kept in files, not in
memory, since late ones count however late they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staykit.functions.numeric import finite_or_null
from staykit.operators.dedup import latest_per_group
from staykit.sources.schemas import KEY

MINUTE = 60_000_000  # times are whole microseconds
WEEK = 7 * 1440 * MINUTE
SUSTAINED = 30 * MINUTE
# The lowest and highest normal value of each measure that is watched.
NORMAL = {"heartrate": (50.0, 120.0), "systemicsystolic": (90.0, float("inf")), "sao2": (90.0, float("inf"))}
NO_VALUE, NORMAL_VALUE, ABNORMAL_VALUE = 0, 1, 2

READINGS = f"vitalperiodicid long, {KEY} long, loaded long, here boolean, time long, " + ", ".join(f"{m} int" for m in NORMAL)
ALARMS = f"{KEY} long, measure string, started long, alarm long, ended long, times long"


def _status(measure: str) -> Column:
    low, high = NORMAL[measure]
    value = finite_or_null(F.col(measure).cast("double"))
    return F.when(value.between(low, high), NORMAL_VALUE).when(value.isNotNull(), ABNORMAL_VALUE).otherwise(NO_VALUE)


def delivered_readings(vitals: DataFrame) -> DataFrame:
    """Readings as delivered. Those without an id, stay or time are left out."""
    return vitals.where(f"vitalperiodicid is not null and {KEY} is not null and observationtime is not null").select(
        "vitalperiodicid", KEY, F.coalesce(F.unix_micros("loadedat"), F.lit(0)).alias("loaded"), F.lit(True).alias("here"),
        F.unix_micros("observationtime").alias("time"), *[_status(m).alias(m) for m in NORMAL])


def latest_readings(readings: DataFrame) -> DataFrame:
    """Each reading as last delivered, for every stay that it was ever in. Where it is no longer, it has no values."""
    fields = ["loaded", "here", "time", KEY, *NORMAL]
    latest = readings.repartition("vitalperiodicid").groupBy("vitalperiodicid", KEY).agg(
        F.max(F.struct(*fields)).alias("own")).withColumn("now", F.max("own").over(Window.partitionBy("vitalperiodicid")))
    here = F.col(KEY) == F.col(f"now.{KEY}")
    return latest.select("vitalperiodicid", KEY, "now.loaded", here.alias("here"), "now.time",
                         *[F.when(here, F.col(f"now.{m}")).otherwise(NO_VALUE).alias(m) for m in NORMAL])


def week_runs(readings: DataFrame) -> DataFrame:
    """Runs of normal and of abnormal times, cut where a week ends.

    ``due`` is the first time half an hour after the start ``first``. ``opens`` and ``closes`` mark
    a week's first and last run. In the first half hour of a week each time of its first run
    has a row of its own, as a spell from an earlier week can reach half an hour there.
    """
    week = F.floor(F.col("time") / WEEK)
    times = readings.withColumn("week", week).repartition(KEY, "week").groupBy(KEY, "week", "time").agg(
        *[F.max(m).alias(m) for m in NORMAL])
    status = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("status")) for m in NORMAL]))
    in_week = Window.partitionBy(KEY, "week", "measure").orderBy("time")
    time, abnormal = F.col("time"), F.col("abnormal")
    return (times.select(KEY, "week", "time", status).where(F.col("status") != NO_VALUE)
            .withColumn("abnormal", F.col("status") == ABNORMAL_VALUE)
            .withColumns({"before": F.lag("abnormal").over(in_week), "next": F.lead("time").over(in_week)})
            .withColumns({"first": F.max(F.when(~F.col("before").eqNullSafe(abnormal), time)).over(in_week),
                          "opening": F.min("time").over(in_week)})
            .withColumn("opens", F.col("first") == F.col("opening"))
            .withColumn("part", F.when(F.col("opens") & (time < F.col("week") * WEEK + SUSTAINED), time))
            .groupBy(KEY, "week", "measure", "first", "abnormal", "opens", "part").agg(
                F.min("time").alias("start"), F.max("time").alias("last"), F.count("*").alias("times"),
                F.min(F.when(time >= F.col("first") + SUSTAINED, time)).alias("due"),
                F.bool_or(F.col("next").isNull()).alias("closes")))


def sustained_spells(readings: DataFrame) -> DataFrame:
    """Spells of half an hour or more: first time, time of the alarm, last time and number of times."""
    edge = F.col("opens") | F.col("closes")
    # Only runs at the edge of a week can go on in another one; each of the others stands alone.
    chain = Window.partitionBy(KEY, "measure", "alone").orderBy("start")
    goes_on = F.col("opens") & F.coalesce(F.lag("abnormal").over(chain), F.lit(False))
    due = F.when(F.col("started") == F.col("first"), F.col("due")).when(
        F.col("start") >= F.col("started") + SUSTAINED, F.col("start"))
    return (week_runs(readings).where(F.col("abnormal") | edge).withColumn("alone", F.when(~edge, F.col("first")))
            .withColumn("begins", F.col("abnormal") & ~goes_on)
            .withColumn("started", F.max(F.when(F.col("begins"), F.col("first"))).over(chain)).where("abnormal")
            .groupBy(KEY, "measure", "started").agg(F.min(due).alias("alarm"), F.max("last").alias("ended"),
                                                    F.sum("times").alias("times"))
            .where("alarm is not null"))


def _standing(changes: DataFrame) -> DataFrame:
    return latest_per_group(changes, [KEY, "measure", "started"], ["batch_id"]).where("alarm is not null").drop("batch_id")


def run_alarm_streams(vitals_stream: DataFrame, output_path: str, checkpoint_path: str,
                      available_now: bool = True) -> list[StreamingQuery]:
    """Starts the stream; with ``available_now`` it ends after what has arrived."""
    spark = vitals_stream.sparkSession

    def table(name: str, schema: str) -> DataFrame:
        return spark.read.schema(f"{schema}, batch_id long").parquet(f"{output_path}/{name}")

    def take_in(batch: DataFrame, batch_id: int) -> None:
        def write(rows: DataFrame, name: str) -> DataFrame:
            rows.write.mode("overwrite").parquet(f"{output_path}/{name}/batch_id={batch_id}")
            return table(name, rows_of[name]).where(F.col("batch_id") == batch_id).drop("batch_id")

        earlier = F.col("batch_id") < batch_id
        arrived = write(delivered_readings(batch), "arrived")
        known = table("readings", READINGS).where(earlier).drop("batch_id").join(
            arrived.select("vitalperiodicid").distinct(), "vitalperiodicid", "left_semi")
        stays = write(latest_readings(arrived.unionByName(known)), "readings").select(KEY).distinct()
        readings = latest_per_group(table("readings", READINGS).where(F.col("batch_id") <= batch_id).join(
            stays, KEY, "left_semi"), [KEY, "vitalperiodicid"], ["batch_id"])
        before = _standing(table("alarms", ALARMS).where(earlier)).join(stays, KEY, "left_semi")
        spell, found = [KEY, "measure", "started"], ["alarm", "ended", "times"]
        changes = sustained_spells(readings).select(*spell, F.struct(*found).alias("now")).join(
            before.select(*spell, F.struct(*found).alias("then")), spell, "full").where("not (now <=> then)")
        write(changes.select(*spell, "now.*"), "alarms")

    rows_of = {"arrived": READINGS, "readings": READINGS, "alarms": ALARMS}
    for name, schema in rows_of.items():  # so that the first batch finds tables
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{output_path}/{name}/batch_id=-1")
    writer = vitals_stream.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint_path)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return [query]


def current_alarms(spark: SparkSession, output_path: str) -> DataFrame:
    """The alarms that stand after all readings streamed so far.

    One row for each spell of at least half an hour: its first time, the time at which the
    alarm was due, its last time, and its number of distinct times.
    """
    standing = _standing(spark.read.schema(f"{ALARMS}, batch_id long").parquet(f"{output_path}/alarms"))
    return standing.select(KEY, "measure", F.timestamp_micros("started").alias("started_at"),
                           F.timestamp_micros("alarm").alias("alarm_at"), F.timestamp_micros("ended").alias("ended_at"), "times")


def stream_alarms(spark: SparkSession, vitals_stream: DataFrame, output_path: str, checkpoint_path: str) -> DataFrame:
    """Runs the stream over everything available and returns the alarms."""
    run_alarm_streams(vitals_stream, output_path, checkpoint_path)
    return current_alarms(spark, output_path)
