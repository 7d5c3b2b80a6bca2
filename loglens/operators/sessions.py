"""Sessions: runs of one client's requests that are at most a given gap apart.

Sessions are grouped by Spark's session window. With
``spark.sql.sessionWindow.merge.sessions.in.local.partition`` on (see
``loglens.session``) each task merges its own rows before the shuffle, so a
crawler holding a third of the traffic sends only its sessions on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(requests: DataFrame, client: str, ts: str, gap_seconds: int,
               extra_aggs: list | None = None) -> DataFrame:
    """One row per session of point requests: client, session_start, session_end, requests.

    Spark's session window ends before the next one starts, so a microsecond
    more keeps requests exactly ``gap_seconds`` apart together.
    """
    window = F.session_window(ts, f"{gap_seconds} seconds 1 microseconds")
    return (requests.where(F.col(ts).isNotNull()).groupBy(client, window)
            .agg(F.min(ts).alias("session_start"), F.max(ts).alias("session_end"),
                 F.count(F.lit(1)).alias("requests"), *(extra_aggs or []))
            .drop("session_window"))


def merge_sessions(sessions: DataFrame, client: str, gap_seconds: int) -> DataFrame:
    """Join sessions (client, session_start, session_end, requests) at most ``gap_seconds`` apart.

    Sessions found in parts of the requests, in any order, merge into those
    of all requests.
    """
    lasts = F.unix_micros("session_end") - F.unix_micros("session_start") + F.lit(gap_seconds * 1_000_000 + 1)
    window = F.session_window("session_start", F.concat(lasts.cast("string"), F.lit(" microseconds")))
    return (sessions.groupBy(client, window)
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("requests").alias("requests"))
            .drop("session_window"))


def session_moves(requests: DataFrame, client: str, second: str, page: str, gap_seconds: int,
                  span_seconds: int = 3600) -> DataFrame:
    """How often sessions go from one page to the next: from_page, to_page, moves.

    A client's requests are taken by second, then page. Each session also comes
    from NULL to its first page and goes from its last one to NULL, so every
    page has as many moves in as out as requests. Rows with a null are left out.

    Requests are counted per second and page first. Neighbours are then looked
    up within spans of ``span_seconds``, each with a copy of the request that
    follows it, so a crawler is spread over as many tasks as it has spans.
    """
    at = F.struct(F.col(second).alias("second"), F.col(page).alias("page"))
    spans = (requests.select(F.col(client).alias("client"), at.alias("at")).dropna()
             .where("at.second is not null and at.page is not null")
             .groupBy("client", "at").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("span", F.floor(F.col("at.second") / span_seconds)))
    by_span = Window.partitionBy("client").orderBy("span")
    firsts = spans.groupBy("client", "span").agg(F.min("at").alias("at"))
    # A client's first request of all has no span before it and opens a session.
    guests = firsts.select("client", "at", F.lit(0).cast("long").alias("n"), F.lag("span").over(by_span).alias("span"))
    following = F.lead("at").over(Window.partitionBy("client", "span").orderBy("at"))
    steps = (spans.unionByName(guests.where("span is not null")).withColumn("following", following).where("n > 0")
             .select("n", "at.page", "following", (F.col("following.second") - F.col("at.second") <= gap_seconds).alias("stays")))

    def move(source, target, n):
        return F.struct(source.alias("from_page"), target.alias("to_page"), n.cast("long").alias("n"))

    none, here, there, one = F.lit(None).cast("string"), F.col("page"), F.col("following.page"), F.lit(1)
    moves = (F.when(F.col("stays"), F.array(move(here, here, F.col("n") - 1), move(here, there, one)))
             .when(F.col("following").isNotNull(),
                   F.array(move(here, here, F.col("n") - 1), move(here, none, one), move(none, there, one)))
             .otherwise(F.array(move(here, here, F.col("n") - 1), move(here, none, one))))
    opening = guests.where("span is null").select(move(none, F.col("at.page"), one).alias("move"))
    return (steps.select(F.explode(moves).alias("move")).unionByName(opening).select("move.*").where("n > 0")
            .groupBy("from_page", "to_page").agg(F.sum("n").alias("moves")))
