"""Plays and songs brought together: repaired catalog matches, reconciled loads and songs heard together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.keys import assign_identity
from starloom.plans import play_star as ps
from starloom.session import ensure_utc, work_dir
from starloom.tables import read_table

#: Songs of one session that one row pairs with the whole session; longer sessions are split.
SESSION_BLOCK = 256

#: Pairs of songs, or of a user and a candidate, that one task counts, so that they fit its memory.
PAIRS_PER_TASK = 2_000_000


def _clean(text: str) -> Column:
    """Text without apostrophes, edge spaces and case."""
    return F.lower(F.trim(F.replace(text, F.lit("'"), F.lit(""))))


def match_repair(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The catalog song behind each distinct (song, artist, length) that was played.

    Titles and artists agree without apostrophes, edge spaces and case; of several such songs
    the one with the closest duration counts, then the smallest song_id, artist_id and
    duration.  A play without a length takes the smallest of all.  Returns song,
    artist, length, plays, song_id, artist_id and length_gap (length minus duration).

    Plays and songs of equal text are sorted together by length, so that each play sees its
    two neighbours among the songs instead of being joined with all of them.
    """
    heard = ps.plays(log).where(F.col("song").isNotNull() & F.col("artist").isNotNull())
    heard = heard.groupBy("song", "artist", "length").agg(F.count("*").alias("plays"))
    heard = heard.select(_clean("song").alias("_song"), _clean("artist").alias("_artist"), F.col("length").alias("_at"),
                         F.struct("song", "artist", "length", "plays").alias("_play"))
    songs = catalog.groupBy(_clean("title").alias("_song"), _clean("artist_name").alias("_artist"), "duration").agg(
        F.min(F.struct("song_id", "artist_id")).alias("_id"))
    songs = songs.select("_song", "_artist", F.col("duration").alias("_at"),
                         F.struct("_id.song_id", "_id.artist_id", "duration").alias("_match"))
    both = heard.unionByName(songs, allowMissingColumns=True)
    text = Window.partitionBy("_song", "_artist")
    upto, onwards = (text.orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
                     for order in (F.col("_at").asc_nulls_first(), F.col("_at").desc_nulls_last()))
    near = both.select("*", F.last("_match", ignorenulls=True).over(upto).alias("_below"),
                       F.last("_match", ignorenulls=True).over(onwards).alias("_above"),
                       F.min("_match").over(text).alias("_first")).where("_play is not null")

    def ranked(match: str) -> Column:
        gap = F.abs(F.col("_at") - F.col(f"{match}.duration"))
        return F.when(gap.isNotNull(), F.struct(gap.alias("gap"), F.col(match).alias("match")))

    best = F.coalesce(F.least(ranked("_below"), ranked("_above")).match, F.col("_first"))
    return near.select("_play.*", best.alias("_best")).select(
        "song", "artist", "length", "plays", "_best.song_id", "_best.artist_id",
        (F.col("length") - F.col("_best.duration")).alias("length_gap"))


def match_repair_query(spark: SparkSession, root: str) -> DataFrame:
    """Closest catalog song for every distinct play."""
    ensure_utc(spark)
    return match_repair(read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog"))


def reconcile_facts(log: DataFrame, catalog: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """Compare the songplays facts of the four load styles with the log they come from, per UTC day.

    ``facts`` maps ``oltp``, ``warehouse``, ``lake`` and ``scheduled`` to facts with a start_time.
    Returns star, day, plays, lost and fact_rows.  ``lost`` counts plays that the style's rules leave
    out; a repeated play that is merged with its copy is not lost.  More or fewer fact_rows than
    these rules explain mean that a load multiplied or lost plays.

    Plays look for title and artist first.  Those found need no search for the title alone, so only
    the others are moved again, counted per day and title.
    """
    titles = catalog.where("title is not null").select(F.col("title").alias("song"), F.lit(True).alias("_title")).distinct()
    pairs = catalog.where("title is not null and song_id is not null and artist_id is not null").select(
        F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.lit(True).alias("_pair")).distinct()
    day = F.to_date(F.timestamp_millis("ts"))
    complete = F.col("sessionId").isNotNull() & F.col("userId").isNotNull() & (F.col("userId") != "")
    paired = F.col("_pair").isNotNull()
    traced = (ps.plays(log).where("ts is not null").select(day.alias("day"), "song", "artist", complete.alias("complete"))
              .join(pairs, ["song", "artist"], "left")
              .groupBy("day", "complete", paired.alias("paired"), F.when(~paired, F.col("song")).alias("song")).agg(F.count("*").alias("plays"))
              .join(titles, "song", "left"))
    kept = {"oltp": F.lit(True), "scheduled": F.lit(True), "lake": F.col("paired") | F.col("_title").isNotNull(),
            "warehouse": F.col("paired") & F.col("complete")}
    daily = traced.groupBy("day").agg(F.sum("plays").alias("plays"), *(
        F.sum(F.when(kept[star], 0).otherwise(F.col("plays"))).alias(star) for star in facts))
    daily = daily.select("day", "plays", F.inline(F.array(*(
        F.struct(F.lit(star).alias("star"), F.col(star).alias("lost")) for star in facts))))
    rows = None
    for star, fact in facts.items():
        found = fact.groupBy(F.to_date("start_time").alias("day")).agg(F.count("*").alias("fact_rows")).withColumn("star", F.lit(star))
        rows = found if rows is None else rows.unionByName(found)
    return daily.join(rows, ["star", "day"], "left").select(
        "star", "day", "plays", "lost", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"))


def source_reconciliation_query(spark: SparkSession, root: str) -> DataFrame:
    """Plays, lost plays and fact rows per load style and day."""
    ensure_utc(spark)
    log, catalog = read_table(spark, root, "listen_log"), read_table(spark, root, "song_catalog")
    return reconcile_facts(log, catalog, {
        "oltp": ps.songplays_oltp(log, catalog), "warehouse": ps.songplays_warehouse(log, catalog),
        "lake": ps.songplays_lake(log, catalog), "scheduled": ps.songplays_scheduled(log, catalog)})


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` as stored in a new working folder."""
    path = work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _songs_by_session(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numbered songs (song, artist, number) and what each session played (sessionId, userId, songs).

    Numbers follow the order of title and artist, so they break ties as the texts do and stand
    for them until the end.  Runs at once.
    """
    heard = ps.plays(log).where("song is not null and artist is not null and userId <> ''")
    songs = assign_identity(heard.select("song", "artist").distinct(), ["song", "artist"], "number")
    session = ["sessionId", "userId"]
    numbered = heard.select(*session, "song", "artist").join(songs, ["song", "artist"]).select(*session, "number")
    return songs, _stored(numbered.repartition(*session).groupBy(*session).agg(F.collect_set("number").alias("songs")), "sessions")


def _tasks(rows: DataFrame, pairs: Column) -> tuple[int, int]:
    """How many tasks count the ``pairs`` of all rows, and how many pairs are one task's share.

    These are the session's usual tasks, or more if each would get too many pairs.
    """
    total = rows.agg(F.coalesce(F.sum(pairs), F.lit(0))).first()[0]
    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // PAIRS_PER_TASK))
    return tasks, total // tasks


def _neighbours(sessions: DataFrame, top: int) -> DataFrame:
    """For each song number the ``top`` others that most sessions hold: number, rank, other and sessions.

    Each song of a session is sent to its counting task with all songs of the session as one array,
    which takes far less room than a row per pair.  Long sessions are cut into blocks first, so that
    many tasks build these arrays.
    """
    sessions = sessions.where("sessionId is not null and size(songs) > 1")
    size = F.size("songs").cast("bigint")
    tasks, _ = _tasks(sessions, size * size)
    blocks = F.transform(F.sequence(F.lit(1), F.size("songs"), F.lit(SESSION_BLOCK)), lambda at: F.slice("songs", at, SESSION_BLOCK))
    spread = sessions.select("songs", F.explode(blocks).alias("block")).repartition(tasks)
    beside = spread.select(F.explode("block").alias("number"), "songs").repartition(tasks, "number")
    counted = beside.select("number", F.explode("songs").alias("other")).where("number <> other").groupBy("number", "other").agg(
        F.count("*").alias("sessions"))
    rank = F.row_number().over(Window.partitionBy("number").orderBy(F.desc("sessions"), "other"))
    return counted.withColumn("rank", rank).where(F.col("rank") <= top)


def played_together(log: DataFrame, top: int = 10) -> DataFrame:
    """For each song the ``top`` others that most sessions played as well.

    A session is one user's session id; a song its exact title and artist.  Returns song, artist,
    rank, other_song, other_artist and sessions.  Sessions are stored in the job's working folder.
    """
    songs, sessions = _songs_by_session(log)
    others = songs.select(F.col("number").alias("other"), F.col("song").alias("other_song"), F.col("artist").alias("other_artist"))
    return _neighbours(sessions, top).join(songs, "number").join(others, "other").select(
        "song", "artist", "rank", "other_song", "other_artist", "sessions")


def played_together_query(spark: SparkSession, root: str) -> DataFrame:
    """The ten songs most often played in the same sessions as each song."""
    ensure_utc(spark)
    return played_together(read_table(spark, root, "listen_log"))


def recommend_songs(log: DataFrame, top: int = 10) -> DataFrame:
    """For each user the ``top`` songs not yet played that stand by most of the songs they know.

    Each song brings up the ten others that ``played_together`` lists for it; a candidate's score is
    the number of the user's songs that bring it up.  Returns user_id, rank, song, artist and score.

    Each known song is sent to the user's scoring task with its list as one array, which takes far less
    room than a row per candidate.  Only users with more candidates than one task's share have them sent
    singly, to many tasks.
    """
    songs, sessions = _songs_by_session(log)
    candidates = F.size("songs").cast("bigint") * 10
    tasks, share = _tasks(sessions, candidates)
    # Each has more than one task's share, so there are fewer of them than tasks.
    busy = sessions.groupBy(F.col("userId").alias("user_id")).agg(F.sum(candidates).alias("candidates")).where(
        F.col("candidates") > share).select("user_id", F.lit(True).alias("busy"))
    heard = sessions.select(F.col("userId").alias("user_id"), F.explode("songs").alias("number")).distinct()
    lists = _neighbours(sessions, 10).groupBy("number").agg(F.collect_list("other").alias("others"))
    # The known song is marked by a minus.  Every listed song has a list too, so none that is known is missed.
    offered = heard.join(lists, "number").join(F.broadcast(busy), "user_id", "left").select(
        "user_id", "busy", F.concat(F.array(-F.col("number")), "others").alias("songs"))
    single = F.transform("songs", lambda song: F.array(song))
    sent = offered.select("user_id", "busy", F.explode(F.when(F.col("busy"), single).otherwise(F.array("songs"))).alias("songs"))
    sent = sent.select("user_id", F.when(F.col("busy"), F.abs(F.col("songs")[0])).alias("part"), "songs").repartition(
        tasks, "user_id", "part")
    scored = sent.select("user_id", "part", F.explode("songs").alias("song")).groupBy("user_id", "part", F.abs("song").alias("number")).agg(
        F.count("*").alias("score"), F.min("song").alias("least")).where("least > 0")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "number"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).join(songs, "number").select(
        "user_id", "rank", "song", "artist", "score")


def recommend_songs_query(spark: SparkSession, root: str) -> DataFrame:
    """Ten songs for each user, judged by what is played together with the songs they know."""
    ensure_utc(spark)
    return recommend_songs(read_table(spark, root, "listen_log"))
