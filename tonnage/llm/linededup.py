"""Delete runs of lines that repeat earlier text.

Texts are cut into lines, and lines into sentences.  Winnowing finds the
candidates: a window is the shortest run of lines, from each line on, that is
long enough to be deleted, and its smallest line hash, together with that of a
neighbouring line, is its fingerprint.
Equal runs hold equal windows, so a window repeats only if its fingerprint
does, and a common line alone doesn't make one common.  Each fingerprint moves
once, together with the lines around it, and only where it repeats are runs
hashed whole and compared with their own earliest copy.
The first occurrence of a line is never deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tonnage.sinks.storage import materialize

#: A line, or a sentence of one, with the marks and spaces that end it.  All of them joined give the text again.
LINE = "[^\\n.!?]++[\\n.!?]*+ *+|[\\n.!?]++ *+"
#: A run is deleted from so many characters on.
SHORTEST_RUN = 120


def lines_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(LINE), F.lit(0))


def window_ends(sizes: Column, shortest_run: int) -> Column:
    """Where the shortest run that is long enough ends, from each line on; the last lines may have none.

    Sizes are at most ``shortest_run``.  Multiplied by a number that no count of lines in a window
    reaches, plus one, they add up to both the length and the count.
    """
    unit = shortest_run + 1
    enough = F.lit(shortest_run * unit)
    taken = lambda i, lines: F.aggregate(F.slice(sizes, i + 1, lines), F.lit(0), lambda total, size: F.when(total >= enough, total).otherwise(total + size * unit + 1))
    # Most windows have a few lines; only others look at as many as could be needed.
    few = F.transform(sizes, lambda size, i: taken(i, 8))
    totals = F.transform(few, lambda total, i: F.when(total >= enough, total).otherwise(taken(i, shortest_run)))
    return F.filter(F.transform(totals, lambda total, i: F.when(total >= enough, i + total % unit)), lambda end: end.isNotNull())


def winnowed(texts: DataFrame, shortest_run: int) -> DataFrame:
    """One row per fingerprint (``pick``) and its place (``doc``, ``line``), with the windows around it.

    The first window begins ``since`` that line.  ``ends`` tells where each
    one ends, and ``hashes`` has their lines up to where the next window, of
    another fingerprint, would end.  White space around a line counts as one
    character, whatever it is.
    """
    lines = texts.select("doc", F.transform(lines_of(F.col("text")), lambda line: F.btrim(line, F.lit(" \n"))).alias("lines"))
    sized = lines.select("doc", F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes"),
                         F.transform("lines", lambda line: F.least(F.length(line) + 1, F.lit(shortest_run))).alias("sizes"))
    ended = sized.select("doc", "hashes", window_ends(F.col("sizes"), shortest_run).alias("ends"))

    def least(i: Column, end: Column) -> Column:
        window = F.slice("hashes", i + 1, end - i)
        return i + F.array_position(window, F.array_min(window)).cast("int") - 1

    def neighbour(i: Column, end: Column, place: Column) -> Column:
        return F.when(place + 1 < end, place + 1).when(place > i, place - 1).otherwise(place)

    placed = ended.select("*", F.transform("ends", lambda end, i: least(i, end)).alias("places"))
    paired = placed.select("*", F.transform("places", lambda place, i: neighbour(i, F.get("ends", i), place)).alias("besides"))
    # Windows with the same fingerprint at the same place follow one another.
    differs = lambda column, value, i: value != F.get(column, i - 1)
    changes = F.filter(F.transform("places", lambda place, i: F.when(
        (i == 0) | differs("places", place, i) | differs("besides", F.get("besides", i), i), i)), lambda i: i.isNotNull())

    def pick(since: Column, k: Column) -> Column:
        following = F.coalesce(F.get("changes", k + 1), F.size("ends"))
        stop = F.greatest(F.get("ends", following - 1), F.coalesce(F.get("ends", following) - 1, F.size("hashes")))
        place, beside = F.get("places", since), F.get("besides", since)
        return F.struct(F.xxhash64(F.get("hashes", place), F.get("hashes", beside), beside - place).alias("pick"), place.alias("line"), since.alias("since"),
                        F.slice("ends", since + 1, following - since).alias("ends"), F.slice("hashes", since + 1, stop - since).alias("hashes"))

    return paired.select("*", changes.alias("changes")).select("doc", F.inline(F.transform("changes", pick)))


def runs_around() -> Column:
    """The runs (``hash``, ``start``, ``stop``) of a row of ``winnowed``.

    From each line on, these are its window and the window's extensions up to
    where the next line's window ends.  They cover every longer run.
    """
    def runs(end: Column, i: Column) -> Column:
        start = F.col("since") + i
        last = F.greatest(end, F.coalesce(F.get("ends", i + 1) - 1, F.col("since") + F.size("hashes")))
        return F.transform(F.sequence(end, last), lambda stop: F.struct(
            F.xxhash64(F.slice("hashes", i + 1, stop - start)).alias("hash"), start.alias("start"), stop.alias("stop")))

    return F.flatten(F.transform("ends", runs))


def repeated_runs(texts: DataFrame, shortest_run: int) -> DataFrame:
    """Per document (``doc``) the ``runs`` (``start``, ``stop``) of lines to delete; they don't overlap."""
    # All rows up to ``spans`` stay where their fingerprint is.
    alike = winnowed(texts, shortest_run).withColumn("n", F.count("*").over(Window.partitionBy("pick"))).filter("n > 1")
    runs = alike.select("pick", "doc", "line", F.inline(runs_around()))
    later = runs.withColumn("nth", F.rank().over(Window.partitionBy("pick", "hash").orderBy("doc", "start"))).filter("nth > 1")
    # Runs around one line overlap there.
    spans = later.groupBy("pick", "doc", "line").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    # Runs that overlap or touch become one.
    onward = Window.partitionBy("doc").orderBy("start", "stop")
    reached = F.max("stop").over(onward.rowsBetween(Window.unboundedPreceding, -1))
    parts = spans.select("doc", "start", "stop", F.when(F.col("start") <= reached, 0).otherwise(1).alias("opens"))
    parts = parts.select("doc", "start", "stop", F.sum("opens").over(onward.rowsBetween(Window.unboundedPreceding, 0)).alias("part"))
    merged = parts.groupBy("doc", "part").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return merged.groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("runs"))


def delete_repeated_lines(docs: DataFrame, shortest_run: int = SHORTEST_RUN, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Delete runs of at least ``shortest_run`` characters that repeat earlier lines of this or another text.

    Earlier means a smaller id, or an earlier place in the same text.  Returns
    the rows with all their columns, the text replaced by what is left of it
    (empty if all lines repeat).  A null text becomes an empty one.  Rows that
    repeat an id and a text are one document and are treated alike.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    doc = F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("version")).alias("doc")
    runs = materialize(repeated_runs(docs.select(doc, text.alias("text")), shortest_run), "repeated-runs")
    # Runs take far less space in files than in memory, so their size there is no reason to broadcast them.
    found = docs.select(F.struct("*").alias("row"), doc).join(runs.hint("merge"), "doc", "left")
    text = F.coalesce(F.col("row")[text_column], F.lit(""))
    kept = F.filter(lines_of(text), lambda line, i: ~F.exists("runs", lambda run: (run["start"] <= i) & (i < run["stop"])))
    left = F.when(F.col("runs").isNull(), text).otherwise(F.array_join(kept, ""))
    return found.select(F.col("row").withField(text_column, left).alias("row")).select("row.*")
