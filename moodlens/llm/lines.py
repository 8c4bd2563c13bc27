"""Removing runs of lines that repeat earlier text of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodlens.llm.columns import Own
from moodlens.llm.words import word_count
from moodlens.operators.util import materialize


def repeated_runs(docs: DataFrame, text: str = "text", id: str = "doc_id", min_words: int = 50) -> DataFrame:
    """Runs of whole lines, at least `min_words` long in all, that repeat a run earlier in the corpus.

    Returns (doc, first, last): the hash of id and text, and a range of line numbers from 0. Earlier means in a
    document with a smaller id (null first; texts of one id by their hash), or further up in the same document.

    Winnowing: windows are the shortest runs of min_words that start with a line, and the shortest that end with one. The line
    with the smallest hash marks a window; equal windows have the same mark, so only marks found at several places are
    followed up. From its mark a window extends up and down to its own ends, and repeats if the earliest such
    window with the same lines is another one. In a repeated run, the window that starts with its first line repeats,
    and so does each that ends with a line further down: together they hold every line of the run, and
    overlapping ones are joined. So no line is ever compared with all its partners, and work grows with the
    number of lines, also in a text of equal ones. Lines without words are skipped.
    """
    own = Own(docs)
    doc = F.xxhash64(own[id], own[text]).alias("doc")
    lines = own.df.select(doc, own[id].alias("id"), own[text].alias("text")).select(
        "doc", "id", F.posexplode(F.split("text", "\n", -1)).alias("line", "text")
    )
    lines = lines.select("doc", "id", "line", F.xxhash64("text").alias("hash"), word_count(F.col("text")).alias("words"))
    lines = lines.where("words > 0").dropDuplicates(["doc", "line"])
    down = Window.partitionBy("doc").orderBy("line")
    lines = lines.withColumn("before", F.sum("words").over(down) - F.col("words"))
    ahead = Window.partitionBy("doc").orderBy("before").rangeBetween(0, min_words - 1)
    behind = Window.partitionBy("doc").orderBy(F.col("before") + F.col("words")).rangeBetween(1 - min_words, 0)
    line = F.struct("hash", "line", "before", "words")
    lines = lines.select(
        "id", "doc", "words", F.collect_list(line).over(ahead).alias("ahead"), F.collect_list(line).over(behind).alias("behind"),
        F.array(line, F.lead(line).over(down)).alias("both"))

    def size(of: str) -> F.Column:
        last, first = F.element_at(of, -1), F.get(of, F.lit(0))
        return last["before"] + last["words"] - first["before"]

    def window(of: str) -> F.Column:
        mark = F.array_min(of)
        return F.struct(
            F.struct(mark["hash"], mark["line"]).alias("mark"), F.xxhash64(F.col(of)["hash"]).alias("content"),
            F.get(of, F.lit(0))["line"].alias("first"), F.element_at(of, -1)["line"].alias("last"))

    windows = F.array(
        F.when(size("ahead") >= min_words, window("ahead")),
        # Other windows that end with a line are also the shortest from their first line, and so are there already.
        F.when(size("behind") - F.col("words") >= min_words, window("behind")),
        # Two lines that are long enough by themselves: as one run, they hold what lies between them.
        F.when((F.col("words") >= min_words) & (F.element_at("both", -1)["words"] >= min_words), window("both")),
    )
    found = lines.select("id", "doc", F.explode(F.array_compact(windows)).alias("w"))
    marks = materialize(found.groupBy("doc", "id", "w.mark").agg(F.collect_set(F.struct("w.content", "w.first", "w.last")).alias("windows")))
    marks = marks.select("id", "doc", F.col("mark.hash").alias("mark"), "windows")
    repeated = marks.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("mark")
    extended = marks.join(repeated, "mark").select("id", "doc", F.inline("windows"))
    place = F.struct("id", "doc", "first")
    sources = extended.groupBy("content").agg(F.min(place).alias("source"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = extended.join(sources, "content").where(place != F.col("source")).select("doc", "first", "last")
    along = Window.partitionBy("doc").orderBy("first", "last")
    reached = F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1))
    apart = later.withColumn("apart", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
    return apart.withColumn("run", F.sum("apart").over(along)).groupBy("doc", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def drop_repeated_lines(docs: DataFrame, text: str = "text", id: str = "doc_id", min_words: int = 50) -> DataFrame:
    """The rows of docs without lines that belong to a repeated run; the corpus keeps the earliest copy of each.

    Adds `removed_lines` and replaces the text; a text that loses all lines becomes empty. Rows equal in id and text
    count as one document and get the same result. Null texts stay null, empty tables empty.
    """
    own = Own(docs)
    runs = repeated_runs(docs, text, id, min_words).groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs")
    )
    rows = own.df.withColumn("_doc", F.xxhash64(own[id], own[text])).join(runs, F.col("_doc") == F.col("doc"), "left")
    lines = F.split(own[text], "\n", -1)
    gone = F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["last"])))
    kept = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get("lines", i))
    hit = F.col("runs").isNotNull()
    return rows.withColumn("lines", F.when(hit, lines)).withColumn("kept", F.when(hit, kept)).select(
        *[F.when(hit, F.array_join("kept", "\n")).otherwise(own[text]).alias(n) if n == text else own[n].alias(n)
          for n in own.names if n != "removed_lines"],
        F.when(hit, F.size("lines") - F.size("kept")).otherwise(0).cast("long").alias("removed_lines"),
    )
