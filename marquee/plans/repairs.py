"""Repairs by resemblance, for what exact rules and keys leave open.

Shows whose date fits several events are told apart by their titles, and
ticket labels that no rule names are traced to the known label they are a
misspelling of.  Ties are never guessed: they stay open for a person to decide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import attendance_date, is_present, match_key
from marquee.operators.resemblance import ANY, closest, resembling

#: Edits by which a title or label may differ from the one it stands for.
MOST_EDITS = 2


def repair_ambiguous_shows(show_list: DataFrame, events: DataFrame) -> DataFrame:
    """Each curated show with the events of its date whose title is closest to its own.

    ``status`` is 'repaired', 'ambiguous' if several titles are equally close,
    or 'unmatched' if none differs by two edits or fewer.  A title may have
    several events on a date, for example under different legacy IDs.
    """
    dated = events.select("event_id", attendance_date("date_attending").alias("_date"), F.col("event_name").alias("_title"))
    dated = dated.filter("_date is not null and _title <> ''").groupBy("_date", "_title").agg(F.sort_array(F.collect_list("event_id")).alias("event_ids"))
    title = F.regexp_replace(match_key("parent_name"), r"^[0-9]{4} ", "")
    shows = show_list.withColumn("_date", attendance_date(F.rtrim("show_date"))).withColumn("_title", F.when(F.trim(title) != "", title))
    pairs = resembling(shows.filter("_date is not null"), dated, "_title", MOST_EDITS, ["_date"])
    pairs = pairs.join(dated.withColumnRenamed("_title", "known"), ["_date", "known"])
    found = closest(pairs.withColumn("title", F.col("known")), ["_date", "_title"], ["title", "event_ids"])
    status = F.when(F.col("n") == 1, "repaired").when(F.col("n") > 1, "ambiguous").otherwise("unmatched")
    return shows.join(found, ["_date", "_title"], "left").select(
        F.col("id").alias("old_id"), "parent_name", "show_date", "child_name", status.alias("status"),
        *[F.when(F.col("n") == 1, F.col(c)).alias(c) for c in ("title", "event_ids")],
    )


def repair_unseen_labels(sales: DataFrame, rules: DataFrame) -> DataFrame:
    """Labels that no classifying rule names, with the known label each most resembles.

    A run of characters outside ASCII, which a wrong encoding leaves behind,
    counts as one character that may stand for any other.
    """
    final = rules.filter("pass = 2").select("rule_id", F.lower("match_kind").alias("kind"), "pattern")
    damaged = lambda c: F.lower(F.regexp_replace(F.rtrim(c), r"[^\x00-\x7F]+", ANY))
    known = final.filter("kind = 'exact'").filter(is_present("pattern")).withColumn("_key", match_key("pattern"))
    known = known.groupBy("_key").agg(F.min_by("pattern", "rule_id").alias("pattern")).withColumn("_text", damaged("pattern"))

    labels = sales.filter(is_present("ticket_type")).groupBy(F.col("ticket_type").alias("raw_label")).agg(F.count(F.lit(1)).alias("lines"))
    labels = labels.withColumn("_key", match_key("raw_label")).join(known.select("_key"), "_key", "left_anti")
    # Rules are typed by hand and few, so their prefixes fit into one expression.
    for prefix in final.filter("kind = 'prefix'").select(F.lower("pattern").alias("prefix")).collect():
        labels = labels.filter(~F.startswith(F.lower("raw_label"), F.lit(prefix.prefix)))
    labels = labels.withColumn("_text", damaged("raw_label"))

    pairs = resembling(labels, known, "_text", MOST_EDITS)
    # Different labels may look the same once damaged characters are equal, so they are counted one by one.
    named = known.select(F.col("_text").alias("known"), "pattern", F.col("_key").alias("_known_key"))
    pairs = pairs.join(named, "known").drop("known").withColumnRenamed("_known_key", "known")
    found = closest(pairs, ["_text"], ["pattern"])
    return labels.join(found, "_text", "left").select(
        "raw_label", F.when(F.col("n") == 1, F.col("pattern")).alias("repaired_label"), "distance", "lines"
    )
