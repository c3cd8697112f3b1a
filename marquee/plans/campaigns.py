"""Stage 3: re-key events, repair the curated show list and resolve CRM campaigns.

Events are the distinct (event name, date, legacy ID) triples of the sales,
numbered densely in date order.  The show list's broken IDs are repaired by
matching show dates to events, and its production and performance names are
resolved to CRM campaign IDs.  Every line then gets its new event number and
its performance campaign.  The event and show tables are small and grow with
the number of performances, not with the sales, so the joins that bring them
to the lines are broadcast by Spark's own size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import attendance_date, match_key
from marquee.operators.numbering import number_by_ranges
from marquee.plans.loading import SALES_KEYS_SQL
from marquee.sources.csv_files import csv_export

EVENT_TRIPLE = ["event_key", "date_key", "legacy_event_id"]


def rekey_events(facts: DataFrame) -> DataFrame:
    """One row per distinct event triple, numbered 1..N in date order."""
    triples = facts.select(*EVENT_TRIPLE).distinct().withColumn("_d", attendance_date("date_key"))
    order = [
        F.col("_d").isNull().asc(),
        F.col("_d").asc(),
        F.col("event_key").asc_nulls_first(),
        F.col("date_key").asc_nulls_first(),
        F.col("legacy_event_id").asc_nulls_first(),
    ]
    return number_by_ranges(triples, order, "event_id").select(
        "event_id",
        F.col("event_key").alias("event_name"),
        F.col("date_key").alias("date_attending"),
        "legacy_event_id",
    )


def _triple_join(facts: DataFrame, events: DataFrame) -> DataFrame:
    e = events.select(
        F.col("event_id").alias("new_event_id"),
        F.col("event_name").alias("_en"),
        F.col("date_attending").alias("_da"),
        F.col("legacy_event_id").alias("_le"),
    )
    cond = (
        F.col("event_key").eqNullSafe(F.col("_en"))
        & F.col("date_key").eqNullSafe(F.col("_da"))
        & F.col("legacy_event_id").eqNullSafe(F.col("_le"))
    )
    return facts.join(e, cond, "left")


def rekey_lines(facts: DataFrame, events: DataFrame) -> DataFrame:
    """Each line's event number in the new numbering, beside its legacy event ID."""
    return _triple_join(facts.select("line_no", *EVENT_TRIPLE), events).select(
        "line_no", F.col("new_event_id").alias("event_id"), "legacy_event_id"
    )


def repair_show_ids(show_list: DataFrame, events: DataFrame) -> DataFrame:
    """Each show row with the event number its date matches, or a status saying why not."""
    by_date = events.groupBy(F.col("date_attending").alias("_date")).agg(
        F.count(F.lit(1)).alias("_events"), F.min("event_id").alias("_event_id")
    )
    joined = show_list.join(by_date, F.rtrim("show_date") == F.col("_date"), "left")
    status = (
        F.when(F.col("_events") == 1, F.lit("repaired"))
        .when(F.col("_events") > 1, F.lit("ambiguous"))
        .otherwise(F.lit("unmatched"))
    )
    return joined.select(
        F.col("id").alias("old_id"),
        "parent_name",
        "show_date",
        "child_name",
        F.when(F.col("_events") == 1, F.col("_event_id")).alias("event_id"),
        status.alias("status"),
    )


def _campaigns_by_name(crm_campaigns: DataFrame, productions: bool, alias: str) -> DataFrame:
    level = F.col("parent_id").isNull() if productions else F.col("parent_id").isNotNull()
    return (
        crm_campaigns.filter(level)
        .groupBy(match_key("name").alias(f"_{alias}_name"))
        .agg(F.min("campaign_id").alias(alias))
    )


def resolve_campaign_ids(show_list: DataFrame, crm_campaigns: DataFrame) -> DataFrame:
    """Each show row with its production and performance campaign IDs, by name."""
    return _with_campaign_ids(show_list, crm_campaigns).select(
        "parent_name", "show_date", "child_name", "parent_campaign_id", "child_campaign_id"
    )


def _with_campaign_ids(shows: DataFrame, crm_campaigns: DataFrame) -> DataFrame:
    parents = _campaigns_by_name(crm_campaigns, True, "parent_campaign_id")
    children = _campaigns_by_name(crm_campaigns, False, "child_campaign_id")
    return (
        shows.join(parents, match_key("parent_name") == F.col("_parent_campaign_id_name"), "left")
        .join(children, match_key("child_name") == F.col("_child_campaign_id_name"), "left")
        .drop("_parent_campaign_id_name", "_child_campaign_id_name")
    )


def show_campaigns(show_list: DataFrame, events: DataFrame, crm_campaigns: DataFrame) -> DataFrame:
    """The campaigns table: each show row with its repaired event and both CRM campaign IDs."""
    return _with_campaign_ids(repair_show_ids(show_list, events), crm_campaigns)


def stamp_sales(
    facts: DataFrame, events: DataFrame, shows: DataFrame, keep: list[str] | None = None
) -> DataFrame:
    """Each line's new event number, legacy event ID and performance campaign ID (plus ``keep``).

    Events and shows grow with the number of performances, not with the
    sales, so both joins are broadcast by Spark's size check and the lines
    are never shuffled here.
    """
    campaign_of_event = (
        shows.filter(F.col("event_id").isNotNull())
        .groupBy(F.col("event_id").alias("_event"))
        .agg(F.min("child_campaign_id").alias("campaign_id"))
    )
    extra = [c for c in (keep or []) if c not in ("line_no", *EVENT_TRIPLE)]
    return (
        _triple_join(facts.select("line_no", *EVENT_TRIPLE, *extra), events)
        .join(campaign_of_event, F.col("new_event_id") == F.col("_event"), "left")
        .select(F.col("line_no"), F.col("new_event_id").alias("event_id"), "legacy_event_id", "campaign_id",
                *extra)
    )


def fix_campaign_dates(crm_campaigns: DataFrame, show_list: DataFrame) -> DataFrame:
    """CRM campaigns whose name is a performance in the show list take its show date.

    A name whose show rows disagree on the date, a missing one included, fails
    the job rather than choosing one.
    """
    dates = show_list.groupBy(match_key("child_name").alias("_name")).agg(
        F.min("show_date").alias("_lo"),
        F.max("show_date").alias("_hi"),
        F.max(F.col("show_date").isNull()).alias("_undated"),
    )
    joined = crm_campaigns.join(dates, match_key("name") == F.col("_name"), "left")
    matched = F.col("_name").isNotNull()
    conflict = matched & ((F.col("_lo") != F.col("_hi")) | (F.col("_undated") & F.col("_lo").isNotNull()))
    fixed = F.when(
        conflict,
        F.raise_error(F.concat(F.lit("show dates disagree for campaign "), F.col("name"))).cast("string"),
    ).when(matched, F.col("_lo"))
    return joined.select(
        "campaign_id",
        "parent_id",
        "name",
        F.when(matched, fixed).otherwise(F.col("start_date")).alias("start_date"),
        F.when(matched, fixed).otherwise(F.col("end_date")).alias("end_date"),
    )


def child_campaign_rows(show_list: DataFrame, crm_campaigns: DataFrame) -> DataFrame:
    """Each show row with its production's CRM record (NULLs when no production matches)."""
    p = crm_campaigns.filter(F.col("parent_id").isNull()).select(
        match_key("name").alias("_pname"),
        F.col("campaign_id").alias("parent_campaign_id"),
        F.col("name").alias("parent_campaign_name"),
        F.col("start_date").alias("parent_start_date"),
        F.col("end_date").alias("parent_end_date"),
        F.col("venue").alias("parent_venue"),
    )
    return show_list.join(p, match_key("parent_name") == F.col("_pname"), "left").drop("_pname")


def export_child_campaigns(rows: DataFrame, path: str) -> None:
    """Write the performances to create as a headerless CSV folder."""
    csv_export(rows, path, header=False)


def campaign_members(line_links: DataFrame) -> DataFrame:
    """Distinct (campaign_id, contact_id) over lines where both are known.

    ``line_links`` carries each line's campaign and contact together, so
    this is a filter and a distinct with map-side partial aggregation.
    """
    return (
        line_links.filter(F.col("campaign_id").isNotNull() & F.col("contact_id").isNotNull())
        .select("campaign_id", "contact_id")
        .distinct()
    )


def event_join_cardinality(facts: DataFrame, events: DataFrame) -> DataFrame:
    """Lines in, rows out, unmatched and multiplied lines of the line-to-event join.

    Matches per line are counted from per-triple counts on both sides, so the
    check never builds a multiplied join.
    """
    lines = facts.groupBy(*EVENT_TRIPLE).agg(F.count(F.lit(1)).alias("_lines"))
    ev = events.groupBy(
        F.col("event_name").alias("_en"), F.col("date_attending").alias("_da"),
        F.col("legacy_event_id").alias("_le"),
    ).agg(F.count(F.lit(1)).alias("_m"))
    cond = (
        F.col("event_key").eqNullSafe(F.col("_en"))
        & F.col("date_key").eqNullSafe(F.col("_da"))
        & F.col("legacy_event_id").eqNullSafe(F.col("_le"))
    )
    m = F.coalesce(F.col("_m"), F.lit(0))
    return lines.join(ev, cond, "left").agg(
        F.sum("_lines").cast("bigint").alias("sales_lines"),
        F.sum(F.col("_lines") * m).cast("bigint").alias("joined_rows"),
        F.coalesce(F.sum(F.when(m == 0, F.col("_lines"))), F.lit(0)).cast("bigint").alias("unmatched_lines"),
        F.coalesce(F.sum(F.when(m > 1, F.col("_lines"))), F.lit(0)).cast("bigint").alias("multiplied_lines"),
    )


def show_join_key_comparison(show_list: DataFrame, events: DataFrame) -> DataFrame:
    """How the show list joins to events on its ID and on its date."""
    by_id = events.groupBy(F.col("event_id").alias("_k")).agg(F.count(F.lit(1)).alias("_m"))
    by_date = events.groupBy(F.col("date_attending").alias("_k")).agg(F.count(F.lit(1)).alias("_m"))

    def summary(name: str, key, table: DataFrame) -> DataFrame:
        m = F.coalesce(F.col("_m"), F.lit(0))
        return (
            show_list.select(key.alias("_s"))
            .join(table, F.col("_s") == F.col("_k"), "left")
            .agg(
                F.count(F.lit(1)).alias("show_rows"),
                F.count(F.when(m > 0, 1)).alias("matched_rows"),
                F.sum(m).cast("bigint").alias("pairs"),
                F.count(F.when(m > 1, 1)).alias("multi_matched"),
            )
            .select(F.lit(name).alias("candidate"), "*")
        )

    return summary("id", F.col("id"), by_id).unionByName(summary("date", F.rtrim("show_date"), by_date))


def campaign_hierarchy_check(show_list: DataFrame, crm_campaigns: DataFrame) -> DataFrame:
    """Findings: unresolved names, orphan performances and names held by several campaigns."""
    productions = crm_campaigns.filter(F.col("parent_id").isNull())
    performances = crm_campaigns.filter(F.col("parent_id").isNotNull())

    def unresolved(check: str, col: str, level: DataFrame) -> DataFrame:
        names = level.select(match_key("name").alias("_n")).distinct()
        return (
            show_list.filter(F.col(col).isNotNull())
            .groupBy(match_key(col).alias("subject"))
            .agg(F.count(F.lit(1)).alias("n"))
            .join(names, F.col("subject") == F.col("_n"), "left_anti")
            .select(F.lit(check).alias("check"), "subject", "n")
        )

    orphans = (
        performances.join(
            productions.select(F.col("campaign_id").alias("_pid")),
            F.col("parent_id") == F.col("_pid"),
            "left_anti",
        )
        .select(F.lit("orphan_performance").alias("check"), F.col("campaign_id").alias("subject"),
                F.lit(1).cast("bigint").alias("n"))
    )
    reused = (
        crm_campaigns.groupBy(match_key("name").alias("subject"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
        .select(F.lit("name_reused").alias("check"), "subject", "n")
    )
    return (
        unresolved("parent_unresolved", "parent_name", productions)
        .unionByName(unresolved("child_unresolved", "child_name", performances))
        .unionByName(orphans)
        .unionByName(reused)
    )


# Oracle SQL (DuckDB dialect) over the input tables registered as views.
_EVENTS_CTE = f"""s AS ({SALES_KEYS_SQL}),
ev AS (SELECT row_number() OVER (ORDER BY d IS NULL, d, event_key NULLS FIRST, date_key NULLS FIRST,
                                  legacy_event_id NULLS FIRST) AS event_id,
              event_key AS event_name, date_key AS date_attending, legacy_event_id
       FROM (SELECT DISTINCT event_key, date_key, legacy_event_id,
                    CASE WHEN regexp_full_match(date_key, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                         THEN try_strptime(date_key, '%m/%d/%Y')::DATE
                         WHEN regexp_full_match(date_key, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                         THEN try_cast(date_key AS DATE) END AS d
             FROM s))"""

REKEY_EVENTS_SQL = f"WITH {_EVENTS_CTE} SELECT * FROM ev"

_REPAIR_CTE = """rep AS (
  SELECT sl.id AS old_id, sl.parent_name, sl.show_date, sl.child_name,
         CASE WHEN (SELECT count(*) FROM ev WHERE ev.date_attending = rtrim(sl.show_date)) = 1
              THEN (SELECT min(event_id) FROM ev WHERE ev.date_attending = rtrim(sl.show_date)) END AS event_id,
         CASE (SELECT count(*) FROM ev WHERE ev.date_attending = rtrim(sl.show_date))
              WHEN 0 THEN 'unmatched' WHEN 1 THEN 'repaired' ELSE 'ambiguous' END AS status
  FROM show_list sl)"""

REPAIR_SHOW_IDS_SQL = f"WITH {_EVENTS_CTE}, {_REPAIR_CTE} SELECT * FROM rep"

_RESOLVE = """
  (SELECT min(c.campaign_id) FROM crm_campaigns c
    WHERE c.parent_id IS NULL AND lower(rtrim(c.name)) = lower(rtrim({t}.parent_name))) AS parent_campaign_id,
  (SELECT min(c.campaign_id) FROM crm_campaigns c
    WHERE c.parent_id IS NOT NULL AND lower(rtrim(c.name)) = lower(rtrim({t}.child_name))) AS child_campaign_id
"""

RESOLVE_CAMPAIGN_IDS_SQL = f"""
SELECT sl.parent_name, sl.show_date, sl.child_name, {_RESOLVE.format(t='sl')} FROM show_list sl
"""

BUILD_CAMPAIGNS_SQL = f"""
WITH {_EVENTS_CTE}, {_REPAIR_CTE},
shows AS (SELECT rep.*, {_RESOLVE.format(t='rep')} FROM rep),
camp AS (SELECT event_id, min(child_campaign_id) AS campaign_id FROM shows
         WHERE event_id IS NOT NULL GROUP BY ALL)
SELECT s.line_no, ev.event_id, s.legacy_event_id, camp.campaign_id
FROM s LEFT JOIN ev ON s.event_key IS NOT DISTINCT FROM ev.event_name
                   AND s.date_key IS NOT DISTINCT FROM ev.date_attending
                   AND s.legacy_event_id IS NOT DISTINCT FROM ev.legacy_event_id
LEFT JOIN camp ON camp.event_id = ev.event_id
"""

FIX_CAMPAIGN_DATES_SQL = """
WITH d AS (SELECT lower(rtrim(child_name)) AS n, min(show_date) AS lo FROM show_list GROUP BY ALL)
SELECT c.campaign_id, c.parent_id, c.name,
       CASE WHEN d.n IS NOT NULL THEN d.lo ELSE c.start_date END AS start_date,
       CASE WHEN d.n IS NOT NULL THEN d.lo ELSE c.end_date END AS end_date
FROM crm_campaigns c LEFT JOIN d ON d.n = lower(rtrim(c.name))
"""

CHILD_CAMPAIGN_UPLOAD_SQL = """
SELECT sl.id, sl.parent_name, sl.show_date, sl.child_name, p.campaign_id AS parent_campaign_id,
       p.name AS parent_campaign_name, p.start_date AS parent_start_date, p.end_date AS parent_end_date,
       p.venue AS parent_venue
FROM show_list sl LEFT JOIN (SELECT * FROM crm_campaigns WHERE parent_id IS NULL) p
  ON lower(rtrim(p.name)) = lower(rtrim(sl.parent_name))
"""

EVENT_JOIN_CARDINALITY_SQL = f"""
WITH {_EVENTS_CTE},
m AS (SELECT s.line_no, count(ev.event_id) AS n FROM s LEFT JOIN ev
        ON s.event_key IS NOT DISTINCT FROM ev.event_name
       AND s.date_key IS NOT DISTINCT FROM ev.date_attending
       AND s.legacy_event_id IS NOT DISTINCT FROM ev.legacy_event_id GROUP BY s.line_no)
SELECT count(*) AS sales_lines, sum(n)::BIGINT AS joined_rows,
       count(*) FILTER (WHERE n = 0) AS unmatched_lines, count(*) FILTER (WHERE n > 1) AS multiplied_lines
FROM m
"""

SHOW_JOIN_KEY_COMPARISON_SQL = f"""
WITH {_EVENTS_CTE},
by_id AS (SELECT sl.id, (SELECT count(*) FROM ev WHERE ev.event_id = sl.id) AS m FROM show_list sl),
by_date AS (SELECT (SELECT count(*) FROM ev WHERE ev.date_attending = rtrim(sl.show_date)) AS m
            FROM show_list sl)
SELECT 'id' AS candidate, count(*) AS show_rows, count(*) FILTER (WHERE m > 0) AS matched_rows,
       sum(m)::BIGINT AS pairs, count(*) FILTER (WHERE m > 1) AS multi_matched FROM by_id
UNION ALL
SELECT 'date', count(*), count(*) FILTER (WHERE m > 0), sum(m)::BIGINT, count(*) FILTER (WHERE m > 1)
FROM by_date
"""

CAMPAIGN_HIERARCHY_CHECK_SQL = """
SELECT 'parent_unresolved' AS "check", lower(rtrim(parent_name)) AS subject, count(*) AS n
FROM show_list WHERE parent_name IS NOT NULL AND lower(rtrim(parent_name)) NOT IN
  (SELECT lower(rtrim(name)) FROM crm_campaigns WHERE parent_id IS NULL) GROUP BY 2
UNION ALL
SELECT 'child_unresolved', lower(rtrim(child_name)), count(*)
FROM show_list WHERE child_name IS NOT NULL AND lower(rtrim(child_name)) NOT IN
  (SELECT lower(rtrim(name)) FROM crm_campaigns WHERE parent_id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'orphan_performance', campaign_id, 1 FROM crm_campaigns
WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT campaign_id FROM crm_campaigns WHERE parent_id IS NULL)
UNION ALL
SELECT 'name_reused', lower(rtrim(name)), count(*) FROM crm_campaigns GROUP BY 2 HAVING count(*) >= 2
"""
