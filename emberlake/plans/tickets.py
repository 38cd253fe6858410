"""Repair ticket jobs: cleaning, repair chains, per-device history features, splits,
encoders, profiles and lookups.

Tickets are ordered per device by (created_date, ticket_id, exported_at). The
placeholder device holds a large share of all tickets, so every per-device ordered
computation runs through the bucketed running aggregates of
:mod:`emberlake.operators.running` (one-day buckets of ``created_date``) rather than a
single window per device.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlake.functions.dates import MISSING_LABEL, epoch_micros, hours_between
from emberlake.functions.hashing import hash_fold, unit_hash
from emberlake.functions.json import action_texts, json_items
from emberlake.operators import encoding, profiling, sequences
from emberlake.operators.dimdate import dim_date, resolve_date_key, with_special_rows
from emberlake.operators.running import TIES, RunningAgg, day_bucket, running_aggregates
from emberlake.session import materialize, new_work_dir
from emberlake.sources.tables import read_table

ENTITY = "resource_id"
TICKET_COLUMNS = [
    "ticket_id", "resource_id", "fault_code", "created_date", "work_end_date", "first_timestamp",
    "minutes_in_production", "hours_in_production", "repair_actions", "cluster", "sku_id",
    "user_updated_by", "ticket_agility", "top_fc_hops", "censored", "kicked_flag",
    "sp6_root_caused", "in_fleet", "exported_at",
]
# Tickets of a device are ordered by creation, ticket number and export time; the other
# columns (NULL first) break the remaining ties so that the order is total.
ORDER = ["created_date", "ticket_id", "exported_at"] + [
    c for c in TICKET_COLUMNS if c not in ("created_date", "ticket_id", "exported_at")
]
# The same order in few columns, for tickets numbered by ``order_ties``.
SHORT_ORDER = [*ORDER[:3], "tie"]
_ORDER_SQL = "created_date, ticket_id, exported_at, " + ", ".join(f"{c} NULLS FIRST" for c in ORDER[3:])
_ORDER_DESC_SQL = "created_date DESC, ticket_id DESC, exported_at DESC, " + ", ".join(
    f"{c} DESC NULLS LAST" for c in ORDER[3:]
)
SEED = 42


def _bucket(days: float = 1.0):
    return day_bucket(F.col("created_date"), days)


def tickets(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "repair_tickets", columns)


def order_ties(distinct: DataFrame) -> DataFrame:
    """Add ``tie``: a ticket's place among those equal in creation, number and export time.

    Passes over a device's history then carry ``SHORT_ORDER`` instead of every column."""
    tied = Window.partitionBy(*ORDER[:3]).orderBy(*ORDER[3:])
    return distinct.withColumn("tie", F.row_number().over(tied))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Tickets with exact copies counted once and their ties numbered, in one shuffle."""
    return order_ties(rows.repartition(*ORDER[:3]).dropDuplicates())


def distinct_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Tickets with exact re-exported copies counted once, written once to the shared
    work folder so that the several passes of a job read the de-duplicated table
    instead of repeating the de-duplication shuffle."""
    return materialize(distinct_rows(tickets(spark, root)), "distinct_tickets")


# --------------------------------------------------------------------------- cleaning

def clean_history(df: DataFrame) -> DataFrame:
    """Replacement repairs with multi-ticket duplicates of one outcome dropped.

    Among rows equal in (resource, fault, minutes, actions), NULL equal to NULL, the
    first by (created_date, ticket_id, exported_at) is kept. The smallest of all rows in
    that order lets every executor pre-reduce its rows before the shuffle.
    """
    kept = df.where(F.col("repair_actions").isNotNull() & F.col("repair_actions").contains("Replace"))
    dedupe_keys = ["resource_id", "fault_code", "minutes_in_production", "repair_actions"]
    first = kept.groupBy(*dedupe_keys).agg(
        F.min(F.struct(*ORDER, *[c for c in df.columns if c not in ORDER])).alias("r")
    )
    return first.select(*[f"r.{c}" for c in df.columns])


def repair_history_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_history(tickets(spark, root)).select(*TICKET_COLUMNS)


REPAIR_HISTORY_CLEAN_SQL = f"""
WITH f AS (SELECT * FROM repair_tickets
           WHERE repair_actions IS NOT NULL AND contains(repair_actions, 'Replace')),
r AS (SELECT *, row_number() OVER (PARTITION BY resource_id, fault_code, minutes_in_production,
             repair_actions ORDER BY {_ORDER_SQL}) AS rn FROM f)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""

# --------------------------------------------------------------------------- sessions

def repair_chains(clean: DataFrame) -> DataFrame:
    used = order_ties(clean).select(ENTITY, *SHORT_ORDER, "fault_code", "minutes_in_production", "repair_actions", "user_updated_by",
                                    "sku_id")
    return sequences.sessionize(materialize(used, "clean_history"), ENTITY, SHORT_ORDER, "created_date", _bucket(),
                                gap_hours=24.0)


def repair_sessions(spark: SparkSession, root: str) -> DataFrame:
    chained = repair_chains(clean_history(tickets(spark, root)))
    return chained.select("ticket_id", "resource_id", "created_date", "session_id", "sequence_flag")


_SESSION_CTES = f"""
c AS ({REPAIR_HISTORY_CLEAN_SQL}),
o AS (SELECT *, lag(created_date) OVER w AS prev_c, lead(created_date) OVER w AS next_c
      FROM c WINDOW w AS (PARTITION BY resource_id ORDER BY {_ORDER_SQL})),
s AS (SELECT *, CASE WHEN prev_c IS NULL OR epoch_us(created_date) - epoch_us(prev_c) > 86400000000
                     THEN 1 ELSE 0 END AS st FROM o),
sess AS (SELECT *, CAST(sum(st) OVER (PARTITION BY resource_id ORDER BY {_ORDER_SQL} ROWS UNBOUNDED PRECEDING) AS INTEGER) AS session_id FROM s)
"""

REPAIR_SESSIONS_SQL = f"""
WITH {_SESSION_CTES}
SELECT ticket_id, resource_id, created_date, session_id,
  CAST(CASE WHEN (prev_c IS NOT NULL AND epoch_us(created_date) - epoch_us(prev_c) <= 86400000000)
              OR (next_c IS NOT NULL AND epoch_us(next_c) - epoch_us(created_date) <= 86400000000)
       THEN 1 ELSE 0 END AS INTEGER) AS sequence_flag
FROM sess
"""


def collapse_chains(chained: DataFrame) -> DataFrame:
    """Each chain's last row, with every row's action items concatenated in time order.

    The last row is flagged by the chaining pass, so it is a filter, not an aggregate.
    Items are gathered in two levels, first per (device, chain, hour) and then per
    chain, so a long chain of a busy device is assembled from per-hour pieces rather
    than from all its rows in one sort; the result joins the last rows on (device,
    chain).
    """
    chained = materialize(chained, "repair_chains")
    order = F.struct(*SHORT_ORDER)
    # Each row's items as the inside of a compact JSON array ('' when it has none).
    items = F.to_json(json_items(F.col("repair_actions")))
    inner = F.coalesce(F.substring(items, F.lit(2), F.length(items) - 2), F.lit(""))
    pieces = chained.select(ENTITY, "session_id", _bucket(1 / 24).alias("__hour"), order.alias("o"), inner.alias("i"))

    def joined(parts: str):
        texts = F.transform(F.array_sort(F.col(parts)), lambda p: p["i"])
        return F.array_join(F.filter(texts, lambda t: t != F.lit("")), ",")

    per_hour = pieces.groupBy(ENTITY, "session_id", "__hour").agg(
        F.collect_list(F.struct("o", "i")).alias("__parts")
    ).withColumn("__inner", joined("__parts"))
    per_chain = per_hour.groupBy(ENTITY, "session_id").agg(
        F.collect_list(F.struct(F.col("__hour").alias("d"), F.col("__inner").alias("i"))).alias("__parts")
    ).select(ENTITY, "session_id", F.concat(F.lit("["), joined("__parts"), F.lit("]")).alias("__actions"))
    last = chained.where(F.col("session_last") == 1)
    return last.join(per_chain, [ENTITY, "session_id"]).select(
        ENTITY,
        "session_id",
        "ticket_id",
        "created_date",
        "fault_code",
        F.coalesce(F.col("minutes_in_production"), F.lit(0.0)).alias("minutes_in_production"),
        F.col("__actions").alias("repair_actions"),
        "user_updated_by",
        "sku_id",
    )


def repair_session_collapse(spark: SparkSession, root: str) -> DataFrame:
    return collapse_chains(repair_chains(clean_history(tickets(spark, root))))


REPAIR_SESSION_COLLAPSE_SQL = f"""
WITH {_SESSION_CTES},
last AS (SELECT *, row_number() OVER (PARTITION BY resource_id, session_id
                   ORDER BY {_ORDER_DESC_SQL}) AS rn FROM sess),
items AS (SELECT resource_id, session_id,
            to_json(flatten(list(coalesce(json_extract(repair_actions, '$[*]'), []::JSON[])
                ORDER BY {_ORDER_SQL}))) AS acts
          FROM sess GROUP BY resource_id, session_id)
SELECT l.resource_id, l.session_id, l.ticket_id, l.created_date, l.fault_code,
       coalesce(l.minutes_in_production, 0.0) AS minutes_in_production, i.acts AS repair_actions,
       l.user_updated_by, l.sku_id
FROM last l JOIN items i ON l.resource_id = i.resource_id AND l.session_id = i.session_id
WHERE l.rn = 1
"""

# --------------------------------------------------------------------------- history features

def sequence_features(distinct: DataFrame) -> DataFrame:
    feats = sequences.step_features(distinct, ENTITY, SHORT_ORDER, _bucket(), "created_date", "work_end_date",
                                    "minutes_in_production")
    feats = sequences.running_frequency(materialize(feats, "step_features"), [ENTITY, "fault_code"], SHORT_ORDER, _bucket(),
                                        "fault_count")
    return feats.withColumnRenamed("expanding_mean", "expanding_mean_minutes")


def repair_sequence_features(spark: SparkSession, root: str) -> DataFrame:
    return sequence_features(distinct_tickets(spark, root)).select(
        "ticket_id", "resource_id", "created_date", "step_number", "hours_since_previous",
        "expanding_mean_minutes", "fault_count",
    )


REPAIR_SEQUENCE_FEATURES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM repair_tickets)
SELECT ticket_id, resource_id, created_date,
  CAST(row_number() OVER w1 AS INTEGER) AS step_number,
  CASE WHEN lag(ticket_id) OVER w1 IS NULL THEN 0.0
       ELSE (epoch_us(created_date) - epoch_us(lag(work_end_date) OVER w1)) / 3600000000.0
  END AS hours_since_previous,
  sum(minutes_in_production) OVER w2 / nullif(count(minutes_in_production) OVER w2, 0)
    AS expanding_mean_minutes,
  CAST(row_number() OVER w3 AS INTEGER) AS fault_count
FROM d
WINDOW w1 AS (PARTITION BY resource_id ORDER BY {_ORDER_SQL}),
       w2 AS (PARTITION BY resource_id ORDER BY {_ORDER_SQL}
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       w3 AS (PARTITION BY resource_id, fault_code ORDER BY {_ORDER_SQL})
"""


def repair_carry_features(spark: SparkSession, root: str) -> DataFrame:
    rows = distinct_tickets(spark, root).select(ENTITY, *SHORT_ORDER, "fault_code", "ticket_agility")
    carried = sequences.carried_features(rows, ENTITY, SHORT_ORDER, _bucket(), "fault_code", "ticket_agility")
    return carried.select(
        "ticket_id", "resource_id", "created_date",
        F.col("previous_mode").alias("previous_mode_fault"),
        F.col("changed").alias("fault_changed"),
        F.col("filled").alias("agility_filled"),
    )


REPAIR_CARRY_FEATURES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM repair_tickets),
o AS (SELECT *, row_number() OVER (PARTITION BY resource_id ORDER BY {_ORDER_SQL}) AS pos FROM d),
cnt AS (SELECT a.resource_id, a.pos, b.fault_code, count(*) AS n, max(b.pos) AS last_pos
        FROM o a JOIN o b ON a.resource_id = b.resource_id AND b.pos < a.pos
                          AND b.fault_code IS NOT NULL
        GROUP BY a.resource_id, a.pos, b.fault_code),
best AS (SELECT resource_id, pos, arg_max(fault_code, n * 100000000 + last_pos) AS mode
         FROM cnt GROUP BY resource_id, pos)
SELECT o.ticket_id, o.resource_id, o.created_date, best.mode AS previous_mode_fault,
  CAST(CASE WHEN o.pos = 1 THEN 0
            WHEN o.fault_code IS DISTINCT FROM lag(o.fault_code) OVER w THEN 1 ELSE 0 END AS INTEGER)
    AS fault_changed,
  coalesce(o.ticket_agility, last_value(o.ticket_agility IGNORE NULLS) OVER (w ROWS BETWEEN
           UNBOUNDED PRECEDING AND 1 PRECEDING)) AS agility_filled
FROM o LEFT JOIN best ON o.resource_id = best.resource_id AND o.pos = best.pos
WINDOW w AS (PARTITION BY o.resource_id ORDER BY o.pos)
"""


def running_minutes(df: DataFrame, salt_days: float = 1.0) -> DataFrame:
    """Running sum of minutes per device over rows created at or before each row.

    Rows with equal ``created_date`` share the value (a RANGE frame). The sum is
    taken inside ``salt_days``-wide buckets and offset by earlier buckets' totals, so
    the result does not depend on ``salt_days`` or on partitioning.
    """
    return running_aggregates(
        df, [ENTITY], [F.col("created_date")], _bucket(salt_days),
        [RunningAgg("running_minutes", "sum", F.col("minutes_in_production"), TIES)],
    )


def salted_running_minutes(spark: SparkSession, root: str, salt_size: float = 1.0) -> DataFrame:
    df = tickets(spark, root, ["ticket_id", "resource_id", "created_date", "minutes_in_production"])
    return running_minutes(df, salt_size).select("ticket_id", "resource_id", "created_date", "running_minutes")


SALTED_RUNNING_MINUTES_SQL = """
SELECT ticket_id, resource_id, created_date,
  sum(minutes_in_production) OVER (PARTITION BY resource_id ORDER BY created_date
      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_minutes
FROM repair_tickets
"""

# --------------------------------------------------------------------------- technicians

def fault_entropy(df: DataFrame, actor: str, category: str) -> DataFrame:
    """Shannon entropy (nats) of each actor's categories, from two partial aggregates."""
    pairs = df.groupBy(actor, category).agg(F.count(F.lit(1)).alias("__n"))
    return pairs.groupBy(actor).agg(
        F.sum("__n").alias("tickets"),
        F.sum(F.col("__n") * F.log(F.col("__n"))).alias("__nlogn"),
    ).withColumn("entropy", F.log(F.col("tickets")) - F.col("__nlogn") / F.col("tickets")).drop("__nlogn")


def technician_fault_entropy(spark: SparkSession, root: str) -> DataFrame:
    d = distinct_tickets(spark, root).where(F.col("user_updated_by").isNotNull() & F.col("fault_code").isNotNull())
    return fault_entropy(d, "user_updated_by", "fault_code").select(
        "user_updated_by", F.col("tickets").cast("bigint"), "entropy"
    )


TECHNICIAN_FAULT_ENTROPY_SQL = """
WITH d AS (SELECT DISTINCT * FROM repair_tickets
           WHERE user_updated_by IS NOT NULL AND fault_code IS NOT NULL),
c AS (SELECT user_updated_by, fault_code, count(*) AS n FROM d GROUP BY 1, 2),
t AS (SELECT user_updated_by, sum(n) AS tot FROM c GROUP BY 1)
SELECT c.user_updated_by, CAST(t.tot AS BIGINT) AS tickets, -sum((n / tot) * ln(n / tot)) AS entropy
FROM c JOIN t ON c.user_updated_by = t.user_updated_by GROUP BY c.user_updated_by, t.tot
"""


def distinct_actions(d: DataFrame) -> DataFrame:
    """Number of different repair actions per technician, but for those without any."""
    return (
        d.select("user_updated_by", F.explode(action_texts(F.col("repair_actions"))).alias("a"))
        .where(F.col("a").isNotNull() & (F.col("a") != "sentinel value"))
        .groupBy("user_updated_by", "a").agg(F.lit(1).alias("__one"))
        .groupBy("user_updated_by").agg(F.count(F.lit(1)).alias("distinct_actions"))
    )


def technician_profile(spark: SparkSession, root: str) -> DataFrame:
    d = distinct_tickets(spark, root).where(F.col("user_updated_by").isNotNull())
    hours = (epoch_micros(F.col("work_end_date")) - epoch_micros(F.col("created_date"))) / 3_600_000_000.0
    base = d.groupBy("user_updated_by").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.avg(hours).alias("mean_work_hours"),
        F.avg("minutes_in_production").alias("mean_minutes"),
    )
    ent = fault_entropy(d.where(F.col("fault_code").isNotNull()), "user_updated_by", "fault_code").select(
        "user_updated_by", "entropy"
    )
    return (
        base.join(ent, "user_updated_by", "left")
        .join(distinct_actions(d), "user_updated_by", "left")
        .select(
            "user_updated_by", F.col("tickets").cast("bigint"), "mean_work_hours", "mean_minutes", "entropy",
            F.coalesce(F.col("distinct_actions"), F.lit(0)).cast("bigint").alias("distinct_actions"),
        )
    )


TECHNICIAN_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM repair_tickets WHERE user_updated_by IS NOT NULL),
base AS (SELECT user_updated_by, count(*) AS tickets,
           avg((epoch_us(work_end_date) - epoch_us(created_date)) / 3600000000.0) AS mean_work_hours,
           avg(minutes_in_production) AS mean_minutes FROM d GROUP BY 1),
c AS (SELECT user_updated_by, fault_code, count(*) AS n FROM d WHERE fault_code IS NOT NULL GROUP BY 1, 2),
t AS (SELECT user_updated_by, sum(n) AS tot FROM c GROUP BY 1),
ent AS (SELECT c.user_updated_by, -sum((n / tot) * ln(n / tot)) AS entropy
        FROM c JOIN t ON c.user_updated_by = t.user_updated_by GROUP BY c.user_updated_by),
items AS (SELECT user_updated_by, unnest(json_extract(repair_actions, '$[*]')) AS item FROM d),
acts AS (SELECT user_updated_by,
           lower(trim(CASE WHEN json_type(item) = 'OBJECT' THEN item ->> 'action'
                           WHEN json_type(item) = 'VARCHAR' THEN item ->> '$' END)) AS a
         FROM items),
da AS (SELECT user_updated_by, count(DISTINCT a) AS distinct_actions FROM acts
       WHERE a IS NOT NULL AND a <> 'sentinel value' GROUP BY 1)
SELECT b.user_updated_by, CAST(b.tickets AS BIGINT) AS tickets, b.mean_work_hours, b.mean_minutes,
       e.entropy, CAST(coalesce(da.distinct_actions, 0) AS BIGINT) AS distinct_actions
FROM base b LEFT JOIN ent e ON b.user_updated_by = e.user_updated_by
            LEFT JOIN da ON b.user_updated_by = da.user_updated_by
"""

# --------------------------------------------------------------------------- sequences

def positioned_tickets(spark: SparkSession, root: str) -> DataFrame:
    return sequences.positions_and_sizes(distinct_tickets(spark, root), ENTITY, SHORT_ORDER, _bucket())


def ticket_window_slices(spark: SparkSession, root: str, size: int = 2) -> DataFrame:
    sl = sequences.window_slices(positioned_tickets(spark, root), ENTITY, size)
    return sl.select("slice_id", "position", "resource_id", "ticket_id")


_POSITION_CTE = f"""
d AS (SELECT DISTINCT * FROM repair_tickets),
o AS (SELECT resource_id, ticket_id, kicked_flag,
        row_number() OVER (PARTITION BY resource_id ORDER BY {_ORDER_SQL}) AS pos,
        count(*) OVER (PARTITION BY resource_id) AS n,
        sum(kicked_flag) OVER (PARTITION BY resource_id) AS k
      FROM d)
"""

TICKET_WINDOW_SLICES_SQL = f"""
WITH {_POSITION_CTE}
SELECT a.resource_id || '_' || CAST(a.pos AS VARCHAR) AS slice_id,
       CAST(b.pos - a.pos + 1 AS INTEGER) AS position, a.resource_id, b.ticket_id
FROM o a JOIN o b ON a.resource_id = b.resource_id AND b.pos BETWEEN a.pos AND a.pos + 1
WHERE a.n > 2 AND a.pos <= a.n - 1
"""


def ticket_sequence_augment(spark: SparkSession, root: str) -> DataFrame:
    pos = positioned_tickets(spark, root)
    full = pos.select(
        F.lit("full").alias("sequence_type"), F.col(ENTITY).alias("sequence_id"), F.col("step"), "ticket_id", "kicked_flag"
    )
    sliced = sequences.window_slices(pos, ENTITY, 2).select(
        F.lit("slice").alias("sequence_type"), F.col("slice_id").alias("sequence_id"), F.col("position").alias("step"),
        "ticket_id", "kicked_flag",
    )
    label_sums = pos.groupBy(ENTITY).agg(F.sum("kicked_flag").alias("__k"))
    rev = pos.join(label_sums, ENTITY).where((F.col("n") >= 2) & (F.col("__k") != 0)).select(
        F.lit("reversed").alias("sequence_type"),
        F.concat(F.col(ENTITY), F.lit("_rev")).alias("sequence_id"),
        (F.col("n") - F.col("step") + 1).cast("int").alias("step"),
        "ticket_id", "kicked_flag",
    )
    return full.unionByName(sliced).unionByName(rev)


TICKET_SEQUENCE_AUGMENT_SQL = f"""
WITH {_POSITION_CTE}
SELECT 'full' AS sequence_type, resource_id AS sequence_id, CAST(pos AS INTEGER) AS step, ticket_id, kicked_flag FROM o
UNION ALL
SELECT 'slice', a.resource_id || '_' || CAST(a.pos AS VARCHAR), CAST(b.pos - a.pos + 1 AS INTEGER),
       b.ticket_id, b.kicked_flag
FROM o a JOIN o b ON a.resource_id = b.resource_id AND b.pos BETWEEN a.pos AND a.pos + 1
WHERE a.n > 2 AND a.pos <= a.n - 1
UNION ALL
SELECT 'reversed', resource_id || '_rev', CAST(n - pos + 1 AS INTEGER), ticket_id, kicked_flag
FROM o WHERE n >= 2 AND k <> 0
"""


def sequence_arrays(positioned: DataFrame, length: int = 16) -> DataFrame:
    return sequences.padded_sequences(
        positioned, ENTITY, length,
        {"fault_codes": F.col("fault_code"), "minutes": F.col("minutes_in_production")},
        {"fault_codes": F.lit("0"), "minutes": F.lit(0.0)},
        "kicked_flag",
    )


def repair_sequence_arrays(spark: SparkSession, root: str, length: int = 16) -> DataFrame:
    pos = sequences.positions_and_sizes(distinct_tickets(spark, root), ENTITY, SHORT_ORDER, _bucket())
    return sequence_arrays(pos, length).select("resource_id", "length", "fault_codes", "minutes", "mask", "last_label")


REPAIR_SEQUENCE_ARRAYS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM repair_tickets),
o AS (SELECT *, row_number() OVER (PARTITION BY resource_id ORDER BY {_ORDER_SQL}) AS pos
      FROM d)
SELECT resource_id, CAST(count(*) AS INTEGER) AS length,
  list_resize(list(fault_code ORDER BY pos), 16, '0') AS fault_codes,
  list_resize(list(minutes_in_production ORDER BY pos), 16, 0.0) AS minutes,
  list_resize(list(1 ORDER BY pos), 16, 0) AS mask,
  list(kicked_flag ORDER BY pos)[count(*)] AS last_label
FROM o WHERE pos <= 16 GROUP BY resource_id
"""

# --------------------------------------------------------------------------- splits

def leakage_split(distinct: DataFrame, seed: int = SEED, valid: float = 0.075, test: float = 0.15,
                  strata: DataFrame | None = None) -> DataFrame:
    """Device-level train/validation/test split.

    Devices with a row in a fault stratum of one row go wholly to train; the others
    are split by a hash of the device id, so no device spans splits. ``strata`` are the same
    rows before costly columns were added, if there are any.
    """
    return _split_devices(distinct, _lone_devices(distinct if strata is None else strata, F.count(F.lit(1)) == 1), seed, valid, test)


def _lone_devices(rows: DataFrame, alone: Column) -> DataFrame:
    """Devices that hold the only row of a fault code; the aggregate ``alone`` finds such codes.

    At most one device for each code, written once: joins know how small the table is and
    leave the tickets, many of them of one device, where they are."""
    found = rows.groupBy("fault_code").agg(F.min(ENTITY).alias(ENTITY), alone.alias("__forced")).where("__forced")
    return materialize(found.select(ENTITY, "__forced").distinct(), "lone_devices")


def _split_devices(rows: DataFrame, forced: DataFrame, seed: int = SEED, valid: float = 0.075, test: float = 0.15) -> DataFrame:
    u = unit_hash(F.col(ENTITY), seed)
    split = (
        F.when(F.col("__forced"), F.lit("train"))
        .when(u < valid, F.lit("validation"))
        .when(u < test, F.lit("test"))
        .otherwise(F.lit("train"))
    )
    return rows.join(forced, ENTITY, "left").withColumn("test_split", split).drop("__forced")


def repair_leakage_split(spark: SparkSession, root: str) -> DataFrame:
    return leakage_split(distinct_tickets(spark, root)).select("ticket_id", "resource_id", "test_split")


REPAIR_LEAKAGE_SPLIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM repair_tickets),
s AS (SELECT fault_code FROM d GROUP BY fault_code HAVING count(*) = 1),
forced AS (SELECT DISTINCT d.resource_id FROM d JOIN s ON d.fault_code IS NOT DISTINCT FROM s.fault_code)
SELECT d.ticket_id, d.resource_id,
  CASE WHEN f.resource_id IS NOT NULL THEN 'train'
       WHEN ('0x' || substr(md5('42:' || d.resource_id), 1, 8))::UBIGINT / 4294967296.0 < 0.075 THEN 'validation'
       WHEN ('0x' || substr(md5('42:' || d.resource_id), 1, 8))::UBIGINT / 4294967296.0 < 0.15 THEN 'test'
       ELSE 'train' END AS test_split
FROM d LEFT JOIN forced f ON d.resource_id = f.resource_id
"""


def with_splits(spark: SparkSession, root: str) -> DataFrame:
    """Every ticket row (repeats kept) with its device's split."""
    rows = tickets(spark, root)
    # Copies of one ticket hash alike; the hash skips NULLs, so their places are hashed too.
    row = F.xxhash64(*rows.columns, *[F.isnull(c) for c in rows.columns])
    split = _split_devices(rows, _lone_devices(rows, F.min(row) == F.max(row)))
    return split.withColumn("test_split", F.when(F.col(ENTITY).isNotNull(), F.col("test_split")))


_SPLIT_CTE = f"""
split AS ({REPAIR_LEAKAGE_SPLIT_SQL}),
rs AS (SELECT DISTINCT resource_id, test_split FROM split),
t AS (SELECT r.*, rs.test_split FROM repair_tickets r LEFT JOIN rs ON r.resource_id = rs.resource_id)
"""


def ticket_fold_assign(spark: SparkSession, root: str, k: int = 5, seed: int = SEED) -> DataFrame:
    ids = tickets(spark, root, ["ticket_id"]).distinct()
    return ids.withColumn("fold", hash_fold(F.col("ticket_id"), k, seed))


TICKET_FOLD_ASSIGN_SQL = """
SELECT ticket_id, CAST(('0x' || substr(md5('42:' || CAST(ticket_id AS VARCHAR)), 1, 8))::UBIGINT % 5 AS INTEGER)
       AS fold
FROM (SELECT DISTINCT ticket_id FROM repair_tickets)
"""

# --------------------------------------------------------------------------- encoders

def fault_count_encode(spark: SparkSession, root: str) -> DataFrame:
    rows = with_splits(spark, root)
    train = rows.where(F.col("test_split") == "train")
    single = encoding.fit_count_encoder(train, ["fault_code"], "minutes_in_production", "fault_code_ce")
    pair = encoding.fit_count_encoder(train, ["fault_code", "cluster"], "minutes_in_production", "fault_cluster_ce")
    state_dir = new_work_dir(spark, "fault_count_encode")
    single.write.parquet(f"{state_dir}/fault_code")
    pair.write.parquet(f"{state_dir}/fault_code_cluster")
    single = spark.read.parquet(f"{state_dir}/fault_code")
    pair = spark.read.parquet(f"{state_dir}/fault_code_cluster")
    out = encoding.apply_count_encoder(rows, single, ["fault_code"], "fault_code_ce")
    out = encoding.apply_count_encoder(out, pair, ["fault_code", "cluster"], "fault_cluster_ce")
    return out.select("ticket_id", "test_split", "fault_code_ce", "fault_cluster_ce")


FAULT_COUNT_ENCODE_SQL = f"""
WITH {_SPLIT_CTE},
c1 AS (SELECT fault_code, count(*) AS n FROM t WHERE test_split = 'train'
       AND minutes_in_production IS NOT NULL AND fault_code IS NOT NULL GROUP BY 1),
c2 AS (SELECT fault_code, cluster, count(*) AS n FROM t WHERE test_split = 'train'
       AND minutes_in_production IS NOT NULL AND fault_code IS NOT NULL AND cluster IS NOT NULL GROUP BY 1, 2)
SELECT t.ticket_id, t.test_split, CAST(coalesce(c1.n, 0) AS BIGINT) AS fault_code_ce,
       CAST(coalesce(c2.n, 0) AS BIGINT) AS fault_cluster_ce
FROM t LEFT JOIN c1 ON t.fault_code = c1.fault_code
       LEFT JOIN c2 ON t.fault_code = c2.fault_code AND t.cluster = c2.cluster
"""


def fault_target_encode(spark: SparkSession, root: str, smooth: float = 20.0) -> DataFrame:
    folds = ticket_fold_assign(spark, root)
    rows = with_splits(spark, root).join(folds, "ticket_id", "left")
    train = rows.where(F.col("test_split") == "train")
    state, prior = encoding.fit_target_encoder(train, "fault_code", "kicked_flag", fold="fold")
    state_dir = new_work_dir(spark, "fault_target_encode")
    state.write.parquet(f"{state_dir}/fault_code")
    spark.createDataFrame([(prior, smooth)], "prior double, smooth double").write.parquet(f"{state_dir}/prior")
    state = spark.read.parquet(f"{state_dir}/fault_code")
    out = encoding.apply_target_encoder(
        rows, state, prior, "fault_code", "fault_code_te", smooth, fold="fold",
        oof_rows=F.col("test_split") == "train",
    )
    return out.select("ticket_id", "test_split", "fault_code_te", "fault_code_te_oof")


FAULT_TARGET_ENCODE_SQL = f"""
WITH {_SPLIT_CTE},
tf AS (SELECT t.*, ('0x' || substr(md5('42:' || CAST(ticket_id AS VARCHAR)), 1, 8))::UBIGINT % 5 AS fold FROM t),
prior AS (SELECT avg(kicked_flag) AS p FROM tf WHERE test_split = 'train'),
enc AS (SELECT fault_code, sum(kicked_flag) AS s, count(kicked_flag) AS c FROM tf
        WHERE test_split = 'train' AND fault_code IS NOT NULL AND kicked_flag IS NOT NULL GROUP BY 1),
encf AS (SELECT fault_code, fold, sum(kicked_flag) AS s, count(kicked_flag) AS c FROM tf
         WHERE test_split = 'train' AND fault_code IS NOT NULL AND kicked_flag IS NOT NULL GROUP BY 1, 2)
SELECT tf.ticket_id, tf.test_split,
  CASE WHEN enc.fault_code IS NULL THEN prior.p ELSE (enc.s + prior.p * 20) / (enc.c + 20) END AS fault_code_te,
  CASE WHEN tf.test_split IS DISTINCT FROM 'train' THEN NULL
       WHEN enc.fault_code IS NULL THEN prior.p
       ELSE (enc.s - coalesce(encf.s, 0) + prior.p * 20) / (enc.c - coalesce(encf.c, 0) + 20) END
    AS fault_code_te_oof
FROM tf CROSS JOIN prior LEFT JOIN enc ON tf.fault_code = enc.fault_code
        LEFT JOIN encf ON tf.fault_code = encf.fault_code AND tf.fold = encf.fold
"""

ORDINAL_COLUMNS = ["fault_code", "cluster", "sku_id"]


ENCODED_KEYS = {"fault_cluster_sku": ["fault_code", "cluster", "sku_id"], "cluster": ["cluster"], "sku_id": ["sku_id"],
                "user_updated_by": ["user_updated_by"]}


def ticket_key_encodings(spark: SparkSession, root: str, smooth: float = 10.0, threshold: int = 5) -> DataFrame:
    """Smoothed mean of the kicked flag for single and combined keys, fitted on train rows.

    Keys seen ``threshold`` times or less, unseen ones and those with a NULL part take the
    overall mean. The fitted encodings are saved."""
    rows = materialize(with_splits(spark, root), "split_tickets")
    folder = new_work_dir(spark, "ticket_key_encodings")
    encoding.fit_key_encoders(rows.where("test_split = 'train'"), ENCODED_KEYS, "kicked_flag").write.parquet(folder)
    out = encoding.apply_key_encoders(rows, spark.read.parquet(folder), ENCODED_KEYS, smooth, threshold)
    return out.select("ticket_id", "test_split", *(f"{name}_te" for name in ENCODED_KEYS))


def _key_encodings_sql() -> str:
    def encoder(name: str, keys: list[str]) -> str:
        filled = " AND ".join(f"{k} IS NOT NULL" for k in keys)
        return f"{name}_e AS (SELECT {', '.join(keys)}, count(*) AS n, sum(kicked_flag) AS s FROM tr WHERE {filled} GROUP BY ALL)"

    joins = " ".join(f"LEFT JOIN {n}_e ON " + " AND ".join(f"t.{k} = {n}_e.{k}" for k in keys) for n, keys in ENCODED_KEYS.items())
    values = ", ".join(f"CASE WHEN {n}_e.n > 5 THEN ({n}_e.s + prior * 10) / ({n}_e.n + 10) ELSE prior END AS {n}_te" for n in ENCODED_KEYS)
    return f"""
WITH {_SPLIT_CTE}, tr AS (SELECT * FROM t WHERE test_split = 'train' AND kicked_flag IS NOT NULL),
p AS (SELECT avg(kicked_flag) AS prior FROM tr), {", ".join(encoder(n, keys) for n, keys in ENCODED_KEYS.items())}
SELECT t.ticket_id, t.test_split, {values} FROM t CROSS JOIN p {joins}"""


TICKET_KEY_ENCODINGS_SQL = _key_encodings_sql()


def fit_train_state(train: DataFrame, folder: str) -> None:
    """Save technician and device statistics of the train rows, and the defaults for what
    they don't cover, below ``folder``."""
    known = train.where("user_updated_by is not null")
    technicians = known.groupBy("user_updated_by").agg(
        F.avg("ticket_agility").alias("mean_agility"), F.avg("minutes_in_production").alias("mean_minutes"),
        F.count("fault_code").alias("tickets"))
    entropy = fault_entropy(known.where("fault_code is not null"), "user_updated_by", "fault_code").select(
        "user_updated_by", F.col("entropy").alias("fault_entropy"))
    technicians = technicians.join(entropy, "user_updated_by", "left").join(distinct_actions(known), "user_updated_by", "left")
    technicians.fillna(0, ["distinct_actions"]).write.parquet(f"{folder}/technicians")
    pairs = known.groupBy("user_updated_by", ENTITY).agg(F.count("*").cast("double").alias("repairs_on_device"))
    pairs.write.parquet(f"{folder}/pairs")
    middle = train.sparkSession.read.parquet(f"{folder}/pairs").agg(F.percentile("repairs_on_device", F.lit(0.5)).alias("repairs_on_device"))
    most = train.agg(F.max("device_age_hours").alias("device_age_hours"), (10 * F.max("hours_since_previous")).alias("hours_since_previous"))
    middle.crossJoin(most).write.parquet(f"{folder}/defaults")  # one row each


def apply_train_state(rows: DataFrame, folder: str) -> DataFrame:
    """Add the saved statistics to rows of any split."""
    technicians, pairs, defaults = (rows.sparkSession.read.parquet(f"{folder}/{x}") for x in ("technicians", "pairs", "defaults"))
    fallback = defaults.first()
    out = rows.join(technicians, "user_updated_by", "left").join(pairs, ["user_updated_by", ENTITY], "left")
    return out.withColumns({c: F.coalesce(c, F.lit(fallback[c]).cast("double")) for c in defaults.columns})


def repair_train_state_features(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of technicians and devices, fitted on train tickets and applied to all."""
    d = distinct_tickets(spark, root)
    used = d.select(ENTITY, *SHORT_ORDER, "fault_code", "work_end_date", "first_timestamp", "minutes_in_production", "ticket_agility",
                    "user_updated_by", "repair_actions")
    split = leakage_split(sequence_features(used), strata=d).where(F.col(ENTITY).isNotNull())
    age = hours_between(F.col("first_timestamp"), F.col("created_date"))
    rows = materialize(split.withColumn("device_age_hours", age), "train_state_rows")
    folder = new_work_dir(spark, "train_state")
    fit_train_state(rows.where("test_split = 'train'"), folder)
    return apply_train_state(rows, folder).select(
        "ticket_id", "test_split", "mean_agility", "mean_minutes", "fault_entropy", "distinct_actions", "tickets",
        "repairs_on_device", "device_age_hours", "hours_since_previous")


REPAIR_TRAIN_STATE_FEATURES_SQL = f"""
WITH s AS (SELECT DISTINCT resource_id, test_split FROM ({REPAIR_LEAKAGE_SPLIT_SQL})),
h AS ({REPAIR_SEQUENCE_FEATURES_SQL.replace("SELECT ticket_id, resource_id, created_date,", "SELECT d.*,", 1)}),
r AS (SELECT h.*, s.test_split, (epoch_us(created_date) - epoch_us(first_timestamp)) / 3600000000.0 AS age
      FROM h JOIN s USING (resource_id)),
tr AS (SELECT * FROM r WHERE test_split = 'train'),
profile AS ({TECHNICIAN_PROFILE_SQL.replace("SELECT DISTINCT * FROM repair_tickets WHERE", "SELECT * FROM tr WHERE")}),
means AS (SELECT user_updated_by, avg(ticket_agility) AS mean_agility, count(fault_code) AS faults FROM tr GROUP BY 1),
pairs AS (SELECT user_updated_by, resource_id, count(*) AS n FROM tr WHERE user_updated_by IS NOT NULL GROUP BY 1, 2)
SELECT r.ticket_id, r.test_split, m.mean_agility, p.mean_minutes, p.entropy AS fault_entropy, p.distinct_actions, m.faults AS tickets,
       CAST(coalesce(q.n, (SELECT median(n) FROM pairs)) AS DOUBLE) AS repairs_on_device,
       coalesce(r.age, (SELECT max(age) FROM tr)) AS device_age_hours,
       coalesce(r.hours_since_previous, 10 * (SELECT max(hours_since_previous) FROM tr)) AS hours_since_previous
FROM r LEFT JOIN profile p ON r.user_updated_by = p.user_updated_by LEFT JOIN means m ON r.user_updated_by = m.user_updated_by
       LEFT JOIN pairs q ON r.user_updated_by = q.user_updated_by AND r.resource_id = q.resource_id
"""


def fault_ordinal_encode(spark: SparkSession, root: str) -> DataFrame:
    rows = with_splits(spark, root)
    train = rows.where(F.col("test_split") == "train")
    state_dir = new_work_dir(spark, "fault_ordinal_encode")
    out = rows
    for c in ORDINAL_COLUMNS:
        encoding.fit_ordinal_vocabulary(train, c).write.parquet(f"{state_dir}/{c}")
        vocab = spark.read.parquet(f"{state_dir}/{c}")
        out = encoding.apply_ordinal(out, vocab, c, f"{c}_oe")
    return out.select("ticket_id", *[f"{c}_oe" for c in ORDINAL_COLUMNS])


def _ordinal_sql() -> str:
    vocab = []
    sel = []
    joins = []
    for c in ORDINAL_COLUMNS:
        vocab.append(
            f"v_{c} AS (SELECT {c} AS v, row_number() OVER (ORDER BY {c} NULLS FIRST) AS code "
            f"FROM (SELECT DISTINCT {c} FROM t WHERE test_split = 'train')), "
            f"n_{c} AS (SELECT count(*) AS n FROM v_{c})"
        )
        sel.append(f"CAST(coalesce(v_{c}.code, n_{c}.n + 1) AS INTEGER) AS {c}_oe")
        joins.append(f"LEFT JOIN v_{c} ON t.{c} IS NOT DISTINCT FROM v_{c}.v CROSS JOIN n_{c}")
    return f"WITH {_SPLIT_CTE}, {', '.join(vocab)} SELECT t.ticket_id, {', '.join(sel)} FROM t {' '.join(joins)}"


FAULT_ORDINAL_ENCODE_SQL = _ordinal_sql()


def rare_fault_collapse(spark: SparkSession, root: str, min_count: int = 0, min_share: float = 0.0001) -> DataFrame:
    df = tickets(spark, root, ["ticket_id", "fault_code"])
    return encoding.collapse_rare(df, "fault_code", "fault_code_grouped", min_share, min_count).select(
        "ticket_id", "fault_code", "fault_code_grouped"
    )


RARE_FAULT_COLLAPSE_SQL = """
WITH c AS (SELECT fault_code, count(*) AS n FROM repair_tickets WHERE fault_code IS NOT NULL GROUP BY 1),
tot AS (SELECT sum(n) AS total FROM c)
SELECT r.ticket_id, r.fault_code,
  CASE WHEN r.fault_code IS NULL THEN NULL WHEN c.n / tot.total < 0.0001 OR c.n < 0 THEN 'Other'
       ELSE r.fault_code END AS fault_code_grouped
FROM repair_tickets r LEFT JOIN c ON r.fault_code = c.fault_code CROSS JOIN tot
"""

SCALE_COLUMNS = ["ticket_agility", "hours_in_production"]


def ticket_scale_impute(spark: SparkSession, root: str) -> DataFrame:
    rows = with_splits(spark, root)
    train = rows.where(F.col("test_split") == "train")
    medians = {c: encoding.exact_median(train, c) for c in SCALE_COLUMNS}
    filled = rows.withColumns({c: F.coalesce(F.col(c), F.lit(medians[c])) for c in SCALE_COLUMNS})
    stats = encoding.fit_standard_scaler(filled.where(F.col("test_split") == "train"), SCALE_COLUMNS)
    state_dir = new_work_dir(spark, "ticket_scale_impute")
    spark.createDataFrame(
        [(c, medians[c], stats[c][0], stats[c][1]) for c in SCALE_COLUMNS],
        "column_name string, median double, mean double, sd double",
    ).write.parquet(f"{state_dir}/statistics")
    return encoding.standard_scale(filled, stats).select("ticket_id", *[f"{c}_z" for c in SCALE_COLUMNS])


TICKET_SCALE_IMPUTE_SQL = f"""
WITH {_SPLIT_CTE},
m AS (SELECT median(ticket_agility) AS ma, median(hours_in_production) AS mh FROM t WHERE test_split = 'train'),
f AS (SELECT t.ticket_id, t.test_split, coalesce(ticket_agility, ma) AS a, coalesce(hours_in_production, mh) AS h
      FROM t CROSS JOIN m),
s AS (SELECT avg(a) AS am, stddev_pop(a) AS asd, avg(h) AS hm, stddev_pop(h) AS hsd FROM f WHERE test_split = 'train')
SELECT ticket_id, CASE WHEN asd = 0 THEN 0.0 ELSE (a - am) / asd END AS ticket_agility_z,
       CASE WHEN hsd = 0 THEN 0.0 ELSE (h - hm) / hsd END AS hours_in_production_z
FROM f CROSS JOIN s
"""


def ticket_class_weights(spark: SparkSession, root: str) -> DataFrame:
    return encoding.class_weights(tickets(spark, root, ["kicked_flag"]), "kicked_flag").select(
        "kicked_flag", F.col("rows").cast("bigint"), "weight"
    )


TICKET_CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT kicked_flag, count(*) AS n FROM repair_tickets GROUP BY 1),
t AS (SELECT sum(n) AS tot, count(*) AS k FROM c)
SELECT kicked_flag, CAST(n AS BIGINT) AS rows, tot / (k * n) AS weight FROM c CROSS JOIN t
"""

EMBEDDING_COLUMNS = ["fault_code", "cluster", "sku_id", "user_updated_by", "resource_id"]


def embedding_size_profile(spark: SparkSession, root: str) -> DataFrame:
    return encoding.embedding_sizes(tickets(spark, root, EMBEDDING_COLUMNS), EMBEDDING_COLUMNS)


EMBEDDING_SIZE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS cardinality, "
    f"CAST(floor(least(50.0, greatest(10.0, pow(count(DISTINCT {c}) // 2 + 1, 0.56)))) AS INTEGER) "
    f"AS embedding_size FROM repair_tickets"
    for c in EMBEDDING_COLUMNS
)

# --------------------------------------------------------------------------- profiles

def ticket_null_profile(spark: SparkSession, root: str) -> DataFrame:
    rows = with_splits(spark, root)
    return profiling.null_profile(rows, "test_split", TICKET_COLUMNS)


TICKET_NULL_PROFILE_SQL = f"WITH {_SPLIT_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, test_split, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
    f"CAST(count(*) AS BIGINT) AS rows, count(*) FILTER (WHERE {c} IS NULL) > 0 AS has_null FROM t GROUP BY test_split"
    for c in TICKET_COLUMNS
)


def ticket_column_roles(spark: SparkSession, root: str) -> DataFrame:
    return profiling.column_roles(tickets(spark, root))


def ticket_column_roles_approx(spark: SparkSession, root: str) -> DataFrame:
    return profiling.column_roles(tickets(spark, root), approx=True, rsd=0.01)


TICKET_COLUMN_ROLES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct, CAST(count(*) AS BIGINT) AS rows, "
    f"CASE WHEN count(DISTINCT {c}) = 2 THEN 'binary' WHEN count(DISTINCT {c}) = 101 THEN 'continuous' "
    f"WHEN count(DISTINCT {c}) > 2 AND count(DISTINCT {c}) < count(*) * 0.05 THEN 'categorical' "
    f"ELSE 'other' END AS role FROM repair_tickets"
    for c in TICKET_COLUMNS
)

NARROW_COLUMNS = ["top_fc_hops", "censored", "kicked_flag", "fault_code"]


def ticket_narrow_types(spark: SparkSession, root: str) -> DataFrame:
    df = tickets(spark, root)
    profile = profiling.narrow_types(df, NARROW_COLUMNS)
    path = new_work_dir(spark, "ticket_narrow_types")
    profile.write.parquet(f"{path}/profile")
    profile = spark.read.parquet(f"{path}/profile")
    chosen = {r["column_name"]: r["chosen_type"] for r in profile.collect()}  # one row per column
    profiling.cast_to_narrow(df, chosen).write.parquet(f"{path}/table")
    return profile


def _narrow_sql() -> str:
    parts = []
    for c in NARROW_COLUMNS:
        v = f"CAST({c} AS VARCHAR)"
        miss = f"({v} IS NULL OR {v} IN ('', '<missing>'))"
        num = f"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+') THEN TRY_CAST({v} AS BIGINT) END"
        parts.append(
            f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {miss}) AS missing,
                count(*) FILTER (WHERE NOT {miss} AND ({num}) IS NULL) AS bad,
                min({num}) FILTER (WHERE NOT {miss}) AS mn, max({num}) FILTER (WHERE NOT {miss}) AS mx
                FROM repair_tickets"""
        )
    return f"""
WITH p AS ({' UNION ALL '.join(parts)})
SELECT column_name,
  CASE WHEN bad > 0 OR mn IS NULL THEN 'string'
       WHEN mn >= -128 AND mx <= 127 THEN 'tinyint'
       WHEN mn >= -32768 AND mx <= 32767 THEN 'smallint'
       WHEN mn >= -2147483648 AND mx <= 2147483647 THEN 'int' ELSE 'bigint' END AS chosen_type,
  CASE WHEN bad = 0 AND mn IS NOT NULL THEN mn END AS min_value,
  CASE WHEN bad = 0 AND mn IS NOT NULL THEN mx END AS max_value,
  CAST(missing AS BIGINT) AS missing
FROM p
"""


TICKET_NARROW_TYPES_SQL = _narrow_sql()


def ticket_invariants(spark: SparkSession, root: str, length: int = 16) -> DataFrame:
    df = tickets(spark, root)
    dup = profiling.duplicate_keys(df, "ticket_id")
    leak = profiling.shared_entities(repair_leakage_split(spark, root), ENTITY, "test_split")
    arrays = repair_sequence_arrays(spark, root, length)
    sizes = F.array(F.size("fault_codes"), F.size("minutes"), F.size("mask"))
    wrong = F.filter(sizes, lambda s: s != length)
    pad = arrays.where(F.size(wrong) > 0).select(
        F.lit("pad_length").alias("rule"), F.col(ENTITY).alias("subject"), F.element_at(wrong, 1).cast("bigint").alias("count")
    )
    return dup.unionByName(leak).unionByName(pad)


TICKET_INVARIANTS_SQL = f"""
WITH split AS ({REPAIR_LEAKAGE_SPLIT_SQL})
SELECT 'duplicate_key' AS rule, CAST(ticket_id AS VARCHAR) AS subject, CAST(count(*) AS BIGINT) AS count
FROM repair_tickets GROUP BY ticket_id HAVING count(*) > 1
UNION ALL
SELECT 'split_leak', resource_id, CAST(count(DISTINCT test_split) AS BIGINT) FROM split
GROUP BY resource_id HAVING count(DISTINCT test_split) > 1
"""

# --------------------------------------------------------------------------- lookups

def ticket_date_keys(spark: SparkSession, root: str) -> DataFrame:
    """Date keys of each ticket and their dimension labels.

    The date dimension is one row per day from 2013 to 2099, a bound fixed by its
    range, so it is broadcast.
    """
    dim = dim_date(spark, with_holidays=False).select("date_key", "fiscal_year_quarter", "day_name")
    t = tickets(spark, root, ["ticket_id", "created_date", "work_end_date"]).select(
        "ticket_id",
        resolve_date_key(F.col("created_date")).alias("created_date_key"),
        resolve_date_key(F.col("work_end_date")).alias("work_end_date_key"),
    )
    created = dim.select(F.col("date_key").alias("created_date_key"),
                         F.col("fiscal_year_quarter").alias("__cfq"), F.col("day_name").alias("__cdn"))
    ended = dim.select(F.col("date_key").alias("work_end_date_key"), F.col("fiscal_year_quarter").alias("__wfq"))
    out = t.join(F.broadcast(created), "created_date_key", "left").join(F.broadcast(ended), "work_end_date_key", "left")

    def label(key: str, col: str):
        return F.when(F.col(key) > 0, F.coalesce(F.col(col), F.lit(MISSING_LABEL))).otherwise(F.lit(MISSING_LABEL))

    return out.select(
        "ticket_id", "created_date_key", "work_end_date_key",
        label("created_date_key", "__cfq").alias("created_fiscal_year_quarter"),
        label("created_date_key", "__cdn").alias("created_day_name"),
        label("work_end_date_key", "__wfq").alias("work_end_fiscal_year_quarter"),
    )


TICKET_DATE_KEYS_SQL = """
WITH cal AS (SELECT CAST(range AS DATE) AS d FROM range(TIMESTAMP '2013-01-01', TIMESTAMP '2100-01-01', INTERVAL 1 DAY)),
dim AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS k,
          'Q' || CAST(quarter(d + INTERVAL 6 MONTH) AS VARCHAR) || 'FY'
            || lpad(CAST(year(d + INTERVAL 6 MONTH) % 100 AS VARCHAR), 2, '0') AS fq,
          dayname(d) AS dn FROM cal),
t AS (SELECT ticket_id, coalesce(CAST(strftime(created_date, '%Y%m%d') AS INTEGER), -9999) AS ck,
             coalesce(CAST(strftime(work_end_date, '%Y%m%d') AS INTEGER), -9999) AS wk FROM repair_tickets)
SELECT t.ticket_id, t.ck AS created_date_key, t.wk AS work_end_date_key,
  CASE WHEN t.ck > 0 THEN coalesce(a.fq, '<missing>') ELSE '<missing>' END AS created_fiscal_year_quarter,
  CASE WHEN t.ck > 0 THEN coalesce(a.dn, '<missing>') ELSE '<missing>' END AS created_day_name,
  CASE WHEN t.wk > 0 THEN coalesce(b.fq, '<missing>') ELSE '<missing>' END AS work_end_fiscal_year_quarter
FROM t LEFT JOIN dim a ON a.k = t.ck LEFT JOIN dim b ON b.k = t.wk
"""


def calendar_ticket_load(spark: SparkSession, root: str) -> DataFrame:
    """Tickets opened on every day between the first and the last one, with the day's work
    weeks, fiscal quarter and holidays. The whole date dimension is written as well."""
    folder = new_work_dir(spark, "date_dimension")
    with_special_rows(dim_date(spark)).write.parquet(folder)
    opened = tickets(spark, root, ["ticket_id", "created_date"]).groupBy(F.to_date("created_date").alias("date")).agg(
        F.countDistinct("ticket_id").alias("opened"))
    opened = materialize(opened, "tickets_per_day")
    ends = opened.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = spark.read.parquet(folder).join(F.broadcast(ends), F.col("date").between(F.col("first"), F.col("last")))
    return days.join(opened, "date", "left").select(
        "date_key", "date", F.coalesce("opened", F.lit(0)).cast("bigint").alias("opened"), F.col("work_week_label").alias("iso_work_week"),
        F.col("american_week_label").alias("american_work_week"), F.col("week_of_year_jan1").alias("outlook_week"),
        "fiscal_year_quarter", F.col("is_weekend").cast("int").alias("is_weekend"), F.col("is_holiday").cast("int").alias("is_holiday"))


CALENDAR_TICKET_LOAD_SQL = """
WITH t AS (SELECT CAST(created_date AS DATE) AS date, count(DISTINCT ticket_id) AS opened FROM repair_tickets GROUP BY 1),
d AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM t),
y AS (SELECT unnest(range(2012, 2101)) AS y),
f AS (SELECT unnest([make_date(y, 1, 1), make_date(y, 7, 4), make_date(y, 12, 24), make_date(y, 12, 25)]) AS h FROM y),
w AS (SELECT y, mo AS month, CAST(unnest(generate_series(make_date(y, mo, 1), last_day(make_date(y, mo, 1)), INTERVAL 1 DAY)) AS DATE) AS h
      FROM y, (SELECT unnest([1, 2, 5, 9, 11]) AS mo)),
n AS (SELECT *, row_number() OVER (PARTITION BY y, month, isodow(h) ORDER BY h) AS nth,
             row_number() OVER (PARTITION BY y, month, isodow(h) ORDER BY h DESC) AS back FROM w),
holidays AS (
    SELECT CAST(h + CASE isodow(h) WHEN 6 THEN -1 WHEN 7 THEN 1 ELSE 0 END AS DATE) AS h FROM f
    UNION SELECT h FROM n WHERE isodow(h) = 1 AND (month IN (1, 2) AND nth = 3 OR month = 5 AND back = 1 OR month = 9 AND nth = 1)
    UNION SELECT CAST(h + k AS DATE) FROM n, (SELECT unnest([0, 1]) AS k) WHERE month = 11 AND isodow(h) = 4 AND nth = 4)
SELECT CAST(strftime(d.date, '%Y%m%d') AS INTEGER) AS date_key, d.date, coalesce(opened, 0) AS opened,
  strftime(d.date, '%G')[3:] || 'ww' || weekofyear(d.date) || '.' || isodow(d.date) AS iso_work_week,
  strftime(d.date, '%y') || 'ww' || CAST(strftime(d.date, '%W') AS INTEGER) || '.' || isodow(d.date) AS american_work_week,
  CAST(date_diff('day', date_trunc('week', make_date(year(d.date + CAST(7 - isodow(d.date) AS INTEGER)), 1, 1)), d.date) // 7 + 1 AS INTEGER)
    AS outlook_week,
  'Q' || quarter(d.date + INTERVAL 6 MONTH) || 'FY' || strftime(date_trunc('month', d.date) + INTERVAL 6 MONTH, '%y') AS fiscal_year_quarter,
  CASE WHEN isodow(d.date) > 5 THEN 1 ELSE 0 END AS is_weekend,
  CASE WHEN d.date IN (SELECT h FROM holidays) THEN 1 ELSE 0 END AS is_holiday
FROM d LEFT JOIN t ON d.date = t.date
"""


def ticket_fault_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Fault category and severity per ticket.

    The fault catalog is a fixed reference table (hundreds of rows, not growing with
    the ticket table), so it is broadcast.
    """
    catalog = read_table(spark, root, "fault_catalog", ["fault_code", "category", "severity"])
    t = tickets(spark, root, ["ticket_id", "fault_code"])
    out = t.join(F.broadcast(catalog), "fault_code", "left")
    return out.select(
        "ticket_id", "fault_code",
        F.coalesce(F.col("category"), F.lit("Unknown")).alias("fault_category"),
        F.coalesce(F.col("severity"), F.lit(0)).cast("int").alias("severity"),
    )


TICKET_FAULT_LOOKUP_SQL = """
SELECT t.ticket_id, t.fault_code, coalesce(c.category, 'Unknown') AS fault_category,
       CAST(coalesce(c.severity, 0) AS INTEGER) AS severity
FROM repair_tickets t LEFT JOIN fault_catalog c ON t.fault_code = c.fault_code
"""
