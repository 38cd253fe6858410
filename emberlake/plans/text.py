"""Text jobs over ticket revisions and instruction pairs: scrubbing, the daily
evaluation window, instruction-tuning and chat sets, prompt rendering, splits, length
statistics, packed pre-training blocks, masked-span examples, source mixtures and
curriculum samples.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.functions.hashing import unit_hash
from emberlake.operators import relational
from emberlake.operators import text as tx
from emberlake.operators.running import THROUGH, RunningAgg, running_aggregates
from emberlake.session import new_work_dir
from emberlake.sources.tables import read_table

SEED = 42
QUANTILES = {"p95": 0.95, "p99": 0.99, "p999": 0.999}
BLOCK = 512
SPAN_BLOCK = 568
MIXTURE = {"flan": 0.40, "t0": 0.32, "niv2": 0.20, "cot": 0.05, "dialog": 0.03}
MIXTURE_SHARDS = 32
SYSTEM_PROMPT = "You are a repair assistant."
CHAT_TASKS = {"summarize": "Summarize: ", "actions": "List actions: "}
SFT_QUESTION = "### Question:\n"
SFT_ANSWER = "\n\n### Answer:\n"

# --------------------------------------------------------------------------- revisions

def revisions(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ticket_revisions")


def ticket_text_clean(spark: SparkSession, root: str) -> DataFrame:
    return revisions(spark, root).select("ticket_id", "rev", tx.clean_text(F.col("resolution_details")).alias("clean_details"))


_WS = r"[\t\n\x{0B}\f\r\x{85}\p{Z}]"
_CLEAN_SQL = (
    "coalesce(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace("
    "resolution_details, '[\\p{L}\\p{Nd}_]+\\p{Nd}[\\p{L}\\p{Nd}_]*|\\p{Nd}[\\p{L}\\p{Nd}_]+', '', 'g'), "
    "'[\\n\\t]', ' ', 'g'), '\\x{A0}', '', 'g'), '&nbsp', ' ', 'g'), "
    f"'{_WS}+', ' ', 'g')), '')"
)

TICKET_TEXT_CLEAN_SQL = f"SELECT ticket_id, rev, {_CLEAN_SQL} AS clean_details FROM ticket_revisions"


def latest_resolved(rev: DataFrame, as_of: dt.datetime | None = None, days: int = 14) -> DataFrame:
    """Latest resolved production revision per ticket with details, in a recent window.

    One row per ticket: the highest ``rev``, and among rows tied on ``rev`` the later
    ``created_date``; ``max_by`` lets executors pre-reduce before the shuffle.
    """
    if as_of is None:
        as_of = rev.agg(F.max("created_date")).first()[0]
    kept = rev.where(
        (F.col("state") == "Resolved")
        & (F.col("device_operational_state") == "Production")
        & (F.col("work_end_date") > F.lit(str(as_of)).cast("timestamp_ntz") - F.expr(f"INTERVAL {days} DAYS"))
        & F.col("resolution_details").isNotNull()
        & (F.col("resolution_details") != "")
    )
    best = kept.groupBy("ticket_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in rev.columns]), F.struct("rev", "created_date")).alias("r")
    )
    return best.select("r.*")


def latest_resolved_revisions(spark: SparkSession, root: str, as_of: dt.datetime | None = None) -> DataFrame:
    return latest_resolved(revisions(spark, root), as_of)


LATEST_RESOLVED_REVISIONS_SQL = """
WITH a AS (SELECT max(created_date) AS as_of FROM ticket_revisions),
k AS (SELECT DISTINCT r.* FROM ticket_revisions r, a
      WHERE state = 'Resolved' AND device_operational_state = 'Production'
        AND work_end_date > a.as_of - INTERVAL 14 DAY
        AND resolution_details IS NOT NULL AND resolution_details <> ''),
o AS (SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY rev DESC, created_date DESC) AS rn FROM k)
SELECT * EXCLUDE (rn) FROM o WHERE rn = 1
"""


def sft_pairs(rev: DataFrame) -> DataFrame:
    """Distinct (cleaned input, answer) pairs of top-scored revisions, prompted and split."""
    pairs = (
        rev.where(F.col("score") == 5)
        .select(tx.clean_text(F.col("resolution_details")).alias("input"), F.col("resolutions_json").alias("target"))
        .where((F.col("input") != "") & F.col("target").isNotNull())
        .distinct()
    )
    u = unit_hash(F.concat(F.col("input"), F.lit("|"), F.col("target")), SEED)
    return pairs.select(
        F.concat(F.lit(SFT_QUESTION), F.col("input"), F.lit(SFT_ANSWER)).alias("prompt"),
        F.col("target").alias("completion"),
        F.when(u < 0.1, F.lit("test")).otherwise(F.lit("train")).alias("test_split"),
    )


def ticket_sft_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Instruction-tuning pairs, written as JSON lines per split with length statistics."""
    out = sft_pairs(revisions(spark, root))
    path = new_work_dir(spark, "ticket_sft_dataset")
    out.write.partitionBy("test_split").option("ignoreNullFields", "false").json(f"{path}/jsonl")
    stored = spark.read.schema("prompt string, completion string, test_split string").json(f"{path}/jsonl")
    lengths = stored.select("test_split", tx.token_count(F.col("prompt")).alias("len"))
    tx.length_statistics(lengths, "test_split", "len", QUANTILES).write.parquet(f"{path}/length_stats")
    return stored.select("prompt", "completion", "test_split")


TICKET_SFT_DATASET_SQL = f"""
WITH p AS (SELECT DISTINCT {_CLEAN_SQL} AS input, resolutions_json AS target FROM ticket_revisions WHERE score = 5),
k AS (SELECT * FROM p WHERE input <> '' AND target IS NOT NULL)
SELECT '### Question:' || chr(10) || input || chr(10) || chr(10) || '### Answer:' || chr(10) AS prompt,
       target AS completion,
       CASE WHEN ('0x' || substr(md5('42:' || input || '|' || target), 1, 8))::UBIGINT / 4294967296.0 < 0.1
            THEN 'test' ELSE 'train' END AS test_split
FROM k
"""


def chat_tasks(latest: DataFrame) -> DataFrame:
    clean = tx.clean_text(F.col("resolution_details"))
    parts = []
    for task, prefix in CHAT_TASKS.items():
        msgs = tx.chat_messages(SYSTEM_PROMPT, prefix, clean, F.col("resolutions_json"))
        parts.append(latest.select("ticket_id", F.lit(task).alias("task"), msgs.alias("messages")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("rendered", tx.render_chat(F.col("messages")))


def ticket_chat_tasks(spark: SparkSession, root: str) -> DataFrame:
    return chat_tasks(latest_resolved(revisions(spark, root)))


TICKET_CHAT_TASKS_SQL = f"""
WITH l AS ({LATEST_RESOLVED_REVISIONS_SQL}),
c AS (SELECT ticket_id, {_CLEAN_SQL} AS clean, resolutions_json FROM l),
t AS (SELECT ticket_id, 'summarize' AS task, 'Summarize: ' AS prefix, clean, resolutions_json FROM c
      UNION ALL SELECT ticket_id, 'actions', 'List actions: ', clean, resolutions_json FROM c)
SELECT ticket_id, task,
  CASE WHEN resolutions_json IS NULL
       THEN [{{'role': 'system', 'content': 'You are a repair assistant.'}}, {{'role': 'user', 'content': prefix || clean}}]
       ELSE [{{'role': 'system', 'content': 'You are a repair assistant.'}}, {{'role': 'user', 'content': prefix || clean}},
             {{'role': 'assistant', 'content': resolutions_json}}] END AS messages,
  '<|system|>' || chr(10) || 'You are a repair assistant.' || chr(10) || '<|user|>' || chr(10) || prefix || clean
    || chr(10) || CASE WHEN resolutions_json IS NULL THEN ''
                       ELSE '<|assistant|>' || chr(10) || resolutions_json || chr(10) END AS rendered
FROM t
"""


def token_length_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate length percentiles from a quantile sketch (rank error about 1/accuracy)."""
    lengths = ticket_text_clean(spark, root).select(tx.token_count(F.col("clean_details")).alias("len"))
    qs = [0.5, 0.95, 0.99]
    row = lengths.agg(F.percentile_approx("len", qs, accuracy).alias("v"))
    return row.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("length"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.length").cast("int").alias("length"))

# --------------------------------------------------------------------------- instruction pairs

def pairs(spark: SparkSession, root: str, columns=None) -> DataFrame:
    return read_table(spark, root, "instruction_pairs", columns)


def instruction_prompt_format(spark: SparkSession, root: str) -> DataFrame:
    df = pairs(spark, root, ["pair_id", "inputs", "targets"]).where(F.col("inputs").isNotNull())
    return df.select(
        "pair_id",
        tx.question_answer_prompt(F.col("inputs")).alias("prompt"),
        F.concat(F.lit(" "), F.col("targets")).alias("completion"),
    )


INSTRUCTION_PROMPT_FORMAT_SQL = """
SELECT pair_id,
  CASE WHEN starts_with(inputs, 'Question: ') THEN inputs || chr(10) || 'Answer:'
       ELSE 'Question: ' || inputs || chr(10) || 'Answer:' END AS prompt,
  ' ' || targets AS completion
FROM instruction_pairs WHERE inputs IS NOT NULL
"""


def random_split(df: DataFrame, key: str, bounds=(("train", 0.8), ("validation", 0.9)), last="test", seed=SEED) -> DataFrame:
    u = unit_hash(F.col(key), seed)
    expr = F.lit(last)
    for name, b in reversed(bounds):
        expr = F.when(u < b, F.lit(name)).otherwise(expr)
    return df.withColumn("test_split", expr)


def instruction_random_split(spark: SparkSession, root: str) -> DataFrame:
    return random_split(pairs(spark, root, ["pair_id"]), "pair_id")


INSTRUCTION_RANDOM_SPLIT_SQL = """
WITH u AS (SELECT pair_id, ('0x' || substr(md5('42:' || CAST(pair_id AS VARCHAR)), 1, 8))::UBIGINT / 4294967296.0 AS u
           FROM instruction_pairs)
SELECT pair_id, CASE WHEN u < 0.8 THEN 'train' WHEN u < 0.9 THEN 'validation' ELSE 'test' END AS test_split FROM u
"""


def instruction_token_labels(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of prompt and completion, with labels on the completion only (-100 on the
    prompt), ready for fine-tuning. The vocabulary comes from the train split and is saved."""
    texts = instruction_prompt_format(spark, root)
    tokens = random_split(texts, "pair_id").select(
        "pair_id", "test_split", tx.whitespace_tokens(F.col("prompt")).alias("prompt"),
        F.coalesce(tx.whitespace_tokens(F.col("completion")), F.array().cast("array<string>")).alias("completion"))
    folder = new_work_dir(spark, "instruction_token_labels")
    both = tokens.withColumn("tokens", F.concat("prompt", "completion"))
    tx.build_vocabulary(both.where("test_split = 'train'"), "tokens").write.parquet(f"{folder}/vocabulary")
    encoded = tx.encode_tokens(both.select("pair_id", "tokens", F.size("prompt").alias("asked")), "tokens",
                               spark.read.parquet(f"{folder}/vocabulary"), "input_ids")
    labels = F.transform("input_ids", lambda t, i: F.when(i < F.col("asked"), -100).otherwise(t))
    return encoded.select("pair_id", "input_ids", labels.alias("labels"))


def _tokens_sql(column: str) -> str:
    return f"list_filter(regexp_split_to_array({column}, '{_WS}+'), lambda x: x <> '')"


INSTRUCTION_TOKEN_LABELS_SQL = f"""
WITH t AS (SELECT pair_id, test_split, {_tokens_sql("prompt")} AS p, {_tokens_sql("completion")} AS c
           FROM ({INSTRUCTION_PROMPT_FORMAT_SQL}) JOIN ({INSTRUCTION_RANDOM_SPLIT_SQL}) USING (pair_id)),
n AS (SELECT token, count(*) AS n FROM (SELECT unnest(p || c) AS token FROM t WHERE test_split = 'train') GROUP BY token),
v AS (SELECT token, row_number() OVER (ORDER BY n DESC, token) + 1 AS id FROM n),
m AS MATERIALIZED (SELECT map_from_entries(list((token, id))) AS ids FROM v)
SELECT pair_id, list_transform(p || c, lambda x: CAST(coalesce(ids[x], 1) AS INTEGER)) AS input_ids,
       list_transform(p, lambda x: CAST(-100 AS INTEGER)) || list_transform(c, lambda x: CAST(coalesce(ids[x], 1) AS INTEGER)) AS labels
FROM t, m
"""


def token_length_stats(spark: SparkSession, root: str) -> DataFrame:
    df = pairs(spark, root, ["inputs", "targets"])
    lengths = df.select(
        F.explode(
            F.array(
                F.struct(F.lit("inputs").alias("field"), F.col("inputs").alias("t")),
                F.struct(F.lit("targets").alias("field"), F.col("targets").alias("t")),
            )
        ).alias("s")
    ).where(F.col("s.t").isNotNull()).select(F.col("s.field").alias("field"), tx.token_count(F.col("s.t")).alias("len"))
    return tx.length_statistics(lengths, "field", "len", QUANTILES).select(
        "field", "n", "min_len", "max_len", "median_len", "p95", "p99", "p999"
    )


def _token_len_sql(col: str) -> str:
    return f"len(list_filter(regexp_split_to_array({col}, '{_WS}+'), lambda x: x <> ''))"


TOKEN_LENGTH_STATS_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS field, CAST(count(*) AS BIGINT) AS n, CAST(min(l) AS INTEGER) AS min_len,
        CAST(max(l) AS INTEGER) AS max_len,
        CAST(list_sort(list(l))[CAST(floor(count(*) / 2) AS BIGINT) + 1] AS INTEGER) AS median_len,
        CAST(list_sort(list(l))[CAST(least(round_even(count(*) * 0.95, 0), count(*) - 1) AS BIGINT) + 1] AS INTEGER) AS p95,
        CAST(list_sort(list(l))[CAST(least(round_even(count(*) * 0.99, 0), count(*) - 1) AS BIGINT) + 1] AS INTEGER) AS p99,
        CAST(list_sort(list(l))[CAST(least(round_even(count(*) * 0.999, 0), count(*) - 1) AS BIGINT) + 1] AS INTEGER) AS p999
      FROM (SELECT {_token_len_sql(f)} AS l FROM instruction_pairs WHERE {f} IS NOT NULL)"""
    for f in ["inputs", "targets"]
)


def packed_blocks(spark: SparkSession, root: str, block: int = BLOCK) -> DataFrame:
    docs = pairs(spark, root, ["pair_id", "inputs"]).where(F.col("inputs").isNotNull())
    docs = docs.select("pair_id", tx.whitespace_tokens(F.col("inputs")).alias("tokens"))
    return tx.pack_blocks(docs, "pair_id", "tokens", block, F.floor(F.col("pair_id") / 65536))


def pack_token_blocks(spark: SparkSession, root: str) -> DataFrame:
    return packed_blocks(spark, root, BLOCK)


PACK_TOKEN_BLOCKS_SQL = f"""
WITH d AS (SELECT pair_id, list_filter(regexp_split_to_array(inputs, '{_WS}+'), lambda x: x <> '') AS t
           FROM instruction_pairs WHERE inputs IS NOT NULL),
u AS (SELECT pair_id, unnest(t) AS tok, generate_subscripts(t, 1) AS i FROM d),
g AS (SELECT tok, row_number() OVER (ORDER BY pair_id, i) - 1 AS pos FROM u),
n AS (SELECT (count(*) // 512) * 512 AS full FROM g)
SELECT CAST(pos // 512 AS BIGINT) AS block_id, list(tok ORDER BY pos) AS tokens
FROM g, n WHERE pos < n.full GROUP BY pos // 512
"""


def span_corruption_examples(spark: SparkSession, root: str) -> DataFrame:
    blocks = packed_blocks(spark, root, SPAN_BLOCK)
    return tx.span_corrupt(blocks, "tokens", "block_id", SPAN_BLOCK).select("block_id", "inputs", "targets")


def instruction_mixture(spark: SparkSession, root: str, total: int | None = None,
                        proportions: dict[str, float] | None = None) -> DataFrame:
    """Draw a source mixture and write it as 32 JSON-lines shards.

    Source s has quota ``int(p_s * N)``. A source with at least that many rows is
    sampled without replacement at rate quota / rows by a hash of the pair id; a smaller
    one is drawn with replacement, so some of its rows come several times and some never.
    """
    proportions = proportions or MIXTURE
    df = pairs(spark, root)
    counts = {r["task_source"]: r["count"] for r in df.groupBy("task_source").count().collect()}  # one row per source
    n = total if total is not None else sum(counts.values())
    drawn = df.limit(0)
    for source, share in proportions.items():
        rows, quota = df.where(F.col("task_source") == source), int(share * n)
        if quota <= counts.get(source, 0):
            part = rows.where(unit_hash(F.col("pair_id"), SEED) < F.lit(quota / max(counts.get(source, 0), 1)))
        else:
            part = relational.draw_rows(rows, quota, [F.col("pair_id")], SEED)
        drawn = drawn.unionByName(part)
    path = new_work_dir(spark, "instruction_mixture")
    drawn.repartition(MIXTURE_SHARDS).write.option("ignoreNullFields", "false").json(f"{path}/shards")
    stored = spark.read.schema(df.schema).json(f"{path}/shards")
    stored.groupBy("task_source").count().write.parquet(f"{path}/drawn_counts")
    return stored


def curriculum_sample(spark: SparkSession, root: str, epoch: int = 1, epochs: int = 3) -> DataFrame:
    """One epoch's sample from easy, medium and hard tiers (by input length terciles).

    With p = epoch / epochs the shares of all rows are 0.7(1-p), max(0.2(1-p), 0.1)
    and min(0.1p, 0.9); each tier's quota is capped at its size and drawn with
    replacement at hashed positions of the tier's rank order.
    """
    df = pairs(spark, root).withColumn("__len", tx.token_count(F.coalesce(F.col("inputs"), F.lit(""))))
    lo, hi = df.agg(F.percentile_approx("__len", [1 / 3, 2 / 3], 10_000)).first()[0]
    tier = F.when(F.col("__len") <= lo, "low").when(F.col("__len") <= hi, "medium").otherwise("high")
    tiered = df.withColumn("tier", tier)
    ranked = running_aggregates(
        tiered, ["tier"], [F.col("pair_id")], F.floor(F.col("pair_id") / 65536),
        [RunningAgg("__rank", "count", F.lit(1), THROUGH)],
    )
    sizes = {r["tier"]: r["count"] for r in tiered.groupBy("tier").count().collect()}  # three rows
    n = sum(sizes.values())
    p = epoch / epochs
    shares = {"low": 0.7 * (1 - p), "medium": max(0.2 * (1 - p), 0.1), "high": min(0.1 * p, 0.9)}
    draws = None
    for t, share in shares.items():
        size = sizes.get(t, 0)
        quota = min(int(share * n), size)
        if quota <= 0:
            continue
        d = spark.range(quota).select(
            F.lit(t).alias("tier"),
            F.col("id").alias("draw"),
            (F.floor(unit_hash(F.concat_ws(":", F.lit(epoch), F.lit(t), F.col("id")), SEED) * size) + 1)
            .cast("bigint").alias("__rank"),
        )
        draws = d if draws is None else draws.unionByName(d)
    sample = ranked.join(draws, ["tier", "__rank"]).drop("__rank", "__len")
    return sample.withColumn("epoch", F.lit(epoch))
