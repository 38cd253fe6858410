"""Find benchmark passages inside training documents with spaced seeds.

A seed is a mask over a few successive words: words under a 1 are hashed, words under a 0
are ignored. A copy with some words replaced still has many windows whose replaced words
fall under zeros, so its hashes meet those of the benchmark. Around every hit the whole
benchmark passage is laid over the document and the equal words are counted. All work is
DataFrame expressions; documents are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MASKS = ("11111", "1101011", "101101001")
BROADCAST_SEEDS = 1_000_000


def _words(text: str) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"\s+", " ")), " ")


def _seed(words: Column, at: Column, number: int, mask: str) -> Column:
    picked = [F.get(words, at + i) for i, c in enumerate(mask) if c == "1"]
    return F.xxhash64(F.lit(number), *picked)


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, percent: int = 80, masks=MASKS,
                       id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents that hold a benchmark passage with ``percent`` of its words in place.

    Returns one row per document and passage: ``(id, item id, first_word, equal_words,
    item_words)`` for the best place; documents without a passage do not appear.

    The seeds of the benchmark are broadcast while there are at most ``BROADCAST_SEEDS``;
    beyond that Spark joins them by hash.

    Defined cases: null and empty texts on either side match nothing; passages shorter
    than the shortest mask (five words) are not searched, as they also occur by chance;
    repeated documents or passages under one id give one row; rows with a null id are
    reported under null. Other columns are ignored.
    """
    items = (benchmark.select(F.col(item_column).alias("item"), _words(item_text).alias("passage"))
             .where(F.size("passage") >= min(map(len, masks))).distinct())
    items = items.withColumn("item_key", F.xxhash64("item", "passage"))
    seeds = None
    for number, mask in enumerate(masks):
        last = F.size("passage") - len(mask)
        part = (items.where(last >= 0).select("item_key", "passage", F.explode(F.sequence(F.lit(0), last)).alias("at"))
                .select("item_key", "at", F.size("passage").alias("item_words"),
                        _seed(F.col("passage"), F.col("at"), number, mask).alias("seed")))
        seeds = part if seeds is None else seeds.union(part)
    if seeds.count() <= BROADCAST_SEEDS:
        seeds, items = F.broadcast(seeds), F.broadcast(items)

    docs = documents.select(F.col(id_column).alias("doc"), _words(text_column).alias("words"))
    least = min(map(len, masks))
    places = (docs.where(F.size("words") >= least)
              .select("doc", "words", F.explode(F.sequence(F.lit(0), F.size("words") - least)).alias("place")))
    hashes = F.array(*[_seed(F.col("words"), F.col("place"), n, m) for n, m in enumerate(masks)])
    # A hit takes only the words under the passage along: Spark holds all hits of a document at
    # once, and whole documents would make that the square of a text's length.
    first = F.col("place") - F.col("at")
    hidden = F.greatest(-first, F.lit(0))
    hits = (places.select("doc", "words", "place", F.explode(hashes).alias("seed")).join(seeds, "seed")
            .select("doc", "item_key", "item_words", first.alias("first_word"), hidden.alias("hidden"),
                    F.slice("words", first + hidden + 1, F.col("item_words") - hidden).alias("under"))
            .join(items, "item_key"))
    equal = F.aggregate(
        F.sequence(F.col("hidden"), F.col("item_words") - 1), F.lit(0),
        lambda n, i: n + F.when(F.get("under", i - F.col("hidden")) == F.get("passage", i), 1).otherwise(0))
    found = (hits.select("doc", "item", "first_word", "item_words", equal.alias("equal_words"))
             .where(F.col("equal_words") * 100 >= F.col("item_words") * percent))
    best = F.max_by(F.struct("first_word", "equal_words", "item_words"),
                    F.struct(F.col("equal_words") / F.col("item_words"), -F.col("first_word")))
    return (found.groupBy("doc", "item").agg(best.alias("best"))
            .select(F.col("doc").alias(id_column), F.col("item").alias(item_column), "best.*"))
