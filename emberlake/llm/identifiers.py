"""Personal identifiers: fixed patterns first, then contexts learned from what they find.

The fixed patterns give the seeds. The word in front of a seed is a lexical pattern. A
graph links patterns with the identifier-like tokens (those with a digit or an @) that
follow them. Scores pass from seeds to patterns and from patterns to tokens, a few times;
patterns that nearly always introduce one kind then reveal tokens of that kind which no
fixed pattern covers. Everything is built from DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.session import materialize

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "[A-Za-z0-9._%+-]"
# Possessive forms of the plain patterns; a run is entered only at its start or where the
# previous match ended, so long runs cost one pass.
_PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
_OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
BROADCAST_PATTERNS = 100_000


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        double = digit * 2
        return total + F.when(i % 2 == 1, digit).when(double > 9, double - 9).otherwise(double)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, found: Column) -> Column:
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return found.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str) -> Column:
    """All matches in order as ``(start, end, found, word)``; ``word`` stands before it."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.split(text, pattern, -1)
    empty = F.array().cast("array<struct<start:int,end:int,found:string,word:string>>")
    pairs = F.zip_with(pieces, found, lambda piece, match: F.struct(piece.alias("piece"), match.alias("match")))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["piece"])
        end = start + F.length(x["match"])
        word = F.lower(F.regexp_extract(F.right(x["piece"], F.lit(60)), r"(\S+)\s+$", 1))
        row = F.struct(start.alias("start"), end.alias("end"), x["match"].alias("found"), word.alias("word"))
        return F.struct(end.alias("at"), F.concat(state["rows"], F.array(row)).alias("rows"))

    walked = F.aggregate(F.filter(pairs, lambda x: x["match"].isNotNull()),
                         F.struct(F.lit(0).alias("at"), empty.alias("rows")), step)
    return F.when(F.size(found) > 0, walked["rows"]).otherwise(empty)


def _plain_spans(text: Column, number: int) -> Column:
    """Spans of one kind that its fixed pattern finds and its check accepts."""
    kind = KINDS[number]
    valid = F.filter(_matches(text, _PATTERNS[kind]), lambda x: _valid(kind, x["found"]))
    return F.transform(valid, lambda x: F.struct(
        F.lit(number).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), F.xxhash64(x["found"]).alias("value")))


def _count(spans: Column, number: int) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == number)).cast("long")


def _written(spans: Column) -> Column:
    """``kind:start:end`` by kind as listed, then start, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(
        ":", F.get(kinds, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")


def find_identifiers(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     confidence: float = 0.9, support: int = 5, rounds: int = 3) -> DataFrame:
    """E-mail addresses, IP addresses, card and phone numbers of every text.

    Returns one row per input row: the id, ``n_email``, ``n_ip``, ``n_card``, ``n_phone`` and
    ``plain_spans`` for what the fixed patterns find, and ``spans`` with those that learned
    contexts add. Spans read ``kind:start:end`` in code points, end exclusive.

    A context is trusted when at least ``support`` different tokens of a kind follow it and
    they make up ``confidence`` of all tokens that do.

    Defined cases: null texts count as empty; repeated rows give equal rows and count once
    for a context. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    docs = documents.select(F.col(id_column).alias("id"), text.alias("text"))
    plain = [_plain_spans(F.col("text"), number) for number in range(len(KINDS))]
    scanned = materialize(docs.select("id", F.xxhash64("id", "text").alias("row_key"), F.concat(*plain).alias("plain"),
                                      _matches(F.col("text"), _TOKEN).alias("tokens")), "identifier_spans")
    added = _learned(scanned, confidence, support, rounds)
    spans = F.concat("plain", F.coalesce("added", F.array().cast("array<struct<kind:int,start:int,end:int,value:long>>")))
    counts = [_count(F.col("plain"), number).alias(f"n_{kind}") for number, kind in enumerate(KINDS)]
    return scanned.drop("tokens").join(added, "row_key", "left").select(
        F.col("id").alias(id_column), *counts, _written(F.col("plain")).alias("plain_spans"), _written(spans).alias("spans"))


def _learned(scanned: DataFrame, confidence: float, support: int, rounds: int) -> DataFrame:
    """Spans that trusted contexts add, as ``(row_key, added)``."""
    token = F.explode("tokens").alias("token")
    tokens = scanned.where(F.size("tokens") > 0).select("row_key", "plain", token).select("row_key", "plain", "token.*")
    # A token is a seed where a plain span starts in it, and no candidate where one only reaches into it.
    over = F.filter("plain", lambda x: (x["start"] < F.col("end")) & (x["end"] > F.col("start")))
    tokens = tokens.withColumn("over", over).withColumn("kind", F.get("over", F.lit(0))["kind"])
    tokens = tokens.withColumn("trimmed", F.length(F.regexp_extract("found", r"[.,;:!?)\]}\"']*$", 0)))
    tokens = tokens.withColumn("found", F.coalesce(F.get("over", F.lit(0))["value"], F.xxhash64("found")))
    tokens = tokens.where("word != '' and (kind is null or over[0].start >= start)")
    edges = materialize(tokens.groupBy("word", "found").agg(F.max("kind").alias("kind")), "identifier_edges")
    seeds = edges.where("kind is not null").select("found", F.col("kind").alias("as"), F.lit(1.0).alias("score")).distinct()
    sizes = edges.groupBy("word").agg(F.count("*").alias("tokens")).where(F.col("tokens") >= support)
    scores, patterns = seeds, None
    for _ in range(rounds):
        follows = edges.join(scores, "found").groupBy("word", "as").agg(F.sum("score").alias("score"), F.count("*").alias("n"))
        patterns = (follows.join(sizes, "word").withColumn("trust", F.col("score") / F.col("tokens"))
                    .where((F.col("trust") >= confidence) & (F.col("n") >= support)).select("word", "as", "trust"))
        patterns = materialize(patterns, "identifier_patterns")
        new = edges.where("kind is null").join(patterns, "word").groupBy("found", "as").agg(F.max("trust").alias("score"))
        scores = seeds.union(new)
    if patterns.count() <= BROADCAST_PATTERNS:
        patterns = F.broadcast(patterns)
    hits = tokens.where("kind is null").join(patterns, "word")
    span = F.struct(F.col("as").alias("kind"), F.col("start"), (F.col("end") - F.col("trimmed")).alias("end"), F.col("found").alias("value"))
    return hits.groupBy("row_key").agg(F.collect_set(span).alias("added"))
