"""Secrets in text: known forms, and strings that look randomly generated.

Known forms are found by pattern. Other long strings are tested for
randomness over the alphabet of the encoding they seem to be in:

* chi-squared: are all symbols about equally frequent? Readable text is far
  from that, which gives the probability that a readable string looks as even;
* runs above and below the alphabet's middle, and the correlation of
  neighbouring symbols: a random string passes both.

Long strings carry more evidence, so each string's share of the allowed false
discoveries is in proportion to its length (weighted Benjamini-Hochberg).
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.staging import read_table, stage

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
LONG_HEX = r"[0-9a-f]{32,}"
KINDS = ("assign", "access", "hex", "random")
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
# Pattern of an encoded string and its alphabet, the narrowest first.
ENCODINGS = (
    (r"^[0-9a-f]+$", "0123456789abcdef"),
    (r"^[0-9A-F]+$", "0123456789ABCDEF"),
    (r"^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
# Probability that two letters of a readable text are the same.
TEXT_REPEATS = 0.065
# In small alphabets: how many times more often than evenly drawn symbols.
LEAST_REPEATS = 2.5
# Two-sided limit, in standard deviations, of the runs and correlation tests.
RANDOM_LIMIT = 3.5
FALSE_DISCOVERIES = 0.01
# Elements that are summed by copying before a new block begins.
BLOCK = 256
SPAN = "array<struct<start:int,end:int,found:string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def running_totals(values: Column) -> Column:
    """The sum of an array of integers up to and with each element.

    An array grows by being copied, so totals are built in blocks of ``BLOCK``
    elements, which keeps the time in proportion to the length.
    """
    def add(state: Column, value: Column) -> Column:
        total = state["at"] + value
        return F.struct(total.alias("at"), F.concat(state["totals"], F.array(total)).alias("totals"))

    def add_block(state: Column, block: Column) -> Column:
        moved = F.transform(block["totals"], lambda total: total + state["at"])
        return F.struct((state["at"] + block["at"]).alias("at"), F.concat(state["blocks"], F.array(moved)).alias("blocks"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("totals"))
    no_blocks = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<int>>").alias("blocks"))
    blocks = bound(values, lambda all_values: F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(all_values)), F.lit(BLOCK)),
        lambda first: F.aggregate(F.slice(all_values, first, F.lit(BLOCK)), none, add)))
    return F.flatten(F.aggregate(blocks, no_blocks, add_block)["blocks"])


def find_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Start, end (exclusive) and a group's text for every match, in characters.

    The pieces between the matches and the matches themselves alternate, so
    their running lengths are the positions.
    """
    pieces = F.split(text, pattern, -1)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = whole if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # The last piece follows the last match and has none of its own.
    matches = F.filter(F.arrays_zip(pieces.alias("piece"), whole.alias("whole"), part.alias("part")),
                       lambda m: m["whole"].isNotNull())

    def placed(found: Column) -> Column:
        ends = running_totals(F.transform(found, lambda m: F.length(m["piece"]) + F.length(m["whole"])))
        return F.zip_with(found, ends, lambda m, end: F.struct(
            (end - F.length(m["whole"])).alias("start"), end.alias("end"), m["part"].alias("found")))

    return F.when(text.rlike(pattern), bound(matches, placed)).otherwise(F.array().cast(SPAN))


def known_secrets(text: Column) -> Column:
    """``start``, ``kind`` (place in ``KINDS``) and ``end`` of every known form, sorted."""
    assigned = F.filter(find_spans(text, ASSIGNED, 2), lambda s: F.length(s["found"]) >= 8)

    def of_kind(spans: Column, kind: str) -> Column:
        number = F.lit(KINDS.index(kind)).alias("kind")
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), number, s["end"].alias("end")))

    return F.array_sort(F.concat(
        of_kind(assigned, "assign"), of_kind(find_spans(text, ACCESS_KEY), "access"),
        of_kind(find_spans(text, LONG_HEX), "hex")))


def normal_below(z: Column) -> Column:
    """Standard normal distribution function, to about seven decimal places."""
    t = 1 / (1 + 0.2316419 * F.abs(z))
    series = F.lit(0.0)
    for factor in (1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530):
        series = t * (series + factor)
    tail = F.exp(-z * z / 2) / math.sqrt(2 * math.pi) * series
    return F.when(z < 0, tail).otherwise(1 - tail)


def text_likeness(found: DataFrame) -> DataFrame:
    """Adds ``n`` and ``p`` to strings (``found``): how likely a readable string
    of that length looks as random. One that fails the runs or the correlation
    test has 1."""
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, symbols in reversed(ENCODINGS[:-1]):
        alphabet = F.when(F.col("found").rlike(pattern), F.lit(symbols)).otherwise(alphabet)
    plain = F.translate(F.regexp_replace("found", "=+", ""), "-_", "+/")
    coded = (found.withColumns({"alphabet": alphabet, "plain": plain})
             .withColumn("codes", F.transform(F.split("plain", ""), lambda c: F.position(c, F.col("alphabet"))))
             .withColumn("codes", F.filter("codes", lambda c: c > 0))
             .withColumns({"n": F.size("codes"), "k": F.length("alphabet")})
             .withColumn("next", F.zip_with(
                 F.slice("codes", F.lit(1), F.greatest(F.lit(0), F.col("n") - 1)),
                 F.slice("codes", F.lit(2), F.greatest(F.lit(0), F.col("n") - 1)),
                 lambda a, b: F.struct(a.alias("a"), b.alias("b")))))
    n, k = F.col("n").cast("double"), F.col("k").cast("double")
    pairs = F.greatest(n - 1, F.lit(1.0))
    squares = F.aggregate(F.array_distinct("codes"), F.lit(0.0), lambda total, c: total + F.pow(
        F.size(F.filter("codes", lambda x: x == c)), F.lit(2.0)))
    chi = k * squares / F.greatest(n, F.lit(1.0)) - n
    excess = k * F.greatest(F.lit(TEXT_REPEATS), LEAST_REPEATS / k) - 1
    from_text = (chi - (k - 1) - pairs * excess) / F.sqrt(2 * (k - 1) + 4 * pairs * excess)
    changes = F.size(F.filter("next", lambda x: (x["a"] * 2 > F.col("k")) != (x["b"] * 2 > F.col("k"))))
    runs = (changes - pairs / 2) / (F.sqrt(pairs) / 2)
    middle = (k + 1) / 2
    together = F.aggregate("next", F.lit(0.0), lambda total, x: total + (x["a"] - middle) * (x["b"] - middle))
    correlation = together / ((k * k - 1) / 12 * F.sqrt(pairs))
    passes = (F.abs(runs) < RANDOM_LIMIT) & (F.abs(correlation) < RANDOM_LIMIT)
    return (coded.withColumn("p", F.when(passes, normal_below(from_text)).otherwise(1.0))
            .drop("alphabet", "plain", "codes", "k", "next"))


def apart_from_known(scanned: DataFrame) -> DataFrame:
    """The strings (``row``, ``start``, ``end``, ``found``) that touch no known form of their text.

    Spans are put in order, and the known forms that begin before a string's end are
    summed up by how far they reach, so long texts with many of both take no longer
    than sorting them.
    """
    alone = scanned.where(F.size("known") == 0).select("row", F.inline("strings"))
    of_known = F.transform("known", lambda k: F.struct(
        k["start"].alias("at"), F.lit(1).alias("order"), k["end"].alias("reach"),
        F.lit(None).cast("struct<start:int,end:int,found:string>").alias("s")))
    of_strings = F.transform("strings", lambda s: F.struct(
        s["end"].alias("at"), F.lit(0).alias("order"), F.lit(None).cast("int").alias("reach"), s.alias("s")))
    before = Window.partitionBy("row").orderBy("at", "order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    beside = (scanned.where((F.size("known") > 0) & (F.size("strings") > 0))
              .select("row", F.inline(F.concat(of_known, of_strings)))
              .withColumn("reach", F.max("reach").over(before))
              .where("s is not null and (reach is null or reach <= s.start)").select("row", "s.*"))
    return alone.unionByName(beside)


def discovery_limit(tested: DataFrame, share: float) -> float:
    """The largest p per character at which ``share`` of the finds may be false.

    Weighted Benjamini-Hochberg with weights in proportion to length: with m
    finds at p / n <= x, x may be at most share * m / (sum of all n). Counts by
    logarithmic bins, at most a few hundred, stand for the sorted list.
    """
    width = 20.0
    value = F.greatest(F.col("p"), F.lit(1e-12)) / F.greatest(F.col("n"), F.lit(1))
    bins = tested.groupBy(F.ceil(F.log10(value) * width).alias("bin")).agg(
        F.count("*").alias("m"), F.sum("n").alias("n"))
    found = F.sum("m").over(Window.orderBy("bin"))
    edge = F.pow(F.lit(10.0), F.col("bin") / width)
    limit = (bins.select("bin", found.alias("found"), F.sum("n").over(Window.partitionBy()).alias("all"))
             .where(edge * F.col("all") <= share * F.col("found")).agg(F.max(edge)).first()[0])
    return limit or 0.0


def scan_secrets(docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> DataFrame:
    """Secrets in every whole text.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    for each input row: ``doc_id``, ``known`` and ``random``, arrays of ``start``,
    ``kind`` (place in ``KINDS``) and ``end`` (exclusive), in characters. Known
    forms are always reported; random-looking strings that touch none are added.
    Null and empty texts have none. Repeated rows each have their own spans.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = stage(docs.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), known_secrets(text).alias("known"),
        find_spans(text, CANDIDATE).alias("strings")), "spans")
    tested = stage(text_likeness(apart_from_known(scanned)), "tested-strings")
    limit = discovery_limit(tested, false_discoveries)
    random = (tested.where(F.col("p") <= F.lit(limit) * F.col("n")).groupBy("row").agg(F.array_sort(F.collect_list(
        F.struct("start", F.lit(KINDS.index("random")).alias("kind"), "end"))).alias("random")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return scanned.join(random, "row", "left").select("doc_id", "known", F.coalesce("random", none).alias("random"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def found_secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of secrets in all documents."""
    found = scan_secrets(read_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(span_list(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        span_list(F.array_sort(F.concat("known", "random"))).alias("spans"))
