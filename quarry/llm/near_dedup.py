"""Near-duplicate documents by bottom-k sketches and exact Jaccard checks.

1. Each text becomes its set of hashed word shingles and a sketch: the k
   smallest hashes. Equal sets are one *class*, so copies cost nothing later.
2. Inverted lists of the retained values give candidates. Two sets that are
   similar enough share many retained values, so each class needs only its
   rarest ones (prefix filtering). Common passages drop out of the lists, unless
   they make up most of a text.
3. In each list all classes are compared with one pivot, the member whose values
   are the most common. It is the closest to what a group was copied from, so
   this joins large groups in linear time.
4. Lists that still hold several components are joined once more, by the member
   with the fewest shingles of its own. Members that are then left meet where they
   share one of their rarest shingles, now of the full sets: a common passage that
   is only a part of them doesn't bring them together.
5. A pair's similarity is estimated from the sketch of its union, and the pairs
   that may pass are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.staging import read_table, stage

SHINGLE_WORDS = 5
SKETCH_SIZE = 32
# At a similarity of 0.75 two sketches share 24 values on average; fewer than 12
# has a probability of about one in a million.
LEAST_SHARED = 12


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased (A-Z) words between ASCII white space, in UTF-8.

    Methods of bytes know ASCII alone, so other letters and spaces stay.
    """
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles.

    A text with fewer than ``size`` words has one shingle, all its words; a
    text without words has none.
    """
    words = words_of(text)
    values = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not len(values):
        return values
    span = min(size, len(values))
    rolled = np.full(len(values) - span + 1, len(values) if span < size else size, np.uint64)
    for k in range(span):
        rolled *= np.uint64(0x9E3779B97F4A7C15)
        rolled += values[k:len(values) - span + 1 + k]
    rolled = np.sort(mix(rolled))
    return rolled[np.append(True, rolled[1:] != rolled[:-1])]


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``set_id`` (digest of the whole set, null if empty), ``n_shingles``
    and ``retained`` (the smallest hashes, ascending) of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s[:SKETCH_SIZE].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "set_id", "n_shingles", "retained"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, set_id binary, n_shingles long, retained array<long>")


def candidate_lists(classes: DataFrame) -> DataFrame:
    """Inverted lists (``value``, ``set_id``) of each class's rarest retained values,
    and its ``weight``: how common its values are.

    A pair to be found shares at least ``least`` retained values. With the
    values in one common order, rare ones first, it must then share one of the
    first ``size - least + 1`` of either sketch.
    """
    values = classes.select("set_id", F.explode("retained").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("uses")).where("uses > 1")
    retained = F.size("retained")
    least = F.least(F.lit(LEAST_SHARED), F.ceil(retained * 0.75))
    common = (values.join(shared, "value").groupBy("set_id")
              .agg(F.sort_array(F.collect_list(F.struct("uses", "value"))).alias("common")))
    prefix = classes.select("set_id", (retained - least + 1).cast("int").alias("prefix"), retained.alias("all"))
    rarest = F.slice("common", 1, F.greatest(F.lit(0), F.col("prefix") - F.col("all") + F.size("common")))
    weight = F.aggregate("common", F.lit(0.0), lambda total, c: total + F.log(c["uses"].cast("double")))
    return (common.join(prefix, "set_id")
            .select("set_id", weight.alias("weight"), F.explode(rarest).alias("c")).select("c.value", "set_id", "weight"))


def full_sets(ids: DataFrame, classes: DataFrame, docs: DataFrame) -> DataFrame:
    """``set_id`` and ``members`` (all shingles, sorted as unsigned) of some classes."""
    wanted = ids.select("set_id").distinct().join(classes.select("set_id", "doc_id"), "set_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), batch.column("set_id"),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["found", "set_id", "members"])

    texts = docs.select(F.col("doc_id").alias("id"), "text").join(
        wanted, F.col("id").eqNullSafe(F.col("doc_id"))).select("text", "set_id")
    return stage(texts.mapInArrow(run, "found binary, set_id binary, members array<long>")
                 .where("found = set_id").dropDuplicates(["set_id"]).select("set_id", "members"), "full-sets")


def may_be_similar(a: Column, b: Column, percent: int) -> Column:
    """Whether the sketch of the union of two sets holds enough common values.

    A union below the sketch's size is whole, which makes the answer exact.
    """
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH_SIZE)
    both = F.size(F.array_intersect(F.array_intersect(a, b), union))
    return F.when(F.size(union) < SKETCH_SIZE, both * 100 >= F.size(union) * percent).otherwise(both >= LEAST_SHARED)


def confirm(pairs: DataFrame, classes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets have the similarity asked for."""
    sketches = classes.select("set_id", "retained", "n_shingles")
    left = sketches.select(F.col("set_id").alias("a"), F.col("retained").alias("ra"), F.col("n_shingles").alias("na"))
    right = sketches.select(F.col("set_id").alias("b"), F.col("retained").alias("rb"), F.col("n_shingles").alias("nb"))
    likely = stage(
        pairs.distinct().join(left, "a").join(right, "b")
        .where(F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent)
        .where(may_be_similar(F.col("ra"), F.col("rb"), percent)).select("a", "b"), "likely-pairs")
    sets = full_sets(likely.select(F.explode(F.array("a", "b")).alias("set_id")), classes, docs)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = []
            for x, y in zip(batch.column("ma"), batch.column("mb")):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = len(np.intersect1d(x, y, assume_unique=True))
                passed.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(
                pa.array(passed, pa.bool_()))

    return stage(
        likely.join(sets.select(F.col("set_id").alias("a"), F.col("members").alias("ma")), "a")
        .join(sets.select(F.col("set_id").alias("b"), F.col("members").alias("mb")), "b")
        .mapInArrow(compare, "a binary, b binary"), "links")


def pivot_pairs(lists: DataFrame) -> DataFrame:
    """Every member of a list with the list's most common member."""
    pivots = lists.groupBy("value").agg(F.max(F.struct("weight", "set_id")).alias("pivot"))
    pair = F.array_sort(F.array("pivot.set_id", "set_id"))
    return (lists.join(pivots, "value").where("pivot.set_id <> set_id")
            .select(pair[0].alias("a"), pair[1].alias("b")))


def open_members(lists: DataFrame, components: DataFrame) -> DataFrame:
    """The lists that hold several components, with each member's and the largest ``main`` one."""
    placed = lists.drop("component").join(components, "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    counts = placed.groupBy("value", "component").agg(F.count("*").alias("members"))
    mixed = (counts.groupBy("value").agg(F.max(F.struct("members", "component")).alias("main"), F.count("*").alias("parts"))
             .where("parts > 1").select("value", F.col("main.component").alias("main")))
    return placed.join(mixed, "value")


def with_own(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds ``own``, how many of a member's shingles no other member of any list has."""
    alone = (sets.select("set_id", F.explode("members").alias("shingle")).groupBy("shingle")
             .agg(F.count("*").alias("uses"), F.min("set_id").alias("set_id")).where("uses = 1")
             .groupBy("set_id").agg(F.count("*").alias("own")))
    return members.select("value", "set_id", "component").join(alone, "set_id", "left").withColumn(
        "own", F.coalesce("own", F.lit(0)))


def rare_lists(sets: DataFrame, percent: int) -> DataFrame:
    """Inverted lists (``value``, ``set_id``, size ``n``, ``early``) of the rarest shingles of full sets.

    Similar sets share at least ``percent`` of either one's shingles. In one common
    order, rare ones first, they share one of those that remain and one more. The
    smaller set shares even more of its own, so there the value is an ``early`` one.
    """
    each = sets.select("set_id", F.size("members").alias("n"), F.explode("members").alias("value"))
    shared = each.groupBy("value").agg(F.count("*").alias("uses")).where("uses > 1")
    common = each.join(shared, "value").groupBy("set_id", "n").agg(
        F.sort_array(F.collect_list(F.struct("uses", "value"))).alias("common"))
    alone = F.col("n") - F.size("common")
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - alone
    early = F.col("at") + F.col("alone") <= F.col("n") - F.ceil(F.col("n") * (2 * percent) / (100 + percent))
    rarest = F.slice("common", 1, F.greatest(F.lit(0), prefix.cast("int")))
    return (common.select("set_id", "n", alone.alias("alone"), F.posexplode(rarest).alias("at", "c"))
            .select("c.value", "set_id", "n", early.alias("early")))


def centre_pairs(members: DataFrame) -> DataFrame:
    """Every member of a list with the one that has the fewest shingles of its own."""
    centres = members.groupBy("value").agg(F.min(F.struct("own", "set_id", "component")).alias("centre"))
    pair = F.array_sort(F.array("centre.set_id", "set_id"))
    return (members.join(centres, "value").where("centre.component <> component")
            .select(pair[0].alias("a"), pair[1].alias("b")))


def open_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Members of one list that are in different components, if their sizes are close enough.

    Members outside a list's largest component meet the others.
    """
    strays = members.where("component <> main").select(
        "value", F.col("set_id").alias("x"), F.col("component").alias("cx"), F.col("n").alias("nx"),
        F.col("early").alias("ex"))
    return (strays.join(members, "value")
            .where(F.when(F.col("nx") <= F.col("n"), F.col("ex")).otherwise(F.col("early")))
            .where((F.col("cx") != F.col("component")) & (F.least("nx", "n") * 100 >= F.greatest("nx", "n") * percent))
            .select(F.least("x", "set_id").alias("a"), F.greatest("x", "set_id").alias("b")))


def near_copies(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Connected groups of documents whose shingle sets are similar.

    Reads ``doc_id`` and ``text``; other columns are ignored. Two documents are
    linked when their sets' intersection is at least ``percent`` of the union.
    Returns one row for each input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` that links reach, itself
    included) and ``kept`` (whether that is the row's own id)``. Null, empty and
    blank texts have no shingles and stay alone. A null id is never the
    smallest, so a null id alone has a null component and is kept.
    """
    sketched = stage(sketch(docs), "sketches")
    classes = stage(sketched.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
        F.first("retained").alias("retained")), "classes")
    lists = stage(candidate_lists(classes), "lists")
    links = confirm(pivot_pairs(lists), classes, docs, percent)
    components = connected_components(links)
    still_open = stage(open_members(lists, components), "open")
    sets = full_sets(still_open, classes, docs)
    links = links.unionByName(confirm(centre_pairs(stage(with_own(still_open, sets), "open-own")), classes, docs, percent))
    components = connected_components(links)
    rest = stage(open_members(rare_lists(sets, percent), components), "open-rare")
    links = links.unionByName(confirm(open_pairs(rest, percent), classes, docs, percent))
    components = connected_components(links)
    placed = classes.join(components, "set_id", "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    # Stored, so that the join below has a plain shuffle that is split where one class has many copies.
    of_class = stage(placed.join(smallest, "component").select("set_id", "component_id"), "class-components")
    return (sketched.join(of_class, "set_id", "left")
            .withColumn("component_id", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return near_copies(read_table(spark, tables_dir, "documents"))
