"""Mix overlapping sources to target weights by a min-cost flow.

A document may belong to several sources. Documents are summed by membership pattern (the
set of sources that hold them), and a flow routes each pattern's words to the quotas of its
sources. Every further pass over a pattern costs more than the one before, so the flow
repeats documents only where a quota can't be met otherwise. Only the totals per pattern
reach the driver. Inside a pattern a seeded hash decides which documents are taken.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.session import stage

BUCKETS = 65_536


def word_count(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sizes: dict, weights: dict, total: float, most: int = 3) -> dict:
    """Split ``total`` by weight; no source gets over ``most`` times its size.

    What a source can't take goes to the others by their weights, again until none is over.
    """
    targets, open_, left = {}, {s for s in sizes if weights[s] > 0}, total
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * unit > most * sizes[s]}
        if not full:
            targets |= {s: weights[s] * unit for s in open_}
            break
        targets |= {s: float(most * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_ -= full
    return {s: targets.get(s, 0.0) for s in sizes}


def route_words(patterns: dict[tuple, int], quotas: dict, most: int = 3) -> dict[tuple, int]:
    """Words to take from each pattern: a min-cost flow from patterns to source quotas.

    ``patterns`` maps a tuple of sources to the words it holds. The n-th pass over a pattern
    costs n - 1 a word. Shortest augmenting paths are searched until the quotas are full or
    no capacity is left.
    """
    begin, end, edges, out = "begin", "end", [], {}

    def link(a, b, capacity: int, cost: int) -> None:
        for node, edge in ((a, [b, capacity, cost]), (b, [a, 0, -cost])):
            out.setdefault(node, []).append(len(edges))
            edges.append(edge)

    for pattern, words in patterns.items():
        for nth in range(most):
            link(begin, ("pattern", pattern), words, nth)
        for source in pattern:
            link(("pattern", pattern), ("source", source), most * words, 0)
    for source, quota in quotas.items():
        link(("source", source), end, quota, 0)
    while True:
        cost, via, queue = {begin: 0}, {}, deque([begin])
        while queue:
            node = queue.popleft()
            for e in out.get(node, []):
                to, capacity, price = edges[e]
                if capacity > 0 and cost[node] + price < cost.get(to, float("inf")):
                    cost[to], via[to] = cost[node] + price, e
                    queue.append(to)
        if end not in cost:
            break
        path, node = [], end
        while node != begin:
            path.append(via[node])
            node = edges[via[node] ^ 1][0]
        amount = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= amount
            edges[e ^ 1][1] += amount
    return {p: sum(edges[e][1] for e in out[("pattern", p)] if edges[e][0] == begin)
            for p in patterns}


def take_words(records: DataFrame, wanted: DataFrame, whole: bool = False) -> DataFrame:
    """Add ``taken``: the words the mix takes from each record, repeats counted.

    ``records`` hold ``pattern``, ``size`` and ``draw`` (a seeded hash); ``wanted`` holds
    ``pattern``, ``passes`` (full passes over the pattern) and ``rest`` (words beyond them).
    The rest goes to the lowest draws. The last of them gives only the words still missing,
    or with ``whole`` counts fully or not at all, whichever is nearer. Sums over draw
    buckets find the bucket where the rest ends, and only that bucket is summed row by row.
    """
    by_bucket = records.groupBy("pattern", "bucket").agg(F.sum("size").alias("words"))
    running = Window.partitionBy("pattern").orderBy("bucket")
    last = (by_bucket.withColumn("before", F.sum("words").over(running) - F.col("words"))
            .join(wanted, "pattern")
            .where("before < rest").groupBy("pattern")
            .agg(F.max(F.struct("bucket", "before")).alias("last")))
    plan = wanted.join(last, "pattern", "left").select(
        "pattern", "passes", "rest", F.coalesce("last.bucket", F.lit(-1)).alias("last_bucket"),
        F.coalesce("last.before", F.lit(0)).alias("last_before"))
    joined = records.join(F.broadcast(plan), "pattern")
    edge = Window.partitionBy("pattern").orderBy("draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.col("rest") - F.col("last_before") - F.coalesce(F.sum("size").over(edge), F.lit(0))
    part = (F.when(2 * left >= F.col("size"), F.col("size")).otherwise(0) if whole
            else F.greatest(F.lit(0), F.least("size", left)))
    at_edge = joined.where("bucket = last_bucket").withColumn("extra", part)
    others = joined.where("bucket <> last_bucket").withColumn(
        "extra", F.when(F.col("bucket") < F.col("last_bucket"), F.col("size")).otherwise(0))
    return (at_edge.unionByName(others)
            .withColumn("taken", (F.col("passes") * F.col("size") + F.col("extra")).cast("long"))
            .drop("passes", "rest", "last_bucket", "last_before", "extra"))


def mix_sources(docs: DataFrame, weights: list[float], sources: Column | None = None,
                most: int = 3, seed: int = 0, whole: bool = False) -> DataFrame:
    """Decide how many words of each document go into a mix as large as the corpus.

    ``sources`` is an array column with the sources of a document, by default the column
    ``source`` alone; a null source is a source of its own. In code point order, null last,
    the sources weigh ``weights``, repeated as often as needed. Returns ``doc_id``,
    ``pattern``, ``size`` (words), ``source_size`` and ``target`` (of the first source) and
    ``taken``; with ``whole`` that is a multiple of the size. Null and empty texts have size 0 and are never taken.
    Repeated rows count as rows. Reruns with one ``seed`` agree. The number of membership
    patterns, not of documents, bounds what the driver holds. Other columns are ignored.
    An empty table gives an empty one.
    """
    spark = docs.sparkSession
    members = F.array_sort(F.array_distinct(sources if sources is not None else F.array("source")))
    records = stage(
        docs.select("doc_id", members.alias("members"), word_count("text").alias("size"),
                    F.xxhash64(F.lit(seed), "doc_id", F.length("text")).alias("draw"))
        .withColumn("pattern", F.to_json("members", {"ignoreNullFields": "false"}))
        .withColumn("bucket", F.pmod(F.shiftright("draw", 40), F.lit(BUCKETS)))
        .withColumn("draw", F.struct("bucket", "draw")), "mix-records")
    totals = {r["pattern"]: (tuple(r["members"] or ()), r["words"]) for r in
              records.groupBy("pattern").agg(F.first("members").alias("members"),
                                             F.sum("size").alias("words")).collect()}
    sizes: dict = {}
    for pattern, words in totals.values():
        for source in pattern:
            sizes[source] = sizes.get(source, 0) + words
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = share_targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(names)},
                            sum(words for _, words in totals.values()), most)
    routed = route_words({p: words for p, words in totals.values()},
                         {s: round(t) for s, t in targets.items()}, most)
    rows = []
    for key, (pattern, words) in totals.items():
        passes, rest = divmod(routed[pattern], words) if words else (0, 0)
        first = pattern[0] if pattern else None
        rows.append((key, passes, rest, sizes.get(first, 0), targets.get(first, 0.0)))
    wanted = spark.createDataFrame(
        rows, "pattern string, passes long, rest long, source_size long, target double")
    taken = take_words(records, wanted.select("pattern", "passes", "rest"), whole)
    return (taken.join(F.broadcast(wanted.select("pattern", "source_size", "target")), "pattern")
            .select("doc_id", "pattern", "size", "source_size", "target", "taken"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix whose sources weigh 5, 2, 1 in turn."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_sources(docs, [5, 2, 1]).select("doc_id", "size", "source_size", "target", "taken")
