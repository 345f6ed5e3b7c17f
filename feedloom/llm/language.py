"""Tell a text's language by rank-order profiles of character n-grams.

A language's profile ranks its most frequent n-grams of one to three letters. A text's own
ranking is compared with each profile: every n-gram costs the distance between its two
ranks, or the most possible if the profile lacks it. The nearest profile wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.memory import remember

UNDETERMINED = "und"
TEXT_RANKS, PROFILE_RANKS = 400, 1000


def _letters() -> np.ndarray:
    """Each code point itself if it is a letter, else 0."""
    points = np.arange(0x110000, dtype=np.int64)
    return np.where(np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool), points, 0)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of up to three characters as numbers, and their counts.

    Runs of anything but letters count as one space, which also stands at both ends.
    """
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    c = remember("letters", _letters)[points]
    c = np.concatenate([[0], c, [0]])
    c = c[(c > 0) | np.append(True, c[:-1] > 0)]
    if len(c) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    c = c if c[-1] == 0 else np.append(c, 0)
    two = c[:-1] << 21 | c[1:]
    three = c[:-2] << 42 | two[1:]
    grams = np.sort(np.concatenate([c[c > 0], two | 1 << 62, three]))
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    return grams[first], np.diff(np.append(first, len(grams)))


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[i, j]``: rank of ``grams[j]`` in the profile of ``names[i]``."""

    names: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and 1 minus its mean distance as a share of the largest."""
        grams, counts = ngrams(text)
        if not len(grams) or not self.names:
            return UNDETERMINED, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:TEXT_RANKS]]
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == top, self.ranks[:, at], PROFILE_RANKS)
        missing = ranks == PROFILE_RANKS
        away = np.where(missing, PROFILE_RANKS, np.abs(ranks - np.arange(len(top))))
        distance = away.mean(axis=1)
        best = int(distance.argmin())
        return self.names[best], float(1 - distance[best] / PROFILE_RANKS)


def learn_profiles(labelled: DataFrame, per_language: int = 2000) -> LanguageProfiles:
    """Learn a profile for each ``lang`` from ``text``.

    Uses about ``per_language`` rows of each language, chosen by a hash of the text. Rows
    with a null in either column are ignored. Without rows every text is undetermined.
    """
    rows = labelled.select("lang", "text").where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageProfiles([], np.zeros(0, np.int64), np.zeros((0, 0), np.int64))
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, per_language / n))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.to_pandas()
            for lang, texts in table.groupby("lang")["text"]:
                found = [ngrams(text) for text in texts]
                grams, inverse = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                n = np.bincount(inverse, np.concatenate([c for _, c in found]), len(grams))
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams,
                     "n": n.astype(np.int64)})

    counts = (rows.where(draw < F.element_at(share, F.col("lang")))
              .mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (counts.withColumn("rank", F.row_number().over(order) - 1)
           .where(F.col("rank") < PROFILE_RANKS).select("lang", "gram", "rank").toPandas())
    names = sorted(top["lang"].unique())
    grams = np.unique(top["gram"].to_numpy(np.int64))
    ranks = np.full((len(names), len(grams)), PROFILE_RANKS)
    ranks[np.searchsorted(names, top["lang"].to_numpy(str)),
          np.searchsorted(grams, top["gram"].to_numpy(np.int64))] = top["rank"]
    return LanguageProfiles(names, grams, ranks)


def identify_language(text: str | Column, profiles: LanguageProfiles) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each whole text.

    Null texts and texts without letters are ``und`` with score 0.
    """
    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.identify(t) for t in texts], columns=["lang", "score"])

    return identify(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents that no profile is learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by profiles learned from those not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    profiles = learn_profiles(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"),
                        identify_language("text", profiles).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
