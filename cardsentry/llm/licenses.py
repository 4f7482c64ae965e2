"""Licence notices found through a positional index of rare words.

A file is looked at only if it has all the words of some licence phrase. The index holds each phrase
under its rarest word, by inverse document frequency over the corpus. Only those words are looked up;
each finding fixes where the phrase would have to start, and there the other words must follow.
Everything runs as DataFrame operations, and no file's words leave its row.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.sources.storage import run_dir
from cardsentry.sources.tables import table_path

# Letters a-z, digits and everything beyond ASCII, after A-Z has been lower-cased.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that every scan reports, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Key phrases of particular versions and of licences that are quoted without their names.
FURTHER_PHRASES = {
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "apache license version 2 0": "apache-2.0",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
}


def words_of(text: Column) -> Column:
    """Words of a text; null counts as empty."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def _texts(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def scan_licenses(documents: DataFrame, base: dict[str, str] = BASE_PHRASES, further: dict[str, str] = FURTHER_PHRASES) -> DataFrame:
    """One row for each row of ``documents``, with the licence phrases found in its text.

    ``places`` holds (``label``, ``base``, ``start``) for every place of a phrase, ``start`` counting
    words from 0; it is null if there is none. ``n_words`` counts the words. ``score`` tells how much
    of the weight of the file's licence words lies in the phrases found, 0 to 1. Columns other than
    ``doc_id`` and ``text`` are ignored. A null or empty text has no words and no places; rows with a
    null or repeated ``doc_id`` are scanned like any other; an empty table gives no rows.
    """
    spark = documents.sparkSession
    phrases = {**further, **base}
    split = {phrase: phrase.split() for phrase in phrases}
    vocabulary = sorted({word for words in split.values() for word in words})

    table = run_dir(spark, "license-words")
    words = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    present = words.withColumn("present", F.array_intersect("words", _texts(vocabulary)))
    has_all = [F.size(F.array_except(_texts(sorted(set(parts))), "present")) == 0 for parts in split.values()]
    possible = F.when(F.size("present") == 0, False).otherwise(F.greatest(*has_all))
    present.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        "present",
        F.when(possible, F.col("words")).alias("words"),
    ).write.parquet(table)
    files = spark.read.parquet(table)

    # At most as many rows as the phrases have different words.
    held = dict(files.select(F.explode("present").alias("word")).groupBy("word").count().collect())
    n_files = files.count()
    idf = {word: math.log((n_files + 1) / (held.get(word, 0) + 0.5)) for word in vocabulary}

    postings: dict[str, list[Column]] = {}  # of every phrase, under its rarest word
    for phrase, parts in split.items():
        at = max(range(len(parts)), key=lambda i: idf[parts[i]])
        entry = {"phrase": phrase, "label": phrases[phrase], "base": phrase in base, "at": at}
        columns = [F.lit(value).alias(name) for name, value in entry.items()]
        postings.setdefault(parts[at], []).append(F.struct(*columns, _texts(parts).alias("parts")))
    index = F.create_map(*[x for word, entries in postings.items() for x in (F.lit(word), F.array(*entries))])

    rare = F.filter(
        F.transform("words", lambda word, i: F.when(word.isin(*postings), F.struct(word.alias("word"), i.alias("position")))),
        lambda hit: hit.isNotNull(),
    )
    start = lambda hit, posting: (hit["position"] - posting["at"]).alias("start")
    possible_places = F.flatten(F.transform("rare", lambda hit: F.transform(index[hit["word"]], lambda posting: F.struct(start(hit, posting), posting.alias("of")))))
    agrees = lambda place: (place["start"] >= 0) & (F.slice("words", F.greatest(place["start"], F.lit(0)) + 1, F.size(place["of"]["parts"])) == place["of"]["parts"])
    found = files.withColumn("rare", rare).withColumn("found", F.filter(possible_places, agrees))
    as_place = lambda place: F.struct(place["of"]["label"].alias("label"), place["of"]["base"].alias("base"), place["start"].cast("long").alias("start"))
    places = found.select(
        "doc_id", "n_words", "present",
        F.when(F.size("found") > 0, F.transform("found", as_place)).alias("places"),
        F.array_distinct(F.transform("found", lambda place: place["of"]["phrase"])).alias("phrases"),
    )
    weight = F.create_map(*[F.lit(x) for item in idf.items() for x in item])
    total = lambda found: F.aggregate(found, F.lit(0.0), lambda sum_, word: sum_ + weight[word])
    explained = F.array_distinct(F.flatten(F.transform("phrases", lambda phrase: F.split(phrase, " "))))
    score = F.when(F.col("places").isNull(), 0.0).otherwise(F.least(F.lit(1.0), total(explained) / total(F.col("present"))))
    return places.select("doc_id", "n_words", "places", score.alias("score"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents carry licence notices, which licences, and where?"""
    found = scan_licenses(spark.read.parquet(table_path(tables_dir, "documents")))
    base = F.filter("places", lambda place: place["base"])
    joined = lambda places: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(places, lambda place: place["label"]))))
    starts = F.transform(base, lambda place: place["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.coalesce(F.size(base), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.coalesce(joined(base), F.lit("")).alias("base_labels"),
        F.coalesce(joined(F.col("places")), F.lit("")).alias("labels"),
        "score",
    )
