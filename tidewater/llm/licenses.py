"""Licence notices in texts, by a positional index over rare words.

The notices below are cut into postings (word, place in the notice). Of each
text only the places of licence words are kept. Each notice is looked up by
the rarest words of its key phrase, by document frequency in the whole corpus;
where they agree on where the notice would begin, all its words are compared
there. The key phrase must be complete, so the lookup misses no notice,
whatever else a text holds. Everything is built from DataFrame functions and
runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from tidewater.sources.stages import StageStore

# Phrases that name a licence by themselves, and the label of each.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Label, common wording of the notice, and the phrase in it that must be complete.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "permission is hereby granted free of charge"),
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution 4 0"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3",
     "gnu general public license version 3"),
    ("gpl-2", "under the terms of the gnu general public license version 2",
     "gnu general public license version 2"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "redistribution and use in source and binary forms"),
    ("all-rights-reserved", "all rights reserved", "all rights reserved"),
]

RARE_WORDS = 2
LEAST_SCORE = 0.6
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LETTERS_DIGITS = set(map(ord, _UPPER.lower() + "0123456789"))
_BREAKS = "".join(chr(c) for c in range(128) if c not in _LETTERS_DIGITS and chr(c) not in _UPPER)


def find_licenses(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the licences that its text names.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. n_words; n_base: places of ``PHRASES``; first_word and last_word:
    the first and last word at which one starts, else null; base_labels:
    their labels; labels: these and those of recognised notices, distinct,
    sorted and joined by commas; score: share of the best notice's words that
    stand in place, 1 if a phrase was found, 0 without any. A null text is
    empty. Repeated rows stay repeated. Other columns are ignored.
    """
    spark = docs.sparkSession
    store = StageStore(spark, "licenses")
    texts = store.put("texts", _licence_words(docs))
    postings = _postings(spark)

    hits = texts.where("hits is not null").select("row", F.inline("hits"))
    frequency = texts.select(F.explode("found").alias("word")).groupBy("word").agg(F.count("*").alias("df"))
    # The postings are a fixed table of some two hundred rows.
    rarity = F.row_number().over(Window.partitionBy("entry").orderBy("df", "word", "at"))
    rare = (postings.where("key").join(frequency, "word").withColumn("rarity", rarity)
            .where(F.col("rarity") <= RARE_WORDS).select("word", "entry", "at"))
    start = (F.col("place") - F.col("at")).alias("start")
    begins = (hits.join(F.broadcast(rare), "word").groupBy("row", "entry", start)
              .agg(F.count("*").alias("agree")).where(F.col("agree") == RARE_WORDS))
    aligned = (hits.join(F.broadcast(postings), "word").select("*", start)
               .join(begins, ["row", "entry", "start"], "left_semi")
               .groupBy("row", "kind", "entry", "label", "length", "start")
               .agg(F.count("*").alias("words"), F.sum(F.expr("int(key)")).alias("keys"),
                    F.max("key_length").alias("key_length")))
    phrases = F.expr("kind = 'phrase' and words = length")
    share = F.col("words") / F.col("length")
    notices = F.expr("kind = 'notice' and keys = key_length") & (share >= LEAST_SCORE)
    found = (aligned.where(phrases | notices).groupBy("row").agg(
        F.sum(F.when(phrases, 1).otherwise(0)).alias("n_base"),
        F.min(F.when(phrases, F.col("start"))).alias("first_word"),
        F.max(F.when(phrases, F.col("start"))).alias("last_word"),
        F.collect_set(F.when(phrases, F.col("label"))).alias("base_labels"),
        F.collect_set("label").alias("labels"), F.max(share).alias("score")))

    def listed(labels: str) -> Column:
        return F.coalesce(F.array_join(F.array_sort(labels), ","), F.lit("")).alias(labels)

    return texts.join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        listed("base_labels"), listed("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def _licence_words(docs: DataFrame) -> DataFrame:
    """row, doc_id, n_words, found (distinct licence words) and hits (word, place).

    Hits are kept only where a text has all words of some key phrase.
    """
    phrases = [*PHRASES, *(key for _, _, key in NOTICES)]
    known = sorted({w for text in [*PHRASES, *(n for _, n, _ in NOTICES)] for w in text.split()})
    vocabulary = F.array(*[F.lit(w) for w in known])
    plain = F.translate(F.coalesce("text", F.lit("")), _UPPER + _BREAKS, _UPPER.lower() + " " * len(_BREAKS))
    words = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                        F.array_remove(F.split(plain, " "), "").alias("words"))
    found = words.select("row", "doc_id", "words", F.array_intersect("words", vocabulary).alias("found"))
    possible = F.lit(False)
    for phrase in phrases:
        needed = sorted(set(phrase.split()))
        whole = F.lit(True)
        for word in needed:
            whole = whole & F.array_contains("found", word)
        possible = possible | whole
    placed = F.transform("words", lambda w, k: F.struct(w.alias("word"), k.alias("place")))
    return found.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), "found",
                        F.when(possible, F.filter(placed, lambda h: h["word"].isin(known))).alias("hits"))


def _postings(spark: SparkSession) -> DataFrame:
    """kind, entry, label, length, word, at, key, key_length of every phrase and notice."""
    rows = []
    entries = [("phrase", label, text, text) for text, label in PHRASES.items()]
    entries += [("notice", *notice) for notice in NOTICES]
    for entry, (kind, label, text, key) in enumerate(entries):
        words, wanted = text.split(), key.split()
        begin = next(k for k in range(len(words)) if words[k:k + len(wanted)] == wanted)
        rows += [F.struct(F.lit(kind).alias("kind"), F.lit(entry).alias("entry"), F.lit(label).alias("label"),
                          F.lit(len(words)).alias("length"), F.lit(word).alias("word"), F.lit(at).alias("at"),
                          F.lit(begin <= at < begin + len(wanted)).alias("key"),
                          F.lit(len(wanted)).alias("key_length"))
                 for at, word in enumerate(words)]
    return spark.range(1).select(F.inline(F.array(*rows)))
