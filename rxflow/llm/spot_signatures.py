"""Document fingerprints from the content words that follow common words."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxflow.llm.texts import once

# Common words that anchor a signature: articles, forms of "to be" and conjunctions of four languages.
ANCHORS = (
    "a an and is of that the to was "  # English
    "des est et la le les un une "  # French
    "das der die ein eine ist und zu "  # German
    "de el en es los que se y"  # Spanish
).split()
CHAIN = 3  # content words in a signature
LIKENESS = 0.8  # from which two texts count as near duplicates

C = F.col


def signatures(text: Column, anchors: list[str] = ANCHORS, chain: int = CHAIN) -> Column:
    """The text's set of spot signatures, as sorted 32-bit hashes.

    A signature is a chain of ``chain`` content words that begins right after
    an anchor and skips further anchors; at the end of the text it is shorter.
    Words are runs of letters and digits in any case.  In a text without such
    a chain, for instance of another language, chains begin at every content
    word.  One without content words has the hash of its whole text instead,
    so that it is like its equals only; null counts as empty.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    # Runs of anchors become a mark on the content word behind them.
    marked = F.regexp_replace(F.concat(F.lit(" "), words, F.lit(" ")), rf" (?:{'|'.join(anchors)})(?= )", " |")
    marked = F.regexp_replace(marked, r"\|[| ]*", "|")
    found = once(F.split(F.trim(marked), " "), lambda content: _chains_or_all(content, chain))
    return once(found, lambda spots: F.when(F.size(spots) > 0, spots).otherwise(F.array(F.hash(text))))


def _chains_or_all(content: Column, chain: int) -> Column:
    everywhere = F.transform(content, lambda word: F.concat(F.lit("|"), F.ltrim(word, F.lit("|"))))
    return once(_chains(content, chain), lambda spots: F.when(F.size(spots) > 0, spots).otherwise(once(everywhere, lambda words: _chains(words, chain))))


def _chains(content: Column, chain: int) -> Column:
    def spot(word: Column, at: Column) -> Column:
        following = [F.ltrim(F.get(content, at + k), F.lit("|")) for k in range(1, chain)]
        return F.when(F.startswith(word, F.lit("|")) & (F.length(word) > 1), F.hash(word, *following))

    return F.array_sort(F.array_distinct(F.array_compact(F.transform(content, spot))))


def fingerprint(signature_set: Column) -> Column:
    """A signature set as text."""
    return F.array_join(signature_set.cast("array<string>"), " ")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard likeness of two signature sets."""
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def text_classes(documents: DataFrame) -> DataFrame:
    """(doc_id, class_id) of every document with a doc_id; texts with equal signature sets form a class, named by its smallest doc_id."""
    sets = _sets(documents)
    return sets.join(_classes(sets), "spots").select("doc_id", "class_id")


def similar_classes(documents: DataFrame, least: float = LIKENESS) -> DataFrame:
    """(a, b, likeness) of all pairs of classes, a < b, that are at least ``least`` alike.

    Sets are partitioned by length, in steps so wide that a set's partners
    lie in its own partition or a neighbouring one.  Within partitions, sets
    meet by their rarest signatures only: of n, at most ``n * (1 - least)``
    can be missing from a partner, so one more than that many must hold a
    shared one.  Pairs that length or the signatures left behind the shared
    one rule out are dropped before sets are compared.
    """
    classes = _classes(_sets(documents)).select("class_id", "spots")
    each = classes.select("class_id", F.explode("spots").alias("spot"))
    ranked = each.join(each.groupBy("spot").agg(F.count("*").alias("holders")), "spot").groupBy("class_id")
    ranked = ranked.agg(F.sort_array(F.collect_list(F.struct("holders", "spot"))).alias("ranked")).withColumn("n", F.size("ranked"))
    rarest = F.slice("ranked", 1, (C("n") - F.ceil(C("n") * least - 1e-9) + 1).cast("int"))
    part = F.floor(F.log("n") / -math.log(least) + 1e-9) if least < 1 else C("n")
    entries = ranked.select("class_id", "n", part.alias("part"), F.posexplode(rarest).alias("at", "entry")).filter("entry.holders > 1")
    entries = entries.select("class_id", "n", "part", "at", C("entry.spot").alias("spot"))
    probes = entries.withColumn("part", F.explode(F.array("part", C("part") + 1))).alias("x")
    # The most that two sets can share when ``at`` signatures of each come before this one.
    shared = F.least(C("x.n") - C("x.at"), C("y.n") - C("y.at"))
    possible = shared >= least / (1 + least) * (C("x.n") + C("y.n")) - 1e-9
    met = probes.join(entries.alias("y"), ["part", "spot"]).filter((C("x.class_id") != C("y.class_id")) & possible)
    pairs = met.select(F.least("x.class_id", "y.class_id").alias("a"), F.greatest("x.class_id", "y.class_id").alias("b")).distinct()
    left, right = (classes.select(C("class_id").alias(name), C("spots").alias(f"{name}_spots")) for name in "ab")
    compared = pairs.join(left, "a").join(right, "b").select("a", "b", likeness(C("a_spots"), C("b_spots")).alias("likeness"))
    return compared.filter(C("likeness") >= least - 1e-9)


def _sets(documents: DataFrame) -> DataFrame:
    return documents.filter(C("doc_id").isNotNull()).select("doc_id", signatures(C("text")).alias("spots"))


def _classes(sets: DataFrame) -> DataFrame:
    return sets.groupBy("spots").agg(F.min("doc_id").alias("class_id"))
