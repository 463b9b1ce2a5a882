"""Toxicity scores by gradient-boosted trees over dense text features, calibrated by isotonic regression.

Features count abusive words, second-person words close to them, capitals,
punctuation runs and disguised spellings, each relative to the text's length.  The
lexicon is a list of English words and, for any language, the word beginnings that
the labelled texts show to be typical of toxic ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import fold, materialize, text_ranges
from tidemark.llm.words import per_text, split_words
from tidemark.sources.tables import read_table

#: Words that insult a person, whatever the context.
INSULTS = """airhead arsehole asshole bastard bigot bimbo bitch blockhead bonehead clown coward creep cretin
degenerate dickhead dimwit dipshit douchebag dork dumbass dunce dummy fool freak fucker geek halfwit hypocrite idiot
idiots imbecile jackass jerk knucklehead liar loser losers lowlife lunatic maggot moron morons motherfucker nitwit
numbskull parasite pervert pig prick psycho punk retard scum scumbag shithead simpleton slob slut sucker thug tosser
traitor twat twit vermin wanker weasel weirdo whore wimp wretch""".split()
#: Words that run someone or something down, or threaten.
CONTEMPT = """abhorrent awful braindead bullshit contemptible crap despicable disgrace disgraceful disgusting dumb
fuck fucking filthy garbage hideous horrible idiotic incompetent laughable lousy miserable moronic nasty
obnoxious pathetic repulsive revolting rotten rubbish shit shitty shut sick stink stupid suck trash ugly useless vile
worthless""".split()
#: Second-person words in English, German, French and Spanish.
SECOND_PERSON = """you your yours yourself youre u ur du dich dir dein deine tu te toi ton ta vous votre tú ti tuyo usted
ustedes vosotros""".split()
#: Characters that stand in for letters in disguised spellings.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i", "*": ""}
#: Words between a second-person word and an abusive one that still count as close.
NEAR = 4

#: Shortest and longest word beginning that can mark a text, in letters.
STEM = (4, 6)

FEATURES = ("typical words", "typical share", "insults", "contempt", "any abuse", "near second person", "disguised", "capitals", "shouted words",
            "punctuation", "punctuation runs", "log words")


def _letters(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}]+", "")


def text_features(texts: pa.Array, stems: list[str]) -> np.ndarray:
    """One row per text with the values named in ``FEATURES``; an empty text has zeros only."""
    words = split_words(texts)
    distinct = words.distinct.cast(pa.large_string(), safe=False)
    plain = _letters(distinct)
    undone = distinct
    for sign, letter in DISGUISES.items():
        undone = pc.replace_substring(undone, sign, letter)
    flag = lambda spelled, known: pc.is_in(spelled, pa.array(known, pa.large_string())).to_numpy(zero_copy_only=False)
    insult, contempt = flag(plain, INSULTS), flag(plain, CONTEMPT)
    typical = np.zeros(len(plain), bool)
    for k in range(STEM[0], STEM[1] + 1):
        typical |= flag(pc.utf8_slice_codeunits(plain, 0, k), [s for s in stems if len(s) == k])
    hidden = flag(_letters(undone), INSULTS + CONTEMPT) & ~(insult | contempt)
    count = lambda pattern: pc.count_substring_regex(distinct, pattern).to_numpy(zero_copy_only=False).astype(np.int64)
    capitals, signs, runs = count(r"\p{Lu}"), count(r"[^\p{L}\p{N}]"), count(r"[!?*#$%&]{2,}")
    letters = pc.utf8_length(plain).to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = pc.utf8_length(distinct).to_numpy(zero_copy_only=False).astype(np.int64)
    shouted = (capitals >= 3) & (capitals == letters)
    total = lambda values: per_text(values[words.codes], words.first).astype(float)

    abuse = (insult | contempt | hidden | typical)[words.codes]
    at_person = flag(plain, SECOND_PERSON)[words.codes]
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    near = np.zeros(len(abuse), bool)
    for gap in range(1, NEAR + 1):
        same = text[gap:] == text[:-gap]
        near[gap:] |= abuse[gap:] & at_person[:-gap] & same
        near[:-gap] |= abuse[:-gap] & at_person[gap:] & same

    n = np.diff(words.first).astype(float)
    per_word, per_char = 100 / np.maximum(n, 1), 1 / np.maximum(total(sizes), 1)
    hits = per_text(abuse.astype(np.int64), words.first)
    return np.stack([
        np.minimum(total(typical), 10), total(typical) * per_word, total(insult) * per_word, total(contempt) * per_word, np.minimum(hits, 10.0),
        per_text(near.astype(np.int64), words.first) * per_word, total(hidden) * per_word,
        total(capitals) * per_char, total(shouted) * per_word / 100, total(signs) * per_char,
        total(runs) * per_word / 100, np.log1p(n)], axis=1)


def features(text: str, stems: list[str]) -> Column:
    """Vector column with the features of a text column."""
    @F.arrow_udf("array<double>")
    def values(texts: pa.Array) -> pa.Array:
        rows = np.concatenate([np.zeros((0, len(FEATURES))), *[text_features(texts.slice(*part), stems) for part in text_ranges(texts)]])
        return pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, rows.shape[1]), pa.int32()),
                                        pa.array(rows.reshape(-1)))

    return array_to_vector(values.asNondeterministic()(text))  # so that no later filter runs it twice


def typical_stems(sample: DataFrame) -> list[str]:
    """Word beginnings that are far more frequent among toxic texts (text, label) than among the others.

    A beginning counts once per text that has it, and apart from that once per text with two
    words of it: invented or inflected abuse comes in families.  Only one of the texts that share
    their smallest or largest sentence hash counts, so neither a repeated line nor a family of
    near copies makes its words typical.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(rf"\p{{L}}{{{STEM[0]},}}"), F.lit(0)))
    hashes = F.transform(F.split("text", r"[.!?\n]+"), lambda part: F.xxhash64(part))
    rows = sample.select("label", words.alias("words"), F.array_min(hashes).alias("low"), F.array_max(hashes).alias("high"),
                         F.col("doc_id"))
    rows = rows.dropDuplicates(["label", "low"]).dropDuplicates(["label", "high"])
    lengths = F.array(*[F.lit(k) for k in range(STEM[0], STEM[1] + 1)])
    stems = F.flatten(F.transform("words", lambda w: F.array_distinct(
        F.transform(lengths, lambda k: F.substring(w, F.lit(1), k)))))
    totals = rows.agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("every")).first()
    toxic, clean = totals["toxic"] or 0, totals["every"] - (totals["toxic"] or 0)
    expected = (F.col("clean") + 1) * (toxic / max(clean, 1))
    found = (
        rows.select("doc_id", "label", F.explode(stems).alias("stem"))
        .groupBy("doc_id", "label", "stem").agg(F.count(F.lit(1)).alias("words"))
        .select("label", "stem", F.explode(F.sequence(F.lit(1), F.least("words", F.lit(2)))).alias("words"))
        .groupBy("stem", "words").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .where((F.col("toxic") > 12 * expected) & (F.col("toxic") - expected > 4 * F.sqrt(expected + 1)))
        .select("stem").distinct()
    )
    return sorted(r["stem"] for r in found.collect())  # bounded by the sample


@dataclass(frozen=True)
class ToxicityModel:
    """Boosted trees and their calibration; without trees every text gets ``base``."""
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    base: float = 0.0
    stems: tuple[str, ...] = ()

    def score(self, docs: DataFrame) -> DataFrame:
        """(doc, score): each row of ``docs`` whole in the struct ``doc`` and its probability of being toxic."""
        rows = docs.select(F.struct("*").alias("doc"))
        if self.trees is None:
            return rows.select("doc", F.lit(float(self.base)).alias("score"))
        rows = self.trees.transform(rows.withColumn("features", features("doc.text", list(self.stems))))
        rows = rows.select("doc", vector_to_array("probability")[1].alias("raw"))
        return self.calibration.transform(rows).select("doc", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000, rounds: int = 20) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled documents, drawn by a seeded hash.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic (0 or 1; NULL is ignored).
    Two thirds of the sample grow the trees and the rest calibrates them.  If either part
    lacks one of the labels, every text scores the share of toxic rows.
    """
    sample = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("double").alias("label"))
    sample = sample.orderBy(F.xxhash64(F.lit(3), "doc_id"), "label").limit(sample_rows)
    texts = materialize(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "labelled")  # sample_rows at most
    stems = typical_stems(texts.where(F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(3)) < 2))
    rows = materialize(texts.select("label", features("text", stems).alias("features"),
                                    (F.pmod(F.xxhash64(F.lit(5), "doc_id"), F.lit(3)) < 2).alias("grow")), "features")
    seen = {(r["grow"], r["label"]): r["count"] for r in rows.groupBy("grow", "label").count().collect()}
    if len(seen) < 4:
        toxic, every = sum(n for (_, y), n in seen.items() if y == 1), sum(seen.values())
        return ToxicityModel(None, None, toxic / every if every else 0.0)
    trees = GBTClassifier(maxIter=rounds, maxDepth=3, stepSize=0.3, minInstancesPerNode=5, seed=42).fit(rows.where("grow"))
    held = trees.transform(rows.where("NOT grow")).select("label", vector_to_array("probability")[1].alias("raw"))
    return ToxicityModel(trees, IsotonicRegression(featuresCol="raw", predictionCol="score").fit(held),
                         stems=tuple(stems))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of them, marked held_out, is kept from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = train_toxicity(docs, labels.where(fold("doc_id", 3) != 1))
    return model.score(docs).select(
        "doc.doc_id", (fold("doc.doc_id", 3) == 1).alias("held_out"), "score",
        F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
