"""Document fingerprints by consistent weighted sampling.

A document is a bag of words weighted by how often they occur.  Each of the
``SAMPLES`` signature parts is the word (and weight level) with the smallest
gamma-based draw, so two fingerprints agree in a part with the probability of
the documents' generalised Jaccard similarity: the sum of the smaller weights
over the sum of the larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopsignal.llm.tokens import read_table

SAMPLES = 32
GROUPS_PER_PARTITION = 4


def _draw(k: int) -> Column:
    """Sample ``k`` of a word: its draw's logarithm in the high half, the name of word and weight level in the low half.

    With r and c from Gamma(2, 1) and b uniform, all fixed by word and sample,
    the level of weight w is t = floor(ln w / r + b) and the draw is
    ln c - r (t - b + 1).  A Gamma(2, 1) value is -ln of a product of two uniforms.
    """
    a, b = f"xxhash64(term, {2 * k}L)", f"xxhash64(term, {2 * k + 1}L)"

    def uniform(x: str, shift: int, bits: int) -> str:
        return f"(((shiftrightunsigned({x}, {shift}) & {(1 << bits) - 1}L) + 0.5D) / {1 << bits}D)"

    r = f"(-ln({uniform(a, 0, 22)} * {uniform(a, 22, 22)}))"
    level = f"floor(log_weight / {r} + {uniform(a, 44, 20)})"
    draw = f"(ln(-ln({uniform(b, 0, 32)} * {uniform(b, 32, 32)})) - {r} * ({level} - {uniform(a, 44, 20)} + 1))"
    return F.expr(f"shiftleft(cast({draw} * 33554432D as bigint), 32) | (xxhash64({a}, {level}) & 4294967295L)")


def signatures(texts: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, signature) of each (keys, text) with at least one word; ``signature`` is an array of ``SAMPLES`` ids.

    When the input is already partitioned by some of the keys nothing is shuffled.
    """
    word = F.explode(F.split("text", r"[ \t-\r]+"))
    terms = (
        texts.select(*keys, word.alias("word"))
        .where("word <> ''")
        .groupBy(*keys, F.xxhash64("word").alias("term"))
        .agg(F.count("*").alias("n"))
        .select(*keys, "term", F.log(F.col("n").cast("double")).alias("log_weight"))
    )
    parts = terms.groupBy(*keys).agg(*(F.min(_draw(k)).alias(f"s{k}") for k in range(SAMPLES)))
    return parts.select(*keys, F.array(*(F.col(f"s{k}").bitwiseAND(F.lit(0xFFFFFFFF)) for k in range(SAMPLES))).alias("signature"))


def fingerprint(signature: Column) -> Column:
    """A signature as text, eight hex digits a part; empty for a text without words."""
    return F.coalesce(F.array_join(F.transform(signature, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), ""), F.lit(""))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal parts; two texts without words are alike, one without is unlike any other."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x)) / F.lit(float(SAMPLES))
    return F.when(a.isNull() & b.isNull(), 1.0).when(a.isNull() | b.isNull(), 0.0).otherwise(equal)


def in_circle(docs: DataFrame) -> DataFrame:
    """Rows of (doc_id, text) in groups of neighbouring ids, by descending doc_id, closed into a circle.

    Adds ``part``, ``place`` (order in the part) and ``guest``.  The last row of
    each part is a guest: the first row of the following part, so that every
    other row finds its successor inside its own part and one shuffle of the
    texts, by ``part``, is all that is needed.
    """
    spark = docs.sparkSession
    parts = GROUPS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.select(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)], 20 * parts)).first()[0] or []
    at = F.lit(sorted(set(cuts))) if cuts else F.array().cast("array<bigint>")
    docs = docs.withColumn("part", F.coalesce(F.size(F.filter(at, lambda x: x < F.col("doc_id"))), F.lit(0)))
    heads = docs.groupBy("part").agg(F.max("doc_id").alias("doc_id"))
    order = Window.orderBy("part")
    hosts = heads.select(
        "doc_id", F.coalesce(F.lead("part").over(order), F.min("part").over(Window.orderBy(F.lit(0)))).alias("host")
    )
    guests = docs.join(F.broadcast(hosts), "doc_id").select("doc_id", "text", F.coalesce("host", F.lit(0)).alias("part"))
    both = (
        docs.select("doc_id", "text", "part", F.lit(False).alias("guest"))
        .unionByName(guests.withColumn("guest", F.lit(True)))
        .repartition(parts, "part")  # small tasks, so that the words of one fit in memory
    )
    inside = Window.partitionBy("part").orderBy("guest", F.desc("doc_id"), "text")
    return both.withColumn("place", F.row_number().over(inside)).withColumn("next_text", F.lead("text").over(inside))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text of (doc_id, text) and of the text with its end replaced.

    In the edited text the last half of the code points gives way to as many
    from the start of the next document by descending doc_id (the first one
    follows the last).  Null texts count as empty; repeated rows of a doc_id
    follow each other; rows without doc_id come last.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    circle = in_circle(docs).withColumn(
        "edited", F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 2) as int))"), F.left(F.coalesce("next_text", F.lit("")), half))
    )
    keys = ["part", "place"]
    both = circle.select(
        *keys, F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("text")), F.struct(F.lit(1).alias("side"), F.col("edited").alias("text")))).alias("x")
    ).select(*keys, "x.*")
    found = signatures(both, [*keys, "side"]).groupBy(*keys).agg(
        F.max(F.when(F.col("side") == 0, F.col("signature"))).alias("own"),
        F.max(F.when(F.col("side") == 1, F.col("signature"))).alias("changed"),
    )
    facts = circle.select(*keys, "doc_id", "guest", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"))
    following = F.lead("own").over(Window.partitionBy("part").orderBy("place"))
    return (
        facts.join(found, keys, "left")
        .withColumn("following", following)
        .where("not guest")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            fingerprint(F.col("own")).alias("fingerprint"),
            fingerprint(F.col("changed")).alias("edited_fingerprint"),
            likeness(F.col("own"), F.col("changed")).alias("near_edited"),
            likeness(F.col("own"), F.col("following")).alias("near_next"),
        )
    )


def run_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, of its edited text, and their likeness."""
    return fingerprint_documents(read_table(spark, data_dir, "documents"))
