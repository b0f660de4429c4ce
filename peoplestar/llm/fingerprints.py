"""I-Match fingerprints: hashes of a text's terms of middling frequency, over random lexicon subsets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Terms are told apart by a hash of so many values. A word outside the band is taken
#: for one inside only if it shares a value with it, which few words do.
TERM_IDS = 1 << 19
SUBSETS = 16


def _terms(text: Column) -> Column:
    """The distinct term ids of a text: its words in lower case, split at white space."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"))
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.pmod(F.xxhash64(w), F.lit(TERM_IDS)))


def term_lexicon(docs: DataFrame, least_idf: float = 2.5, most_idf: float = 8.0, text_col: str = "text") -> DataFrame:
    """One row with the bitmap of terms whose inverse document frequency, ``ln(N / df)``, lies in the band.

    Frequencies count all documents. The bitmap has a fixed size (64 KB).
    """
    documents = docs.select(F.count("*").alias("documents"))
    frequency = docs.select(F.explode(_terms(F.col(text_col))).alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    idf = F.log(documents.scalar() / F.col("df"))
    words = (frequency.where(idf.between(least_idf, most_idf))
             .groupBy(F.shiftright("term", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(term & 63 as int))")).alias("bits")))
    slots = docs.sparkSession.range(TERM_IDS // 64).withColumnRenamed("id", "word")
    full = slots.join(words, "word", "left").select("word", F.coalesce("bits", F.lit(0)).alias("bits"))
    return full.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"]).alias("lexicon"))


def listed_terms(text: Column, lexicon: Column) -> Column:
    """The sorted distinct terms of a text that the lexicon has, each with its random subset.

    Each term is in one subset, drawn by its hash. Subset 0 has nine tenths of the
    lexicon and tells texts apart. The others are small, five each of 1/64, 1/256 and
    1/1024 of the lexicon, so that both short and long texts have some with few terms,
    which survive edits.
    """
    def listed(term: Column) -> Column:
        bits = F.element_at(lexicon, (F.shiftright(term, 6) + 1).cast("int"))
        return F.getbit(bits, term.bitwiseAND(63).cast("int")) == 1

    def placed(term: Column) -> Column:
        draw = F.pmod(F.xxhash64(term), F.lit(1024)).cast("int")
        subset = (F.when(draw < 80, 1 + F.shiftright(draw, 4)).when(draw < 100, 1 + F.shiftright(draw, 2) - 15)
                  .when(draw < 105, draw - 89).otherwise(0))
        return F.struct(subset.alias("subset"), term.alias("term"))

    return F.transform(F.array_sort(F.filter(_terms(text), listed)), placed)


def subset_hashes(terms: str) -> Column:
    """An array of ``SUBSETS`` hashes of a text's terms in each subset; null for a subset without any."""
    def subset_hash(own: Column) -> Column:
        return F.when(F.size(own) > 0, F.xxhash64(own))

    none = F.array_repeat(F.lit(None).cast("long"), SUBSETS)
    return F.when(F.size(terms) == 0, none).otherwise(F.transform(
        F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda k: subset_hash(F.filter(terms, lambda t: t["subset"] == k))))


def with_fingerprint(docs: DataFrame, lexicon: DataFrame, text_col: str, output_col: str) -> DataFrame:
    """Add the fingerprint of a text column under the lexicon of :func:`term_lexicon`. Null texts count as empty."""
    known = docs.withColumn("_lexicon", lexicon.scalar())
    terms = known.withColumn("_terms", listed_terms(F.col(text_col), F.col("_lexicon"))).drop("_lexicon")
    return terms.withColumn(output_col, subset_hashes("_terms")).drop("_terms")


def likeness(one: str, other: str) -> Column:
    """The share of subsets with equal hashes among those in which either text has terms; 1 if neither has any."""
    pairs = F.arrays_zip(F.col(one).alias("a"), F.col(other).alias("b"))
    used = F.size(F.filter(pairs, lambda p: p["a"].isNotNull() | p["b"].isNotNull()))
    equal = F.size(F.filter(pairs, lambda p: p["a"] == p["b"]))
    return F.when(used == 0, 1.0).otherwise(equal / used)


def as_text(hashes: str) -> Column:
    """A fingerprint as a string: its hashes in hexadecimal, ``-`` for none."""
    return F.array_join(F.transform(hashes, lambda h: F.coalesce(F.hex(h), F.lit("-"))), ".")


def with_next(docs: DataFrame, columns: list[str], rows_per_group: int = 1000) -> DataFrame:
    """Add ``next_<column>``: values of the document with the next smaller ``doc_id``; the first follows the last.

    Ids are cut into ranges of about ``rows_per_group`` documents and ordered range by
    range. Each range also gets a copy of the document after it; the ids of those, at
    most a million, are broadcast. Rows with equal ids follow one another in the order
    of ``columns``; rows without an id have no place in the order and are left out.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    low, high, n = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    groups = max(1, min(n // rows_per_group, 1 << 20))
    width = ((high - low) // groups + 1) if n else 1
    placed = docs.withColumn("_range", F.floor((F.col("doc_id") - F.lit(low or 0)) / F.lit(width)))
    tops = placed.groupBy("_range").agg(F.max("doc_id").alias("doc_id"))
    upward = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # the range above takes this one's first document; the lowest range takes the highest's
    after = tops.select("doc_id", F.coalesce(
        F.lead("_range").over(Window.orderBy("_range")), F.first("_range").over(upward)).alias("_range"))
    borders = placed.drop("_range").join(F.broadcast(after), "doc_id").withColumn("_border", F.lit(True))
    order = Window.partitionBy("_range").orderBy("_border", F.desc("doc_id"), *columns)
    both = placed.withColumn("_border", F.lit(False)).unionByName(borders)
    return (both.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .where(~F.col("_border")).drop("_range", "_border"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents, and of an edited text of each.

    In the edited text, the latter half is replaced by the start of the document with
    the next smaller id.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = term_lexicon(docs)
    paired = with_next(with_fingerprint(docs, lexicon, "text", "hashes"), ["text", "hashes"])
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = paired.withColumn("edited", F.concat(F.left("text", size - half), F.left("next_text", half)))
    edited = with_fingerprint(edited, lexicon, "edited", "edited_hashes")
    return edited.select(
        "doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text("hashes").alias("fingerprint"), as_text("edited_hashes").alias("edited_fingerprint"),
        likeness("hashes", "edited_hashes").alias("near_edited"), likeness("hashes", "next_hashes").alias("near_next"))
