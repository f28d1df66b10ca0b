"""Document fingerprints by winnowing the hashes of word k-grams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestack.llm.columns import let, whole_text, words
from tunestack.session import materialize

#: Low bits of a selected value, which hold the position from its end; the hash is above them.
PLACE_BITS = 20
PLACES = (1 << PLACE_BITS) - 1


def winnow(text: Column, gram: int = 5, window: int = 4) -> Column:
    """Selected hashes of a text, as an array of longs in text order.

    Each run of ``gram`` words is hashed; of every ``window`` hashes in a row the smallest is
    selected, the rightmost of equal ones. So two texts that share ``window + gram - 1`` words in a
    row share a selected hash. A value holds the upper 44 bits of the hash, then the position
    (modulo 2**20) counted backwards, so that a plain minimum prefers the rightmost. A text with
    fewer than ``gram`` words has the hash of them all; one without words has none.
    """
    def grams(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - gram, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(gram)]).bitwiseAND(
            F.lit(~PLACES)).bitwiseOR((F.lit(PLACES) - i.bitwiseAND(F.lit(PLACES))).cast("long")))

    def smallest(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(values) - (window - 1), F.lit(1)))
        return F.array_distinct(F.transform(starts, lambda i: F.array_min(F.slice(values, i, window))))

    return let(words(text), lambda w: F.when(F.size(w) == 0, F.array().cast("array<long>")).otherwise(
        let(grams(w), smallest)))


def hashes(selected: Column) -> Column:
    """The distinct hashes among selected values, without positions."""
    return F.array_distinct(F.transform(selected, lambda x: F.shiftright(x, PLACE_BITS)))


def as_string(selected: Column) -> Column:
    """``position:hash`` of each selected value in hexadecimal, joined by spaces."""
    return F.array_join(F.transform(selected, lambda x: F.concat(
        F.lower(F.hex(F.lit(PLACES) - x.bitwiseAND(F.lit(PLACES)))), F.lit(":"),
        F.lower(F.hex(F.shiftrightunsigned(x, PLACE_BITS))))), " ")


def likeness(left: Column, right: Column) -> Column:
    """Jaccard similarity of two arrays of distinct hashes; 1 when both are empty."""
    return let(F.size(F.array_intersect(left, right)), lambda both: F.when(
        F.size(left) + F.size(right) == 0, 1.0).otherwise(both / (F.size(left) + F.size(right) - both)))


def with_next(docs: DataFrame, columns: list[str], block: int = 1024) -> DataFrame:
    """Each document with a struct ``next`` of ``columns`` of the next one by falling doc_id.

    After the smallest doc_id comes the largest. Documents are cut into blocks of ``block``
    consecutive ids, one window each; the first document of a block is sent to the block before it
    as well. Only block numbers, one per block, are ordered as a whole.
    """
    at = F.floor(F.col("doc_id") / block)
    firsts = docs.select("doc_id").groupBy(at.alias("block")).agg(F.max("doc_id").alias("first"))
    order = Window.orderBy(F.col("block").desc())
    followed = firsts.select("block", F.lead("first").over(order).alias("first"), F.max("first").over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("largest"))
    guests = materialize(followed.groupBy(F.coalesce("first", "largest").alias("guest_id")).agg(
        F.max("block").alias("guest_of")), "block-firsts")
    placed = docs.join(guests, docs["doc_id"] == guests["guest_id"], "left").select(
        docs["*"], at.alias("home"), F.explode(F.when(F.col("guest_of").isNull(), F.array(F.struct(
            at.alias("block"), F.lit(False).alias("guest")))).otherwise(F.array(
                F.struct(at.alias("block"), F.lit(False).alias("guest")),
                F.struct(F.col("guest_of").alias("block"), F.lit(True).alias("guest"))))).alias("place"))
    along = Window.partitionBy("place.block").orderBy("place.guest", F.col("doc_id").desc())
    return placed.withColumn("next", F.lead(F.struct(*columns)).over(along)).filter(~F.col("place.guest")).drop(
        "home", "place")


def fingerprint_edits(docs: DataFrame, gram: int = 5, window: int = 4) -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare it with that and with the next document.

    The edited text has its last third of characters replaced by the first as many of the next
    document by falling doc_id. With the default window, eight equal words in a row are sure to be
    noticed, so that short texts keep their likeness to the edited version. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next. A null text counts as
    empty; a single document is its own next one; other columns of ``docs`` are not read.
    """
    # Selected hashes take about as much room as the text, so they are made after the shuffle, twice.
    pairs = with_next(docs.select("doc_id", whole_text(docs).alias("text")), ["text"]).withColumn(
        "marks", winnow(F.col("text"), gram, window)).withColumn("next_marks", winnow(F.col("next.text"), gram, window))
    size = F.char_length("text")
    third = F.floor(size / 3).cast("int")
    edited = pairs.select("doc_id", "marks", size.cast("long").alias("n_chars"), "next_marks",
                          F.concat(F.left("text", size - third), F.left("next.text", third)).alias("edited"))
    edited = edited.withColumn("edited_marks", winnow(F.col("edited"), gram, window))
    return edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_string(F.col("marks")).alias("fingerprint"),
        as_string(F.col("edited_marks")).alias("edited_fingerprint"),
        likeness(hashes(F.col("marks")), hashes(F.col("edited_marks"))).alias("near_edited"),
        likeness(hashes(F.col("marks")), hashes(F.col("next_marks"))).alias("near_next"))
