"""Near-duplicate documents by b-bit MinHash.

A document is the set of its distinct word shingles. Each set gets minima under many hash orders; only
the low bits of the minima are kept, packed into a few integers, beside keys of bands of minima. Sets
that share a band key are candidates, packed bits give a collision-corrected estimate of their
similarity, and the full sets confirm each link. Connected documents form a group, of which the one
with the smallest id is kept.

Large groups never become lists of all their pairs:

- documents with equal sets count as one;
- in a bucket of up to ``SMALL_BUCKET`` sets all pairs are candidates;
- in a larger bucket each set is first compared with the set that shares most buckets with others.
  What this leaves apart is compared exactly by an overlap join: two similar sets must share one of
  their first few shingles, rarest first.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickstar.llm.components import connected_components, settled
from clickstar.llm.words import WordCodes, code_bitmap, in_bitmap, mix, texts, windows
from clickstar.session import cut_lineage

BAND_ROWS = 4
#: Chance at most that two sets just at the threshold share no band.
MISSED = 1e-7
#: Standard deviations that an estimate may fall short of the threshold.
SLACK = 5.5
SMALL_BUCKET = 8
_BITS = 2
_PER_WORD = 64 // _BITS
_BLOCK = 4096


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Words are compared with A-Z in lower case. A text of fewer than ``width`` words is one shingle; a
    null text or one without words has no shingles and no partners. Returns one row per row of ``docs``:
    the id, ``n_shingles``, ``component_id`` (the smallest id reachable over links) and ``kept``.
    Rows that repeat an id are one document if their texts are alike; a null id stays alone.
    """
    signed = cut_lineage(_signatures(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), width, percent))
    filled = signed.where("n > 0 and id is not null")
    firsts = filled.groupBy("set_a", "set_b").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    sole = filled.groupBy("set_a", "set_b").agg(F.min_by(F.struct("id", "n", "bits", "bands"), "id").alias("s")).select("s.*")
    links = _similar_sets(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), settled(sole), width, percent)
    groups = connected_components(links).select(F.col("node").alias("first"), "component")
    return (
        signed.join(firsts.where("copies > 1"), ["set_a", "set_b"], "left")
        .withColumn("first", F.when(F.col("n") > 0, F.coalesce("first", "id")).otherwise(F.col("id")))
        .join(groups, "first", "left")
        .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def _signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    bands = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS))
    factors = np.random.default_rng(7).integers(1, 2**63, bands * BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            rows = [_sign(np.unique(windows(codes.of(t.lower().split()), width)), factors) for t in texts(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, zip(*rows, strict=True))] if rows else [pa.array([], f.type) for f in _SIGNED], schema=_SIGNED)

    return docs.mapInArrow(sign, "id long, n long, set_a long, set_b long, bits array<long>, bands array<long>")


_SIGNED = pa.schema({"id": pa.int64(), "n": pa.int64(), "set_a": pa.int64(), "set_b": pa.int64(), "bits": pa.list_(pa.int64()), "bands": pa.list_(pa.int64())})


def _sign(shingles: np.ndarray, factors: np.ndarray) -> tuple:
    """Size, two independent sums, packed low bits and band keys of one set."""
    if not shingles.size:
        return 0, 0, 0, [], []
    parts = (np.multiply.outer(factors, shingles[i : i + _BLOCK]).min(axis=1) for i in range(0, shingles.size, _BLOCK))
    minima = mix(np.minimum.reduce(list(parts)))
    bands = minima.reshape(-1, BAND_ROWS)
    keys = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        keys = mix(keys ^ column)
    low = np.zeros(-(-minima.size // _PER_WORD) * _PER_WORD, np.uint64)
    low[: minima.size] = minima & np.uint64(2**_BITS - 1)
    packed = np.bitwise_or.reduce(low.reshape(-1, _PER_WORD) << np.arange(0, 64, _BITS, dtype=np.uint64), axis=1)
    sums = np.array([shingles.sum(), mix(shingles ^ np.uint64(0x5BD1E995)).sum()], np.uint64).view(np.int64)
    return shingles.size, int(sums[0]), int(sums[1]), packed.view(np.int64), keys.view(np.int64)


def _estimate(a: str, b: str, hashes: int) -> Column:
    """Similarity from the packed bits: minima that differ still agree in their low bits by chance."""
    either = F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y))
    differ = F.transform(either, lambda x: F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(0x5555555555555555)))
    chance = 2.0**-_BITS
    return (1 - F.aggregate(differ, F.lit(0), lambda s, x: s + x) / hashes - chance) / (1 - chance)


def _similar_sets(docs: DataFrame, sole: DataFrame, width: int, percent: int) -> DataFrame:
    """All links (a, b) needed to connect the sets that are similar, each confirmed on the full sets."""
    hashes = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_ROWS)) * BAND_ROWS
    agree = percent / 100 + (1 - percent / 100) * 2.0**-_BITS
    least = percent / 100 - SLACK * math.sqrt(agree * (1 - agree) / hashes) / (1 - 2.0**-_BITS)

    banded = sole.select("id", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = settled(banded.join(shared, "key"))
    small, large = members.where(F.col("size") <= SMALL_BUCKET), members.where(F.col("size") > SMALL_BUCKET)
    mates = small.select("key", F.col("id").alias("a")).join(small.select("key", F.col("id").alias("b")), "key").where("a < b").select("a", "b")
    shares = large.groupBy("id").agg(F.sum("size").alias("shares"))
    hubs = large.join(shares, "id").groupBy("key").agg(F.max_by("id", F.struct("shares", -F.col("id"))).alias("hub"))
    spokes = large.join(hubs, "key").where("id <> hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))

    bits = sole.select("id", "bits")
    likely = settled(
        mates.union(spokes).distinct()
        .join(bits.toDF("a", "bits_a"), "a").join(bits.toDF("b", "bits_b"), "b")
        .where(_estimate("bits_a", "bits_b", hashes) >= least).select("a", "b")
    )
    # Sets that are not likely to be similar are compared only in large buckets.
    compared = likely.select("a").union(likely.select("b")).union(large.select("id")).toDF("id")
    needed = code_bitmap(compared.select(F.xxhash64("id").alias("code")).distinct())
    sets = cut_lineage(_shingle_sets(docs, needed, width).dropDuplicates(["id"]))
    links = settled(_confirm(likely, sets, percent))

    groups = connected_components(links).toDF("id", "component")
    placed = sole.select("id", "bands").join(groups, "id", "left").select("id", F.coalesce("component", "id").alias("component"), F.explode("bands").alias("key"))
    held = placed.groupBy("key").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
    apart = placed.join(held.where((F.col("size") > SMALL_BUCKET) & (F.col("low") < F.col("high"))), "key", "left_semi").select("id", "component").distinct()
    return links.union(_confirm(_overlapping(sets.join(apart, "id"), percent), sets, percent))


def _shingle_sets(docs: DataFrame, needed: np.ndarray, width: int) -> DataFrame:
    """The full sets of the documents whose ids the bitmap ``needed`` may hold. The texts of others are not even split."""
    # Few of its bits are set, so it travels packed.
    shared = docs.sparkSession.sparkContext.broadcast(zlib.compress(needed.tobytes(), 1))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, bitmap = WordCodes(), np.frombuffer(zlib.decompress(shared.value), np.uint8)
        for batch in batches:
            held = in_bitmap(bitmap, batch.column("code").to_numpy().view(np.uint64))
            batch = batch.filter(pa.array(held))
            sets = [np.unique(windows(codes.of(t.lower().split()), width)).view(np.int64) for t in texts(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    return docs.where("id is not null").withColumn("code", F.xxhash64("id")).mapInArrow(collect, "id long, shingles array<long>")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    common = both.select("a", "b", (F.size("set_a") + F.size("set_b")).alias("total"), F.size(F.array_intersect("set_a", "set_b")).alias("common"))
    return common.where(F.col("common") * (100 + percent) >= percent * F.col("total")).select("a", "b")


def _overlapping(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs from different components that may be similar, by their rarest shingles.

    Similar sets of sizes n and m share at least o = percent * (n + m) / (100 + percent) shingles. With
    all sets in one order, the first shingle they share stands so early in both that o more can follow.
    """
    each = sets.select("id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count("*").alias("held"))
    ordered = (
        each.join(counts, "shingle").groupBy("id", "component", "n")
        .agg(F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("s"))
    )
    early = F.slice("s", 1, (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).cast("int"))
    first = ordered.select("id", "component", "n", F.posexplode(early)).select("id", "component", "n", "pos", "col.*").where("held > 1").drop("held")
    x, y = first.alias("x"), first.alias("y")
    can_share = F.least(F.expr("x.n - x.pos"), F.expr("y.n - y.pos")) * (100 + percent) >= F.expr("x.n + y.n") * percent
    return (
        x.join(y, (F.expr("x.shingle = y.shingle and x.id < y.id and x.component <> y.component")) & can_share)
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    )
