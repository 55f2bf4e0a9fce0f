"""Groups of near-duplicate documents by b-bit MinHash.

Every document is the set of its five-word shingles.  ``HASHES`` minima of
the set, in bands of ``ROWS``, bring similar sets into common buckets; two
sets of Jaccard similarity 0.75 miss each other in all bands about five times
in a million.  Of each minimum only ``BITS`` low bits are kept, packed into
four longs.  Counting equal lanes and correcting for chance agreement
estimates a candidate pair's similarity; pairs far below the limit are
dropped, and the others are confirmed on their full shingle sets.

No group is gathered in one place and no bucket is expanded into all pairs:

1. Documents with equal sets collapse into the one with the smallest id.
2. In each bucket every member is compared with the smallest id only.
3. Connected members share a label.  Only where a bucket still holds several
   labels are the members outside its largest label compared with the rest.

   These can be many pairs just under the limit, so signatures of ``FINE_HASHES``
   minima, made for the documents in question only, sort out most of them.

After step 3 every pair in a bucket is either connected or compared, so the
result does not depend on which member stood for its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dnsflow.llm import text_arrays as ta
from dnsflow.llm.tables import narrow, saved

SHINGLE_WORDS = 5
ROWS = 4
BANDS = 32
HASHES = ROWS * BANDS
FINE_HASHES = 2048
MAX_BROADCAST_SIGNATURES = 50_000  # of about 900 bytes each
BITS = 2

_SEEDS = ta.mix(np.arange(1, 2 * FINE_HASHES + 1, dtype=np.uint64))
_FACTORS = _SEEDS[::2].astype(np.uint32) | np.uint32(1)
_SHIFTS = _SEEDS[1::2].astype(np.uint32)

_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, signature array<long>, buckets array<long>"
_WORD_BYTES = ta.byte_table(ta.WHITE_SPACE)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as hashes, and where each text begins."""
    found = ta.words(*ta.buffers(column), _WORD_BYTES)
    values, text_of = ta.runs_of(found, SHINGLE_WORDS)
    return ta.distinct_in_text(values, text_of, len(column))


def _fixed_lists(values: np.ndarray) -> pa.Array:
    n, width = values.shape
    flat = pa.array(np.ascontiguousarray(values).reshape(-1).view(np.int64))
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * width), flat)


def _minima(values: np.ndarray, first: np.ndarray, n_hashes: int) -> np.ndarray:
    """Per text the smallest value of its set under each hash; 0 for empty sets."""
    full = np.flatnonzero(np.diff(first))
    minima = np.zeros((len(first) - 1, n_hashes), np.uint32)
    if len(full):
        upper = (values >> np.uint64(32)).astype(np.uint32)
        for k in range(n_hashes):
            minima[full, k] = np.minimum.reduceat(upper * _FACTORS[k] + _SHIFTS[k], first[:-1][full])
    return minima


def _packed(minima: np.ndarray) -> pa.Array:
    """Low bits of each text's scrambled minima, side by side in longs.

    The low bits of a raw minimum depend on the low bits of its shingle alone, so
    two shingles would agree in them under all hashes or under none.
    """
    lanes = 64 // BITS
    places = np.arange(0, 64, BITS, dtype=np.uint64)
    packed = np.empty((len(minima), minima.shape[1] // lanes), np.uint64)
    for k in range(packed.shape[1]):
        low = ta.mix(minima[:, k * lanes : (k + 1) * lanes].astype(np.uint64)) & np.uint64((1 << BITS) - 1)
        packed[:, k] = np.bitwise_or.reduce(low << places, axis=1)
    return _fixed_lists(packed)


def _fine_signature(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in ta.slices(batch, "text"):
            packed = _packed(_minima(*shingle_sets(part.column("text")), FINE_HASHES))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), packed], ["doc_id", "fine"])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in ta.slices(batch, "text"):
            values, first = shingle_sets(part.column("text"))
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            at = first[:-1][full]
            minima = _minima(values, first, HASHES)
            prints = np.zeros((2, len(sizes)), np.uint64)
            if len(full):
                mixed = ta.mix(values)
                prints[0, full] = np.add.reduceat(mixed, at)
                prints[1, full] = np.bitwise_xor.reduceat(ta.mix(mixed), at)
            band = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[None, :], len(sizes), axis=0)
            for k in range(ROWS):
                band = ta.mix(band * np.uint64(0x9E3779B97F4A7C15) + minima[:, k::ROWS])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(sizes), *map(pa.array, prints.view(np.int64)),
                 _packed(minima), _fixed_lists(band)],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature", "buckets"],
            )


def _unequal(a: Column, b: Column) -> Column:
    """How many two-bit lanes of two longs differ."""
    differ = a.bitwiseXOR(b)
    return F.bit_count(differ.bitwiseOR(F.shiftrightunsigned(differ, 1)).bitwiseAND(F.lit(0x5555555555555555)))


def _plausible(similarity: float, unequal: Column, n_hashes: int) -> Column:
    """Whether the similarity estimated from ``unequal`` lanes, corrected for lanes
    equal by chance, is no more than five standard errors below ``similarity``."""
    chance = 2.0**-BITS
    equal = chance + (1 - chance) * similarity
    error = (equal * (1 - equal) / n_hashes) ** 0.5
    return unequal <= n_hashes * (1 - equal + 5 * error)


def _near_in_size(similarity: float) -> Column:
    return F.least("n_shingles_a", "n_shingles_b") >= F.greatest("n_shingles_a", "n_shingles_b") * F.lit(similarity - 1e-9)


def _confirmer(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in ta.slices(batch, "text_a"):
                (a, at_a), (b, at_b) = (shingle_sets(part.column(x)) for x in ("text_a", "text_b"))
                keep = []
                for i in range(part.num_rows):
                    left, right = a[at_a[i] : at_a[i + 1]], b[at_b[i] : at_b[i + 1]]
                    both = len(np.intersect1d(left, right, assume_unique=True))
                    keep.append(100 * both >= percent * (len(left) + len(right) - both) > 0)
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough."""
    ids = saved(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(), "paired_ids")
    texts = texts.join(narrow(ids), "doc_id", "left_semi")
    both = pairs.join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a").join(
        texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b"
    )
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_confirmer(percent), "a long, b long")


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each id in ``links`` (a, b): the smallest id it is connected with, as ``label``.

    Labels spread over the links and then jump to their label's label, which
    halves the length of chains in every round.
    """
    edges = saved(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = saved(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("label")), "labels")
    while True:
        small = narrow(labels)
        near = edges.join(small.select(F.col("a").alias("b"), "label"), "b").groupBy("a").agg(
            F.min("label").alias("near")
        )
        ahead = small.select(F.col("a").alias("near"), F.col("label").alias("ahead"))
        spread = labels.join(near, "a").join(ahead, "near").select(
            "a", F.least("label", "near", "ahead").alias("label"), F.col("label").alias("before")
        )
        spread = saved(spread, "labels")
        labels = spread.select("a", "label")
        if spread.where("label < before").isEmpty():
            return labels


def _side(rows: DataFrame, side: str) -> DataFrame:
    return rows.select(F.col("doc_id").alias(side), *(F.col(x).alias(f"{x}_{side}") for x in rows.columns if x != "doc_id"))


def _with_sketch(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    for side in "ab":
        pairs = pairs.join(_side(sets.select("doc_id", "n_shingles", "signature"), side), side)
    return pairs


def _left_over(members: DataFrame, labels: DataFrame, sets: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Plausible pairs of one bucket whose labels differ and that were not compared yet."""
    labelled = members.join(narrow(labels).withColumnRenamed("a", "doc_id"), "doc_id", "left").withColumn(
        "label", F.coalesce("label", "doc_id")
    )
    open_buckets = (
        labelled.groupBy("bucket", "label").count()
        .groupBy("bucket").agg(F.max_by("label", F.struct("count", "label")).alias("largest"),
                               F.count("*").alias("labels"), F.sum("count").alias("size"))
        .where("labels > 1 and size > 2")
    )
    # The bucket's smallest id has been compared with every member.
    rest = saved(labelled.where("doc_id != pivot").join(open_buckets, "bucket").select(
        "bucket", "doc_id", "label", (F.col("label") == F.col("largest")).alias("large")), "open_members")
    ids = saved(rest.select("doc_id").distinct(), "open_ids")
    fine = texts.join(narrow(ids), "doc_id", "left_semi").mapInArrow(_fine_signature, "doc_id long, fine array<long>")
    known = sets.join(fine, "doc_id").select("doc_id", "n_shingles", "signature", "buckets", "fine")
    # In order of a hash of their ids, a bucket's members are spread over all tasks.
    rest = saved(rest.join(known, "doc_id").repartition("doc_id"), "fine_signatures")
    a, b = (_side(x, side) for x, side in ((rest.where("not large"), "a"), (rest, "b")))
    coarse = sum(_unequal(F.col("signature_a")[k], F.col("signature_b")[k]) for k in range(HASHES * BITS // 64))
    fine = F.aggregate(F.zip_with("fine_a", "fine_b", _unequal), F.lit(0), lambda n, x: n + x)
    # Of the buckets that two documents share, only the first brings them together.
    first = F.element_at(F.array_intersect("buckets_a", "buckets_b"), 1)
    meet = (
        (F.col("bucket_a") == F.col("bucket_b")) & (F.col("label_a") != F.col("label_b"))
        & (F.col("large_b") | (F.col("a") < F.col("b"))) & _near_in_size(similarity)
        & _plausible(similarity, coarse, HASHES) & _plausible(similarity, fine, FINE_HASHES)
        & (first == F.col("bucket_a"))
    )
    return b.join(narrow(a, MAX_BROADCAST_SIGNATURES), meet).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          percent: int = 75) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the size of its shingle set ``n_shingles``,
    the smallest id of its group ``component_id``, and whether it is ``kept``.

    Two documents are linked if 100 * common shingles >= ``percent`` * all their
    shingles; groups are what links connect.  Words are runs of bytes other
    than ASCII white space, with A-Z lower-cased.  A text of one to four words
    is a single shingle.  Null and wordless texts have no shingles, link with
    nothing and are kept.  A row without an id is kept and in no group.  Rows
    that repeat an id count as one document and come back once each.  Other
    columns of ``docs`` are not read.
    """
    similarity = percent / 100
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    sketches = saved(texts.mapInArrow(_sketch, _SKETCH), "sketches")
    same = ["set_a", "set_b", "n_shingles"]
    sets = saved(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(
            F.min("doc_id").alias("doc_id"), F.first("signature").alias("signature"),
            F.first("buckets").alias("buckets")),
        "sets",
    )
    entries = sets.select(F.explode("buckets").alias("bucket"), "doc_id")
    shared = entries.groupBy("bucket").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"))
    members = saved(entries.join(shared.where("pivot != last").drop("last"), "bucket"), "bucket_members")

    star = members.where("doc_id != pivot").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct()
    unequal = sum(_unequal(F.col("signature_a")[k], F.col("signature_b")[k]) for k in range(HASHES * BITS // 64))
    likely = _near_in_size(similarity) & _plausible(similarity, unequal, HASHES)
    star = saved(_with_sketch(star, sets).where(likely).select("a", "b"), "candidates")
    found = [saved(_confirmed(star, texts, percent), "similar")]
    labels = smallest_reachable(found[0])
    rest = saved(_left_over(members, labels, sets, texts, similarity), "candidates")
    if not rest.isEmpty():
        found.append(saved(_confirmed(rest, texts, percent), "similar"))
        labels = smallest_reachable(reduce(DataFrame.union, found))

    classes = sets.join(labels.withColumnRenamed("a", "doc_id"), "doc_id", "left").select(
        *same, F.coalesce("label", "doc_id").alias("label")
    )
    group = F.when(F.col("doc_id").isNotNull(), F.coalesce("label", "doc_id"))
    return sketches.join(classes, same, "left").select(
        "doc_id", "n_shingles", group.alias("component_id"),
        F.coalesce(F.col("doc_id") == group, F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the smallest ``doc_id``.

    Rows that repeat an id are one document, which stays with all its texts if one
    of them is not found elsewhere.  Repeats of both id and text go.  Rows without
    an id stay.
    """
    groups = saved(near_duplicate_groups(docs, percent=percent).select("doc_id", "kept"), "groups")
    ids = groups.where("doc_id is not null").groupBy("doc_id").agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n"))
    dropped = saved(ids.where("not kept").select("doc_id"), "dropped_ids")
    rest = docs.join(narrow(dropped), "doc_id", "left_anti")
    if ids.where("n > 1").isEmpty():
        return rest
    return rest.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).unionByName(rest.where("doc_id is null"))
