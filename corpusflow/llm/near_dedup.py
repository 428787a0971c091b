"""Near-duplicate documents by MinHash over five-word shingles.

Each document is sketched with one hash per shingle (one-permutation hashing):
the hash range is cut into bins, the smallest hash of each bin is kept, and
empty bins copy a filled one chosen by a fixed random probe (optimal
densification). Bands of bins are bucket keys. Within a large bucket, documents
are not paired with each other but with a few centres (stars), so candidates grow
with the number of rows, not with the square of a bucket. Every candidate is
confirmed on the full shingle sets, and confirmed links are closed into
components. Large buckets that are then still in several components, such as
pages on one long template, are searched again for the pairs that no centre
links, by an exact join on their rarest shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.common import short_batches, small_enough
from corpusflow.llm.exact_dedup import without_ids
from corpusflow.operators.graph import connected_components
from corpusflow.session import cut_lineage

SHINGLE_WORDS = 5
MIN_PERCENT = 85

BINS = 192
# Highest probability that a pair at the similarity limit has no common bucket.
MAX_MISS = 3e-7
# Buckets of up to so many documents pair all of them.
SMALL_BUCKET = 8
# Random centres of a larger bucket besides its most connected document.
RANDOM_CENTRES = 3

_ODD = np.uint64(0x9E3779B97F4A7C15)
_PROBES = np.random.default_rng(5).integers(0, BINS, size=(64, BINS))
_BIN_STARTS = np.array([(b << 64) // BINS for b in range(BINS)], dtype=np.uint64)


def _scrambled(h: np.ndarray) -> np.ndarray:
    """Spreads the entropy of a 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word shingles.

    Words are split at ASCII white space and A-Z is lower-cased. A shorter text
    is one shingle; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
    width = min(SHINGLE_WORDS, len(words))
    n = len(words) - width + 1
    mixed = np.full(n, width, np.uint64)
    for k in range(width):
        mixed = _scrambled(mixed * _ODD + hashed[k : k + n])
    return np.unique(mixed)


def band_width(min_percent: int) -> int:
    """The most bins a band may have for pairs at the limit to meet in a bucket:
    6 at 85 %, 5 at 80 %."""
    missed = {w: (1 - (min_percent / 100) ** w) ** (BINS // w) for w in range(1, BINS + 1)}
    return max((w for w, miss in missed.items() if miss <= MAX_MISS), default=1)


def band_keys(shingles: np.ndarray, width: int) -> np.ndarray:
    """One bucket key per band from the densified bin minima of sorted hashes."""
    first = np.searchsorted(shingles, _BIN_STARTS)
    filled = np.append(first[1:], len(shingles)) > first
    source = np.arange(BINS)
    for probe in _PROBES:
        empty = ~filled[source]
        if not empty.any():
            break
        source[empty] = probe[empty]
    else:
        source[~filled[source]] = np.flatnonzero(filled)[0]
    bands = BINS // width
    minima = shingles[first[source]][: bands * width].reshape(bands, width)
    keys = np.arange(bands, dtype=np.uint64)
    for column in minima.T:
        keys = _scrambled(keys * _ODD + column)
    return keys


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, bands = [], [], []
        for text in batch.column("text"):
            shingles = shingle_hashes(text.as_py())
            sizes.append(len(shingles))
            sets.append(xxhash.xxh3_128_hexdigest(shingles.tobytes()) if sizes[-1] else None)
            bands.append(band_keys(shingles, width).view(np.int64) if sizes[-1] else [])
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(sizes, pa.int64()),
                pa.array(sets, pa.string()),
                pa.array(bands, pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "set_hash", "bands"],
        )


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_hashes(text.as_py()).view(np.int64) for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"]
        )


def bucket_members(sketches: DataFrame) -> DataFrame:
    """``(bucket, id, n_shingles, members)`` of all buckets with two documents or more."""
    banded = sketches.select(
        F.col("doc_id").alias("id"), "n_shingles", F.explode("bands").alias("bucket")
    )
    shared = banded.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    return cut_lineage(banded.join(shared, "bucket"))


def star_candidates(members: DataFrame, min_percent: int) -> DataFrame:
    """Distinct pairs ``(a, b)``, ``a < b``, of a bucket's members with its centres.

    In a small bucket every member is a centre. In a larger one, the main centre is the member that shares the most buckets with others: in
    a family of edited copies that is the original, to which the copies are
    closest. Random centres, drawn anew in each of a pair's common buckets,
    link members that resemble each other more than the original. Pairs whose
    set sizes alone rule out the similarity are left out.
    """
    company = members.groupBy("id").agg(F.sum("members").alias("company"))
    member = F.struct("id", "n_shingles")
    drawn = [
        F.min(F.struct(F.xxhash64(F.lit(k), "id", "bucket").alias("draw"), member.alias("of")))["of"]
        for k in range(RANDOM_CENTRES)
    ]
    central = F.max(F.struct("company", (-F.col("id")).alias("first"), member.alias("of")))["of"]
    everyone = F.collect_list(F.when(F.col("members") <= SMALL_BUCKET, member))
    centres = (
        members.join(company, "id")
        .groupBy("bucket")
        .agg(everyone.alias("everyone"), F.array(central, *drawn).alias("few"))
        .select("bucket", F.when(F.size("everyone") > 0, F.col("everyone")).otherwise(F.col("few")).alias("centres"))
    )
    return (
        members.join(centres, "bucket")
        .select("id", "n_shingles", F.explode(F.array_distinct("centres")).alias("centre"))
        .filter(F.col("id") != F.col("centre.id"))
        .filter(
            100 * F.least("n_shingles", "centre.n_shingles")
            >= min_percent * F.greatest("n_shingles", "centre.n_shingles")
        )
        .select(
            F.least("id", "centre.id").alias("a"),
            F.greatest("id", "centre.id").alias("b"),
        )
        .distinct()
    )


def unlinked_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """``(id, n_shingles, component, outside)`` of the documents in large buckets
    that are spread over several components.

    ``outside`` marks those that are not in the largest component of one of
    these buckets: of two members in different components, one is outside.
    """
    placed = (
        members.filter(F.col("members") > SMALL_BUCKET)
        .join(components, F.col("id") == F.col("node"), "left")
        .select("bucket", "id", "n_shingles", F.coalesce("component", "id").alias("component"))
    )
    mixed = (
        placed.groupBy("bucket", "component")
        .agg(F.count("*").alias("size"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("parts"),
            F.max(F.struct("size", "component"))["component"].alias("largest"),
        )
        .filter("parts > 1")
    )
    return cut_lineage(
        placed.join(mixed, "bucket")
        .groupBy("id", "n_shingles", "component")
        .agg(F.max(F.col("component") != F.col("largest")).alias("outside"))
    )


def prefix_candidates(sets: DataFrame, unlinked: DataFrame, min_percent: int) -> DataFrame:
    """All pairs ``(a, b)``, ``a < b``, of ``unlinked`` documents in different
    components that can be similar enough.

    Shingles are put in one order, rarest first. Behind the first common shingle
    of a similar pair, both sets must still be as long as the overlap they need.
    For the smaller set that leaves so short a beginning that documents which
    share a template, but are not similar, have only shingles of their own there.
    """
    held = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    shared = held.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    ordered = (
        held.join(shared, "shingle")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(F.struct("holders", "shingle"))).alias("shared"))
    )
    # Shingles that no other document has come first and need no row. ``rest``
    # counts the shingles from this one to the end.
    entries = cut_lineage(
        ordered.join(unlinked, F.col("doc_id") == F.col("id"))
        .select("id", "n_shingles", "component", "outside", F.size("shared").alias("n"), F.posexplode("shared"))
        .select("id", "n_shingles", "component", "outside", "col.shingle", (F.col("n") - F.col("pos")).alias("rest"))
        .filter(100 * F.col("rest") >= min_percent * F.col("n_shingles"))
    )

    def side(rows: DataFrame, outside: list[int], inside: list[int], name: str) -> DataFrame:
        """Rows under the kinds of pairs they take part in: both documents
        outside (0), only the smaller (1) or only the larger (2)."""
        kinds = F.when(F.col("outside"), F.array(*map(F.lit, outside))).otherwise(
            F.array(*map(F.lit, inside))
        )
        return rows.select(
            "shingle",
            F.explode(kinds).alias("kind"),
            F.struct("n_shingles", "id", "component", "rest").alias(name),
        )

    short = entries.filter((100 + min_percent) * F.col("rest") >= 2 * min_percent * F.col("n_shingles"))
    return (
        side(short, [0, 1], [2], "x")
        .join(side(entries, [0, 2], [1], "y"), ["shingle", "kind"])
        .filter(F.struct("x.n_shingles", "x.id") < F.struct("y.n_shingles", "y.id"))
        .filter(F.col("x.component") != F.col("y.component"))
        .filter(
            (100 + min_percent) * F.least("x.rest", "y.rest")
            >= min_percent * (F.col("x.n_shingles") + F.col("y.n_shingles"))
        )
        .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
        .distinct()
    )


def shingle_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``(doc_id, shingles)`` of the ``docs (doc_id, text)`` whose id is in the one
    column of ``ids``."""
    wanted = small_enough(ids.toDF("wanted_id").distinct())
    return cut_lineage(
        docs.join(wanted, F.col("doc_id") == F.col("wanted_id"), "left_semi").mapInArrow(
            _shingle_sets, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, shingles array<bigint>"
        )
    )


def confirmed_links(sets: DataFrame, pairs: DataFrame, min_percent: int) -> DataFrame:
    """The ``pairs`` whose full shingle sets are similar enough."""
    common = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - common
    return (
        pairs.join(sets.toDF("a", "set_a"), "a")
        .join(sets.toDF("b", "set_b"), "b")
        .filter(100 * common >= min_percent * union)
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Every row with the component of its near-duplicates.

    Returns ``(doc_id, n_shingles, component_id, kept)``, one row per input row:
    ``component_id`` is the smallest id reachable over links of at least
    ``min_percent`` % Jaccard similarity, and the row with that id stays. Texts with equal
    shingle sets are linked through their smallest id without being compared.
    Texts without words are linked with nothing. Ids must be integers; a row
    with a null id is returned unlinked and kept. Rows that repeat an id are
    returned as often as they occur. Other columns are not read; an empty table
    gives an empty result.
    """
    texts = short_batches(docs).select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    sketches = cut_lineage(
        texts.mapInArrow(
            partial(_sketches, width=band_width(min_percent)),
            f"doc_id {id_type}, n_shingles bigint, set_hash string, bands array<bigint>",
        )
    )
    worded = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = cut_lineage(worded.groupBy("set_hash").agg(F.min("doc_id").alias("first_id")))
    firsts = worded.join(
        classes.select("first_id"), F.col("doc_id") == F.col("first_id"), "left_semi"
    ).dropDuplicates(["doc_id"])
    members = bucket_members(firsts)
    pairs = cut_lineage(star_candidates(members, min_percent))
    paired = shingle_sets(texts, pairs.select(F.explode(F.array("a", "b"))))
    links = cut_lineage(confirmed_links(paired, pairs, min_percent))
    components = cut_lineage(connected_components(links))
    unlinked = unlinked_members(members, components)
    if not unlinked.isEmpty():
        sets = shingle_sets(texts, unlinked.select("id"))
        pairs = cut_lineage(prefix_candidates(sets, unlinked, min_percent))
        found = cut_lineage(confirmed_links(sets, pairs, min_percent))
        if not found.isEmpty():
            components = connected_components(links.unionByName(found))
    placed = classes.join(components, F.col("first_id") == F.col("node"), "left").select(
        F.col("set_hash").alias("class_hash"), F.coalesce("component", "first_id").alias("found")
    )
    component = F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("found")), F.col("doc_id"))
    return (
        sketches.join(placed, F.col("set_hash") == F.col("class_hash"), "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, columns unchanged."""
    dropped = near_duplicates(docs, id_col, text_col, min_percent).filter("NOT kept")
    return without_ids(docs, dropped.select("doc_id"), id_col)
