"""Near-duplicate documents: MinHash banding, checked on full shingle sets, joined into groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagebasket.llm.components import connected_components
from wagebasket.llm.staging import stage
from wagebasket.llm.words import mix, slices, words_of


def _sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, one text after the other, and where each text's begin."""
    runs, first = words_of(texts).shingles(size)
    sets = [np.unique(runs[a:b]) for a, b in zip(first, first[1:])]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate(([0], np.cumsum([len(s) for s in sets], dtype=np.int64)))


def _lists(values: np.ndarray, filled: np.ndarray) -> pa.ListArray:
    """The rows of ``values`` as lists, with an empty list wherever ``filled`` is false."""
    place = np.concatenate(([0], np.cumsum(filled * values.shape[1]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(place), pa.array(np.ascontiguousarray(values).reshape(-1).view(np.int64)))


def signatures(docs: DataFrame, shingle: int, bands: int, rows: int) -> DataFrame:
    """Per document: set size, a 128-bit fingerprint of the set, four bits of each minimum, a key for each band.

    ``parity`` has a bit for each of 1024 classes of shingles, set if the text has an odd number of them. Sets
    that differ in n shingles differ in at most n bits.

    The minima are those of ``bands * rows`` universal hash functions a * x + b modulo 2^64, of which the
    upper half counts. Documents without words have no bands.
    """
    rng = np.random.default_rng(11)
    a = rng.integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    b = rng.integers(0, 2**63, bands * rows, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x, first = _sets(batch.column("text"), shingle)
            n = np.diff(first)
            filled = np.flatnonzero(n)
            at = first[:-1][filled]
            minima = np.zeros((len(filled), bands * rows), dtype=np.uint64)
            marks = np.zeros((2, len(n)), dtype=np.uint64)
            if len(filled):
                for k in range(bands * rows):
                    minima[:, k] = np.minimum.reduceat((x * a[k] + b[k]) >> np.uint64(32), at)
                marks[0, filled] = np.add.reduceat(x, at)
                marks[1, filled] = np.add.reduceat(mix(x ^ np.uint64(0x5851F42D4C957F2D)), at)
            keys = np.zeros((len(filled), bands), dtype=np.uint64) + np.arange(bands, dtype=np.uint64)
            for k in range(rows):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + minima[:, k::rows])
            four = np.zeros((len(filled), -(-bands * rows // 16) * 16), dtype=np.uint64)
            four[:, : bands * rows] = mix(minima) & np.uint64(15)
            packed = (four.reshape(len(filled), four.shape[1] // 16, 16) << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(2, dtype=np.uint64)
            odd = np.bincount(np.repeat(np.arange(len(filled)), n[filled]) * 1024 + (x & np.uint64(1023)).astype(np.int64),
                              minlength=len(filled) * 1024).reshape(-1, 1024) & 1
            odd = np.packbits(odd.astype(np.uint8), axis=1).view(np.uint64)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), pa.array(n.astype(np.int64)),
                *(pa.array(m.view(np.int64)) for m in marks), _lists(packed, n > 0),
                _lists(odd, n > 0), _lists(keys, n > 0)],
                ["doc_id", "n_shingles", "mark", "mark2", "signature", "parity", "bands"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, mark long, mark2 long, signature array<long>, parity array<long>, bands array<long>")


def _confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets have 100 * intersection >= percent * union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (x, y))
                both = np.sort(np.concatenate((x, y)))
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    full = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
            .select("a", "b", "x", "y"))
    return full.mapInArrow(run, "a long, b long").distinct()


def _differing(minima: int) -> str:
    """SQL for the number of minima whose four bits differ between the signatures of x and y."""
    parts = []
    for k in range(-(-minima // 16)):
        t = f"(x.signature[{k}] ^ y.signature[{k}])"
        parts.append(f"bit_count(({t} | shiftright({t}, 1) | shiftright({t}, 2) | shiftright({t}, 3)) & {0x1111111111111111}L)")
    return " + ".join(parts)


def _most_differing(minima: int, share: float) -> int:
    """The most minima that differ for a pair that shares ``share`` of its shingles: five deviations above the mean."""
    return int(minima * (1 - share) + 5 * (minima * share * (1 - share)) ** 0.5) + 1


def _labelled(buckets: DataFrame, links: DataFrame) -> DataFrame:
    """The buckets' members with the component that ``links`` put them in so far."""
    found = connected_components(links).select(F.col("node").alias("id"), "component")
    return buckets.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))


def near_duplicate_groups(docs: DataFrame, percent: int = 80, shingle: int = 5, bands: int = 20,
                          rows: int = 5) -> DataFrame:
    """Groups of documents linked by 100 * intersection >= percent * union of their shingle sets.

    ``docs`` has doc_id (long) and text. Returns doc_id, n_shingles, component_id (the smallest doc_id
    that is reachable) and kept (whether the document is that one), a row for each row.

    Texts with equal sets are one node from the start. Candidates share a band; a pair at 85 % is missed
    with a chance of 1 in 100,000. Each member is first compared with the smallest document of its
    buckets, and then with that of each bucket in which the two are still apart. What then lies outside a bucket's main component is compared
    with every member of the others whose signature and parities allow a link, so no link is lost to a cap, and
    a large group of copies costs as many comparisons as it has members. Only documents that are much alike,
    yet not linked, are compared with each other one by one.

    Null, empty and blank texts have no shingles and stay alone. Rows with the same doc_id are one node. A
    null doc_id gets a null component and is not kept. Columns beyond doc_id and text are ignored.
    """
    marked = stage(signatures(docs, shingle, bands, rows), "signatures")
    classes = (marked.where("n_shingles > 0 and doc_id is not null").groupBy("mark", "mark2", "n_shingles")
               .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"),
                    F.first("parity").alias("parity"), F.first("bands").alias("bands")))
    classes = stage(classes, "classes")
    members = classes.select("id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("id").alias("low"), F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = stage(members.join(shared, "bucket"), "buckets")

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            x, first = _sets(batch.column("text"), shingle)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())],
                ["id", "shingles"])

    wanted = stage(buckets.select(F.col("id").alias("doc_id")).distinct(), "candidates")
    sets = stage(docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
                 .mapInArrow(sets_of, "id long, shingles binary"), "shingle-sets")

    links = stage(_confirm(buckets.where("id > low").groupBy(F.col("id").alias("b")).agg(F.min("low").alias("a")), sets, percent), "links")
    apart = _labelled(buckets, links)
    first = apart.where("id = low").select("low", F.col("component").alias("of_low")).distinct()
    more = (apart.join(first, "low").where("component != of_low")
            .select(F.col("low").alias("a"), F.col("id").alias("b")).distinct())
    links = stage(links.unionByName(_confirm(more, sets, percent)), "links")

    apart = stage(_labelled(buckets, links), "labelled")
    main = (apart.groupBy("bucket", "component").count().groupBy("bucket")
            .agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
            .where("parts > 1"))
    odd = " + ".join(f"bit_count(x.parity[{k}] ^ y.parity[{k}])" for k in range(16))
    rest = apart.join(main, "bucket").join(classes.select("id", "n_shingles", "signature", "parity"), "id")
    pairs = (rest.where("component != main").alias("x").join(rest.alias("y"), F.expr(
        "x.bucket = y.bucket and x.component != y.component and (y.component = y.main or x.id < y.id)"
        f" and 100 * least(x.n_shingles, y.n_shingles) >= {percent} * greatest(x.n_shingles, y.n_shingles)"
        f" and {100 + percent} * ({odd}) <= {100 - percent} * (x.n_shingles + y.n_shingles)"
        f" and {_differing(bands * rows)} <= {_most_differing(bands * rows, percent / 100)}"))
        .select(F.expr("x.id").alias("a"), F.expr("y.id").alias("b")).distinct())
    links = stage(links.unionByName(_confirm(pairs, sets, percent)), "links")

    groups = (connected_components(links).withColumnRenamed("node", "id"))
    labels = (classes.select("mark", "mark2", "n_shingles", "id").join(groups, "id", "left")
              .select("mark", "mark2", "n_shingles", F.coalesce("component", "id").alias("component_id")))
    return (marked.select("doc_id", "n_shingles", "mark", "mark2").join(labels, ["mark", "mark2", "n_shingles"], "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept")))
