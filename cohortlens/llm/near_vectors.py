"""Near-duplicate vectors by cross-polytope hashing (Andoni et al., 2015) after fast Hadamard rotations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.components import connected_components
from cohortlens.llm.groups import by_part, in_blocks, pairs_in_parts, roots, whole_parts
from cohortlens.llm.tables import numbered, written

COSINE = 0.93
TABLES = 12
#: Rotations whose nearest vertices make up a bucket; more of them suit larger tables of vectors.
ROTATIONS = 2
#: Buckets that a vector enters in each table: its own and the next likely ones.
PROBES = 3


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row; the width is a power of two."""
    width, step = x.shape[1], 1
    while step < width:
        x = x.reshape(len(x), -1, 2, step)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
        step *= 2
        x = x.reshape(len(x), width)
    return x


def _best_vertices(x: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest ``PROBES`` vertices of the rotated cross-polytope, and how far each is behind the first."""
    for flip in signs:
        x = hadamard(x * flip)
    size = np.abs(x)
    best = np.argsort(-size, axis=1, kind="stable")[:, :PROBES]
    value = np.take_along_axis(x, best, 1)
    size = np.take_along_axis(size, best, 1)
    return 2 * best + (value < 0), (size[:, :1] - size) / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-30)


def buckets(vectors: np.ndarray, seed: int = 1) -> np.ndarray:
    """The bucket numbers of unit vectors: one row of TABLES x PROBES for each."""
    width = 1 << max(1, (vectors.shape[1] - 1).bit_length())
    padded = np.zeros((len(vectors), width))
    padded[:, :vectors.shape[1]] = vectors
    random = np.random.default_rng(seed)
    out = np.zeros((len(vectors), TABLES, PROBES), np.int64)
    for table in range(TABLES):
        codes, costs = np.zeros((len(vectors), 1), np.int64), np.zeros((len(vectors), 1))
        for _ in range(ROTATIONS):
            vertex, behind = _best_vertices(padded, random.choice([-1.0, 1.0], (3, width)))
            codes = (codes[:, :, None] * 2 * width + vertex[:, None, :]).reshape(len(vectors), -1)
            costs = (costs[:, :, None] + behind[:, None, :]).reshape(len(vectors), -1)
            keep = np.argsort(costs, axis=1, kind="stable")[:, :PROBES]
            codes, costs = np.take_along_axis(codes, keep, 1), np.take_along_axis(costs, keep, 1)
        out[:, table, :codes.shape[1]] = codes * TABLES + table
        out[:, table, codes.shape[1]:] = codes[:, :1] * TABLES + table
    return out.reshape(len(vectors), -1)


def unit_vectors(values: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Rows in double precision with length one, and which rows are usable: all finite and not zero.

    Vectors of another length than the longest are filled up with zeros.
    """
    rows = [np.asarray([] if v is None else v, np.float64) for v in values]
    width = max((len(r) for r in rows), default=0)
    full = np.zeros((len(rows), max(width, 1)))
    for i, row in enumerate(rows):
        full[i, :len(row)] = row
    usable = np.isfinite(full).all(axis=1)
    full[~usable] = 0
    top = np.abs(full).max(axis=1, keepdims=True)
    full /= np.where(top > 0, top, 1)
    norm = np.linalg.norm(full, axis=1)
    return full / np.where(norm > 0, norm, 1)[:, None], usable & (norm > 0)


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        if len(rows):
            unit, usable = unit_vectors(rows["embedding"])
            found, unit = rows[usable], unit[usable]
            lengths = np.asarray([len(v) for v in found["embedding"]], np.int64)
            own = np.zeros((len(found), TABLES * PROBES), np.int64)
            # Rotations depend on the length alone, not on what else is in the batch.
            for n in np.unique(lengths):
                own[lengths == n] = (buckets(unit[lengths == n, :n]) << 20) + n
            yield pd.DataFrame({"row_id": found["row_id"], "label": found["label"], "copies": found["copies"],
                                "buckets": [np.unique(b) for b in own]})


def _first_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The place in each row of ``a`` of the first bucket that the same row of ``b`` has too."""
    return (a[:, :, None] == b[:, None, :]).any(axis=2).argmax(axis=1)


def _linker(cosine: float):
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each row of a part, its links counted here, copies included, and the smallest row they reach."""
        for rows in whole_parts(batches):
            unit, _ = unit_vectors(rows["embedding"])
            lists = rows["buckets"].to_numpy()
            wide = np.full((len(rows), TABLES * PROBES), -1, np.int64)
            for i, own in enumerate(lists):
                wide[i, :len(own)] = own
            wide[wide < 0] = -1 - np.nonzero(wide < 0)[0]  # filled places match no other row
            here, copies = rows["bucket"].to_numpy(), rows["copies"].to_numpy()
            root, count = np.arange(len(rows)), np.zeros(len(rows), np.int64)
            for i, j in pairs_in_parts(rows["part"].to_numpy(), rows["side"].to_numpy()):
                near = np.einsum("ij,ij->i", unit[i], unit[j]) >= cosine
                i, j = i[near], j[near]
                root = roots(len(rows), i, j, root)
                # Vectors that meet in several buckets are counted in the first of them.
                for at in range(0, len(i), 20_000):
                    a, b = i[at:at + 20_000], j[at:at + 20_000]
                    first = wide[a, _first_shared(wide[a], wide[b])] == here[a]
                    a, b = a[first], b[first]
                    np.add.at(count, a, copies[b])
                    np.add.at(count, b, copies[a])
            linked = (count > 0) | (root != np.arange(len(rows)))
            ids = rows["row_id"].to_numpy()
            yield pd.DataFrame({"a": ids[linked], "b": ids[root[linked]], "n": count[linked]})

    return links


def near_vectors(df: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    ``df`` has vec_id, embedding and label; other columns are ignored. Returns
    vec_id, n_links (other vectors linked directly), component_id (the smallest
    vec_id that links reach) and kept (vec_id = component_id), one row per row of
    ``df``. Candidates share a bucket in one of the tables; every link is checked
    in double precision. Rows without a label, and vectors that are null, zero or
    not finite, link with nothing, and vectors of different lengths not with each other. Rows that repeat a vec_id are separate vectors.
    Equal vectors of a label are searched once, whatever their number.
    """
    key = F.struct(F.xxhash64("label", "embedding").alias("a"), F.xxhash64(F.lit(1), "label", "embedding").alias("b"))
    rows = df.select("vec_id", "embedding", "label").withColumn(
        "key", F.when(F.col("label").isNotNull() & F.col("embedding").isNotNull(), key))
    classes = numbered(rows.where("key is not null").groupBy("key", "label", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "vectors")
    hashed = written(classes.select("row_id", "label", "copies", "embedding").mapInPandas(
        _hashed, f"row_id long, label {df.schema['label'].dataType.simpleString()}, copies long, buckets array<long>"),
        "hashed")
    entries = hashed.select("row_id", "label", F.explode("buckets").alias("bucket")).withColumn(
        "place", F.xxhash64("label", "bucket"))
    placed = in_blocks(entries, "place", "row_id").select("row_id", "bucket", "part", "side")
    full = placed.join(
        hashed.select("row_id", "copies", "buckets").join(classes.select("row_id", "embedding"), "row_id"), "row_id")
    found = written(by_part(full).mapInPandas(_linker(cosine), "a long, b long, n long"), "links")

    counts = found.groupBy("a").agg(F.sum("n").alias("n"))
    parts = connected_components(found.select("a", "b"), "vector-groups")
    named = parts.join(classes.select("row_id", "first_id"), F.col("node") == F.col("row_id"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("smallest"))
    labels = parts.join(smallest, "component").select("node", "smallest")
    results = (
        hashed.select("row_id", "copies").join(classes.select("row_id", "key", "first_id"), "row_id")
        .join(counts, F.col("row_id") == F.col("a"), "left")
        .join(labels, F.col("row_id") == F.col("node"), "left")
        .select("key", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                F.coalesce("smallest", "first_id").alias("smallest"))
    )
    return (
        rows.select("vec_id", "key").join(results, "key", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("smallest", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate links and group of every embedding."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
