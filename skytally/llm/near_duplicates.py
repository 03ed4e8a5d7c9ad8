"""Near-duplicate detection using MinHash LSH, with every match verified on the full shingle sets.

1. Documents with identical shingle sets are linked directly, and one representative is used in later steps.
2. Each set is assigned to one LSH bucket per signature band. A matching pair shares several buckets, so each set
   can skip its few largest ones, which come from boilerplate, and still find its matches.
3. Each bucket becomes a star graph centred on its smallest set, so n sets yield n - 1 candidate pairs.
4. Two members of a bucket may match even if neither matches its centre. If a bucket still spans several connected
   components, the members outside the largest become centres in a second pass, so no candidate pair is missed.
   If there are many, an exact similarity bound first prunes pairs that have too many exclusive shingles.

Comparisons are partitioned into cells of bounded size, which emit an edge only if it merges two components.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.arrays import concat_ranges, split_batches
from skytally.llm.minhash import SimilarityConfig, band_buckets, shingle_sets
from skytally.llm.tables import checkpoint_and_clean_shuffles, row_struct
from skytally.llm.workers import Batches, map_batches
from skytally.operators.graphs import connected_components
from skytally.operators.joins import join_lookup
from skytally.sources.folders import join_path, scratch_folder

_BATCH_BYTES = 1 << 18


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = 50_000,
) -> DataFrame:
    """Cluster near duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component. Each cell compares about ``tile_shingles``
    shingles from centres against the same number from other documents.

    Null texts and texts without words match nothing. Rows with the same id are treated as one document, with the
    matches of all its texts. Rows with a null id have no matches, get a null component and are kept. Empty input
    gives empty output. Only the ``doc_id`` and ``text`` columns are read.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    with scratch_folder(docs.sparkSession) as scratch:
        schema = (
            "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
        )
        signatures = checkpoint_and_clean_shuffles(
            map_batches(
                texts, partial(_minhash_batches, similarity=similarity), schema
            ),
            join_path(scratch, "signed"),
        )
        valid_signatures = signatures.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        distinct_sets = valid_signatures.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            *(F.first(name).alias(name) for name in ("n_shingles", "buckets")),
        )
        exact_matches = join_lookup(
            valid_signatures,
            distinct_sets.select("digest", F.col("doc_id").alias("dst")),
            ["digest"],
        )

        members = checkpoint_and_clean_shuffles(
            _bucket_members(distinct_sets, similarity.spare_bands()),
            join_path(scratch, "members"),
        )
        candidate_ids = members.select(
            F.explode(F.array("doc_id", "centre")).alias("doc_id")
        ).distinct()
        texts = checkpoint_and_clean_shuffles(
            join_lookup(texts, candidate_ids, ["doc_id"], "semi").distinct(),
            join_path(scratch, "texts"),
        )
        verify = partial(
            _confirm, texts=texts, similarity=similarity, tile_shingles=tile_shingles
        )

        star_edges = verify(
            checkpoint_and_clean_shuffles(
                _initial_stars(members), join_path(scratch, "stars")
            )
        )
        components = connected_components(
            star_edges.union(exact_matches.select("doc_id", "dst"))
        )
        unresolved_stars = checkpoint_and_clean_shuffles(
            _unresolved_stars(_with_component(members, "doc_id", components)),
            join_path(scratch, "open"),
        )
        merged_components = connected_components(
            verify(
                _prune_candidates(
                    unresolved_stars, texts, similarity, tile_shingles, scratch
                )
            )
        )

        labelled = _with_component(
            _with_component(signatures, "doc_id", components),
            "component",
            merged_components,
        )
        is_representative = F.col("doc_id").eqNullSafe(F.col("component")).alias("kept")
        return checkpoint_and_clean_shuffles(
            labelled.select(
                "doc_id",
                "n_shingles",
                F.col("component").alias("component_id"),
                is_representative,
            )
        )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Filter to the documents marked ``kept`` by :func:`near_duplicate_groups`, deduplicated on id and text."""
    join_key = F.struct(F.col("doc_id").cast("bigint").alias("doc_id")).alias("key")
    representatives = (
        groups.filter("kept").groupBy(join_key).agg(F.count("*").alias("n_rows"))
    )
    rows = join_lookup(docs.select(join_key, row_struct()), representatives, ["key"])
    deduplicated = (
        rows.filter(F.col("n_rows") > 1)
        .groupBy("key", "row.text")
        .agg(F.first("row").alias("row"))
    )
    return (
        rows.filter(F.col("n_rows") == 1)
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )


def _minhash_batches(batches: Batches, similarity: SimilarityConfig) -> Batches:
    for batch in split_batches(
        batches, _BATCH_BYTES, row_bytes=similarity.n_bands * similarity.band_rows
    ):
        hashes, offsets = shingle_sets(batch["text"], similarity.shingle_words)
        buckets = band_buckets(hashes, offsets, similarity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(hashes[start:stop])
                    for start, stop in zip(offsets, offsets[1:])
                ],
                "buckets": pa.ListArray.from_arrays(
                    similarity.n_bands * np.arange(len(offsets)), buckets.ravel()
                ),
            }
        )


def _bucket_members(distinct_sets: DataFrame, spare_bands: int) -> DataFrame:
    """Return ``bucket``, ``centre``, ``doc_id`` and ``n_shingles`` for the non-centre members of each LSH bucket."""
    members = distinct_sets.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    # Among texts that share a template, the smallest has the least extra content and so matches the most others.
    centre = F.min_by("doc_id", F.shiftleft("n_shingles", 32) + F.hash("doc_id"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"), centre.alias("centre")
    )
    bucket_size_rank = F.dense_rank().over(
        Window.partitionBy("doc_id").orderBy(F.desc("size"), "bucket")
    )
    return (
        join_lookup(members, buckets.filter(F.col("size") > 1), ["bucket"])
        .withColumn("crowding", bucket_size_rank)
        .filter(
            (F.col("crowding") > spare_bands) & (F.col("doc_id") != F.col("centre"))
        )
        .select("bucket", "centre", "doc_id", "n_shingles")
    )


def _initial_stars(members: DataFrame) -> DataFrame:
    """Build the first-pass candidates, pairing each centre with the members of all its buckets."""
    leaves = members.select(
        F.col("centre").alias("star"),
        "doc_id",
        "n_shingles",
        F.lit(False).alias("is_centre"),
    )
    centres = members.select("centre", "centre", F.lit(1), F.lit(True))
    return leaves.union(centres).distinct().withColumn("component", F.col("doc_id"))


def _unresolved_stars(members: DataFrame) -> DataFrame:
    """Build the second-pass candidates, pairing members outside a bucket's largest component with all its members.

    Buckets with the same largest component share one star, so that component's many members are shuffled only once.
    """
    largest_components = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("component", F.struct("count", "component")).alias("star"),
            F.count("*").alias("n_components"),
        )
        .filter(F.col("n_components") > 1)
    )
    is_centre = F.explode(
        F.array(F.lit(False), F.col("component") != F.col("star"))
    ).alias("is_centre")
    unresolved = join_lookup(members, largest_components, ["bucket"])
    return unresolved.select(
        "star", "doc_id", "n_shingles", "component", is_centre
    ).distinct()


def _prune_candidates(
    stars: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tile_shingles: int,
    folder: str,
) -> DataFrame:
    """Prune candidate pairs from stars whose centres span multiple tiles, without losing any matches.

    A shingle is exclusive (``private``) if no other component in those stars contains it. For a text with n
    shingles, p of them exclusive, the Jaccard similarity to a text with q exclusive shingles is at most
    (n - p) / (n + q). A text is low-overlap if this bound is below the threshold for q = p, so two low-overlap texts
    never match. Low-overlap centres therefore move to a separate star with only the high-overlap members of the
    largest component, and are dropped if the bound is below the threshold for all of those.
    """
    is_centre = F.col("is_centre")
    n_exclusive = F.col("private")
    star_sizes = (
        stars.filter(is_centre).groupBy("star").agg(F.sum("n_shingles").alias("load"))
    )
    star_sizes = star_sizes.select(
        "star", (F.col("load") > tile_shingles).alias("is_crowded")
    )
    stars = checkpoint_and_clean_shuffles(
        join_lookup(stars, star_sizes, ["star"]), join_path(folder, "weighed")
    )
    oversized = stars.filter("is_crowded")
    shingle_counts = _count_exclusive_shingles(
        texts.join(oversized.select("doc_id", "component").distinct(), "doc_id"),
        similarity,
    )
    threshold_margin = 100 * (
        F.col("size") - n_exclusive
    ) - similarity.min_percent * F.col("size")
    bounds = shingle_counts.groupBy("doc_id").agg(
        F.max(threshold_margin).alias("reach"), F.min(n_exclusive).alias("private")
    )
    oversized = checkpoint_and_clean_shuffles(
        oversized.join(bounds, "doc_id"), join_path(folder, "bounded")
    )

    is_low_overlap = F.col("reach") < similarity.min_percent * n_exclusive
    high_overlap = oversized.filter(
        ~is_low_overlap & (F.col("component") == F.col("star"))
    )
    min_exclusive = high_overlap.groupBy("star").agg(
        F.min(n_exclusive).alias("least_private")
    )
    can_match = F.col("reach") >= similarity.min_percent * F.col("least_private")
    low_overlap = (
        join_lookup(
            oversized.filter(is_low_overlap & is_centre), min_exclusive, ["star"]
        )
        .filter(can_match)
        .drop("least_private")
    )
    split_stars = low_overlap.unionByName(high_overlap).withColumn(
        "star", F.xxhash64("star")
    )
    pruned = (
        oversized.filter(~(is_low_overlap & is_centre))
        .unionByName(split_stars)
        .drop("reach", "private")
    )
    return checkpoint_and_clean_shuffles(
        stars.filter("NOT is_crowded").unionByName(pruned).drop("is_crowded"),
        join_path(folder, "narrowed"),
    )


def _count_exclusive_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Count each text's distinct shingles (``size``) and those exclusive to its component (``private``)."""
    shingled_texts = map_batches(
        texts.select("doc_id", "component", F.hash("text").alias("text_hash"), "text"),
        partial(_shingle_batches, width=similarity.shingle_words),
        "doc_id bigint, component bigint, text_hash int, shingles array<bigint>",
    )
    shingles = shingled_texts.withColumn("shingle", F.explode("shingles")).drop(
        "shingles"
    )
    shared_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("is_shared")
    )
    return (
        join_lookup(shingles, shared_flags.filter("is_shared"), ["shingle"], "left")
        .groupBy("doc_id", "text_hash")
        .agg(
            F.count("*").alias("size"),
            F.count_if(F.isnull("is_shared")).alias("private"),
        )
    )


def _shingle_batches(batches: Batches, width: int) -> Batches:
    for batch in split_batches(batches, _BATCH_BYTES):
        hashes, offsets = shingle_sets(batch["text"], width)
        shingles = pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
        yield batch.drop_columns("text").append_column("shingles", shingles)


def _confirm(
    stars: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Verify candidate pairs and return edges (``src``, ``dst``) between the components of matching documents.

    Each star's centres and non-centre documents are partitioned into tiles. A cell compares one tile from each side.
    """
    is_centre = F.col("is_centre")
    sides = {"centre_tile": is_centre, "other_tile": ~is_centre}
    n_tiles = {
        tile_col: F.ceil(F.sum(F.when(side, F.col("n_shingles"))) / tile_shingles)
        for tile_col, side in sides.items()
    }
    tile_counts = stars.groupBy("star").agg(
        *(count.alias(tile_col) for tile_col, count in n_tiles.items())
    )
    cells = join_lookup(stars, tile_counts, ["star"])
    for tile_col, side in sides.items():
        assigned_tile = F.array(F.pmod(F.xxhash64("doc_id"), tile_col))
        all_tiles = F.sequence(F.lit(0), F.col(tile_col) - 1)
        cells = cells.withColumn(
            tile_col, F.explode(F.when(side, assigned_tile).otherwise(all_tiles))
        )

    def find_edges(cell: pa.Table) -> pa.Table:
        return _spanning_edges(cell, similarity)

    return (
        join_lookup(cells, texts, ["doc_id"])
        .groupBy("star", *sides)
        .applyInArrow(find_edges, "src bigint, dst bigint")
    )


def _spanning_edges(cell: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return edges that merge components, matching centres against an inverted index of the cell's other documents."""
    hashes, offsets = shingle_sets(
        cell["text"].combine_chunks(), similarity.shingle_words
    )
    sizes = np.diff(offsets)
    is_centre = cell["is_centre"].to_numpy()
    labels = cell["component"].to_numpy().copy()
    doc_indices = np.repeat(np.arange(len(sizes)), sizes)
    postings = np.flatnonzero(~is_centre[doc_indices])
    postings = postings[np.argsort(hashes[postings])]
    terms = hashes[postings]
    doc_indices = doc_indices[postings]

    edges = []
    for centre in np.flatnonzero(is_centre & (sizes > 0)):
        centre_hashes = hashes[offsets[centre] : offsets[centre + 1]]
        starts = np.searchsorted(terms, centre_hashes)
        stops = np.searchsorted(terms, centre_hashes, "right")
        n_shared = np.bincount(
            doc_indices[concat_ranges(starts, stops - starts)], minlength=len(sizes)
        )
        is_match = 100 * n_shared >= similarity.min_percent * (
            sizes + sizes[centre] - n_shared
        )
        matched_labels = np.union1d(labels[is_match], labels[centre])
        # Link to the smallest label to form stars rather than chains, so connected components converges faster.
        edges += [(matched_labels[0], label) for label in matched_labels[1:]]
        labels[np.isin(labels, matched_labels, kind="sort")] = matched_labels[0]
    return pa.table(
        dict(zip(["src", "dst"], np.array(edges, np.int64).reshape(-1, 2).T))
    )


def _with_component(rows: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of the node in ``node_col``, defaulting to the node itself if it has no edges."""
    rows = join_lookup(
        rows.withColumn("node", F.col(node_col)).drop("component"),
        components,
        ["node"],
        "left",
    )
    return rows.withColumn("component", F.coalesce("component", "node")).drop("node")
