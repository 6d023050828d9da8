"""Near-duplicate clustering using an exact Jaccard similarity join on word n-grams.

1. Deduplicate identical shingle sets, keeping a count of copies.
2. Prune sets with too many unique shingles to match any other set. This removes most sets, and
   checking only part of the hash range is enough to rule them out.
3. Sort the shingles of the remaining sets in one global order, rarest first. Similar sets then
   share a shingle in their prefixes, so boilerplate alone generates no candidates.
4. Assign each shingle to the group of the first set that contains it. Replicate each set to the
   groups of its prefix shingles. Near duplicates need only a few groups, regardless of text length.
5. In large groups, find cliques: sets close enough to the common core that they must all match.
6. Split each group into tiles. Join each tile pair in one task using a prefix tree, unless both
   tiles belong to the clique. Tasks emit link counts and a spanning forest instead of pairs.
7. Merge the forests and cliques into connected components.

No step drops a possible match. Shingles are compared by 56-bit hashes, so for two texts of a
thousand words a hash collision occurs once in 70 billion comparisons.
"""

from contextlib import ExitStack
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hangarcast.llm.arrays import get_row_lengths, to_list_array, row_sums
from hangarcast.llm.cliques import find_cliques
from hangarcast.llm.components import connected_components
from hangarcast.llm.frames import (
    hashable_fields,
    pack_columns,
    text_column,
    unpack_columns,
    with_batch_columns,
)
from hangarcast.llm.prefix_tree import similar_sets
from hangarcast.llm.shingles import HASH_BITS, fingerprint_sets, shingle_sets
from hangarcast.operators.joins import join_with_totals, prefilter_by_keys, salted_join
from hangarcast.session import session_defaults
from hangarcast.sinks.scratch import materialize, temporary_table

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8

# Step 2 checks a fraction of the hash range equal to this factor times (1 - threshold).
PROBE_FACTOR = 1.5

# Approximate maximum sets and shingles per tile. The bitsets for a tile pair take up to 64 MB.
TILE_SETS = 512
TILE_SHINGLES = 1 << 18

TOTALS = ["n_rows", "n_shingles"]
TILE_PAIR_KEY = ["group", "low", "high"]

# Every step is materialized to shared storage, so its shuffle files are not needed afterwards.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def jaccard_groups(
    docs: DataFrame,
    n_words: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    tile_sets: int = TILE_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    A document's shingle set holds the distinct n-grams of ``n_words`` words in its full text, with
    A-Z lowercased. A shorter text is a single shingle. Two documents are linked if their Jaccard
    similarity is at least ``threshold``, compared in integer arithmetic. ``component_id`` is the
    smallest id in the connected component, and ``n_links`` counts the document's matches,
    including exact duplicates.

    A null or blank text has an empty set and matches nothing. Rows with a null id are matched
    normally, and a component of only such rows has a null id. A repeated row counts as a duplicate
    and gets its own output row; sharing an id does not link rows. Other columns are ignored, and
    empty input gives an empty result.
    """
    return _compute_components(docs, n_words, threshold, tile_sets).select(
        F.col("doc.id").alias("doc_id"),
        "n_shingles",
        F.col("first_doc.id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = SHINGLE_WORDS, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_groups`` component.

    All columns are preserved. Null ids sort last. Different texts that share an id are evaluated
    independently, with ties broken by a hash of the text. Texts without words are kept, but rows
    with the same id and text are still deduplicated.
    """
    components = _compute_components(docs, n_words, threshold, TILE_SETS)
    representatives = components.filter("doc = first_doc").select("doc").distinct()
    # Duplicate rows are pruned before the shuffle, and the join reuses that shuffle.
    row_hash = F.xxhash64(*hashable_fields(docs))
    row_num = F.row_number().over(Window.partitionBy("doc").orderBy(row_hash))
    deduped = (
        pack_columns(docs, doc=_document_key())
        .withColumn("copy", row_num)
        .filter("copy = 1")
    )
    return unpack_columns(deduped.join(representatives, "doc", "left_semi"))


def _document_key() -> Column:
    """Build a document key that tolerates null or duplicate ids. It sorts by id, nulls last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        F.xxhash64("text").alias("digest"),
    )


def _compute_components(
    docs: DataFrame, n_words: int, threshold: float, tile_sets: int
) -> DataFrame:
    """Return each ``doc`` with ``n_shingles``, ``n_links`` and its component's ``first_doc``."""
    if n_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "n_words must be positive, and the threshold above 0 and at most 1"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    docs = docs.select(_document_key().alias("doc"), text_column())

    with ExitStack() as stack:
        stack.enter_context(session_defaults(docs.sparkSession, SHUFFLE_CLEANUP_CONF))

        def checkpoint(df: DataFrame, label: str) -> DataFrame:
            return stack.enter_context(temporary_table(df, label))

        sampled = _shingle_documents(docs, n_words, PROBE_FACTOR * (1 - min_jaccard))
        with temporary_table(sampled, "probes") as sampled:
            fingerprints = checkpoint(sampled.drop("shingles"), "fingerprints")
            sets = checkpoint(_deduplicate_sets(fingerprints), "sets")
            candidates = checkpoint(
                _prune_unmatchable_sets(sets, sampled, min_jaccard), "hopeful"
            )
        full_sets = _shingle_documents(
            prefilter_by_keys(docs, candidates, ["doc"]), n_words, 1
        )
        full_sets = checkpoint(_attach_shingles(candidates, full_sets), "shingles")
        members = checkpoint(_group_members(full_sets, min_jaccard), "members")
        large_groups = checkpoint(_large_groups(members, tile_sets), "large-groups")
        cliques = find_cliques(members, large_groups, min_jaccard)
        edges = checkpoint(
            _join_groups(members, cliques, large_groups, min_jaccard, tile_sets),
            "reports",
        )
        edges = edges.unionByName(cliques)
        roots = connected_components(edges.select("set_id", "anchor"))
        return materialize(
            _map_components_to_documents(fingerprints, sets, edges, roots),
            "near-duplicates",
        )


def _shingle_documents(docs: DataFrame, n_words: int, coverage: float) -> DataFrame:
    """Compute the fingerprint, size and shingle hashes of each document's shingle set.

    ``shingles`` holds only the hashes in the lowest ``coverage`` fraction of the hash range.
    """
    hash_limit = int(min(coverage, 1) * 2**HASH_BITS)

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        sets = shingle_sets(batch["text"], n_words)
        hashes = sets.flatten().to_numpy()
        sizes = get_row_lengths(sets)
        in_range = hashes < hash_limit
        shingles = to_list_array(hashes[in_range], row_sums(in_range, sizes))
        return {
            "fingerprint": fingerprint_sets(sets),
            "size": sizes,
            "shingles": shingles,
        }

    schema = "fingerprint binary, size long, shingles array<long>"
    return with_batch_columns(
        docs, shingle_batch, schema, F.col("text"), limit=4 << 20
    ).drop("text")


def _deduplicate_sets(fingerprints: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its first document and number of copies.

    ``set_id`` is stable only after the result is materialized.
    """
    return (
        fingerprints.filter("size > 0")
        .groupBy("fingerprint", "size")
        .agg(F.min("doc").alias("doc"), F.count("*").alias("copies"))
        .withColumn("set_id", F.monotonically_increasing_id())
    )


def _attach_shingles(sets: DataFrame, shingled: DataFrame) -> DataFrame:
    """Join each set to the shingles of its first document, deduplicating repeated rows."""
    keys = ["doc", "fingerprint", "size"]
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy("size"))
    return (
        shingled.withColumn("copy", row_num)
        .filter("copy = 1")
        .drop("copy")
        .join(sets, keys)
    )


def _prune_unmatchable_sets(
    sets: DataFrame, sampled: DataFrame, threshold: Fraction
) -> DataFrame:
    unique_counts = (
        _attach_shingles(sets, sampled)
        .select("set_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.count("*").alias("n_sets"))
        .filter("n_sets = 1")
        .groupBy("set_id")
        .agg(F.count("*").alias("n_own"))
    )
    max_overlap = F.col("size") - F.coalesce("n_own", F.lit(0))
    candidates = sets.join(unique_counts, "set_id", "left").filter(
        max_overlap >= _min_overlap(threshold)
    )
    return candidates.drop("n_own")


def _shared_shingles(entries: DataFrame) -> DataFrame:
    """Return shingles found in multiple sets. ``token`` has the log frequency in its high bits."""
    log_frequency = F.least(F.floor(3 * F.log2("n_sets")), F.lit(127))
    return (
        entries.groupBy("shingle")
        .agg(F.count("*"), F.min("set_id"), F.min("size"))
        .toDF("shingle", "n_sets", "group", "least_size")
        .filter("n_sets > 1")
        .withColumn("token", F.shiftleft(log_frequency, HASH_BITS) + F.col("shingle"))
    )


def _group_members(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per set and group, with the set's sorted tokens and those the group owns.

    Prefix filtering: a token can be the first one two similar sets share only if enough tokens
    follow it to match the smallest set containing it. Only these tokens assign a set to a group.
    """
    entries = sets.select("set_id", "size", F.explode("shingles").alias("shingle"))
    entry = F.struct("token", "group", "least_size")
    sorted_sets = (
        join_with_totals(entries, ["shingle"], _shared_shingles)
        .repartition("set_id")
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .join(sets.select("set_id", "size", "copies"), "set_id")
    )
    overlap_num = threshold.numerator
    overlap_denom = threshold.numerator + threshold.denominator

    def is_in_prefix(entry: Column, position: Column) -> Column:
        remaining = (F.size("entries") - position).cast("long")
        min_match_size = F.greatest(entry["least_size"], _min_overlap(threshold))
        return overlap_denom * remaining >= overlap_num * (
            F.col("size") + min_match_size
        )

    owned_tokens = F.filter("first", lambda entry: entry["group"] == F.col("group"))[
        "token"
    ]
    return (
        sorted_sets.withColumn("first", F.filter("entries", is_in_prefix))
        .withColumn("tokens", F.col("entries.token"))
        .withColumn("group", F.explode(F.array_distinct("first.group")))
        .select(
            "group", "set_id", "size", "copies", "tokens", owned_tokens.alias("owned")
        )
    )


def _aggregate_set_totals(members: DataFrame, *keys: str) -> DataFrame:
    return members.groupBy(*keys).agg(F.count("*"), F.sum("size")).toDF(*keys, *TOTALS)


def _n_tiles(n_sets: Column, n_shingles: Column, tile_sets: int) -> Column:
    return F.least(
        F.ceil(F.greatest(n_sets / tile_sets, n_shingles / TILE_SHINGLES)), n_sets
    )


def _large_groups(members: DataFrame, tile_sets: int) -> DataFrame:
    """Return the groups that need more than one tile, with their set count as ``n_rows``."""
    n_tiles = _n_tiles(F.col("n_rows"), F.col("n_shingles"), tile_sets)
    return (
        _aggregate_set_totals(members, "group")
        .filter(n_tiles > 1)
        .select("group", "n_rows")
    )


def _assign_tile_pairs(
    members: DataFrame, large_groups: DataFrame, tile_sets: int
) -> DataFrame:
    """Replicate each member to every tile pair (``low``, ``high``) in which it is compared.

    A group's largest clique gets dedicated (``tight``) tiles if it needs more than one. These are
    paired only with the ``n_loose`` tiles that hold the remaining sets.
    """
    n_tiles = _n_tiles(F.col("n_rows"), F.col("n_shingles"), tile_sets)
    clique_stats = F.when(
        n_tiles > 1, F.struct(n_tiles.alias("n_tiles"), "clique", *TOTALS)
    )
    non_clique_totals = [
        F.col(name) - F.coalesce(f"tight.{name}", F.lit(0)) for name in TOTALS
    ]
    tiling = (
        _aggregate_set_totals(members, "group", "clique")
        .groupBy("group")
        .agg(
            F.max(clique_stats).alias("tight"),
            *(F.sum(name).alias(name) for name in TOTALS),
        )
        .withColumn("n_loose", _n_tiles(*non_clique_totals, tile_sets))
        .filter("n_rows > 1 AND n_loose > 0")
        .drop(*TOTALS)
    )
    set_hash = F.xxhash64("set_id")
    in_clique = F.col("clique") == F.col("tight.clique")
    n_loose = F.col("n_loose")
    n_tight = F.coalesce("tight.n_tiles", F.lit(0))
    tile = F.when(in_clique, n_loose + F.pmod(set_hash, n_tight)).otherwise(
        F.pmod(set_hash, n_loose)
    )
    n_paired_tiles = F.when(in_clique, n_loose).otherwise(n_loose + n_tight)
    return (
        salted_join(members, tiling, ["group"], "inner", large_groups)
        .withColumn("tile", tile)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_tiles - 1)))
        .withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
        .drop("tight", "n_loose", "other")
    )


def _join_groups(
    members: DataFrame,
    cliques: DataFrame,
    large_groups: DataFrame,
    threshold: Fraction,
    tile_sets: int,
) -> DataFrame:
    """Return each set's non-clique link count and component root (``anchor``) per tile pair."""
    members = members.join(cliques.select("set_id", "anchor"), "set_id", "left")
    members = members.withColumn("clique", F.coalesce("anchor", "set_id")).drop(
        "anchor"
    )
    tile_pairs = _assign_tile_pairs(members, large_groups, tile_sets)

    def join_tiles(tile_pair: pa.Table) -> pa.Table:
        ids, sizes, copies = (
            tile_pair[name].to_numpy() for name in ("set_id", "size", "copies")
        )
        clique_ids = tile_pair["clique"].to_numpy()
        tokens = tile_pair["tokens"].combine_chunks()
        owned_tokens = tile_pair["owned"].combine_chunks().flatten().to_numpy()
        in_tree = tile_pair["tile"].to_numpy() == tile_pair["low"].to_numpy()
        n_links = np.zeros(len(ids), np.int64)
        labels = np.arange(len(ids))
        # Skip a pair of different tiles if either one is empty.
        if tile_pair["low"][0] == tile_pair["high"][0] or 0 < in_tree.sum() < len(ids):
            sets = tokens.flatten().to_numpy(), get_row_lengths(tokens), sizes
            for member, matches in similar_sets(
                *sets, in_tree, owned_tokens, threshold
            ):
                matches = matches[clique_ids[matches] != clique_ids[member]]
                n_links[member] += copies[matches].sum()
                n_links[matches] += copies[member]
                should_merge = np.zeros(len(ids), bool)
                should_merge[labels[matches]] = True
                labels[should_merge[labels]] = labels[member]
        min_ids = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(min_ids, labels, ids)
        edges = pa.table({"set_id": ids, "anchor": min_ids[labels], "n_links": n_links})
        return edges.filter(n_links > 0)

    schema = "set_id long, anchor long, n_links long"
    # Repartition, or Spark may keep partitioning by group and run all its tile pairs in one task.
    return (
        tile_pairs.repartition(*TILE_PAIR_KEY)
        .groupBy(*TILE_PAIR_KEY)
        .applyInArrow(join_tiles, schema)
    )


def _map_components_to_documents(
    fingerprints: DataFrame, sets: DataFrame, edges: DataFrame, roots: DataFrame
) -> DataFrame:
    link_counts = edges.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    linked_sets = (
        sets.join(link_counts, "set_id", "left")
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1)
        .filter("n_links > 0")
        .join(roots.toDF("set_id", "root"), "set_id", "left")
        .select(
            "fingerprint", "doc", "n_links", F.coalesce("root", "set_id").alias("root")
        )
    )
    linked_sets = materialize(linked_sets, "linked-sets")
    representatives = linked_sets.groupBy("root").agg(F.min("doc").alias("first_doc"))
    set_components = salted_join(
        linked_sets.drop("doc"), representatives, ["root"], "inner"
    )
    return salted_join(fingerprints, set_components, ["fingerprint"], "left").select(
        "doc",
        F.col("size").alias("n_shingles"),
        F.coalesce("first_doc", "doc").alias("first_doc"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def _min_overlap(threshold: Fraction) -> Column:
    """Return the minimum number of shingles a set of this ``size`` must share with a match."""
    numerator = threshold.numerator
    denominator = threshold.denominator
    return F.expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")
