"""Exact near-duplicate clustering with a grouped prefix join (GroupJoin; Bouros, Ge and Mamoulis).

Shingles are sorted by ascending frequency. Two sets that meet the similarity threshold must share a
shingle within a short prefix of each, so only prefixes are indexed. Documents are grouped by size
and prefix, group pairs are filtered, and only the remaining candidates are expanded and verified.

A large cluster of near-duplicates would still produce a quadratic number of pairs. To avoid this,
groups are first paired with one hub per shingle, which connects most of a cluster in linear time.
A second pass checks only cross-component pairs, since no other pair can change the result.
``find_similar_pairs`` skips this optimisation for callers that need every edge.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    greatest,
    least,
    max_by,
    posexplode,
    shiftright,
    struct,
    when,
)

from civitally.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_totals,
    sliding_reduce,
)
from civitally.llm.batches import select_id_and_text, row_as_struct
from civitally.llm.blocks import (
    Block,
    count_keys,
    join_to_blocks,
    map_blocks,
    materialize_wide_rows,
    materialize_blocks,
)
from civitally.llm.words import TokenizedBatch, deduplicate_keys_per_text
from civitally.operators.components import connected_components
from civitally.operators.joins import join_lookup, semi_join, salted_join
from civitally.storage.scratch import scratch_folder, scratch_scope

# Sketch size in 64-bit words. Each bit stores the parity of a set's shingle count in one hash bin.
_SKETCH_WORDS = 4
_SKETCH = [f"sketch_{word}" for word in range(_SKETCH_WORDS)]
_PROFILES = (
    "block long, row long, doc_id long, size long, private long, set_key binary, "
    "group_key binary, prefix array<long>, shared array<long>, "
) + ", ".join(f"{name} long" for name in _SKETCH)


class SimilarityGraph(NamedTuple):
    """Similar pairs of distinct shingle sets, and the mapping from documents to sets."""

    pairs: DataFrame
    documents: DataFrame


def cluster_similar_documents(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Find connected components of documents with Jaccard similarity of at least ``threshold``.

    Each document is represented by the set of 64-bit hashes of its ``shingle_words``-word shingles,
    after ASCII lowercasing. A shorter text is a single shingle; one without words matches nothing.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in the component; null only if all are null) and ``component_size`` in rows.
    """
    output_dir = scratch_folder(docs.sparkSession)
    with scratch_scope():
        clustered = _find_components(
            materialize_blocks(select_id_and_text(docs)), shingle_words, threshold
        )
        return materialize_wide_rows(
            clustered.select("doc_id", "n_shingles", "component_id", "component_size"),
            output_dir,
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row per ``cluster_similar_documents`` component, preserving all columns.

    The row with the smallest id is kept. Null ids sort last, and ties are broken by read order.
    Rows without words are always kept.
    """
    doc_struct = (
        row_as_struct()
        .withField("text", when(col("text").isNotNull(), ""))
        .alias("doc")
    )
    input_df = select_id_and_text(docs, doc_struct)
    blocks = materialize_blocks(input_df)
    output_dir = scratch_folder(docs.sparkSession)
    with scratch_scope():
        duplicates = _find_components(blocks, shingle_words, threshold).filter(
            "row != kept_row"
        )
        duplicates = materialize_wide_rows(
            duplicates.groupBy("block").agg(collect_list("row").alias("copies")),
            output_dir,
        )

    def deduplicate_block(block: Block) -> pa.RecordBatch:
        is_duplicate = np.isin(block.rows["row"], block.columns["copies"].as_py() or [])
        return block.rows.filter(~is_duplicate).drop_columns("row")

    deduplicated = map_blocks(
        join_to_blocks(blocks, duplicates), deduplicate_block, input_df.schema
    )
    text = when(col("doc.text").isNotNull(), col("text"))
    return deduplicated.select(col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> SimilarityGraph:
    """Return the full graph behind ``cluster_similar_documents``, with one node per distinct set.

    ``pairs`` has one row per similar pair of sets: ``set_id``, the set's smallest ``doc_id``, its
    number of ``copies``, the same three columns prefixed with ``other_``, and their ``similarity``.

    ``documents`` has one row per input row: ``doc_id``, ``set_id`` and ``n_links``, the number of
    other rows it matches, including exact duplicates. A row without words gets its own set id and
    has no matches. Set ids are only valid within a single result.

    The cost scales with the number of edges, which is quadratic in the number of distinct sets in a
    cluster. If only components are needed, ``cluster_similar_documents`` is far cheaper.
    """
    exact_threshold = _validate_threshold(shingle_words, threshold)
    pairs_dir, documents_dir = (
        scratch_folder(docs.sparkSession) for _ in SimilarityGraph._fields
    )
    with scratch_scope():
        profiles = _build_profiles(
            materialize_blocks(select_id_and_text(docs)), shingle_words, exact_threshold
        )
        sets, members, count = _deduplicate_sets(profiles)
        pairs = _with_overlap(
            profiles, _all_candidate_pairs(members, count, exact_threshold)
        )
        pairs = pairs.filter(_meets_threshold(col("overlap"), exact_threshold))
        similarity = expr("overlap / (size + other_size - overlap) AS similarity")
        pairs = materialize_wide_rows(pairs.select("row", "other_row", similarity))
        pairs = pairs.withColumnsRenamed({"row": "set_id", "other_row": "other_set_id"})

        sets = sets.withColumnRenamed("row", "set_id")
        nodes = sets.select("set_id", "first.doc_id", "copies")
        pairs = join_lookup(pairs, nodes, ["set_id"], max_rows=count)
        pairs = join_lookup(
            pairs, _with_other_prefix(nodes), ["other_set_id"], max_rows=count
        )
        columns = *nodes.columns, *_with_other_prefix(nodes).columns, "similarity"
        pairs = materialize_wide_rows(pairs.select(*columns), pairs_dir)
        return SimilarityGraph(
            pairs,
            materialize_wide_rows(
                _count_neighbours(profiles, sets, count, pairs), documents_dir
            ),
        )


def _count_neighbours(
    profiles: DataFrame, sets: DataFrame, count: int, pairs: DataFrame
) -> DataFrame:
    """Return each row's set id and the number of other rows with an identical or similar set."""
    neighbour_counts = (
        sets.selectExpr("set_id", "copies - 1 AS copies")
        .union(pairs.select("set_id", "other_copies"))
        .union(pairs.select("other_set_id", "copies"))
    )
    totals = neighbour_counts.groupBy("set_id").agg(F.sum("copies").alias("n_links"))
    set_lookup = join_lookup(
        sets.select("set_key", "set_id"), totals, ["set_id"], max_rows=count
    )
    keyed = profiles.filter("set_key IS NOT NULL").select("set_key", "doc_id")
    joined = join_lookup(keyed, set_lookup, ["set_key"], max_rows=count)
    singletons = profiles.filter("set_key IS NULL").selectExpr("doc_id", "row", "0L")
    return joined.select("doc_id", "set_id", "n_links").union(singletons)


def _validate_threshold(width: int, similarity: float) -> Fraction:
    if width < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingle_words must be positive and threshold must lie in (0, 1]"
        )
    return Fraction(similarity).limit_denominator(1_000_000)


def _shingle_sets(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedBatch(pc.ascii_lower(texts))
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    hashes = np.insert(words.hashes, np.repeat(words.offsets[1:], padding), 0)
    counts = np.maximum(words.counts + padding - width + 1, 0)
    starts = concat_ranges(lengths_to_offsets(words.counts + padding)[:-1], counts)
    return deduplicate_keys_per_text(
        sliding_reduce(hashes, width)[starts], lengths_to_offsets(counts)
    )


def _profile_block(width: int, threshold: Fraction, block: Block) -> pa.RecordBatch:
    """Compute each document's set size, prefix and shared shingles.

    Shingles unique to one document sort first and cannot match, so only their count is stored, as
    ``private``. A document whose prefix contains only these has no matches and gets null keys.
    """
    shingles, offsets = _shingle_sets(width, block.rows["text"])
    frequencies = block.totals(shingles)
    sizes = np.diff(offsets)
    private_counts = run_totals(frequencies == 1, offsets)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = np.clip(sizes - min_overlap + 1 - private_counts, 0, sizes)

    set_keys = [None] * len(sizes)
    group_keys = [None] * len(sizes)
    prefixes = [shingles[:0]]
    shared_sets = [shingles[:0]]
    sketches = np.zeros((_SKETCH_WORDS, len(sizes)), np.int64)
    n_bins = 64 * _SKETCH_WORDS
    for i in np.flatnonzero(prefix_lengths):
        doc_slice = slice(offsets[i], offsets[i + 1])
        shared = shingles[doc_slice][
            np.argsort(frequencies[doc_slice], kind="stable")[private_counts[i] :]
        ]
        prefixes.append(shared[: prefix_lengths[i]])
        shared_sets.append(shared)
        set_keys[i] = xxhash.xxh3_128_digest(shingles[doc_slice])
        group_keys[i] = xxhash.xxh3_128_digest(prefixes[-1], seed=int(sizes[i]))
        parities = np.bincount(shared.view(np.int64) % n_bins, minlength=n_bins) & 1
        sketches[:, i] = np.packbits(parities).view(np.int64)

    def to_list_column(arrays: list[np.ndarray], lengths: np.ndarray) -> pa.Array:
        return to_list_array(
            np.concatenate(arrays).view(np.int64), lengths_to_offsets(lengths)
        )

    return pa.record_batch(
        {
            "block": pa.repeat(block.columns["block"], len(sizes)),
            "row": block.rows["row"],
            "doc_id": block.rows["doc_id"],
            "size": sizes,
            "private": private_counts,
            "set_key": pa.array(set_keys, pa.binary()),
            "group_key": pa.array(group_keys, pa.binary()),
            "prefix": to_list_column(prefixes, prefix_lengths),
            "shared": to_list_column(
                shared_sets, np.where(prefix_lengths, sizes - private_counts, 0)
            ),
            **dict(zip(_SKETCH, sketches)),
        }
    )


def _build_profiles(blocks: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    totals = count_keys(
        blocks, lambda texts: _shingle_sets(width, texts)[0], bytes_per_key=7
    )
    blocks_with_counts = join_to_blocks(blocks, totals.select("block", "totals"))
    return materialize_wide_rows(
        map_blocks(
            blocks_with_counts, partial(_profile_block, width, threshold), _PROFILES
        )
    )


def _deduplicate_sets(profiles: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return the distinct sets that may have matches, their group member rows, and their count.

    Rows with identical sets collapse into one member, identified by the first row when ordered by
    ``doc_id`` (nulls last) and then ``row``.
    """
    sort_key = struct(col("doc_id").isNull().alias("is_null"), "doc_id", "row")
    sets = profiles.filter("set_key IS NOT NULL").groupBy("set_key")
    sets = sets.agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
    sets = materialize_wide_rows(sets.withColumn("row", col("first.row")))
    count = sets.count()
    members = semi_join(
        profiles.filter("set_key IS NOT NULL"), sets.select("row"), count
    )
    members = materialize_wide_rows(
        members.select("row", "group_key", "size", "private", "prefix", *_SKETCH)
    )
    return sets, members, count


def _find_components(blocks: DataFrame, width: int, similarity: float) -> DataFrame:
    """Label every row with its component and that component's representative, ``kept_row``."""
    threshold = _validate_threshold(width, similarity)
    profiles = _build_profiles(blocks, width, threshold)
    sets, members, count = _deduplicate_sets(profiles)

    verify_pairs = partial(_verified, profiles, threshold)
    edges = verify_pairs(_hub_candidate_pairs(members, count, threshold))
    members = materialize_wide_rows(_with_component(members, count, edges))
    edges = edges.union(verify_pairs(_cross_component_pairs(members, count, threshold)))

    sets = materialize_wide_rows(_with_component(sets, count, edges))
    components = sets.groupBy("component").agg(
        F.min("first")["doc_id"].alias("component_id"),
        F.min("first")["row"].alias("kept_row"),
        F.sum("copies").alias("component_size"),
    )
    set_lookup = sets.select("set_key", "component")
    set_lookup = join_lookup(
        set_lookup, components, ["component"], max_rows=count
    ).drop("component")
    rows = profiles.select(
        "block", "row", "doc_id", col("size").alias("n_shingles"), "set_key"
    )
    joined = join_lookup(
        rows.filter("set_key IS NOT NULL"), set_lookup, ["set_key"], max_rows=count
    )
    singletons = rows.filter("set_key IS NULL").selectExpr(
        "*", "doc_id AS component_id", "row AS kept_row", "1L AS component_size"
    )
    return joined.unionByName(singletons)


def _with_component(members: DataFrame, count: int, edges: DataFrame) -> DataFrame:
    components = connected_components(edges).withColumnRenamed("node", "row")
    labelled = join_lookup(members, components, ["row"], "left", max_rows=count)
    return labelled.withColumn("component", coalesce("component", "row"))


def _with_other_prefix(rows: DataFrame, *keys: str) -> DataFrame:
    """Prefix all columns except ``keys`` with ``other_``, for the second side of a pair."""
    return rows.toDF(
        *(name if name in keys else f"other_{name}" for name in rows.columns)
    )


def _build_postings(groups: DataFrame) -> DataFrame:
    """Explode each group's prefix; ``rest`` counts the set's shingles from that position onward."""
    postings = groups.select("*", posexplode("prefix").alias("position", "shingle"))
    return postings.withColumn("rest", expr("size - private - position")).drop(
        "prefix", "position"
    )


def _meets_threshold(overlap: Column, threshold: Fraction) -> Column:
    """Check whether sets of ``size`` and ``other_size`` with this overlap meet the threshold."""
    union_size = col("size") + col("other_size") - overlap
    return overlap * threshold.denominator >= union_size * threshold.numerator


def _positional_filter(threshold: Fraction) -> Column:
    """Check whether enough shingles remain on both sides, assuming this is their first match."""
    return _meets_threshold(least("rest", "other_rest"), threshold)


def _common_columns() -> list[Column]:
    return [first(name).alias(name) for name in ("size", "private", "prefix")]


def _hub_candidate_pairs(
    members: DataFrame, count: int, threshold: Fraction
) -> DataFrame:
    """Pair each of the ``count`` members with its group leader and the hubs of its prefix shingles.

    A shingle's hub is the leader of the group with the fewest private shingles, i.e. the least
    edited document in a cluster.
    """
    groups = members.groupBy("group_key").agg(
        F.min("row").alias("leader"), *_common_columns()
    )
    groups = materialize_wide_rows(groups)
    postings = _build_postings(groups.drop("group_key"))
    best_hub = F.min(
        struct("private", expr("size - rest AS skipped"), "leader", "size", "rest")
    )
    hubs = postings.groupBy("shingle").agg(
        best_hub.alias("hub"), F.count("*").alias("groups")
    )
    hubs = hubs.filter("groups > 1").select(
        "shingle", "hub.leader", "hub.size", "hub.rest"
    )
    hubs = _with_other_prefix(hubs, "shingle")
    hub_matches = join_lookup(
        postings, hubs, ["shingle"], condition=_positional_filter(threshold)
    )
    candidates = hub_matches.selectExpr("leader", "other_leader AS other_row").union(
        groups.selectExpr("leader", "leader AS other_row")
    )
    leaders = groups.select("group_key", "leader")
    members_with_leader = join_lookup(
        members.select("row", "group_key"), leaders, ["group_key"], max_rows=count
    )
    return join_lookup(members_with_leader, candidates.distinct(), ["leader"]).filter(
        "row != other_row"
    )


def _cross_component_pairs(
    members: DataFrame, count: int, threshold: Fraction
) -> DataFrame:
    """Return all pairs of members from different components that pass the candidate filters.

    Groups are first split by component. For each shingle, groups in the component with the most
    postings are paired only with groups in other components, never with each other.
    """
    groups = members.groupBy("group_key", "component").agg(
        F.min("row").alias("leader"),
        *_common_columns(),
        *(bit_and(name).alias(f"all_{name}") for name in _SKETCH),
        *(bit_or(name).alias(f"any_{name}") for name in _SKETCH),
    )
    groups = materialize_wide_rows(groups)
    postings = _build_postings(groups.drop("group_key"))
    component_counts = (
        postings.groupBy("shingle", "component").count().groupBy("shingle")
    )
    shingle_stats = component_counts.agg(
        max_by("component", "count").alias("largest"), F.count("*").alias("components")
    )
    postings = join_lookup(
        postings, shingle_stats.filter("components > 1"), ["shingle"]
    )
    postings = postings.withColumn("in_largest", expr("component = largest"))
    postings = materialize_wide_rows(postings.drop("largest", "components"))

    # Apply the positional filter to all groups with the same set size at once, so a heavily edited
    # copy is pruned without being compared with each member of the original cluster.
    size_bounds = postings.groupBy("shingle", "size").agg(F.max("rest").alias("rest"))
    other_postings = _with_other_prefix(
        postings.filter("NOT in_largest").drop("in_largest"), "shingle"
    )
    probes = join_lookup(
        other_postings,
        size_bounds,
        ["shingle"],
        condition=_positional_filter(threshold),
    )
    is_candidate = (
        (col("in_largest") | expr("component < other_component"))
        & _positional_filter(threshold)
        & _meets_threshold(_overlap_upper_bound("all_", "any_"), threshold)
    )
    pairs = join_lookup(
        postings, probes.drop("rest"), ["shingle", "size"], condition=is_candidate
    )

    join_keys = ["group_key", "component"]
    members_with_leader = join_lookup(
        members.drop("prefix"),
        groups.select(*join_keys, "leader"),
        join_keys,
        max_rows=count,
    )
    members_with_leader = materialize_wide_rows(members_with_leader.drop(*join_keys))
    left_expanded = join_lookup(
        members_with_leader,
        pairs.select("leader", "other_leader").distinct(),
        ["leader"],
    )
    is_candidate = _meets_threshold(_overlap_upper_bound("", ""), threshold)
    return join_lookup(
        left_expanded,
        _with_other_prefix(members_with_leader),
        ["other_leader"],
        "inner",
        count,
        is_candidate,
    )


def _all_candidate_pairs(
    members: DataFrame, count: int, threshold: Fraction
) -> DataFrame:
    """Return the distinct member pairs that pass the filters, both within and across groups."""
    cross_group = _cross_component_pairs(
        members.withColumn("component", col("group_key")), count, threshold
    )
    cross_group = cross_group.select(
        least("row", "other_row"), greatest("row", "other_row")
    ).distinct()
    members = members.drop("prefix")
    is_candidate = expr("row < other_row") & _meets_threshold(
        _overlap_upper_bound("", ""), threshold
    )
    other_members = _with_other_prefix(members, "group_key")
    within_group = join_lookup(
        members, other_members, ["group_key"], "inner", count, is_candidate
    )
    return within_group.select("row", "other_row").union(cross_group)


def _overlap_upper_bound(all_prefix: str, any_prefix: str) -> Column:
    """Return an upper bound on the overlap of two sets, or of any two members of two groups.

    Each bin with differing parity contains a shingle present on only one side. The arguments are
    the column name prefixes for the sketch bits set in all members and in any member, respectively.
    """
    min_difference = col("private") + col("other_private")
    for name in _SKETCH:
        min_difference += expr(
            f"bit_count({all_prefix}{name} & ~other_{any_prefix}{name}"
            f" | other_{all_prefix}{name} & ~{any_prefix}{name})"
        )
    return shiftright(col("size") + col("other_size") - min_difference, 1)


def _verified(profiles: DataFrame, threshold: Fraction, pairs: DataFrame) -> DataFrame:
    """Return the ``(row, other_row)`` pairs that meet the threshold as ``(src, dst)`` edges."""
    edges = _with_overlap(profiles, pairs).filter(
        _meets_threshold(col("overlap"), threshold)
    )
    return materialize_wide_rows(edges.selectExpr("row src", "other_row dst"))


def _with_overlap(profiles: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the sizes and exact ``overlap`` of the full sets to each ``(row, other_row)`` pair."""
    sets = profiles.select("row", "size", "shared")
    pairs = materialize_wide_rows(pairs.select("row", "other_row"))
    count = pairs.count()
    left_sets = semi_join(sets, pairs.select("row"), count)
    right_sets = semi_join(_with_other_prefix(sets), pairs.select("other_row"), count)
    pairs_with_right = salted_join(pairs, right_sets, ["other_row"], max_facts=count)
    joined = salted_join(
        pairs_with_right, left_sets, ["row"], fact_keys=pairs, max_facts=count
    )
    overlap = array_size(array_intersect("shared", "other_shared")).cast("long")
    return joined.withColumn("overlap", overlap)
