"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Count shingles across the corpus. A set with too many unique shingles cannot match any other set.
2. Deduplicate sets, and split each group of highly similar sets (``kin``) into size-bounded families, each with a leader.
3. For each multi-family group, pick its most representative set as the hub. Sets that match the hub form a
   hub cluster (``in_clan``). They are already connected, so they act as one unit and are never compared with each other.
4. Generate candidate pairs of families and hub clusters from an inverted index of each set's rarest shingles.
5. Prune most candidate pairs using the leaders' bit signatures, before fetching any sets.
6. Derive all overlaps between two families from one intersection, and emit only a spanning forest of the links.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import named, quote
from riskloom.llm.batches import (
    build_list_column,
    flatten_list_column,
    rebatch_by_group,
)
from riskloom.llm.components import connected_components
from riskloom.llm.corpus_counts import BLOCK_BYTES, BlockedCorpus
from riskloom.llm.frames import (
    ScratchStorage,
    deduplicate_by_id,
    salt_skewed_groups,
    select_texts,
    get_unique_column_name,
)
from riskloom.llm.set_families import (
    FAMILY_TYPE,
    Family,
    group_similar_sets,
    difference_lower_bounds,
    build_prefix_entries,
    probe_inverted_lists,
)
from riskloom.llm.shingle_sets import SETS_SCHEMA, describe_sets, tally_shingles
from riskloom.operators.lookup import join_lookup

# A family holds at most about FAMILY_SETS sets, and fewer if they exceed FAMILY_SET_SIZE shingles.
FAMILY_SETS = 128
FAMILY_SET_SIZE = 1024
# Longer inverted lists are split into segments, and each pair of segments is processed independently.
SEGMENT_ENTRIES = 128
# Number of corpus blocks per output file for tables derived from the shingle sets.
BLOCKS_PER_FILE = 32

# A family is identified by its first set's id. Its unit is the hub id in a hub cluster, and the family id otherwise.
_FAMILIES_SCHEMA = f"""
    family long, unit long, in_clan boolean, signature array<long>, slack long, sets {FAMILY_TYPE},
    entries array<struct<shingle: long, size: long, reach: long>>"""


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_links: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. Shingles are identified by a 64-bit hash.
    Texts are never truncated, and a text with fewer than ``shingle_words`` words is a single shingle.

    Returns one row per document with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its
    connected component. ``count_links`` adds ``n_links``, the number of other documents it is linked to. This
    disables hub clusters, so the cost for a group of distinct near-duplicates is quadratic in its number of families.

    A text that is null or has no words has no shingles or links. Rows with a null id are dropped, and rows
    that share an id are deduplicated, keeping the lexicographically greatest text. Other columns are ignored,
    empty input yields empty output, and ``block_bytes`` does not affect the result.
    """
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    if not 0 < min_similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie in (0, 1] and shingle_words must be positive"
        )
    texts = select_texts(deduplicate_by_id(docs, id_col, text_col), id_col, text_col)

    with ScratchStorage(docs.sparkSession, "jaccard-join") as scratch:
        corpus = BlockedCorpus.of(texts, scratch, block_bytes)
        frequencies = corpus.totals(partial(tally_shingles, width=shingle_words))
        describe = partial(describe_sets, width=shingle_words, threshold=min_similarity)
        sets = scratch.store("sets", corpus.apply(describe, frequencies, SETS_SCHEMA))

        compact_scratch = scratch.in_files(corpus.blocks // BLOCKS_PER_FILE + 1)
        set_components = _join_sets(
            sets.filter("kin IS NOT NULL"), min_similarity, count_links, compact_scratch
        )
        doc_components = join_lookup(
            sets.select("doc_id", "size", "fingerprint"),
            set_components,
            ["fingerprint"],
        )
        columns = {"n_shingles": "size", "component_id": "coalesce(root, doc_id)"}
        if count_links:
            columns["n_links"] = "coalesce(links, 0)"
        return compact_scratch.keep(
            "components", doc_components.select("doc_id", *named(**columns))
        )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each ``jaccard_join`` component, preserving all columns."""
    components = jaccard_join(docs, threshold, shingle_words, id_col, text_col)
    duplicate_id_col = get_unique_column_name(docs, "later_id")
    duplicates = components.filter("doc_id != component_id").select(
        F.col("doc_id").alias(duplicate_id_col)
    )
    return deduplicate_by_id(docs, id_col, text_col).join(
        duplicates, F.col(quote(id_col)) == F.col(duplicate_id_col), "left_anti"
    )


def _join_sets(
    sets: DataFrame, threshold: Fraction, count_links: bool, scratch: ScratchStorage
) -> DataFrame:
    """Return the component ``root`` and the number of ``links`` for each ``fingerprint``."""
    by_fingerprint = sets.groupBy("fingerprint", "size", "kin", "typicality")
    distinct = scratch.store(
        "distinct", by_fingerprint.agg(*named(set_id="min(doc_id)", copies="count(1)"))
    )
    sets = sets.selectExpr("doc_id AS set_id", "kin", "size", "shared")

    hubs = scratch.store(
        "hubs", _select_hubs(distinct.filter(F.lit(not count_links)), sets, scratch)
    )
    sets_with_hub = join_lookup(sets, hubs, ["kin"]).withColumn(
        "own_set", F.struct("size", "shared")
    )
    matches_hub = F.expr("set_id = hub") | _meets_jaccard_threshold(
        "own_set", "hub_set", threshold
    )
    hub_links = scratch.store(
        "spokes", sets_with_hub.filter(matches_hub).select("set_id", "hub")
    )

    members = distinct.select("set_id", "kin", "size", "copies").join(
        hub_links, "set_id", "left"
    )
    families = scratch.store(
        "families", _build_families(members, sets, threshold, scratch)
    )
    candidates = scratch.store(
        "candidates",
        _mark_hub_linked_pairs(
            _generate_candidate_pairs(families, scratch), hubs, threshold
        ),
    )
    links = scratch.store(
        "links", _links(families, candidates.filter("NOT bridged"), threshold)
    )

    inter_hub_links = candidates.filter("bridged").select("one", "other")
    roots = connected_components(
        links.select("set_id", "linked_to").union(hub_links).union(inter_hub_links),
        scratch,
    )
    degrees = links.groupBy("set_id").agg(*named(links="sum(links)"))
    set_components = distinct.join(roots.toDF("set_id", "root"), "set_id", "left").join(
        degrees, "set_id", "left"
    )
    output_cols = named(
        root="coalesce(root, set_id)", links="coalesce(links, 0) + copies - 1"
    )
    return scratch.store("outcomes", set_components.select("fingerprint", *output_cols))


def _family_load() -> Column:
    return F.greatest("size", F.lit(FAMILY_SET_SIZE))


def _meets_jaccard_threshold(one: str, other: str, threshold: Fraction) -> Column:
    intersection_size = F.size(
        F.array_intersect(f"{one}.shared", f"{other}.shared")
    ).cast("long")
    union_size = F.col(f"{one}.size") + F.col(f"{other}.size") - intersection_size
    return intersection_size * threshold.denominator >= union_size * threshold.numerator


def _select_hubs(
    distinct: DataFrame, sets: DataFrame, scratch: ScratchStorage
) -> DataFrame:
    representative_id = F.max_by("set_id", F.struct("typicality", "set_id"))
    groups = distinct.groupBy("kin").agg(
        representative_id.alias("hub"), F.sum(_family_load()).alias("load")
    )
    oversized_groups = scratch.store(
        "crowded",
        groups.filter(F.col("load") > FAMILY_SETS * FAMILY_SET_SIZE).drop("load"),
    )
    hubs = join_lookup(sets, oversized_groups, ["kin"]).filter("set_id = hub")
    return hubs.selectExpr("kin", "hub", "struct(size, shared) AS hub_set")


def _build_families(
    members: DataFrame, sets: DataFrame, threshold: Fraction, scratch: ScratchStorage
) -> DataFrame:
    def build_family_row(rows: pa.Table) -> pa.Table:
        shingles, lengths = flatten_list_column(rows["shared"])
        family = Family.of(rows, shingles, lengths)
        hub = rows["hub"][0]
        entries = build_prefix_entries(family.sizes, shingles, lengths, threshold)
        return pa.table(
            {
                "family": [rows["set_id"][0]],
                "unit": [hub if hub.is_valid else rows["set_id"][0]],
                "in_clan": [hub.is_valid],
                "signature": [family.signature()],
                "slack": [family.slack(threshold)],
                "sets": family.to_arrow(),
                "entries": build_list_column(entries, [0, len(entries)]),
            }
        )

    def split_into_families(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("set_id")
        groups = group_similar_sets(*flatten_list_column(rows["shared"]))
        return pa.concat_tables(
            build_family_row(rows.take(group)) for group in groups
        ).combine_chunks()

    members = members.withColumn("branch", F.xxhash64("kin", "hub"))
    members = salt_skewed_groups(
        members,
        "branch",
        _family_load(),
        FAMILY_SETS * FAMILY_SET_SIZE,
        ["set_id"],
        scratch,
    )
    members = members.join(sets.select("set_id", "shared"), "set_id")
    return members.groupBy("kin", "hub", "part").applyInArrow(
        split_into_families, _FAMILIES_SCHEMA
    )


def _generate_candidate_pairs(
    families: DataFrame, scratch: ScratchStorage
) -> DataFrame:
    """Return the pairs of distinct units that may contain matching sets."""
    segment_pair_cols = ["shingle", "low_part", "high_part"]

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entries, starts in rebatch_by_group(batches, segment_pair_cols):
            unit, size, reach = (
                entries[name].to_numpy() for name in ("unit", "size", "reach")
            )
            probe_indices, match_indices = probe_inverted_lists(starts, size, reach)
            left, right = (
                unit[side[match_indices < probe_indices]]
                for side in (probe_indices, match_indices)
            )
            yield pa.record_batch(
                {"one": np.minimum(left, right), "other": np.maximum(left, right)}
            ).filter(left != right)

    entries = families.select("in_clan", "unit", F.inline("entries"))
    cluster_entries = (
        entries.filter("in_clan")
        .groupBy("unit", "shingle")
        .agg(*named(size="min(size)", reach="max(reach)"))
    )
    entries = entries.filter("NOT in_clan").drop("in_clan").unionByName(cluster_entries)
    entries = salt_skewed_groups(
        entries, "shingle", F.lit(1), SEGMENT_ENTRIES, ["unit"], scratch
    )
    entries = entries.selectExpr(
        "*", "explode(sequence(0, parts - 1)) AS other"
    ).select(
        "shingle",
        "size",
        "reach",
        "unit",
        *named(low_part="least(part, other)", high_part="greatest(part, other)"),
    )
    inverted_lists = entries.repartition(*segment_pair_cols).sortWithinPartitions(
        *segment_pair_cols, "size", F.desc("reach")
    )
    return inverted_lists.mapInArrow(probe, "one long, other long").distinct()


def _mark_hub_linked_pairs(
    candidates: DataFrame, hubs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Flag pairs of hub clusters as ``bridged`` when their hubs match, so they need no further comparison."""
    for side in ("one", "other"):
        candidates = join_lookup(
            candidates, hubs.select("hub", "hub_set").toDF(side, f"{side}_set"), [side]
        )
    hubs_match = _meets_jaccard_threshold("one_set", "other_set", threshold).eqNullSafe(
        True
    )
    return candidates.select("one", "other", hubs_match.alias("bridged"))


def _links(
    families: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find links between the families of each candidate pair, and within each family outside a hub cluster."""

    def compare_families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left_families, right_families = (
                map(Family.from_arrow, batch[side]) for side in ("ones", "others")
            )
            links = np.concatenate(
                [
                    left.links(right, threshold)
                    for left, right in zip(left_families, right_families)
                ],
                axis=1,
            )
            yield pa.record_batch(list(links), names=["set_id", "linked_to", "links"])

    @F.arrow_udf("long")
    def distance(left_signatures: pa.Array, right_signatures: pa.Array) -> pa.Array:
        return pa.array(
            difference_lower_bounds(
                flatten_list_column(left_signatures),
                flatten_list_column(right_signatures),
            )
        )

    cross_pairs = candidates
    for side in ("one", "other"):
        summary_cols = named(
            **{side: "unit", f"{side}_outline": "struct(family, signature, slack)"}
        )
        cross_pairs = cross_pairs.join(families.select(*summary_cols), side)
    max_distance = F.expr("one_outline.slack + other_outline.slack")
    cross_pairs = cross_pairs.filter(
        distance("one_outline.signature", "other_outline.signature") <= max_distance
    )
    cross_pairs = cross_pairs.selectExpr(
        "one_outline.family AS one", "other_outline.family AS other"
    )
    for side in ("one", "other"):
        cross_pairs = cross_pairs.join(
            families.selectExpr(f"family AS {side}", f"sets AS {side}s"), side
        )
    self_pairs = families.filter("NOT in_clan AND size(sets.sizes) > 1").selectExpr(
        "sets AS ones", "sets AS others"
    )
    pairs = cross_pairs.select("ones", "others").unionByName(self_pairs)
    return pairs.mapInArrow(compare_families, "set_id long, linked_to long, links long")
