"""Near-duplicate document detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each shingle set gets a left and a right list of half keys, and every (left, right) combination is the key of one
hash table. Twelve half keys of three minhashes per side give 144 tables from 72 minhashes, where independent
tables would need 864. Two sets are a candidate pair if they share a table key, and are a match if their exact
Jaccard similarity reaches the threshold.

Enumerating all pairs in a bucket is quadratic for a large cluster of near duplicates, and nearly all of those pairs
are redundant. Clustering therefore runs in two passes, which yield the same components as verifying every candidate:

1. Verify each bucket member against a single leader. This connects almost all clusters in linear work.
2. Verify all candidate pairs that are still in different clusters, unless an exact bound rules out a match.

Pages built from the same template share table keys without being similar. The second pass therefore uses prefix
filtering: it joins candidates only on their rarest shingles, at least one of which any two similar sets must share
(Xiao, Wang, Lin and Yu, 2008).
"""

from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from shelfcast.functions.csv_fields import column_named
from shelfcast.llm.components import connected_components, random_priority, relabel
from shelfcast.llm.groups import numbered, salt_column, with_group_minima
from shelfcast.llm.kernels import shingles
from shelfcast.llm.rows import ROW_KEY, join_selected_docs, row_key, with_fields
from shelfcast.llm.text import kernel_udf, text_or_empty
from shelfcast.operators.joins import lookup_join, salted_join, shuffle_join
from shelfcast.session import get_shuffle_partitions
from shelfcast.sources.scratch import materialize, materialize_with_cleanup

_SKETCH_SCHEMA = "n_shingles long, set_key string, left array<long>, right array<long>"
_ROWS_PER_BLOCK = 128
_CANDIDATE_JOIN_KEYS = ("shingle", "meets_all", "block")


@dataclass(frozen=True)
class NearDuplicateSettings:
    """MinHash LSH settings. With the defaults, candidate recall is 99.96% for pairs exactly at the threshold."""

    shingle_words: int = 5
    min_similarity_percent: int = 80
    n_halves: int = 12
    hashes_per_half: int = 3
    seed: int = 0


def near_duplicate_groups(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ID, ``row_key``, ``n_shingles``, ``component_id`` and ``kept`` flag for each input row.

    Shingles are computed over the full text, with A-Z lowercased. A text shorter than the shingle width yields a
    single shingle of all its words; a null text or one without words yields none and matches nothing.
    ``component_id`` is the smallest ID in the connected component, with nulls last. Only that row is ``kept``, even
    among exact duplicate rows. Other columns may have any name and are only used to distinguish rows. Empty input
    returns an empty result.
    """
    texts = docs.select(
        column_named(id_col).alias("id"),
        row_key(docs),
        text_or_empty(text_col).alias("text"),
    )
    sketch = partial(
        shingles.sketch,
        width=settings.shingle_words,
        n_halves=settings.n_halves,
        hashes_per_half=settings.hashes_per_half,
        seed=settings.seed,
    )

    def build_groups() -> DataFrame:
        rows = numbered(
            with_fields(
                texts, kernel_udf(docs.sparkSession, sketch, _SKETCH_SCHEMA)("text")
            ).drop("text")
        )
        rows, sets = _deduplicate_shingle_sets(rows, texts, settings)
        labelled = shuffle_join(
            sets.drop("left", "right"),
            _cluster_similar_sets(sets, texts, settings),
            ["node"],
            "left",
        )
        grouped = labelled.filter(isnotnull("label") | (col("n_rows") > 1))
        grouped = grouped.withColumn("label", coalesce("label", "node"))
        canonical = with_group_minima(
            grouped, "label", "node", {"keeper": col("first")}
        )
        canonical = materialize(
            canonical.selectExpr(
                "set_key", "keeper.id AS keeper_id", "keeper.row_no AS keeper_no"
            )
        )
        return lookup_join(
            rows.drop("left", "right"), canonical, ["set_key"], "left"
        ).select(
            col("id").alias(id_col),
            ROW_KEY,
            "n_shingles",
            coalesce("keeper_id", "id").alias("component_id"),
            (coalesce("keeper_no", "row_no") == col("row_no")).alias("kept"),
        )

    return materialize_with_cleanup(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame,
    settings: NearDuplicateSettings = NearDuplicateSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the input rows that :func:`near_duplicate_groups` marks as ``kept``, unchanged."""
    return join_selected_docs(
        docs,
        near_duplicate_groups(docs, settings, id_col, text_col)
        .filter("kept")
        .select(ROW_KEY),
    )


def _deduplicate_shingle_sets(
    rows: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a collision-free ``set_key``, and one ``node`` per distinct set (its ``first`` row)."""
    sort_key = struct(isnull("id").alias("lacks_id"), "id", ROW_KEY, "row_no")
    sketch_aggs = [
        any_value(name).alias(name) for name in ("n_shingles", "left", "right")
    ]
    while True:
        sets = materialize(
            rows.filter(col("n_shingles") > 0)
            .groupBy("set_key")
            .agg(
                F.min(sort_key).alias("first"), count("*").alias("n_rows"), *sketch_aggs
            )
            .withColumn("node", col("first.row_no"))
        )
        if (
            collisions := _find_fingerprint_collisions(rows, sets, texts, settings)
        ) is None:
            return rows, sets
        marked = shuffle_join(
            rows, collisions.withColumn("mark", lit("+")), [ROW_KEY], "left"
        )
        rows = materialize(
            marked.withColumn("set_key", concat_ws("", "set_key", "mark")).drop("mark")
        )


def _find_fingerprint_collisions(
    rows: DataFrame, sets: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame | None:
    """Return the keys of rows whose shingles differ from the first row with the same fingerprint, or None.

    Identical texts are deduplicated map-side, so shingle sets are only compared for distinct texts.
    """
    shared_keys = sets.filter(col("n_rows") > 1).select(
        "set_key", col(f"first.{ROW_KEY}").alias("first_key")
    )
    members = lookup_join(
        rows.select("set_key", ROW_KEY), shared_keys, ["set_key"]
    ).distinct()
    members = materialize(
        members.select(
            ROW_KEY, "set_key", (col(ROW_KEY) == col("first_key")).alias("is_first")
        )
    )
    member_texts = lookup_join(texts.drop("id"), members, [ROW_KEY])
    distinct_texts = materialize(
        member_texts.groupBy("set_key", "text").agg(F.max("is_first").alias("is_first"))
    )

    first_texts = distinct_texts.filter("is_first").select(
        "set_key", col("text").alias("first_text")
    )
    pairs = salted_join(
        distinct_texts.filter(~col("is_first")), first_texts, ["set_key"]
    )
    mismatches = _with_overlap(pairs, "text", "first_text", settings).filter(
        col("n_common") != col("n_either")
    )
    if mismatches.count() == 0:
        return None
    return (
        shuffle_join(member_texts, mismatches, ["set_key", "text"], "left_semi")
        .select(ROW_KEY)
        .distinct()
    )


def _cluster_similar_sets(
    sets: DataFrame, all_texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return ``node`` and ``label`` for each set that may have a match. Connected sets share a label."""
    with_shared_keys = _filter_shared_half_keys(sets.withColumn("label", col("node")))
    candidates = materialize(
        shuffle_join(
            with_shared_keys, sets.select("node", f"first.{ROW_KEY}"), ["node"]
        )
    )
    candidate_texts = lookup_join(
        all_texts.drop("id"), candidates.select(ROW_KEY, "node"), [ROW_KEY]
    )
    texts = materialize(candidate_texts.select("node", "text").dropDuplicates(["node"]))

    initial_components = connected_components(
        _verify_pairs(_pairs_with_leaders(candidates), texts, settings)
    )
    labelled = materialize(
        relabel(candidates.drop(ROW_KEY), "label", initial_components)
    )
    unresolved = _prune_unmatchable_sets(
        _filter_shared_half_keys(labelled), texts, settings
    )
    if unresolved.isEmpty():
        return labelled.select("node", "label")
    new_edges = _verify_pairs(
        _generate_candidate_pairs(unresolved, settings.min_similarity_percent),
        texts,
        settings,
    )
    merged_components = connected_components(
        new_edges.selectExpr("a_label AS a", "b_label AS b")
    )
    return relabel(labelled.select("node", "label"), "label", merged_components)


def _filter_shared_half_keys(sets: DataFrame) -> DataFrame:
    """Keep only half keys that occur under multiple labels, and drop sets with no left or no right key remaining.

    A table key is shared only if both of its halves are, so this avoids generating most table keys.
    """
    half_keys = sets.select(
        "node",
        "label",
        size("left").alias("n_left"),
        posexplode(concat("left", "right")).alias("place", "half"),
    ).select("node", "label", "half", (col("place") < col("n_left")).alias("is_left"))
    label_bounds = {"lowest": col("label"), "negated_highest": -col("label")}
    return (
        with_group_minima(half_keys, "half", "node", label_bounds)
        .filter(col("lowest") != -col("negated_highest"))
        .groupBy("node")
        .agg(
            F.min("label").alias("label"),
            collect_list(when(col("is_left"), col("half"))).alias("left"),
            collect_list(when(~col("is_left"), col("half"))).alias("right"),
        )
        .filter((size("left") > 0) & (size("right") > 0))
    )


def _pairs_with_leaders(candidates: DataFrame) -> DataFrame:
    """Pair each LSH bucket member ``b`` with a leader ``a``. Buckets are salted, with one leader per salt value."""

    def with_leader(members: DataFrame, *keys: str) -> DataFrame:
        return members.withColumn(
            "a",
            first("b").over(Window.partitionBy(*keys).orderBy(random_priority("b"))),
        )

    members = (
        candidates.withColumn("left", explode("left"))
        .withColumn("right", explode("right"))
        .select(xxhash64("left", "right").alias("table_key"), col("node").alias("b"))
        .withColumn("salt", salt_column(candidates, "b"))
    )
    salted_pairs = with_leader(members, "table_key", "salt")
    leader_pairs = with_leader(salted_pairs.filter(col("a") == col("b")), "table_key")
    return (
        salted_pairs.unionByName(leader_pairs)
        .filter(col("a") != col("b"))
        .select("a", "b")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity reaches the threshold."""
    overlaps = _with_overlap(
        _with_texts(pairs, texts), "a_text", "b_text", settings
    ).drop("a_text", "b_text")
    return overlaps.filter(
        100 * col("n_common") >= settings.min_similarity_percent * col("n_either")
    )


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``a_text`` and ``b_text``. The joins are salted to avoid skew from sets that appear in many pairs."""
    pairs = materialize(pairs)
    for side in ("b", "a"):
        pairs = salted_join(
            pairs, texts.selectExpr(f"node AS {side}", f"text AS {side}_text"), [side]
        )
    return pairs


def _with_overlap(
    pairs: DataFrame,
    text_col: str,
    other_text_col: str,
    settings: NearDuplicateSettings,
) -> DataFrame:
    overlap = partial(shingles.overlap, width=settings.shingle_words)
    return with_fields(
        pairs,
        kernel_udf(pairs.sparkSession, overlap, "n_common long, n_either long")(
            text_col, other_text_col
        ),
    )


def _prune_unmatchable_sets(
    sets: DataFrame, texts: DataFrame, settings: NearDuplicateSettings
) -> DataFrame:
    """Add ``shingles``, ``n_shingles`` and ``parity``, and drop sets with too many unique shingles to match any other.

    This eliminates the large buckets formed by otherwise different documents that share a passage.
    """
    hashed_sets = partial(shingles.hashed_sets, width=settings.shingle_words)
    shingle_udf = kernel_udf(
        sets.sparkSession, hashed_sets, "shingles array<long>, parity array<long>"
    )
    shingled = with_fields(
        shuffle_join(sets, texts, ["node"]), shingle_udf("text")
    ).drop("text")
    shingled = materialize(
        shingled.withColumn("n_shingles", size("shingles").cast("long"))
    )
    unique_counts = (
        shingled.select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("n_sets"), F.min("node").alias("node"))
        .filter(col("n_sets") == 1)
        .groupBy("node")
        .agg(count("*").alias("n_private"))
    )
    n_shared = col("n_shingles") - zeroifnull("n_private")
    with_counts = shuffle_join(shingled, unique_counts, ["node"], "left")
    return materialize(
        with_counts.filter(
            100 * n_shared >= settings.min_similarity_percent * col("n_shingles")
        )
    )


def _generate_candidate_pairs(sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Return the distinct candidate pairs ``a``, ``b`` that have different labels and could reach the threshold."""
    prefixes = shuffle_join(
        _select_prefix_shingles(sets, threshold_percent),
        sets.drop("shingles", "label"),
        ["node"],
    )
    probes, members = _build_candidate_join_sides(prefixes)
    total_size = col("a.n_shingles") + col("b.n_shingles")
    join_condition = (
        reduce(
            and_,
            (col(f"a.{name}") == col(f"b.{name}") for name in _CANDIDATE_JOIN_KEYS),
        )
        & (col("a.label") != col("b.label"))
        & (
            (100 + threshold_percent) * least("a.n_from_here", "b.n_from_here")
            >= threshold_percent * total_size
        )
        & _passes_similarity_prefilter(threshold_percent)
        & arrays_overlap("a.left", "b.left")
        & arrays_overlap("a.right", "b.right")
    )
    endpoints = [struct(f"{side}.node", f"{side}.label") for side in "ab"]
    pairs = probes.alias("a").join(members.hint("merge").alias("b"), join_condition)
    ordered = pairs.select(
        least(*endpoints).alias("a"), greatest(*endpoints).alias("b")
    ).distinct()
    return ordered.selectExpr(
        "a.node AS a", "b.node AS b", "a.label AS a_label", "b.label AS b_label"
    )


def _select_prefix_shingles(sets: DataFrame, threshold_percent: int) -> DataFrame:
    """Return each set's prefix: shingles that could be the rarest it shares with a similar set of another label.

    With shingles ordered rarest first, ``n_from_here`` counts those from the current one onwards and is an upper bound
    on the overlap. The bound is tighter for the smaller set of a pair, whose rarest shared shingle must be flagged
    ``is_early``. Each shingle's bucket is split into ``n_blocks`` blocks, and ``largest`` is its most common label.
    """
    postings = sets.select(
        "node", "label", "n_shingles", explode("shingles").alias("shingle")
    )
    frequencies = materialize(
        postings.groupBy("shingle").agg(count("*").alias("n_sets")).filter("n_sets > 1")
    )
    by_frequency_desc = Window.partitionBy("node").orderBy(
        desc("n_sets"), desc("shingle")
    )
    prefixes = materialize(
        lookup_join(postings, frequencies, ["shingle"])
        .withColumn("n_from_here", row_number().over(by_frequency_desc).cast("long"))
        .filter(100 * col("n_from_here") >= threshold_percent * col("n_shingles"))
        .withColumn(
            "is_early",
            (100 + threshold_percent) * col("n_from_here")
            >= 2 * threshold_percent * col("n_shingles"),
        )
    )
    n_blocks = least(
        ceil(F.sum("n_sets") / _ROWS_PER_BLOCK),
        lit(get_shuffle_partitions(sets.sparkSession)),
    )
    buckets = materialize(
        prefixes.groupBy("shingle", "label")
        .agg(count("*").alias("n_sets"), F.max("is_early").alias("is_early"))
        .groupBy("shingle")
        .agg(
            max_by("label", struct("n_sets", "label")).alias("largest"),
            n_blocks.alias("n_blocks"),
            ((count("*") > 1) & F.max("is_early")).alias("is_contested"),
        )
        .filter("is_contested")
    )
    return lookup_join(prefixes.drop("n_shingles", "n_sets"), buckets, ["shingle"])


def _build_candidate_join_sides(prefixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the probe and member sides of the candidate join on ``_CANDIDATE_JOIN_KEYS``.

    Only sets outside a bucket's largest cluster are probes, and they are replicated to every block. A probe whose
    shingle ``is_early`` joins all sets in the bucket; any other probe joins only the sets in which it ``is_early``.
    """
    probes = prefixes.filter(col("label") != col("largest")).withColumn(
        "meets_all", col("is_early")
    )
    meets_all_values = when(col("is_early"), lit([True, False])).otherwise(lit([True]))
    return (
        probes.withColumn("block", explode(sequence(lit(0), col("n_blocks") - 1))),
        prefixes.withColumn("meets_all", explode(meets_all_values)).withColumn(
            "block", pmod(xxhash64("node"), "n_blocks")
        ),
    )


def _passes_similarity_prefilter(threshold_percent: int) -> Column:
    """Return false only if the sizes or parity bitmaps of ``a`` and ``b`` prove the pair is below the threshold."""
    a_size = col("a.n_shingles")
    b_size = col("b.n_shingles")
    hamming_distances = [
        expr(f"bit_count(a.parity[{word}] ^ b.parity[{word}])")
        for word in range(shingles.PARITY_WORDS)
    ]
    min_difference = greatest(sum(hamming_distances), F.abs(a_size - b_size))
    return (100 + threshold_percent) * min_difference <= (100 - threshold_percent) * (
        a_size + b_size
    )
