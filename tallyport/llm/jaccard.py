"""Exact Jaccard self-join on word shingles, based on partitioning the shingle universe.

Two similar sets differ in few shingles. If shingles are hashed into more segments than that, the
sets must match on at least one whole segment. A set can skip a very frequent segment, such as
boilerplate, by probing the one-deletion neighbours of another instead. See Deng, Li, Wen and
Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015).

1. Prefilter: a set with enough unique segments cannot have a match. This prunes most texts.
2. Index: deduplicate the remaining texts and index their segments and one-deletion neighbours.
3. Plan probes: for each set, choose the shortest inverted lists that still find every match.
4. Verify: compare the actual words in bounded-size blocks, then compute connected components.

Barring a 64-bit collision, hashing only prunes pairs that cannot be similar.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tallyport.llm import verification
from tallyport.llm.components import connected_components
from tallyport.llm.frames import (
    Materializer,
    join_lookup,
    text_digest,
    text_or_empty,
    temp_column_name,
    workspace,
)
from tallyport.llm.segments import Similarity
from tallyport.llm.words import iter_text_chunks
from tallyport.operators.skew import salted_join
from tallyport.sources.scratch import materialize


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster documents connected, directly or transitively, by similarity >= ``threshold``.

    Returns one row per input row with ``doc_id``, ``text_digest``, ``n_shingles``, ``component_id``
    (the smallest id in the cluster) and ``is_first`` (true for one id and text per cluster).

    Shingle sets are defined by ``Similarity`` and cover the full text. Null texts and texts without
    words match nothing. Each row is a separate document, even if its id is duplicated or null.
    ``component_id`` is null only if the cluster has no non-null id. Other columns are ignored.
    """
    texts = _texts(docs)
    similarity = Similarity.of(shingle_words, threshold)
    with workspace(docs.sparkSession, "jaccard") as checkpoint:
        prefiltered = checkpoint(_prefilter_texts(texts, similarity))
        nodes = checkpoint(_distinct_candidates(texts, prefiltered))
        candidates = _group_candidates_by_pivot(
            checkpoint(
                _plan_probes(_build_signature_index(nodes, similarity, checkpoint))
            ),
            checkpoint,
        )
        edges = verification.find_spanning_edges(
            candidates, nodes, similarity, checkpoint
        )
        representatives = _select_representatives(
            nodes, connected_components(edges, checkpoint), checkpoint
        )
        doc_keys = checkpoint(
            texts.select("doc_id", "owner", text_digest().alias("text_digest"))
        )
        return materialize(_label(doc_keys, prefiltered, representatives))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each cluster from ``cluster_near_duplicates``.

    Rows with the same id and text are deduplicated. Texts without words match nothing, so they are
    retained. The columns are unchanged.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, threshold)
    key = temp_column_name()
    keep_col = temp_column_name()
    counts = clusters.groupBy(
        _row_key(col("text_digest")).alias(key), "is_first"
    ).count()
    duplicates = counts.filter("count > 1 or not is_first").select(
        key, col("is_first").alias(keep_col)
    )
    duplicates = materialize(duplicates)
    flagged = join_lookup(
        docs.withColumn(key, _row_key(text_digest())), duplicates, key
    )
    deduplicated = flagged.filter(isnull(keep_col))
    if not duplicates.filter(col(keep_col)).isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter(col(keep_col)).dropDuplicates([key])
        )
    return deduplicated.drop(key, keep_col)


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return all similar pairs as ``doc_id``, ``other_id`` and ``similarity``.

    Each pair of distinct texts appears once, with the smaller id first. A text is identified by the
    smallest id among its exact duplicates. Dense clusters produce a very large number of pairs, so
    prefer ``cluster_near_duplicates`` unless you need the individual edges.
    """
    texts = _texts(docs)
    similarity = Similarity.of(shingle_words, threshold)
    with workspace(docs.sparkSession, "jaccard") as checkpoint:
        nodes = checkpoint(
            _distinct_candidates(texts, checkpoint(_prefilter_texts(texts, similarity)))
        )
        candidates = _group_candidates_by_pivot(
            checkpoint(
                _plan_probes(_build_signature_index(nodes, similarity, checkpoint))
            ),
            checkpoint,
        )
        edges = verification.find_all_edges(candidates, nodes, similarity, checkpoint)
        ids = array_sort(array("first", "second"))
        pairs = edges.select(
            ids[0].alias("doc_id"), ids[1].alias("other_id"), "similarity"
        )
        return materialize(pairs)


def _texts(docs: DataFrame) -> DataFrame:
    text = text_or_empty()
    return docs.select("doc_id", text.alias("text"), xxhash64(text).alias("owner"))


def _row_key(digest: Column) -> Column:
    return concat(digest, concat_ws("", col("doc_id").cast("string")).cast("binary"))


def _build_index_entries(
    texts: DataFrame, key: str, similarity: Similarity, schema: str
) -> DataFrame:
    """Build index entries by ``key``, with one-deletion neighbours if ``schema`` has ``whole``."""
    names = StructType.fromDDL(schema).names

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for chunk in iter_text_chunks(batch["text"], scale=1 / 3):
                entries = similarity.signatures(chunk, deletions="whole" in names)
                yield pa.record_batch(
                    {key: keys[entries["row"]]} | {n: entries[n] for n in names}
                )
                keys = keys[len(chunk) :]

    return texts.select(key, "text").mapInArrow(
        compute_signatures, f"{key} long, {schema}"
    )


def _prefilter_texts(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``owner``, ``size`` and a candidate flag, ``suspect``, per distinct text with words.

    A set differs from every other set in each of its unique segments. If it has more of these than
    a similar pair can differ by, it has a zero-cost probe plan and cannot have a match.
    """
    stat_cols = ("size", "band", "difference")
    schema = "signature long, size int, band int, difference int"
    segments = _build_index_entries(
        texts, "owner", similarity, f"{schema}, segment int"
    )
    # Emit the first segment again under a per-set sentinel key so every set survives the filter.
    sentinel = when(col("segment") == 0, xxhash64("owner", "band"))
    unique_segments = (
        segments.select(
            explode(array("signature", sentinel)).alias("key"), "owner", *stat_cols
        )
        .dropna(subset="key")
        .groupBy("key")
        .agg(
            F.min("owner").alias("owner"),
            F.max("owner").alias("last"),
            *map(_any_value, stat_cols),
        )
        .filter("owner = last")
    )
    bands = unique_segments.groupBy("owner", *stat_cols).agg(
        (count("*") - 1).alias("own_segments")
    )
    is_candidate = bool_or(col("own_segments") <= col("difference"))
    return bands.groupBy("owner").agg(_any_value("size"), is_candidate.alias("suspect"))


def _any_value(name: str) -> Column:
    """Aggregate a column that is constant within each group."""
    return F.max(name).alias(name)


def _distinct_candidates(texts: DataFrame, prefiltered: DataFrame) -> DataFrame:
    """Deduplicate candidate texts, adding a ``node`` id and the smallest doc id as ``first``."""
    candidate_keys = prefiltered.filter("suspect").select("owner", "suspect")
    candidates = join_lookup(texts, candidate_keys, "owner").filter("suspect")
    distinct_texts = candidates.groupBy("text").agg(F.min("doc_id").alias("first"))
    return distinct_texts.withColumns(
        {
            "node": monotonically_increasing_id(),
            "text_digest": text_digest(),
            "bytes": octet_length("text"),
        }
    )


def _build_signature_index(
    nodes: DataFrame, similarity: Similarity, checkpoint: Materializer
) -> DataFrame:
    """Return entries with a shared signature, plus the lengths of its two inverted lists."""
    schema = "signature long, whole boolean, band int, segment int, segments int, difference int"
    entries = _build_index_entries(nodes, "node", similarity, schema)
    list_lengths = entries.groupBy("signature").agg(
        count_if("whole").alias("wholes"), count_if(~col("whole")).alias("neighbours")
    )
    shared_signatures = checkpoint(
        list_lengths.filter("wholes > 0 and wholes + neighbours > 1")
    )
    return salted_join(entries, shared_signatures, ["signature"], spread_by=["node"])


def _plan_probes(entries: DataFrame) -> DataFrame:
    """Return the inverted lists each set ``probes`` and is ``listed`` in, per band with candidates.

    Each segment has two probe steps: exact matches, then matches that differ by one shingle. Any
    ``difference + 1`` steps find every similar set, so the most expensive extra steps are skipped.
    Segments that match no other set have zero cost and do not appear here. Since every set finds
    all of its own matches, a set with no probes has none and can be dropped from the lists too.
    """
    is_whole = col("whole")
    n_wholes = col("wholes")
    n_neighbours = col("neighbours")

    def collect_list_ids(condition: Column, is_whole_list: Column) -> Column:
        return collect_list(when(condition, xxhash64("signature", is_whole_list)))

    skippable_steps = (2 * col("segments") - col("difference") - 1).alias("spare")
    segment_costs = (
        entries.repartition("node")
        .groupBy("node", "band", skippable_steps, "segment")
        .agg(
            F.sum(when(is_whole, n_wholes - 1).otherwise(0)).alias("equal"),
            F.sum(when(is_whole, n_neighbours).otherwise(n_wholes)).alias("near"),
            collect_list_ids(is_whole & (n_wholes > 1), is_whole).alias("equal_lists"),
            collect_list_ids(n_neighbours > 0, ~is_whole).alias("near_lists"),
            collect_list_ids(lit(True), is_whole).alias("listed"),
        )
    )

    def build_step(step_number: int, cost: Column, lists_col: str) -> Column:
        sort_fields = (
            cost.alias("cost"),
            col("segment"),
            lit(step_number).alias("number"),
        )
        return struct(*sort_fields, col(lists_col).alias("lists"))

    # Step 2 depends on step 1, so if step 2 is cheaper, both are assigned the mean cost.
    mean_cost = (col("equal") + col("near")) / 2
    steps = array(
        build_step(1, least("equal", mean_cost), "equal_lists"),
        build_step(2, greatest("near", mean_cost), "near_lists"),
    )
    plans = segment_costs.groupBy("node", "band", "spare").agg(
        sort_array(flatten(collect_list(steps)), asc=False).alias("steps"),
        flatten(collect_list("listed")).alias("listed"),
        F.sum("equal").alias("centrality"),
    )
    probes = flatten(F.slice("steps.lists", col("spare") + 1, size("steps"))).alias(
        "probes"
    )
    return plans.select("node", "centrality", "listed", probes).filter(
        size("probes") > 0
    )


def _group_candidates_by_pivot(plans: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Group candidates for verification, returning ``pivot``, ``node`` and ``probing``.

    Probed lists are merged into pools keyed by their most central member. A set's ``home`` is the
    most central pool it probes, and a pool's pivot is the most common ``home`` among its members.
    Near-duplicates co-occur in many lists, so this ensures each text is shuffled only about once,
    while groups with little overlap stay separate.
    """
    is_probing = col("probing")
    postings = plans.select(
        "node",
        "centrality",
        size("probes").alias("probed_lists"),
        posexplode(concat("probes", "listed")).alias("place", "list"),
    ).withColumn("probing", col("place") < col("probed_lists"))
    most_central = F.max(when(~is_probing, struct("centrality", "node")))
    is_used = bool_or(is_probing) & (F.min("node") < F.max("node"))
    list_centres = postings.groupBy("list").agg(
        when(is_used, most_central).alias("centre")
    )
    joined = salted_join(
        postings, checkpoint(list_centres.dropna()), ["list"], spread_by=["node"]
    )
    pools = joined.groupBy("centre", "node").agg(bool_or(is_probing).alias("probing"))
    home_pool = F.max(when(is_probing, col("centre"))).over(Window.partitionBy("node"))[
        "node"
    ]
    members = checkpoint(
        pools.withColumns({"pool": col("centre.node"), "home": home_pool}).drop(
            "centre"
        )
    )
    # Count only sets with a non-null home. Every probing set has one, so every pool gets a pivot.
    home_counts = members.dropna(subset="home").groupBy("pool", "home").count()
    pivots = home_counts.groupBy("pool").agg(
        F.max(struct("count", "home"))["home"].alias("pivot")
    )
    home_members = members.filter("pool = home").selectExpr(
        "home as pivot", "explode(array(node, home)) as node", "true as probing"
    )
    other_members = salted_join(members, pivots, ["pool"], spread_by=["node"]).filter(
        "pivot != home"
    )
    all_members = home_members.union(other_members[home_members.columns])
    return all_members.groupBy("pivot", "node").agg(
        bool_or(is_probing).alias("probing")
    )


def _representative_sort_key() -> Column:
    """Return the sort key for choosing a cluster representative: smallest id first, nulls last."""
    return struct(isnull("first").alias("unnamed"), "first", "text_digest")


def _select_representatives(
    nodes: DataFrame, components: DataFrame, checkpoint: Materializer
) -> DataFrame:
    """Map the ``text_digest`` of each matched text to its cluster representative, ``leader``."""
    members = checkpoint(
        nodes.select("node", "first", "text_digest").join(components, "node")
    )
    representatives = members.groupBy("root").agg(
        F.min(_representative_sort_key()).alias("leader")
    )
    joined = salted_join(members, representatives, ["root"], spread_by=["node"])
    return joined.select("text_digest", "leader")


def _label(
    doc_keys: DataFrame, prefiltered: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Join each distinct text's shingle count and cluster assignment back to all of its rows."""
    distinct_texts = doc_keys.groupBy("text_digest", "owner").agg(
        F.min("doc_id").alias("first")
    )
    joined = distinct_texts.join(prefiltered, "owner", "left").join(
        representatives, "text_digest", "left"
    )
    text_labels = joined.select(
        "text_digest",
        "size",
        coalesce("leader", _representative_sort_key()).alias("leader"),
    )
    has_words = isnotnull("size")
    component_id = when(has_words, col("leader.first")).otherwise(col("doc_id"))
    is_representative_text = col("text_digest") == col("leader.text_digest")
    return salted_join(
        doc_keys, text_labels, ["text_digest"], spread_by=["doc_id"]
    ).select(
        "doc_id",
        "text_digest",
        zeroifnull("size").cast("long").alias("n_shingles"),
        component_id.alias("component_id"),
        (is_representative_text & component_id.eqNullSafe(col("doc_id"))).alias(
            "is_first"
        ),
    )
