"""Resolve replacement chains to their root shipments."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tallyport.operators.skew import may_have_hot_keys, salted_join
from tallyport.sources.scratch import materialize

# A path spans ``depth`` links from ``shipment_id`` to the stored shipment ``reached_id``.
# Its ``outcome`` is null until the path is resolved.


def _init_paths(links: DataFrame) -> DataFrame:
    """Build the one-hop path for each replacement. Only this step needs the full snapshot."""
    sources = links.filter("link is not null").selectExpr(
        "shipment_id", "link as target_id"
    )
    targets = links.selectExpr(
        "shipment_id as target_id", "link is null as is_original"
    )
    first_hops = salted_join(
        sources, targets, ["target_id"], "left", spread_by=["shipment_id"]
    )
    return first_hops.selectExpr(
        "shipment_id",
        "case when is_original is null then 'BROKEN' when is_original then 'ORIGINAL' end outcome",
        "if(is_original is null, shipment_id, target_id) as reached_id",
        "if(is_original is null, 0L, 1L) as depth",
    )


def _extend_paths(
    unresolved: DataFrame, unresolved_count: int, all_paths: DataFrame
) -> DataFrame:
    """Extend each unresolved path with the path that starts at its ``reached_id``."""
    next_paths = all_paths.selectExpr(
        "shipment_id as reached_id", "struct(*) as onward"
    )
    if may_have_hot_keys(unresolved_count):
        joined = salted_join(
            unresolved, next_paths, ["reached_id"], spread_by=["shipment_id"]
        )
    else:
        joined = unresolved.join(next_paths, "reached_id")
    return joined.selectExpr(
        "shipment_id",
        "onward.outcome",
        "onward.reached_id",
        "depth + onward.depth as depth",
    )


def trace_replacements(snapshot: DataFrame) -> DataFrame:
    """Return the ``outcome``, ``root_shipment_id`` and ``depth`` of each shipment's chain.

    A chain is ORIGINAL if it ends at a shipment that replaces no other, and BROKEN if it ends at
    one that references a shipment missing from the snapshot. A chain that runs into a cycle is a
    LOOP and has no root.

    Each iteration doubles the length of the unresolved paths (pointer jumping), so a chain of n
    links takes about log2(n) iterations, and only the unresolved paths are rewritten. An iteration
    resolves at least one path if any acyclic ones remain, so once it resolves none, the rest are
    loops. The joins are salted because most paths may lead to the same shipment.
    """
    links = snapshot.selectExpr("shipment_id", "replaces_shipment_id as link")
    resolved: list[DataFrame] = []
    paths = materialize(_init_paths(links))
    while True:
        path_count, resolved_count = paths.agg(count("*"), count("outcome")).first()
        all_paths = reduce(DataFrame.union, resolved, paths)
        if resolved_count in (0, path_count):
            break
        resolved.append(paths.filter("outcome is not null"))
        paths = materialize(
            _extend_paths(
                paths.filter("outcome is null"), path_count - resolved_count, all_paths
            )
        )

    replacements = all_paths.selectExpr(
        "shipment_id",
        "coalesce(outcome, 'LOOP') as outcome",
        "if(outcome is null, null, reached_id) as root_shipment_id",
        "int(if(outcome is null, null, depth)) as depth",
    )
    originals = links.filter("link is null").selectExpr(
        "shipment_id",
        "'ORIGINAL' as outcome",
        "shipment_id as root_shipment_id",
        "0 as depth",
    )
    return originals.unionByName(replacements)
