"""Lineage: reachability over the version dependency graph.

Edges run parent -> child between version keys, often across hubs. The graph is
mostly a layered DAG but may hold self edges and imported cycles, so every
traversal is a semi-naive breadth-first expansion that keeps the set of
visited (root, node) pairs and only expands nodes never seen before; it ends
on any graph. Each hop is one join to the edges and one grouped pass over the
reached and visited pairs that keeps only pairs never seen; each hop's new
pairs are checkpointed to the shared checkpoint folder, so the plan of a hop
never holds more than the union of earlier checkpointed hops.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.catalog import Catalog
from tidemark.functions.keys import CHILD, EDGE, PARENT, ROOT, VK, vk_text
from tidemark.operators.common import current_published, pick_per_key, shuffle_join, version_keys
from tidemark.session import checkpoint_dir

_N = ["n_hub_id", "n_dataset_id", "n_version"]


def distinct_edges(cat: Catalog) -> DataFrame:
    return cat.dependencies.select(*EDGE).distinct()


def _steps(edges: DataFrame, downstream: bool) -> DataFrame:
    """(from node, to node) pairs in the walking direction, self edges removed."""
    src, dst = (PARENT, CHILD) if downstream else (CHILD, PARENT)
    return (edges.select(*[F.col(a).alias(f"f_{b}") for a, b in zip(src, _N)],
                         *[F.col(a).alias(b) for a, b in zip(dst, _N)])
            .filter(~(F.col("f_n_hub_id").eqNullSafe(F.col("n_hub_id"))
                      & F.col("f_n_dataset_id").eqNullSafe(F.col("n_dataset_id"))
                      & F.col("f_n_version").eqNullSafe(F.col("n_version"))))
            .distinct())


def _numbered(rows: DataFrame, columns: list[str], number: str) -> DataFrame:
    """The different values of the columns, nulls included, each with a number."""
    return rows.select(*columns).distinct().withColumn(number, F.monotonically_increasing_id()).checkpoint()


def _numbers_for(rows: DataFrame, columns: list[str], numbered: DataFrame, number: str) -> DataFrame:
    """rows with a number in place of the columns; ``numbered`` has their values, in this order, and the number."""
    keys = [f"_key{i}" for i in range(len(columns))]
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(k)) for c, k in zip(columns, keys)))
    return shuffle_join(rows, numbered.toDF(*keys, number), same).drop(*columns, *keys)


def _closure(start: DataFrame, steps: DataFrame, origin: list[str], node: list[str],
             max_hops: int | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All pairs of an origin and a node that steps lead to from the pairs in ``start``, these included.

    Every hop moves all pairs found so far, so pairs hold two numbers, not names:
    columns _origin and _node. The other two results name the origins and the nodes.
    """
    checkpoint_dir(start.sparkSession)
    ends = [f"f_{n}" for n in node]
    start = start.dropDuplicates().checkpoint()
    # Nothing leads on from a node with a null.
    steps = steps.dropna(subset=ends).checkpoint()
    origins = _numbered(start, origin, "_origin")
    nodes = _numbered(start.select(*node).union(steps.select(*ends)).union(steps.select(*node)), node, "_node")
    steps = _numbers_for(_numbers_for(steps, ends, nodes, "_from"), node, nodes, "_node").checkpoint()
    visited = frontier = _numbers_for(_numbers_for(start, origin, origins, "_origin"), node, nodes, "_node").checkpoint()
    hops = 0
    while True:
        reached = (shuffle_join(frontier.select("_origin", F.col("_node").alias("_from")), steps, ["_from"])
                   .select("_origin", "_node", F.lit(1).alias("_new")))
        # One shuffle both removes repeats and drops pairs seen before: a pair is
        # new when none of its copies comes from the visited set.
        nxt = (reached.unionByName(visited.withColumn("_new", F.lit(0)))
               .groupBy("_origin", "_node").agg(F.min("_new").alias("_new"))
               .filter(F.col("_new") == 1).drop("_new")
               .checkpoint())
        if nxt.isEmpty():
            return visited, origins, nodes
        hops += 1
        if max_hops is not None and hops > max_hops:
            raise RuntimeError(f"lineage walk did not end within {max_hops} hops")
        # The visited set is a union of checkpointed hops; nothing is rewritten.
        visited = visited.unionByName(nxt)
        frontier = nxt


def _at_roots(roots: DataFrame) -> DataFrame:
    return roots.select(*ROOT, *[F.col(r).alias(n) for r, n in zip(ROOT, _N)])


def reachable_nodes(edges: DataFrame, roots: DataFrame, downstream: bool = True,
                    max_hops: int | None = None) -> DataFrame:
    """(root, node) for every node reachable from each root, the root itself included.

    ``roots`` has columns root_hub_id, root_dataset_id, root_version. Repeated
    roots are ignored. The loop runs one Spark job per hop until no new pair
    appears; ``max_hops`` only guards against a runaway and raises when hit.
    """
    pairs, origins, nodes = _closure(_at_roots(roots), _steps(edges, downstream), ROOT, _N, max_hops)
    return shuffle_join(shuffle_join(pairs, origins, ["_origin"]), nodes, ["_node"]).select(*ROOT, *_N)


def fewest_steps(steps: DataFrame, sources: DataFrame, node: list[str]) -> DataFrame:
    """Every node that any source reaches, sources included, and its ``distance``: the fewest steps from a source.

    ``steps`` lead from the columns ``f_<name>`` to ``<name>`` for each name in
    ``node``; none may be null. All sources spread at once: a round takes one
    join to the steps and one to the nodes found before, and rounds end with the
    first that finds nothing new, whatever cycles there are.
    """
    checkpoint_dir(steps.sparkSession)
    found = newest = sources.select(*node).distinct().withColumn("distance", F.lit(0)).checkpoint()
    while True:
        ends = newest.select(*[F.col(n).alias(f"f_{n}") for n in node], (F.col("distance") + 1).alias("distance"))
        reached = shuffle_join(ends, steps, [f"f_{n}" for n in node]).select(*node, "distance").distinct()
        newest = shuffle_join(reached, found.select(*node), node, "left_anti").checkpoint()
        if newest.isEmpty():
            return found
        found = found.unionByName(newest)


def _walk_edges(cat: Catalog, roots: DataFrame, downstream: bool) -> DataFrame:
    edges = distinct_edges(cat)
    nodes = reachable_nodes(edges, roots, downstream)
    side = PARENT if downstream else CHILD
    nodes = nodes.select(*ROOT, *[F.col(n).alias(s) for n, s in zip(_N, side)])
    return shuffle_join(nodes, edges, side).select(*ROOT, *EDGE)


def lineage_downstream(cat: Catalog, roots: DataFrame) -> DataFrame:
    """Every edge reachable downstream of each root, once per root, no depth limit.

    An edge is reachable when its parent is the root or a node reachable from it.
    """
    return _walk_edges(cat, roots, True)


def lineage_upstream(cat: Catalog, roots: DataFrame) -> DataFrame:
    """Every edge reachable upstream of each root, kept in parent -> child direction."""
    return _walk_edges(cat, roots, False)


def all_version_roots(cat: Catalog) -> DataFrame:
    """Every distinct version key of dataset_versions, as lineage roots."""
    return cat.dataset_versions.select(*[F.col(v).alias(r) for v, r in zip(VK, ROOT)]) \
        .dropna().distinct()


def newest_publication_roots(cat: Catalog) -> DataFrame:
    """The newest publication of each hub, as lineage roots: few, so that their closures stay linear."""
    keyed = cat.published_versions.select(*VK, "published_at").dropna(subset=VK)
    return pick_per_key(keyed, ["hub_id"], ["published_at", "dataset_id", "version"]).select(
        *[F.col(v).alias(r) for v, r in zip(VK, ROOT)])


def published_roots(cat: Catalog) -> DataFrame:
    """Every dataset's current published version, as lineage roots."""
    return current_published(cat).select(*[F.col(v).alias(r) for v, r in zip(VK, ROOT)])


def lineage_edges(cat: Catalog, roots: DataFrame) -> DataFrame:
    """Downstream then upstream edges of each root, each end named and marked.

    An edge end must name an existing hub and a dataset of that hub (deleted
    datasets count), otherwise the row drops. ``is_same_hub`` compares the
    end's hub with the root's; ``is_selected`` marks the root itself. Both
    directions are walked at once, so that all roots together take one job for
    each level of the graph, and the work grows with the edges returned.
    """
    edges, node = distinct_edges(cat), ["direction", *_N]
    sides = [("down", True, PARENT), ("up", False, CHILD)]
    steps = [_steps(edges, down).withColumns({"f_direction": F.lit(name), "direction": F.lit(name)}) for name, down, _ in sides]
    start = _at_roots(roots).withColumn("direction", F.explode(F.array(*[F.lit(name) for name, _, _ in sides])))
    pairs, origins, nodes = _closure(start, steps[0].unionByName(steps[1]), ROOT, node)
    hubs = cat.hubs.select(F.col("id").alias("hub_id"), F.col("name").alias("hub_name"))
    names = cat.datasets.select("hub_id", F.col("id").alias("dataset_id"), F.col("name").alias("dataset_name")).join(hubs, "hub_id")
    # Edges get their names once, before they are repeated for every root that reaches them.
    named = edges
    for end in ("parent", "child"):
        named = named.join(names.select(*[F.col(c).alias(f"{end}_{c}") for c in ("hub_id", "dataset_id", "hub_name", "dataset_name")]),
                           [f"{end}_hub_id", f"{end}_dataset_id"])
    named = named.checkpoint()
    near = [named.select(F.lit(name).alias("direction"), *[F.col(e).alias(n) for e, n in zip(end, _N)], *named.columns)
            for name, _, end in sides]
    near = near[0].unionByName(near[1]).join(nodes, node).checkpoint()
    # Roots first: the pairs are narrow until the last join.
    rows = pairs.join(origins, "_origin").join(near, "_node")
    for end in ("parent", "child"):
        h, d, v = f"{end}_hub_id", f"{end}_dataset_id", f"{end}_version"
        rows = (rows.withColumn(f"{end}_key", vk_text(h, d, v))
                .withColumn(f"{end}_is_same_hub", F.col(h) == F.col("root_hub_id"))
                .withColumn(f"{end}_is_selected", (F.col(h) == F.col("root_hub_id"))
                            & (F.col(d) == F.col("root_dataset_id"))
                            & (F.col(v) == F.col("root_version"))))
    return rows.select(
        *ROOT, "direction",
        "parent_key", "parent_hub_name", "parent_dataset_name", "parent_is_same_hub",
        "parent_is_selected",
        "child_key", "child_hub_name", "child_dataset_name", "child_is_same_hub",
        "child_is_selected",
        # End keys kept for lineage_nodes; dropped by callers that do not need them.
        *[F.col(c).alias(f"_{c}") for c in EDGE])


def lineage_of_published(cat: Catalog) -> DataFrame:
    """The whole lineage of every dataset's current published version: see :func:`lineage_edges`."""
    found = lineage_edges(cat, published_roots(cat))
    return found.drop(*[f"_{c}" for c in EDGE])


def lineage_nodes(cat: Catalog, roots: DataFrame) -> DataFrame:
    """The distinct versions in each root's lineage, with graph labels.

    Label: ``dataset_name version``, prefixed with ``hub_name.`` when the node
    lives outside the root's hub.
    """
    rows = lineage_edges(cat, roots)
    ends = []
    for end in ("parent", "child"):
        ends.append(rows.select(
            *ROOT, F.col(f"{end}_key").alias("key"),
            F.col(f"_{end}_hub_id").alias("hub_id"),
            F.col(f"{end}_hub_name").alias("hub_name"),
            F.col(f"{end}_dataset_name").alias("dataset_name"),
            F.col(f"_{end}_version").alias("version"),
            F.col(f"{end}_is_selected").alias("is_selected")))
    nodes = ends[0].unionByName(ends[1]).dropDuplicates([*ROOT, "key"])
    label = F.concat_ws(" ", "dataset_name", F.col("version").cast("string"))
    label = F.when(F.col("hub_id") != F.col("root_hub_id"),
                   F.concat(F.col("hub_name"), F.lit("."), label)).otherwise(label)
    return nodes.select(*ROOT, "key", label.alias("label"), "is_selected")


def downstream_impact_counts(cat: Catalog) -> DataFrame:
    """Per version: direct children and every version reachable downstream.

    ``n_children`` counts distinct children (itself on a self edge);
    ``n_downstream`` counts distinct versions reachable by one or more edges,
    never the version itself, even on a cycle.
    """
    edges = distinct_edges(cat)
    roots = all_version_roots(cat)
    children = (edges.groupBy(*PARENT).agg(F.count("*").alias("n_children"))
                .select(*[F.col(p).alias(r) for p, r in zip(PARENT, ROOT)], "n_children"))
    reach = reachable_nodes(edges, roots, True)
    is_self = ((F.col("root_hub_id") == F.col("n_hub_id"))
               & (F.col("root_dataset_id") == F.col("n_dataset_id"))
               & (F.col("root_version") == F.col("n_version")))
    down = reach.filter(~is_self).groupBy(*ROOT).agg(F.count("*").alias("n_downstream"))
    return (shuffle_join(shuffle_join(roots, children, ROOT, "left"), down, ROOT, "left")
            .select(*[F.col(r).alias(v) for r, v in zip(ROOT, VK)],
                    F.coalesce("n_children", F.lit(0)).cast("bigint").alias("n_children"),
                    F.coalesce("n_downstream", F.lit(0)).cast("bigint").alias("n_downstream")))


def lineage_components(cat: Catalog, max_rounds: int | None = None) -> DataFrame:
    """Connected components of the lineage graph, ignoring direction.

    Each node starts labelled with its own key text. A round lets every node
    take the smallest label among itself and its neighbours, then jumps each
    label to the label of the node it names (pointer jumping), which shortens
    long chains geometrically. Rounds repeat until no label changes; the final
    label is the smallest key of the component. Each round is two joins and a
    grouped minimum, checkpointed.
    """
    spark = cat.spark
    checkpoint_dir(spark)
    e = distinct_edges(cat)
    pk = vk_text("parent_hub_id", "parent_dataset_id", "parent_version")
    ck = vk_text("child_hub_id", "child_dataset_id", "child_version")
    ends = e.select(*[F.col(p).alias(v) for p, v in zip(PARENT, VK)]).unionByName(
        e.select(*[F.col(c).alias(v) for c, v in zip(CHILD, VK)]))
    nodes = (cat.dataset_versions.select(*VK).unionByName(ends).dropna().distinct()
             .withColumn("key", vk_text("hub_id", "dataset_id", "version"))).checkpoint()
    links = (e.dropna().select(pk.alias("a"), ck.alias("b")).filter(F.col("a") != F.col("b")))
    links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) \
        .distinct().checkpoint()
    labels = nodes.select("key", F.col("key").alias("label")).checkpoint()
    rounds = 0
    while True:
        offered = (shuffle_join(links, labels, links["b"] == labels["key"])
                   .select(F.col("a").alias("key"), F.col("label").alias("offer"))
                   .groupBy("key").agg(F.min("offer").alias("offer")))
        spread = (shuffle_join(labels, offered, ["key"], "left")
                  .select("key", F.col("label").alias("_old"),
                          F.least("label", F.coalesce("offer", "label")).alias("label")))
        hop = spread.select(F.col("key").alias("label"), F.col("label").alias("_via"))
        nxt = (shuffle_join(spread, hop, ["label"], "left")
               .select("key", "_old", F.least("label", F.coalesce("_via", "label")).alias("label"))
               .checkpoint())
        # The round's checkpoint holds each node's previous label, so the test is a scan.
        changed = nxt.filter(F.col("label") != F.col("_old")).limit(1).count()
        labels = nxt.drop("_old")
        rounds += 1
        if changed == 0:
            break
        if max_rounds is not None and rounds >= max_rounds:
            raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    return (shuffle_join(shuffle_join(nodes, labels, ["key"]), sizes, ["label"])
            .select(*VK, F.col("label").alias("component"),
                    F.col("component_size").cast("bigint")))


def approx_downstream_reach(cat: Catalog, lg_config_k: int = 14) -> DataFrame:
    """Estimated count of versions downstream of every version, via HLL sketches.

    Each node's sketch is the union of its children and their sketches; the
    union is repeated until no sketch changes (one round per level of depth,
    and it settles on cycles too because unions are idempotent). A sketch is a
    few kilobytes at most, whatever the reach, so each round costs one join and
    one grouped union over the edges instead of the pairwise closure. Self
    edges are dropped first; on a longer cycle the node itself may be counted,
    an error of one.
    """
    checkpoint_dir(cat.spark)
    edges = distinct_edges(cat).dropna()
    steps = _steps(edges, True).withColumn(
        "n_key", vk_text("n_hub_id", "n_dataset_id", "n_version")).checkpoint()
    base = steps.groupBy(*[f"f_{n}" for n in _N]).agg(
        F.hll_sketch_agg("n_key", lg_config_k).alias("sk")).checkpoint()
    sketches = base
    while True:
        via = (shuffle_join(steps, sketches.select(*[F.col(f"f_{n}").alias(n) for n in _N], "sk"), _N)
               .groupBy(*[f"f_{n}" for n in _N]).agg(F.hll_union_agg("sk").alias("sk_via")))
        before = sketches.select(*[f"f_{n}" for n in _N], F.hll_sketch_estimate("sk").alias("_b"))
        grown = shuffle_join(base, via, [f"f_{n}" for n in _N], "left").select(
            *[f"f_{n}" for n in _N],
            F.when(F.col("sk_via").isNull(), F.col("sk")).otherwise(F.hll_union("sk", "sk_via")).alias("sk"))
        nxt = (shuffle_join(grown, before, [f"f_{n}" for n in _N], "left")
               .withColumn("_moved", F.col("_b").isNull()
                           | (F.hll_sketch_estimate("sk") != F.col("_b")))
               .drop("_b")
               .checkpoint())
        # The round's checkpoint marks the sketches that grew, so the test is a scan.
        changed = nxt.filter("_moved").limit(1).count()
        sketches = nxt.drop("_moved")
        if changed == 0:
            break
    est = sketches.select(*[F.col(f"f_{n}").alias(v) for n, v in zip(_N, VK)],
                          F.hll_sketch_estimate("sk").cast("double").alias("_est"))
    return (shuffle_join(cat.dataset_versions.select(*VK).dropna().distinct(), est, VK, "left")
            .select(*VK, F.coalesce("_est", F.lit(0.0)).alias("est_downstream")))


def inherited_pii(cat: Catalog) -> DataFrame:
    """Columns that personal data reaches through lineage although they are not declared as such.

    Personal data passes from a parent version to a child in every column that
    both declare, and ends at a version that lacks the column. ``distance`` is the
    fewest edges from a version that declares the column personal.
    """
    declared = (cat.dataset_versions.select(*VK, F.explode("columns").alias("c"))
                .select(*VK, F.col("c.name").alias("column_name"), F.col("c.has_pii").alias("has_pii")).dropna(subset=[*VK, "column_name"])
                .groupBy(*VK, "column_name").agg(F.coalesce(F.max("has_pii"), F.lit(False)).alias("personal")).checkpoint())
    node = [*VK, "column_name"]
    edges = distinct_edges(cat).dropna()
    parents = declared.select(*[F.col(v).alias(p) for v, p in zip(VK, PARENT)], "column_name")
    children = declared.select(*[F.col(v).alias(c) for v, c in zip(VK, CHILD)], "column_name")
    steps = (edges.join(parents, PARENT).join(children, [*CHILD, "column_name"])
             .select(*[F.col(p).alias(f"f_{v}") for v, p in zip(VK, PARENT)], F.col("column_name").alias("f_column_name"),
                     *[F.col(c).alias(v) for v, c in zip(VK, CHILD)], "column_name").checkpoint())
    return fewest_steps(steps, declared.filter("personal"), node).filter("distance > 0")


def upgrade_impact(cat: Catalog) -> DataFrame:
    """For current versions built on a parent version that isn't its dataset's current one: what an upgrade changes.

    One row per edge, with the parent dataset's current version and the columns
    that it lacks (``removed_columns``) or declares with other types
    (``retyped_columns``), sorted. Parent versions that aren't stored are left out.
    """
    columns = cat.dataset_versions.select(*VK, F.explode("columns").alias("c")).filter("c.name is not null")
    # A null type is a value of its own.
    types = F.array_sort(F.collect_set(F.coalesce(F.col("c.type_id").cast("string"), F.lit(""))))
    columns = columns.groupBy(*VK, "c.name").agg(types.alias("types")).groupBy(*VK).agg(
        F.collect_list(F.struct("name", "types")).alias("columns"))
    declared = cat.dataset_versions.select(*VK).distinct().join(columns, VK, "left").withColumn(
        "columns", F.coalesce("columns", F.array()))
    current = current_published(cat)
    edges = distinct_edges(cat).join(current.select(*[F.col(v).alias(c) for v, c in zip(VK, CHILD)]), CHILD, "left_semi").join(
        current.select(*[F.col(v).alias(p) for v, p in zip(VK, PARENT[:2])], F.col("version").alias("current_version")),
        PARENT[:2]).filter("current_version <> parent_version")
    edges = edges.join(declared.toDF(*PARENT, "old"), PARENT).join(
        declared.toDF(*PARENT[:2], "current_version", "new"), [*PARENT[:2], "current_version"])
    removed = F.array_except("old.name", "new.name")
    retyped = F.filter("old", lambda o: F.exists("new", lambda n: (n["name"] == o["name"]) & (n["types"] != o["types"])))
    return edges.select(*EDGE, "current_version", F.array_sort(removed).alias("removed_columns"),
                        F.array_sort(retyped["name"]).alias("retyped_columns"))


def _on_cycles(links: DataFrame) -> DataFrame:
    """The keys of nodes on a cycle of links (a to b, which differ).

    Every node takes the greatest key among itself and its ancestors. A node
    that keeps its own key forms one strongly connected part with those of its key
    that lead back to it. Parts found are taken out, until no link is left.
    """
    found = None
    while True:
        labels = links.select(F.explode(F.array("a", "b")).alias("key")).distinct().withColumn("label", F.col("key")).checkpoint()
        while True:
            offered = shuffle_join(links, labels, F.col("a") == F.col("key")).groupBy("b").agg(F.max("label").alias("offer"))
            labels = shuffle_join(labels, offered, F.col("key") == F.col("b"), "left").select(
                "key", F.greatest("label", "offer").alias("label"), (F.col("offer") > F.col("label")).alias("moved")).checkpoint()
            moved = labels.filter("moved").limit(1).count()
            labels = labels.drop("moved")
            if not moved:
                break
        named = [labels.toDF(end, f"label_{end}") for end in ("a", "b")]
        back = shuffle_join(shuffle_join(links, named[0], ["a"]), named[1], ["b"]).filter("label_a = label_b")
        parts = fewest_steps(back.select(F.col("b").alias("f_key"), F.col("a").alias("key")), labels.filter("key = label"), ["key"])
        parts = shuffle_join(parts, labels, ["key"])
        cyclic = shuffle_join(parts, parts.filter("distance > 0").select("label").distinct(), ["label"], "left_semi").select("key")
        found = cyclic if found is None else found.unionByName(cyclic)
        for end in ("a", "b"):
            links = shuffle_join(links, parts.select(F.col("key").alias(end)), [end], "left_anti")
        links = links.checkpoint()
        if links.isEmpty():
            return found


def build_stages(cat: Catalog) -> DataFrame:
    """The stage in which each version can be built: after everything that it derives from.

    ``ordered`` versions have a stage, 0 without parents. ``cyclic`` ones derive
    from themselves, ``blocked`` ones from these; both have none. A round takes all
    versions whose last parent was taken in the round before, so rounds are as many
    as stages; only what cycles leave over is searched for them.
    """
    checkpoint_dir(cat.spark)
    edges = distinct_edges(cat).dropna()
    ends = [edges.select(*[F.col(e).alias(v) for e, v in zip(end, VK)]) for end in (PARENT, CHILD)]
    nodes = version_keys(cat).union(ends[0]).union(ends[1]).distinct().withColumn("key", vk_text(*VK)).checkpoint()
    links = edges.select(vk_text(*PARENT).alias("a"), vk_text(*CHILD).alias("b")).checkpoint()
    waiting, stage = nodes.select("key"), 0
    done = None
    open_links = links
    while True:
        ready = shuffle_join(waiting, open_links.select(F.col("b").alias("key")).distinct(), ["key"], "left_anti").withColumn(
            "stage", F.lit(stage)).checkpoint()
        if ready.isEmpty():
            break
        done = ready if done is None else done.unionByName(ready)
        waiting = shuffle_join(waiting, ready, ["key"], "left_anti").checkpoint()
        open_links = shuffle_join(open_links, ready.select(F.col("key").alias("a")), ["a"], "left_anti").checkpoint()
        stage += 1
    done = waiting.withColumn("stage", F.lit(0)).filter("false") if done is None else done
    cyclic = links.filter("a = b").select(F.col("a").alias("key"))
    core = open_links.filter("a <> b")
    if not core.isEmpty():
        cyclic = cyclic.union(_on_cycles(core))
    state = F.when(F.col("cyclic"), "cyclic").when(F.col("stage").isNull(), "blocked").otherwise("ordered")
    staged = shuffle_join(nodes, done, ["key"], "left")
    return (shuffle_join(staged, cyclic.distinct().withColumn("cyclic", F.lit(True)), ["key"], "left")
            .select(*VK, state.alias("state"), "stage"))
