"""Relations: child rows from nested arrays, parent lookups, bridges, trees,
reference lists, widening and unions with a scope column."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpoint_root


def explode_children(df: DataFrame, path: str, carry: dict[str, str],
                     index: str | None = None, where: Column | None = None) -> DataFrame:
    """One row per element of the array at ``path`` with parent columns.

    ``carry`` maps output names to parent columns; element fields win a name
    clash.  ``index`` names the 0-based position column.  Parents without
    elements give no rows.
    """
    src = df.filter(where) if where is not None else df
    kept = src.select(*[F.col(v).alias(k) for k, v in carry.items()],
                      F.posexplode(path).alias("__pos", "__child"))
    fields = kept.schema["__child"].dataType.fieldNames()
    parents = [k for k in carry if k not in fields]
    cols = [*parents, *([F.col("__pos").alias(index)] if index else []),
            *[F.col(f"__child.{f}").alias(f) for f in fields]]
    return kept.select(*cols)


def inherit(child: DataFrame, parent: DataFrame, on: Sequence[str],
            columns: Sequence[str]) -> DataFrame:
    """Fill null ``columns`` of the child from its parent (left join on ``on``)."""
    p = parent.select(*on, *[F.col(c).alias(f"__p_{c}") for c in columns])
    joined = child.join(p, list(on), "left")
    return joined.select(
        *[F.coalesce(F.col(c), F.col(f"__p_{c}")).alias(c) if c in columns else F.col(c)
          for c in child.columns])


def enrich(df: DataFrame, details: DataFrame, on: Sequence[str]) -> DataFrame:
    """Attach detail columns; rows without a detail record keep nulls."""
    return df.join(details, list(on), "left")


def junction(links: DataFrame, parent_id: str, child_id: str, module: str | None = None) -> DataFrame:
    """Bridge rows with ``junction_id`` = parent + '_' + child."""
    out = links.withColumn("junction_id", F.concat_ws("_", F.col(parent_id), F.col(child_id)))
    if module:
        out = out.withColumn("parent_module", F.lit(module))
    return out


def references(frames: DataFrame, key: str, primary: str, listed: str) -> DataFrame:
    """The primary element plus every other listed one, labelled, each once."""
    prim = frames.filter(F.col(primary).isNotNull()).select(
        key, F.col(primary).alias("element_webid"), F.lit("primary").alias("relation"))
    others = frames.select(key, primary, F.explode(F.array_distinct(listed)).alias("element_webid"))
    others = others.filter(
        F.col("element_webid").isNotNull() & ~F.col("element_webid").eqNullSafe(F.col(primary))
    ).select(key, "element_webid", F.lit("referenced").alias("relation"))
    return prim.unionByName(others)


def map_to_rows(df: DataFrame, keys: Sequence[str], json_col: str,
                name: str = "attribute", value: str = "value") -> DataFrame:
    """One row per top-level field of a JSON object column.

    Text values become their text, JSON null becomes "", booleans 'true' or
    'false', and numbers, objects and arrays their JSON text.  Rows whose
    column is not a JSON object give nothing.
    """
    v = F.try_parse_json(json_col)
    obj = F.when(F.schema_of_variant(v).startswith("OBJECT"), F.try_variant_get(
        v, "$", "map<string,variant>"))
    rows = df.select(*keys, F.explode(obj).alias(name, "__v"))
    kind = F.schema_of_variant("__v")
    text = (F.when(F.is_variant_null("__v"), F.lit(""))
            .when(kind == "STRING", F.col("__v").cast("string"))
            .otherwise(F.to_json("__v")))
    return rows.select(*keys, name, text.alias(value))


def widen_sections(df: DataFrame, key: str, section: str, body: str,
                   sections: Sequence[str]) -> DataFrame:
    """Several per-account documents into one row per key, a column per section."""
    return df.groupBy(key).pivot(section, list(sections)).agg(F.first(body, ignorenulls=True))


def consolidate(frames: dict[str, DataFrame], scope: str = "scope") -> DataFrame:
    """Union of frames with a scope column naming where each row came from."""
    out = None
    for name, f in frames.items():
        f = f.withColumn(scope, F.lit(name))
        out = f if out is None else out.unionByName(f, allowMissingColumns=True)
    return out


def flatten_tree(nodes: DataFrame, node_id: str, parent: str, name: str,
                 checkpoint_every: int = 8) -> tuple[DataFrame, DataFrame]:
    """Depth, path and root of every node reachable from a root.

    Roots have a null or empty parent.  The tree is walked one level per
    iteration by joining the frontier with its children.  Each node has one
    parent, so a walk from the roots ends, whatever the depth: the loop stops
    when a level is empty.  Nodes that are never reached (their parent is unknown or
    has no id, or they sit on a cycle) are returned separately with a reason.
    Returns ``(flat, left_out)``.
    """
    clean = nodes.filter(F.col(node_id).isNotNull()).dropDuplicates([node_id])
    is_root = F.col(parent).isNull() | (F.col(parent) == "")
    level = clean.filter(is_root).select(
        F.col(node_id).alias("element_webid"), F.col(name).alias("name"),
        F.lit("").alias("parent_webid"), F.lit(0).cast("long").alias("depth"),
        F.concat(F.lit("\\"), F.col(name)).alias("path"),
        F.col(node_id).alias("root_webid"))
    children = clean.filter(~is_root).select(
        F.col(node_id).alias("__id"), F.col(name).alias("__name"), F.col(parent).alias("__parent"))
    levels = [level]
    frontier = level
    for depth in itertools.count(1):
        nxt = frontier.select(
            F.col("element_webid").alias("__parent"), F.col("path").alias("__ppath"),
            "root_webid").join(children, "__parent").select(
            F.col("__id").alias("element_webid"), F.col("__name").alias("name"),
            F.col("__parent").alias("parent_webid"), F.lit(depth).cast("long").alias("depth"),
            F.concat(F.col("__ppath"), F.lit("\\"), F.col("__name")).alias("path"),
            "root_webid")
        if depth % checkpoint_every == 0:
            nxt = nxt.checkpoint()
        else:
            nxt = nxt.cache()
        if nxt.isEmpty():
            break
        levels.append(nxt)
        frontier = nxt
    flat = levels[0]
    for lv in levels[1:]:
        flat = flat.unionByName(lv)
    known = clean.select(F.col(node_id).alias("__parent")).distinct()
    missing = clean.join(flat.select(F.col("element_webid").alias(node_id)), node_id, "left_anti")
    reason = (F.when(F.col("__known").isNull(), F.lit("unknown parent"))
              .otherwise(F.lit("cycle or unreachable ancestor")))
    left_out = missing.join(known.withColumn("__known", F.lit(True)),
                            missing[parent] == known["__parent"], "left").select(
        node_id, parent, name, reason.alias("reason"))
    lost = nodes.filter(F.col(node_id).isNull()).select(
        node_id, parent, name, F.lit("no id").alias("reason"))
    return flat, left_out.unionByName(lost)


def ancestors(tree: DataFrame, node: str, parent: str) -> DataFrame:
    """Pairs (node, ancestor) of a tree, each node being an ancestor of itself.

    Each step doubles the distance covered, so a tree of depth d takes log2(d)
    steps.  Roots have a null or empty parent; there must be no cycles.
    """
    checkpoint_root(tree.sparkSession)
    pairs = tree.select(node, F.col(node).alias("ancestor"))
    jumps = tree.where(F.col(parent) != "").select(F.col(node).alias("_from"), F.col(parent).alias("_to")).checkpoint()
    while not jumps.isEmpty():
        higher = pairs.join(jumps, F.col("ancestor") == F.col("_from")).select(node, F.col("_to").alias("ancestor"))
        pairs = pairs.unionByName(higher).checkpoint()
        onward = jumps.select(F.col("_from").alias("_to"), F.col("_to").alias("_next"))
        jumps = jumps.join(onward, "_to").select("_from", F.col("_next").alias("_to")).checkpoint()
    return pairs
