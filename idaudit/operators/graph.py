"""The catalogue's relationship graph as node and edge tables.

A *mapped* row has a relationship mapping: a comma-separated list of
related field names.  A related name *resolves* to the lowest-line_no row
whose field name equals it exactly.  Field nodes are
``company.table_name.field_name``, table nodes ``company.table_name``.
Edges are undirected: stored once with ``node_a <= node_b``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idaudit.functions.ids import strip_ws
from idaudit.operators.skew import split_hot_join

NODE_ATTRS = ("node_type", "field", "table_name", "entity", "domain", "data_type", "nullable")


def related_names(df: DataFrame) -> DataFrame:
    """One row per mapped row and piece of its mapping, with the piece's position ``k``."""
    mapped = df.filter(F.col("relationship_mapping").isNotNull())
    return mapped.select("*", F.posexplode(F.split("relationship_mapping", ",")).alias("k", "_piece")) \
        .withColumn("related_name", strip_ws("_piece")).drop("_piece")


def targets(df: DataFrame) -> DataFrame:
    """Per field name, its first row (lowest line_no): the target of names equal to it."""
    first = F.min_by(F.struct("company", "table_name", "domain", "data_type", "nullable", "line_no"), "line_no")
    return (df.groupBy(F.col("field_name").alias("related_name")).agg(first.alias("t"))
            .select("related_name", "t.*"))


def target_field_lookup(df: DataFrame) -> DataFrame:
    """Every distinct related name with its target row's attributes (null when unresolved)."""
    names = related_names(df).select("related_name").distinct()
    return names.join(targets(df), "related_name", "left")


def _field_id(company, table, field):
    return F.concat_ws(".", company, table, field)


def resolved_links(df: DataFrame) -> DataFrame:
    """Mapped rows joined to the targets of their related names (unresolved names dropped).

    A name that very many rows reference is joined by broadcast (its uses
    are counted first), so it does not pile up in one shuffle partition.
    """
    related = related_names(df)
    uses = related.groupBy("related_name").agg(F.count(F.lit(1)).alias("_uses"))
    t = (targets(df).join(uses, "related_name")
         .select("related_name", "_uses", *[F.col(c).alias(f"t_{c}") for c in
                                            ("company", "table_name", "domain", "data_type", "nullable", "line_no")]))
    return (split_hot_join(related, t, ["related_name"], "_uses").drop("_uses")
            .withColumn("t_field", F.col("related_name")))


def graph_nodes(df: DataFrame) -> DataFrame:
    """One row per node with the attributes of its last write.

    Writes happen in line_no order; a row writes its field node (step 0),
    its table node (step 1), then its resolved targets in mapping order
    (step 2 + position).
    """
    mapped = df.filter(F.col("relationship_mapping").isNotNull())
    field_w = mapped.select(
        _field_id("company", "table_name", "field_name").alias("node_id"), "line_no", F.lit(0).alias("step"),
        F.lit("field").alias("node_type"), F.col("field_name").alias("field"), "table_name",
        F.col("company").alias("entity"), "domain", "data_type", "nullable")
    table_w = mapped.select(
        F.concat_ws(".", "company", "table_name").alias("node_id"), "line_no", F.lit(1).alias("step"),
        F.lit("table").alias("node_type"), F.lit(None).cast("string").alias("field"), "table_name",
        F.col("company").alias("entity"), "domain", F.lit(None).cast("string").alias("data_type"),
        F.lit(None).cast("string").alias("nullable"))
    target_w = resolved_links(df).select(
        _field_id("t_company", "t_table_name", "t_field").alias("node_id"), "line_no",
        (F.col("k") + 2).alias("step"), F.lit("field").alias("node_type"), F.col("t_field").alias("field"),
        F.col("t_table_name").alias("table_name"), F.col("t_company").alias("entity"),
        F.col("t_domain").alias("domain"), F.col("t_data_type").alias("data_type"),
        F.col("t_nullable").alias("nullable"))
    writes = field_w.unionByName(table_w).unionByName(target_w)
    last = F.max_by(F.struct(*NODE_ATTRS), F.struct("line_no", "step"))
    return writes.groupBy("node_id").agg(last.alias("a")).select("node_id", "a.*")


def _undirected(a, b):
    return F.least(a, b).alias("node_a"), F.greatest(a, b).alias("node_b")


def graph_edges(df: DataFrame) -> DataFrame:
    """Distinct undirected edges: field to table, and field to resolved related field."""
    mapped = df.filter(F.col("relationship_mapping").isNotNull())
    to_table = mapped.select(*_undirected(_field_id("company", "table_name", "field_name"),
                                          F.concat_ws(".", "company", "table_name")))
    to_field = resolved_links(df).select(*_undirected(_field_id("company", "table_name", "field_name"),
                                                      _field_id("t_company", "t_table_name", "t_field")))
    return to_table.unionByName(to_field).distinct()


def graph_metrics(df: DataFrame) -> DataFrame:
    """Nodes, connections (edges), table nodes and field nodes in one aggregation
    over the union of the node and edge tables."""
    nodes = graph_nodes(df).select(F.lit(1).alias("_node"), "node_type", F.lit(0).alias("_edge"))
    edges = graph_edges(df).select(F.lit(0).alias("_node"), F.lit(None).cast("string").alias("node_type"),
                                   F.lit(1).alias("_edge"))
    return nodes.unionByName(edges).agg(
        F.coalesce(F.sum("_node"), F.lit(0)).cast("bigint").alias("nodes"),
        F.coalesce(F.sum("_edge"), F.lit(0)).cast("bigint").alias("connections"),
        F.count_if(F.col("node_type") == "table").cast("bigint").alias("tables"),
        F.count_if(F.col("node_type") == "field").cast("bigint").alias("fields"))


def relationship_details(df: DataFrame) -> DataFrame:
    """Each field-to-field edge in both directions (a self edge once), with both ends' parts."""
    links = resolved_links(df).select(
        _field_id("company", "table_name", "field_name").alias("s_id"),
        F.struct(F.col("company").alias("entity"), F.col("table_name").alias("table"),
                 F.col("field_name").alias("field")).alias("s"),
        _field_id("t_company", "t_table_name", "t_field").alias("t_id"),
        F.struct(F.col("t_company").alias("entity"), F.col("t_table_name").alias("table"),
                 F.col("t_field").alias("field")).alias("t"))
    lo = F.col("s_id") <= F.col("t_id")
    edges = (links.select(F.when(lo, F.col("s_id")).otherwise(F.col("t_id")).alias("a_id"),
                          F.when(lo, F.col("s")).otherwise(F.col("t")).alias("a"),
                          F.when(lo, F.col("t_id")).otherwise(F.col("s_id")).alias("b_id"),
                          F.when(lo, F.col("t")).otherwise(F.col("s")).alias("b"))
             .groupBy("a_id", "b_id").agg(F.min("a").alias("a"), F.min("b").alias("b")))
    both = edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("src"), F.col("b").alias("dst"), F.lit(0).alias("dir")),
        F.struct(F.col("b").alias("src"), F.col("a").alias("dst"), F.lit(1).alias("dir")))).alias("e"),
        (F.col("a_id") == F.col("b_id")).alias("self_edge"))
    both = both.filter(~F.col("self_edge") | (F.col("e.dir") == 0))
    return both.select(F.col("e.src.entity").alias("source_entity"), F.col("e.src.table").alias("source_table"),
                       F.col("e.src.field").alias("source_field"), F.col("e.dst.entity").alias("target_entity"),
                       F.col("e.dst.table").alias("target_table"), F.col("e.dst.field").alias("target_field"))


def relationship_edges_simple(df: DataFrame) -> DataFrame:
    """Distinct undirected edges between a field name and each related name (empty pieces kept)."""
    return related_names(df).select(*_undirected(F.col("field_name"), F.col("related_name"))).distinct()
