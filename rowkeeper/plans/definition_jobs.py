"""Jobs over the code object definitions of two servers (object_definitions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowkeeper.functions import sqltext as Q
from rowkeeper.operators import definitions as DF
from rowkeeper.operators import graph as G
from rowkeeper.operators.keys import latest_per_key
from rowkeeper.operators.line_diff import diff_lines
from rowkeeper.plans.access_jobs import top_tables
from rowkeeper.plans.common import load
from rowkeeper.session import cut_lineage, run_dir, text_partitions

PIECE_LIMIT = 4000


def definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct definition rows (rows exported twice are exact copies).

    Copies share their def_id, so hashing by def_id into a fixed number of
    partitions both brings copies together for the distinct (no second
    shuffle) and keeps one task per core for the regular expressions that
    follow, however few bytes the texts take.
    """
    d = load(spark, folder, "object_definitions")
    return d.repartition(text_partitions(spark), "def_id").distinct()


def with_names(df: DataFrame) -> DataFrame:
    return DF.definition_names(df, "definition")


def module_name_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Kind, schema and name read from each definition's header."""
    return with_names(definitions(spark, folder)).select("def_id", "server", "db_name", "kind", "schema_name",
                                                          "object_name")


def object_kind_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Objects, total and largest size per server, database and kind."""
    d = with_names(definitions(spark, folder))
    return d.groupBy("server", "db_name", "kind").agg(
        F.count_distinct("def_id").alias("objects"),
        F.sum(F.length("definition")).cast("bigint").alias("total_chars"),
        F.max(F.length("definition")).cast("bigint").alias("max_chars"))


def _named_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One row per (server, db, schema, name): the latest by modified_at, then def_id."""
    d = with_names(definitions(spark, folder)).filter(F.col("object_name").isNotNull())
    d = d.withColumn("schema_key", F.lower(F.coalesce("schema_name", F.lit("dbo")))).withColumn(
        "name_key", F.lower("object_name"))
    return latest_per_key(d.select("server", "db_name", "schema_key", "name_key", "modified_at", "def_id",
                                   "definition"),
                          ["server", "db_name", "schema_key", "name_key"], [F.col("modified_at"), F.col("def_id")])


def _side(d: DataFrame, server: str) -> DataFrame:
    return d.filter(F.col("server") == server).select("db_name", "schema_key", "name_key", "definition")


def definition_comparison_report(spark: SparkSession, folder: str) -> DataFrame:
    """prod against stage by name: same, same up to blanks and case, different,
    or on one side only. Only text hashes travel through the join."""
    d = _named_latest(spark, folder)
    key = ["db_name", "schema_key", "name_key"]
    cmp = DF.compare_definitions(_side(d, "prod"), _side(d, "stage"), key, "definition", ("prod", "stage"))
    out = cmp.select("db_name", F.col("schema_key").alias("schema_name"), F.col("name_key").alias("object_name"),
                     "status")
    path = f"{run_dir(spark, 'definition_comparison_report')}/report"
    out.write.parquet(path)
    return spark.read.parquet(path)


def definition_rename_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Objects that stage's refactored code holds under another name than prod, so that a deploy can rename them."""
    prod = _named_latest(spark, folder).where("server = 'prod'")
    stage = with_names(load(spark, folder, "stage_refactored")).where("object_name IS NOT NULL") \
        .withColumn("schema_key", F.lower(F.coalesce("schema_name", F.lit("dbo")))).withColumn("name_key", F.lower("object_name"))
    stage = latest_per_key(stage.select("db_name", "schema_key", "name_key", "modified_at", "object_id", "definition"),
                           ["db_name", "schema_key", "name_key"], [F.col("modified_at"), F.col("object_id")])
    sides = [d.select("db_name", F.col("schema_key").alias("schema"), F.col("name_key").alias("name"), "definition")
             for d in (prod, stage)]
    return DF.renamed_objects(*sides, ["db_name"], ["schema", "name"], labels=("prod", "stage"))


def compare_definition_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose number of occurrences differs between prod and stage, for
    names on both servers (a multiset difference: order is not compared)."""
    d = _named_latest(spark, folder)
    key = ["db_name", "schema_key", "name_key"]
    c = DF.compare_lines(_side(d, "prod"), _side(d, "stage"), key, "definition", ("n_prod", "n_stage"))
    return c.select("db_name", F.col("schema_key").alias("schema_name"), F.col("name_key").alias("object_name"),
                    "line", "n_prod", "n_stage")


def definition_line_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Line by line, how to turn stage's code objects into prod's: lines removed, added and moved."""
    d = _named_latest(spark, folder)
    edits = diff_lines(_side(d, "stage"), _side(d, "prod"), ["db_name", "schema_key", "name_key"])
    return edits.withColumnsRenamed({"schema_key": "schema_name", "name_key": "object_name"})


def definition_deploy_plan(spark: SparkSession, folder: str) -> DataFrame:
    """create, alter or drop per (db_name, object_id) to make stage equal to prod,
    written with its counts per database and action."""
    d = with_names(definitions(spark, folder))
    ident = ["db_name", "object_id"]
    latest = latest_per_key(d.select("server", *ident, "modified_at", "def_id", "definition", "object_name"),
                            ["server", *ident], [F.col("modified_at"), F.col("def_id")])
    p = latest.filter(F.col("server") == "prod").select(
        *ident, F.col("definition").alias("pdef"), F.sha2("definition", 256).alias("ph"),
        F.col("object_name").alias("pname"), F.lit(True).alias("_p"))
    s = latest.filter(F.col("server") == "stage").select(
        *ident, F.sha2("definition", 256).alias("sh"), F.col("object_name").alias("sname"), F.lit(True).alias("_s"))
    j = p.join(s, ident, "full_outer")
    action = (F.when(F.col("_s").isNull(), "create").when(F.col("_p").isNull(), "drop")
              .when(F.col("ph") != F.col("sh"), "alter"))
    plan = j.select(*ident, F.when(F.col("_p").isNotNull(), F.col("pname")).otherwise(F.col("sname")).alias(
        "object_name"), action.alias("action"), F.when(action != "drop", F.col("pdef")).alias("definition"))
    plan = plan.filter(F.col("action").isNotNull())
    out = run_dir(spark, "definition_deploy_plan")
    plan.write.parquet(f"{out}/plan")
    written = spark.read.parquet(f"{out}/plan")
    written.groupBy("db_name", "action").agg(F.count(F.lit(1)).alias("actions")).write.parquet(f"{out}/counts")
    return written


def long_text_pieces(spark: SparkSession, folder: str, limit: int = PIECE_LIMIT) -> DataFrame:
    """Definitions cut into pieces of at most ``limit`` characters at line ends."""
    d = definitions(spark, folder).select("def_id", "definition")
    return DF.split_long_text(d, ["def_id"], "definition", limit)


def long_definitions(spark: SparkSession, folder: str, limit: int = PIECE_LIMIT) -> DataFrame:
    """Objects longer than ``limit`` characters, with size, lines and pieces."""
    d = with_names(definitions(spark, folder)).filter(F.length("definition") > limit)
    text = F.col("definition")
    return d.select("def_id", "server", "db_name", "object_name",
                    F.length(text).cast("bigint").alias("chars"),
                    (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("bigint").alias("lines"),
                    F.size(F.regexp_extract_all(text, F.lit(Q.piece_pattern(limit)), 0)).cast("bigint").alias("pieces"))


def objects_using_table(spark: SparkSession, folder: str, table: str = "fin.ledger_entry") -> DataFrame:
    """Definitions that refer to ``table`` (schema.table), with the number of references."""
    schema, name = table.split(".", 1)
    d = with_names(definitions(spark, folder))
    hits = F.regexp_count(Q.strip_comments(F.col("definition")), F.lit(Q.table_reference(schema, name)))
    return d.select("def_id", "server", "db_name", "object_name", hits.cast("bigint").alias("hits")).filter(
        F.col("hits") > 0)


def hot_table_dependents(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """For the most accessed tables, the code objects per server that refer to them."""
    top = top_tables(spark, folder, n).collect()
    d = definitions(spark, folder).select("def_id", "server", Q.strip_comments(F.col("definition")).alias("t"))
    aggs = []
    for i, r in enumerate(top):
        schema, _, name = r["table_name"].partition(".")
        pat = Q.table_reference(schema, name) if name else Q.table_reference("dbo", schema)
        aggs.append(F.count_distinct(F.when(F.col("t").rlike(pat), F.col("def_id"))).alias(f"o{i}"))
    servers = spark.createDataFrame([("prod",), ("stage",)], "server string")
    if not top:
        return spark.createDataFrame([], "rank int, table_name string, server string, events bigint, objects bigint")
    per = servers.join(d.groupBy("server").agg(*aggs), "server", "left")
    cells = F.array(*[F.struct(F.lit(r["rank"]).alias("rank"), F.lit(r["table_name"]).alias("table_name"),
                               F.lit(r["events"]).cast("bigint").alias("events"),
                               F.coalesce(F.col(f"o{i}"), F.lit(0)).cast("bigint").alias("objects"))
                      for i, r in enumerate(top)])
    return per.select("server", F.inline(cells)).select("rank", "table_name", "server", "events", "objects")


def _objects(spark: SparkSession, folder: str) -> DataFrame:
    """One row per object with a header, per (server, db, lower-cased name)."""
    d = with_names(definitions(spark, folder)).filter(F.col("object_name").isNotNull()).withColumn(
        "name", F.lower("object_name"))
    return latest_per_key(d.select("server", "db_name", "name", "modified_at", "def_id", "definition"),
                          ["server", "db_name", "name"], [F.col("modified_at"), F.col("def_id")])


def dependency_edges(spark: SparkSession, folder: str) -> DataFrame:
    """(server, db_name, object_name, ref_name, refs): A's text names B.

    Texts are cut into name-like words (runs of letters, digits, _ @ # $) once,
    and words are matched to object names by an equi-join, so no object is
    ever paired with every other object of its database.
    """
    obj = _objects(spark, folder)
    words = obj.select("server", "db_name", F.col("name").alias("object_name"),
                       F.explode(F.regexp_extract_all(Q.strip_comments(F.col("definition")),
                                                      F.lit(Q.NAME_CHARS + "+"), 0)).alias("w"))
    counts = words.groupBy("server", "db_name", "object_name", F.lower("w").alias("ref_name")).agg(
        F.count(F.lit(1)).alias("refs"))
    names = obj.select("server", "db_name", F.col("name").alias("ref_name"))
    return counts.join(names.hint("merge"), ["server", "db_name", "ref_name"], "left_semi").filter(
        F.col("object_name") != F.col("ref_name")).select("server", "db_name", "object_name", "ref_name", "refs")


def definition_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which code objects refer to which other objects of the same database."""
    return dependency_edges(spark, folder)


def dependency_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Every object each object depends on, directly or not, at the least depth."""
    e = dependency_edges(spark, folder).select("server", "db_name", F.col("object_name").alias("src"),
                                               F.col("ref_name").alias("dst"))
    c = G.closure(e, ["server", "db_name"])
    return c.select("server", "db_name", F.col("src").alias("object_name"), F.col("dst").alias("dep_name"),
                    F.col("depth").cast("int"))


def deploy_order(spark: SparkSession, folder: str) -> DataFrame:
    """A deployment level per object: after everything it refers to; null on cycles."""
    e = dependency_edges(spark, folder).select("server", "db_name", F.col("object_name").alias("src"),
                                               F.col("ref_name").alias("dst"))
    nodes = _objects(spark, folder).select("server", "db_name", F.col("name").alias("node"))
    lv = G.levels(nodes, e, ["server", "db_name"])
    return lv.select("server", "db_name", F.col("node").alias("object_name"), "level")


def deploy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which objects refer to each other in circles and go together, and a level for every group.

    A group comes after all groups it refers to, so levels have no gaps for
    circles as in ``deploy_order``.
    """
    part = ["server", "db_name"]
    e = cut_lineage(dependency_edges(spark, folder).select(*part, F.col("object_name").alias("src"), F.col("ref_name").alias("dst")))
    nodes = _objects(spark, folder).select(*part, F.col("name").alias("node"))
    groups = cut_lineage(G.circular_groups(nodes, e, part))
    for end in ("src", "dst"):
        e = e.join(groups.withColumnsRenamed({"node": end, "group_node": f"{end}_group"}).hint("merge"), [*part, end])
    between = e.where("src_group != dst_group").select(*part, F.col("src_group").alias("src"), F.col("dst_group").alias("dst"))
    sizes = groups.groupBy(*part, "group_node").agg(F.count(F.lit(1)).alias("group_size"))
    levels = G.levels(sizes.select(*part, F.col("group_node").alias("node")), between, part).withColumnRenamed("node", "group_node")
    return groups.join(sizes.hint("merge"), [*part, "group_node"]).join(levels.hint("merge"), [*part, "group_node"]).select(
        *part, F.col("node").alias("object_name"), F.col("group_node").alias("group_name"), "group_size", "level")


def definition_names_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Every object name a definition creates or uses (see
    :func:`rowkeeper.operators.definitions.statement_names`)."""
    d = definitions(spark, folder).select("def_id", "server", "db_name", "definition")
    return DF.statement_names(d, ["def_id", "server", "db_name"], "definition")
