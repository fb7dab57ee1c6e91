"""Find credentials in text, linking the parts of a credential that stand apart.

Three patterns are reported wherever they occur: values assigned to a secret's
name, access key ids, and long hexadecimal strings.  Other parts are too weak to
report alone: a user or client name, a short password, an unnamed 40-character
string, a service address.  An interval join within each document links weak
secrets to identifiers that lie within `scope` characters, names to secrets of
any strength, and addresses to secrets that are reported; only parts that find
their complement are reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salestar.llm import spans as S
from salestar.plans.storage import new_table_path, write_table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGNED_VALUE = r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"

LOGIN = r"""\b(?i:user(?:_?name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@_.-]{3,}"""
KEY_TEXT = r"(?<![A-Za-z0-9+/=])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])"
ENDPOINT = r"""\b(?:https?|s3|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]++"""

BASE_KINDS = ("assign", "access", "hex")
LINKED_KINDS = ("login", "short_secret", "key_text", "endpoint")


def _assigned_length(span: Column) -> Column:
    return F.length(F.regexp_extract(span["value"], ASSIGNED_VALUE, 1))


def credential_parts(documents: DataFrame, text: str = "text") -> DataFrame:
    """documents without the text, with `base` spans and `weak` parts as arrays of spans."""
    body = F.coalesce(F.col(text), F.lit(""))
    found = documents.select(
        *[documents[c] for c in documents.columns if c != text],
        S.find(body, ASSIGN, "assign").alias("_assign"),
        S.find(body, ACCESS, "access").alias("_access"),
        S.find(body, HEX, "hex").alias("_hex"),
        S.find(body, LOGIN, "login").alias("_login"),
        S.find(body, KEY_TEXT, "key_text").alias("_key_text"),
        S.find(body, ENDPOINT, "endpoint").alias("_endpoint"),
    )
    short = F.transform(
        F.filter("_assign", lambda s: _assigned_length(s).between(4, 7)),
        lambda s: F.struct(F.lit("short_secret").alias("kind"), s["start"], s["end"], s["value"], s["before"]).cast(S.SPAN),
    )
    base = F.concat(
        F.filter("_assign", lambda s: _assigned_length(s) >= 8),
        F.filter("_access", lambda s: F.length(s["value"]) >= 16),
        "_hex",
    )
    bare = lambda spans: F.transform(spans, lambda s: F.struct(s["kind"], s["start"], s["end"]).cast("struct<kind:string,start:int,end:int>"))
    hidden = ("_assign", "_access", "_hex", "_login", "_key_text", "_endpoint")
    return found.withColumns(
        {"base": bare(S.ordered(base, BASE_KINDS)), "weak": bare(F.concat("_login", short, "_key_text", "_endpoint"))}
    ).drop(*hidden)


def _near(left: DataFrame, right: DataFrame, scope: int) -> DataFrame:
    """Rows of left that have a row of right in the same document at most scope characters away.

    right is laid into bins of `scope` characters from scope before its start to
    scope after its end; left looks in all bins from its start to its end.
    """
    a = left.withColumn("_bin", F.explode(F.sequence((F.col("start") / scope).cast("int"), (F.col("end") / scope).cast("int"))))
    b = right.select(
        F.col("_row").alias("_other"),
        F.col("start").alias("_from"),
        F.col("end").alias("_to"),
        F.explode(
            F.sequence(((F.greatest(F.col("start") - scope, F.lit(0))) / scope).cast("int"), ((F.col("end") + scope) / scope).cast("int"))
        ).alias("_near_bin"),
    )
    close = (
        (a["_row"] == b["_other"])
        & (a["_bin"] == b["_near_bin"])
        & (a["start"] <= b["_to"] + scope)
        & (b["_from"] <= a["end"] + scope)
    )
    return a.join(b, close, "left_semi").drop("_bin").distinct()


def link_credentials(parts: DataFrame, scope: int = 200) -> DataFrame:
    """_row and `linked`: the weak parts of each row that have their complement within scope.

    parts has _row, base and weak.  A weak secret needs an identifier (access
    key id or login) nearby, a login needs a secret, weak or in base, and an
    endpoint needs a secret in base or a weak one that is itself linked.
    """
    several = parts.filter(F.size("weak") > 0)
    weak = several.select("_row", F.inline("weak"))
    secrets = weak.filter(F.col("kind").isin("short_secret", "key_text"))
    logins = weak.filter(F.col("kind") == "login")
    base = several.select("_row", F.inline("base"))
    keys, strong = base.filter(F.col("kind") == "access"), base.filter(F.col("kind").isin("assign", "hex"))
    linked_secrets = _near(secrets, logins.unionByName(keys), scope)
    linked = linked_secrets.unionByName(_near(logins, secrets.unionByName(strong), scope)).unionByName(
        _near(weak.filter(F.col("kind") == "endpoint"), linked_secrets.unionByName(strong), scope)
    )
    return linked.groupBy("_row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("linked"))


def find_secrets(documents: DataFrame, text: str = "text", scope: int = 200) -> DataFrame:
    """documents without the text, with `base` and `linked` arrays of (kind, start, end).

    Columns named base or linked are replaced.  NULL and empty texts have empty
    arrays; repeated rows are searched each on its own.  The spans, never the
    texts, are stored once before linking, so each row keeps its number.
    """
    kept = documents.drop("base", "weak", "linked", "_row")
    parts = credential_parts(kept, text).withColumn("_row", F.monotonically_increasing_id())
    parts = write_table(parts, new_table_path(documents.sparkSession, "credential_parts"))
    return (
        parts.join(link_credentials(parts, scope), "_row", "left")
        .withColumn("linked", F.coalesce("linked", F.expr("CAST(array() AS array<struct<kind:string,start:int,end:int>>)")))
        .drop("_row", "weak")
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, and all spans found."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(documents)
    return found.select(
        "doc_id",
        *[S.count_of(F.col("base"), k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(S.written(F.col("base")), 256).alias("base_sha256"),
        S.written(S.ordered(F.concat("base", "linked"), BASE_KINDS + LINKED_KINDS)).alias("spans"),
    )
