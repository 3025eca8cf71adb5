"""Secret scan that links the parts of a credential.

Some findings are secrets by their form alone: an assignment to a name such as ``password``, an access identifier, a long
hexadecimal value. Other parts mean something only together: a user name or an endpoint is harmless without a secret near
it, and a short assigned value or a long random one may be anything without an identifier or an endpoint. These weak candidates are reported only
if a complementary part lies within the same scope, ``reach`` characters in the same text. The scopes are joined as
intervals: by text and cell of ``reach`` characters, then by distance.

Everything runs on built-in functions. Texts never move: only the few candidates are joined.

Defined results: a null text has no secrets; repeated rows and rows without an id each get their own result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.llm.common import keep_table, read_table
from docshift.llm.spans import count_of, listed, located, masked, matches, no_spans, ordered

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Certain by form. The lengths are part of the hexadecimal and access patterns, as no later start could reach them either.
CERTAIN = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}"}
#: Shorter assigned values are weak candidates of the kind ``short``.
ASSIGNED = 12
#: Reported only beside a complementary part. A random value may follow a name and = directly, and may hold _ and -; unless 32
#: of its characters come without these, a digit must touch a letter, which sets it apart from the words of a web address.
WEAK = {
    "identity": r"""(?<![A-Za-z0-9])(?i:user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@+/_.=-]{3,}""",
    "random": (
        r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])"
        r"(?=[A-Za-z0-9+/]{32}|[A-Za-z0-9+/_-]*?(?:[A-Za-z][0-9]|[0-9][A-Za-z]))[A-Za-z0-9+/_-]{32,}+={0,2}"
    ),
    "endpoint": r"""\b(?:https?|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s"'<>]+""",
}
ROLES = {
    "access": "identity",
    "identity": "identity",
    "assign": "secret",
    "short": "secret",
    "hex": "secret",
    "random": "secret",
    "endpoint": "endpoint",
}
KINDS = [*CERTAIN, "short", *WEAK]
REACH = 300
MASK = "[secret]"


def find_secrets(docs: DataFrame, row: Column, reach: int = REACH) -> DataFrame:
    """``row`` of every document, with its ``certain`` spans and all its ``spans``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    patterns = CERTAIN | WEAK
    hits = docs.select(row.alias("row"), text.alias("text"), *[matches(text, p).alias(k) for k, p in patterns.items()])
    spans = {k: located(F.col("text"), F.col(k), p, k) for k, p in patterns.items()}
    short = located(F.col("text"), F.col("assign"), ASSIGN, "short")
    spans["short"] = F.filter(short, lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) < ASSIGNED)
    spans["assign"] = F.filter(spans["assign"], lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= ASSIGNED)
    found = keep_table(
        hits.select(
            F.monotonically_increasing_id().alias("row_id"),
            "row",
            ordered(F.concat(*[spans[k] for k in CERTAIN]), KINDS).alias("certain"),
            F.concat(*[spans[k] for k in ("short", *WEAK)]).alias("weak"),
        ),
        "secrets",
    )
    linked = keep_table(linked_candidates(found, reach), "linked-secrets")
    everything = F.concat("certain", F.coalesce("linked", no_spans()))
    return found.join(linked, "row_id", "left").select("row", "certain", ordered(everything, KINDS).alias("spans"))


def linked_candidates(found: DataFrame, reach: int) -> DataFrame:
    """Per ``row_id``, the ``weak`` spans that have a complementary part, certain or weak, within ``reach`` characters.

    A secret is complementary to an identity or an endpoint, and these to a secret.
    """
    role = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    some = found.where(F.size("weak") > 0)
    weak = some.select("row_id", F.explode("weak").alias("span")).withColumn("secret", role[F.col("span.kind")] == "secret")
    weak = weak.withColumn(
        "cell",
        F.explode(F.sequence(((F.col("span.start") - reach) / reach).cast("int") - 1, (F.col("span.end") / reach).cast("int") + 1)),
    )
    parts = some.select(F.col("row_id").alias("part_row"), F.explode(F.concat("certain", "weak")).alias("part"))
    parts = parts.withColumn("part_secret", role[F.col("part.kind")] == "secret").withColumn(
        "part_cell",
        F.explode(F.sequence((F.col("part.start") / reach).cast("int"), (F.col("part.end") / reach).cast("int"))),
    )
    near = (
        (F.col("row_id") == F.col("part_row"))
        & (F.col("cell") == F.col("part_cell"))
        & (F.col("secret") != F.col("part_secret"))
        & (F.col("part.start") <= F.col("span.end") + reach)
        & (F.col("span.start") <= F.col("part.end") + reach)
    )
    return weak.join(parts, near, "left_semi").groupBy("row_id").agg(F.collect_set("span").alias("linked"))


def find_document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the certain spans, and the list of all spans."""
    found = find_secrets(read_table(spark, sf_dir, "documents"), F.struct("doc_id"))
    return found.select(
        "row.doc_id",
        *[count_of(F.col("certain"), kind).alias(f"n_{kind}") for kind in CERTAIN],
        F.sha2(listed(F.col("certain")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with all their columns, every secret in ``text`` replaced by a mask and ``n_chars`` brought up to date."""
    found = find_secrets(docs, F.struct("*")).withColumn("masked", masked(F.col("row.text"), F.col("spans"), MASK))
    changed = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.size("spans") > 0, F.length("masked")).otherwise(F.col("row.n_chars"))
    return found.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
