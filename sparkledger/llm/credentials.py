"""Secrets in texts, and weak candidates that other parts of a credential confirm.

Assignments to secret-like names, access key ids and long hexadecimal strings
count by themselves. A random-looking string, a user name or a short key id
does not: it is reported only where the parts that would make it usable, out
of identifier, secret and endpoint, stand close to it. The parts of a document
meet in a join on cells of its text, so no pairs of distant parts are made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkledger.llm.links import stored
from sparkledger.llm.spans import meets, spans, tagged, written

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
LONG_HEX = r"[0-9a-f]{24,}"
#: Weak parts: an endpoint, a named identifier, a string with a digit and no space.
ENDPOINT = r"(?i:https?|s?ftp|jdbc:[a-z]{2,12}|mongodb|redis|amqp)://[^\s\"'<>]{4,}"
IDENTIFIER = r"""(?i:user(?:name)?|login|client_?id|account_?id)["']?\x20{0,8}[:=]\x20{0,8}["']?[A-Za-z0-9_.@-]{3,}|A(?:KI|SI)A[A-Z0-9]{8,15}(?![A-Z0-9])"""
RANDOM_STRING = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[a-z0-9+/_=-]*+[A-Z])(?=[A-Z0-9+/_=-]*+[a-z])[A-Za-z0-9+/_=-]{20,}"
#: Code points between parts that belong together.
SCOPE = 300


def _linked(parts: DataFrame) -> DataFrame:
    """The weak parts that have both complementary parts within their scope."""
    cell = F.floor(F.col("start") / SCOPE)
    for role, others in (("secret", ("identifier", "endpoint")), ("identifier", ("secret", "endpoint"))):
        weak = parts.where(F.col("weak") & (F.col("role") == role)).withColumn("cell", cell)
        for other in others:
            near = (parts.where(F.col("role") == other)
                    .select(F.col("id").alias("other_id"), F.col("start").alias("other_start"),
                            F.explode(F.array(cell - 1, cell, cell + 1)).alias("other_cell")))
            weak = weak.join(near, (F.col("id") == F.col("other_id")) & (F.col("cell") == F.col("other_cell"))
                             & (F.abs(F.col("start") - F.col("other_start")) <= SCOPE), "left_semi")
        found = weak if role == "secret" else found.unionByName(weak)
    return found


def find_credentials(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every whole text, one row per document.

    ``assign``, ``access`` and ``hex`` hold the spans that count by
    themselves, and ``linked`` the weak ones that close parts confirm, each as
    an array of structs with ``start``, ``end`` (exclusive) in code points and
    ``kind``. A weak span inside one that counts by itself is left out. Null
    and empty texts have none.
    """
    text = F.col("text")
    docs = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    roles = lambda found, role, weak: F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit(role).alias("role"), F.lit(weak).alias("weak")))
    assign = F.filter(spans(text, ASSIGNMENT, "=", ":"), lambda s: F.length(F.regexp_extract(s["text"], ASSIGNMENT, 1)) >= 6)
    found = stored(docs.select(
        "id", assign.alias("a"), spans(text, ACCESS_KEY, "AKIA").alias("k"), spans(text, LONG_HEX).alias("h"),
        spans(text, ENDPOINT, "://").alias("e"), spans(text, IDENTIFIER, "=", ":", "AKIA", "ASIA").alias("i"), spans(text, RANDOM_STRING, *"0123456789").alias("r"),
    ).select(
        "id", tagged(F.col("a"), "assign", 0).alias("assign"), tagged(F.col("k"), "access", 1).alias("access"),
        tagged(F.col("h"), "hex", 2).alias("hex"),
        F.concat(roles(F.col("a"), "secret", False), roles(F.col("h"), "secret", False), roles(F.col("k"), "identifier", False),
                 roles(F.col("e"), "endpoint", True), roles(F.col("i"), "identifier", True), roles(F.col("r"), "secret", True)).alias("parts")))
    # a link needs all three roles, so other texts are done here
    complete = F.size(F.array_distinct("parts.role")) == 3
    parts = stored(found.where(complete).select("id", F.explode("parts").alias("p")).select("id", "p.*")
                   .withColumn("inside", meets(~F.col("weak"))).where("not weak or not inside").drop("inside"))
    linked = _linked(parts).groupBy("id").agg(F.collect_set(F.struct(
        "start", F.lit(3).alias("kind_order"), F.concat(F.lit("linked_"), "role").alias("kind"), "end")).alias("linked"))
    return (found.drop("parts").join(linked, "id", "left")
            .withColumn("linked", F.coalesce("linked", F.slice("hex", 1, 0))).withColumnRenamed("id", id_col))


def credential_report(documents: DataFrame) -> DataFrame:
    """Counts, a checksum of the spans that count by themselves, and all spans as text."""
    own = F.concat("assign", "access", "hex")
    count = lambda c: F.size(c).cast("long").alias(f"n_{c}")
    return find_credentials(documents).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(written(own), 256).alias("base_sha256"),
        written(F.concat(own, "linked")).alias("spans"))
