"""Personal data in texts: strict formats, and looser ones that boosted trees accept.

Wide patterns propose candidates. Those in a strict format with sound values
(e-mail and IP addresses, payment cards, international phone numbers) are
always reported. They also teach gradient-boosted trees how such data looks and
what stands around it, without their telling first signs, so that the trees can
judge looser candidates such as a phone number without a country code. The
threshold is set on candidates held out from training.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkledger.functions.core import bound
from sparkledger.llm.links import stored
from sparkledger.llm.spans import meets, spans, tagged, written

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_DAY, _MONTH = r"(?:0?[1-9]|[12][0-9]|3[01])", r"(?:0?[1-9]|1[0-2])"
_DATE = rf"(?:(?:19|20)[0-9]{{2}}[./-]{_MONTH}[./-]{_DAY}|(?:{_DAY}[./-]{_MONTH}|{_MONTH}[./-]{_DAY})[./-](?:19|20)[0-9]{{2}})(?![0-9])"
#: Numbers in groups that do not begin with a date, and addresses with words for their signs.
LOOSE_NUMBER = rf"(?<![A-Za-z0-9+.-])(?!{_DATE})" r"\(?[0-9]{2,4}\)?(?:[\x20./-]{1,2}[0-9]{2,6}){2,5}(?![0-9A-Za-z])"
LOOSE_ADDRESS = (r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{2,64}\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]{2,63}"
                 r"(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]{2,63}){1,4}")
#: Words that announce personal data.
CONTEXT = r"(?i)(?:phone|tel|call|mobile|fax|contact|e-?mail|card|visa|iban|ssn|passport|address|mr|mrs|dr|name)\W{0,4}(?:\w+\W{1,3}){0,2}$"
#: Code points in a piece of text that contexts are read from.
PIECE = 512
#: Share of accepted held-out candidates that must be right.
PRECISION = 0.98
FEATURES = ["digits", "length", "groups", "longest_group", "has_at", "letters", "has_space", "has_dot", "has_dash", "announced", "after_letter"]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _in_context(found: Column, text: Column, kind: str) -> Column:
    """Spans with the 40 code points before them and the one after.

    They are read from pieces of the text: a place in a long text is only found
    by counting from its start.
    """
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))

    def of(s: Column, pieces: Column) -> Column:
        piece = lambda k: F.coalesce(F.get(pieces, k), F.lit(""))
        k, last = F.floor(s["start"] / PIECE).cast("int"), F.floor(s["end"] / PIECE).cast("int")
        at = s["start"] - k * PIECE
        before = F.right(F.concat(F.right(piece(k - 1), F.lit(40)), F.left(piece(k), at)), F.lit(40))
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), s["text"].alias("text"), F.lit(kind).alias("kind"),
                        before.alias("before"), F.substring(piece(last), s["end"] - last * PIECE + 1, F.lit(1)).alias("after"))

    return F.when(F.size(found) > 0, bound(pieces, lambda p: F.transform(found, lambda s: of(s, p)))).otherwise(F.array())


def _features() -> list[Column]:
    """Format and context of a span, the same for strict and loose ones: a plus sign and its country code are left out."""
    shown = F.regexp_replace("text", r"^\+(?:[0-9]{1,3}[\x20.-]+(?=[(0-9]))?", "")
    groups = F.regexp_extract_all(shown, F.lit("[0-9]+"), F.lit(0))
    values = [F.length(_digits(shown)), F.length(shown), F.size(groups), F.array_max(F.transform(groups, F.length)),
              shown.rlike(r"@|[\[(]at[\])]"), F.length(F.regexp_replace(shown, "[^A-Za-z]", "")), shown.contains(" "),
              shown.contains("."), shown.contains("-"), F.col("before").rlike(CONTEXT), F.col("after").rlike("[A-Za-z]")]
    return [F.coalesce(v.cast("double"), F.lit(0.0)).alias(f) for v, f in zip(values, FEATURES)]


def _accepted(candidates: DataFrame) -> DataFrame:
    """The loose candidates that trained trees accept; none where there is too little to learn from.

    All known candidates count. Those with equal features are one row, which
    weighs as much as there are of them.
    """
    training = F.pmod(F.xxhash64("id", "start"), F.lit(5)) > 0
    known = stored(candidates.where("known").groupBy(training.alias("training"), "right", *FEATURES).agg(F.count("*").alias("n"))
                   .sortWithinPartitions("training", "right", *FEATURES))
    counts = {r["right"]: r["n"] for r in known.where("training").groupBy("right").agg(F.sum("n").alias("n")).collect()}
    if min(counts.get(True, 0), counts.get(False, 0)) < 20:
        return candidates.where("false").select("id", "start", "end")
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxIter=12, maxDepth=4, seed=3).fit(
        vectors.transform(known.where("training").withColumns({"label": F.col("right").cast("double"), "weight": F.col("n").cast("double")})))
    score = lambda df: trees.transform(vectors.transform(df)).withColumn("score", vector_to_array("probability")[1])
    steps = score(known.where("not training")).groupBy(F.floor(F.col("score") * 50).alias("step")).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("right"), F.col("n")).otherwise(0)).alias("good")).orderBy(F.desc("step")).collect()
    least, n, good = 1.01, 0, 0
    for row in steps:
        n, good = n + row["n"], good + row["good"]
        if good >= PRECISION * n:
            least = row["step"] / 50
    return score(candidates.where("not known")).where(F.col("score") >= max(least, 0.5)).select("id", "start", "end")


def find_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every whole text, one row per document.

    ``email``, ``ip``, ``card`` and ``phone`` hold the strict spans and
    ``loose`` those that the trees accept, as arrays of structs with
    ``start``, ``end`` (exclusive) in code points and ``kind``. Strict spans of
    different kinds may overlap; loose ones overlap no strict one. Null and
    empty texts have none.

    A row of digits that is no card teaches the trees what is wrong, unless it
    is short enough for a local phone number and looks like one.
    """
    text = F.col("text")
    docs = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    n = lambda s: F.length(_digits(s["text"]))
    ip_ok = lambda s: s["text"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    card_ok = lambda s: n(s).between(14, 19) & F.call_function("luhn_check", _digits(s["text"]))
    docs = docs.select("id", "text", spans(text, EMAIL, "@").alias("email"), spans(text, IP, ".").alias("ip"), spans(text, CARD).alias("card"),
                       spans(text, PHONE, "+").alias("phone"), F.concat(spans(text, LOOSE_NUMBER, *"0123456789"), spans(text, LOOSE_ADDRESS, "(at", "[at")).alias("loose"))
    good = {"email": lambda s: F.lit(True), "ip": ip_ok, "card": card_ok, "phone": lambda s: n(s).between(10, 15)}
    # too short for a card, a row of digits may be a local phone number
    no_card = lambda s: ~card_ok(s) & n(s).between(14, 19)
    short = lambda s: ~card_ok(s) & (n(s) >= 7) & ~n(s).between(14, 19)
    split = docs.select(
        "id", "text", *(F.filter(k, ok).alias(k) for k, ok in good.items()), "loose", F.filter("card", short).alias("short"),
        F.concat(F.filter("ip", lambda s: ~ip_ok(s)), F.filter("card", no_card), F.filter("phone", lambda s: ~n(s).between(10, 15))).alias("wrong"))
    kinds = {"strict": F.concat(*good), "wrong": F.col("wrong"), "short": F.col("short"), "loose": F.col("loose")}
    found = stored(split.withColumn("candidates", F.concat(*(_in_context(spans_, text, kind) for kind, spans_ in kinds.items())))
                   .select("id", *(tagged(F.col(k), k, i).alias(k) for i, k in enumerate(good)), "candidates"))
    kind = F.col("kind")
    candidates = stored(
        found.select("id", F.explode("candidates").alias("c")).select("id", "c.*")
        .withColumns({"in_strict": meets(kind == "strict"), "in_loose": meets(kind == "loose")})
        .where((kind == "strict") | ~F.col("in_strict") & ((kind != "short") | ~F.col("in_loose")))
        .select("id", "start", "end", (kind == "strict").alias("right"), (kind != "loose").alias("known"), *_features()))
    loose = _accepted(candidates).groupBy("id").agg(F.collect_set(F.struct(
        "start", F.lit(4).alias("kind_order"), F.lit("loose").alias("kind"), "end")).alias("loose"))
    return (found.drop("candidates").join(loose, "id", "left")
            .withColumn("loose", F.coalesce("loose", F.slice("ip", 1, 0))).withColumnRenamed("id", id_col))


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Counts, a checksum of the strict spans, and all spans as text."""
    kinds = ["email", "ip", "card", "phone"]
    own = F.concat(*kinds)
    return find_personal_data(documents).select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in kinds), F.sha2(written(own), 256).alias("base_sha256"),
        written(F.concat(own, "loose")).alias("spans"))
