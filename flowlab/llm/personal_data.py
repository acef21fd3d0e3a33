"""Find personal data in texts: exact patterns first, then spans that boosted trees add.

Four patterns with exact checks give the base spans. They read greedily and do not retry, so a
card number followed by another number is lost, and a phone number without a country code is
never tried. Generators with high recall therefore propose further, overlapping spans. Gradient
boosted trees judge them by format and context, having learned from the spans whose nature the
checks settle; a threshold per kind, calibrated on documents kept out of training, selects what is
added. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlab.llm.workspace import Workspace
from flowlab.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

# The base patterns. Possessive quantifiers and the look-behinds (a match starts at the start of
# a run, or where the last match ended) find the same spans and keep long runs linear.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Wider patterns, by the kind they propose. Each reads a bounded number of characters.
PROPOSED = {
    "email": r"[A-Za-z0-9._%+-]{1,64}\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]{1,63}){1,8}",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{4}[\x20-]?){3}[0-9]{1,7}(?![0-9])",
    "phone": r"(?<![0-9])(?:\+?[0-9]{1,3}[\x20.-]?)?\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])",
}

FEATURES = ("length", "digits", "separators", "dots", "groups", "first_digit", "letters", "joined_before", "joined_after",
            "plus", "passes_luhn", "parts_fit", "hint_mail", "hint_phone", "hint_card", "hint_address", "kind_no")


def digits_of(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The Luhn check of a string of digits."""
    backwards = F.split(F.reverse(digits), "")

    def term(d: Column, i: Column) -> Column:
        n = d.cast("int")
        return F.when(i % 2 == 0, n).when(n > 4, 2 * n - 9).otherwise(2 * n)

    total = F.aggregate(F.transform(F.filter(backwards, lambda d: d != ""), term), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def parts_fit(found: Column) -> Column:
    """Whether each of an address's numbers is at most 255."""
    return F.forall(F.split(found, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3) & (F.coalesce(F.right(p, F.lit(3)).try_cast("int"), F.lit(999)) <= 255))


def is_valid(kind: str, found: Column) -> Column:
    size = F.length(digits_of(found))
    return {"email": F.lit(True), "ip": parts_fit(found), "card": size.between(12, 19) & passes_luhn(digits_of(found)),
            "phone": size.between(9, 15)}[kind]


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as (start, end, found), in code points, end exclusive."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found")))).alias("spans"))

    pairs = F.filter(F.arrays_zip(between.alias("between"), found.alias("found")), lambda p: p["found"].isNotNull())
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def _checked(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda s: is_valid(kind, s["found"]))


def _tagged(kind: str, spans: Column) -> Column:
    """Spans as (start, kind number, end), which sorts them by start and then by kind."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), s["end"].alias("end")))


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind_no"]), s["start"], s["end"])), ",")


def base_spans(docs: DataFrame) -> DataFrame:
    """Add a column per kind with its checked base spans, and ``base`` with all of them in order."""
    text = F.coalesce("text", F.lit(""))
    for kind in KINDS:
        docs = docs.withColumn(kind, _checked(kind, matches(text, BASE[kind])))
    return docs.withColumn("base", F.array_sort(F.concat(*[_tagged(k, F.col(k)) for k in KINDS])))


def _proposed(text: Column, number: int, kind: str) -> Column:
    """Proposed spans of a kind with their check and the characters around them."""
    return F.transform(matches(text, PROPOSED[kind]), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["found"].alias("found"), F.lit(number).alias("kind_no"),
        is_valid(kind, s["found"]).alias("valid"),
        F.substring(text, F.greatest(s["start"] - 23, F.lit(1)), F.least(s["start"], F.lit(24))).alias("before"),
        F.substring(text, s["end"] + 1, F.lit(1)).alias("after")))


def candidates(docs: DataFrame) -> DataFrame:
    """One row per proposed span, with its features, and ``settled``: 1 for a base span, 0 where
    its kind's check fails, null where only the model can tell."""
    text = F.coalesce("text", F.lit(""))
    # Most texts hold no digit next to a digit and no sign for "at"; those propose nothing.
    likely = docs.where(text.rlike(r"@|[(\[]at[)\]]|[0-9][\x20().-]{0,3}[0-9]"))
    each = [_proposed(text, number, kind) for number, kind in enumerate(KINDS)]
    rows = likely.select("doc_id", "row", "base", F.explode(F.concat(*each)).alias("s")).select("doc_id", "row", "base", "s.*")
    found, before = F.col("found"), F.lower("before")
    in_base = F.exists("base", lambda b: (b["start"] == F.col("start")) & (b["end"] == F.col("end")) & (b["kind_no"] == F.col("kind_no")))
    number = {"length": F.length(found), "digits": F.length(digits_of(found)), "separators": F.regexp_count(found, F.lit(r"[\x20().\[\]-]")),
              "dots": F.regexp_count(found, F.lit(r"\.")), "groups": F.regexp_count(found, F.lit("[0-9]+")),
              "first_digit": F.coalesce(F.substring(digits_of(found), 1, 1).try_cast("int"), F.lit(-1)), "letters": F.regexp_count(found, F.lit("[A-Za-z]")),
              "joined_before": before.rlike(r"[\p{L}\p{N}_=\"-]$"), "joined_after": F.col("after").rlike(r"[\p{L}\p{N}_\"]"), "plus": found.contains("+"),
              "passes_luhn": passes_luhn(digits_of(found)), "parts_fit": parts_fit(found), "hint_mail": before.rlike("mail|contact|write"),
              "hint_phone": before.rlike("phone|tel|call|fax|mobile"), "hint_card": before.rlike("card|visa|credit|pay"), "hint_address": before.rlike("ip|host|server|addr")}
    settled = F.when(in_base, 1.0).when(~F.col("valid"), 0.0)
    return rows.withColumn("settled", settled).withColumns({n: F.coalesce(c.cast("double"), F.lit(0.0)) for n, c in number.items()})


def fit_candidates(spans: DataFrame, precision: float = 0.98) -> tuple[GBTClassificationModel | None, dict[int, float]]:
    """Trees learned from the settled spans of three quarters of the documents, and the least score per kind
    at which ``precision`` of the settled spans of all other documents are right. Kinds without such a score,
    or a table whose spans are all of one nature, add nothing."""
    settled = spans.where("settled is not null").withColumn("apart", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)
    train = settled.where("not apart")
    if train.select("settled").distinct().count() < 2:
        return None, {}
    assemble = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = GBTClassifier(featuresCol="features", labelCol="settled", maxIter=10, maxDepth=3, seed=5).fit(assemble.transform(train))
    tested = _scored(settled.where("apart"), model).groupBy("kind_no", F.floor(F.col("score") * 100).alias("level"))
    levels = tested.agg(F.sum("settled").alias("right"), F.count(F.lit(1)).alias("all")).collect()  # at most 101 levels per kind
    least = {}
    for kind in {r.kind_no for r in levels}:
        right = count = 0
        for r in sorted((r for r in levels if r.kind_no == kind), key=lambda r: -r.level):
            right, count = right + r.right, count + r["all"]
            if right >= precision * count and r.level >= 50:
                least[kind] = r.level / 100
    return model, least


def _scored(spans: DataFrame, model: GBTClassificationModel) -> DataFrame:
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(spans)
    return model.transform(assembled).withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def find_personal_data(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """doc_id, number of base spans per kind, and ``base`` and ``spans`` (arrays of start, kind_no, end).

    ``spans`` holds the base spans and those added; an added span overlaps no other span of a
    better score and no base span. A null text is empty; repeated rows are searched each.
    """
    rows = workspace.save(base_spans(docs.select("doc_id", "text")).withColumn("row", F.monotonically_increasing_id())
                          .select("doc_id", "row", "base", *[F.size(k).cast("long").alias(f"n_{k}") for k in KINDS],
                                  F.when(F.coalesce("text", F.lit("")).rlike(r"@|[(\[]at[)\]]|[0-9][\x20().-]{0,3}[0-9]"), F.col("text")).alias("text")), "rows")
    spans = workspace.save(candidates(rows), "candidates")
    model, least = fit_candidates(spans)
    if not least:
        return rows.drop("text", "row").withColumn("spans", F.col("base"))
    enough = F.element_at(F.create_map(*[x for k, v in least.items() for x in (F.lit(k), F.lit(v))]), F.col("kind_no"))
    free = ~F.exists("base", lambda b: (b["start"] < F.col("end")) & (F.col("start") < b["end"]))
    added = _scored(spans.where(F.col("settled").isNull() & free), model).where(F.col("score") >= enough)
    added = added.groupBy("row").agg(F.collect_set(F.struct("start", "kind_no", "end", "score")).alias("added"))
    better = lambda a, b: (b["start"] < a["end"]) & (a["start"] < b["end"]) & (F.struct(b["score"], b["end"] - b["start"], -b["kind_no"]) > F.struct(a["score"], a["end"] - a["start"], -a["kind_no"]))
    kept = F.filter("added", lambda a: ~F.exists("added", lambda b: better(a, b)))
    kept = F.transform(kept, lambda a: F.struct(a["start"].alias("start"), a["kind_no"].alias("kind_no"), a["end"].alias("end")))
    joined = rows.drop("text").join(added.select("row", kept.alias("kept")), "row", "left").drop("row")
    return joined.withColumn("spans", F.when(F.col("kept").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "kept")))).drop("kept")


def list_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a checksum of the base spans, and all spans."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"), Workspace(spark, "personal-data"))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2(_written(F.col("base")), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
