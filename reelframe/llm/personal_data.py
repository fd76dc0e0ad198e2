"""Personal data: strict rules, and boosted trees that judge looser candidates by format and context.

Everything runs as DataFrame operations. The trees learn from a bounded sample of candidates. Those that a strict
rule confirms are positive, and so are the same phones and addresses rewritten in forms that the rules do not know,
each in its own context. A threshold calibrated on held-back candidates selects what is added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelframe.llm.common import documents, stored

KINDS = ["email", "ip", "card", "phone"]
#: Possessive forms, and starts at the edge of a run only, find the same spans without backtracking on long runs.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "address": r"(?<![^\s<(\[])[^\s@<(\[]{1,64}+(?:@|\x20?[\[(](?i:at)[\])]\x20?)[^\s@>)\]]{2,254}[^\s@>)\].,;:!?\"']",
    "number": r"(?<![\w.+-])(?:\+|\()?[0-9][0-9().\x20/-]{5,40}[0-9](?!\w)",
}
FEATURES = ["chars", "digits", "dots", "hyphens", "spaces", "slashes", "plus", "bracket", "at", "cue", "domain", "dated", "last"]
#: Examples that every corpus is given, so that kinds it never writes in the strict form are still taught. All are reserved for documentation.
KNOWN = ["+1 (555) 010-9999", "+1 555-010-9999", "+44 20 7946 0958", "+49 30 23125 000", "jane.doe@example.org", "info@mail.example.com"]
#: Forms that look loosely like phones or addresses and are neither.
PLAIN = ["2020-01-02", "2020-01-02 10", "02.01.2020", "01/02/2020", "1990-1995", "2019 2020 2021", "1 000 000", "100000000", "1.234.567", "10.15.7-2",
         "0-306-40615-2", "3/4-5/8 12", "3@each", "meet[at]noon", "https://example.org/@page/post.html"]


def spans(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Matches of each pattern: ``doc_id, kind, start, end, value, before``; offsets count code points."""
    text = F.col("text")
    found = [F.struct(F.lit(k).alias("kind"), F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias("value"),
                      F.split(text, p, -1).alias("gap")) for k, p in patterns.items()]
    each = docs.where(text.rlike("[0-9@]|[\\[(](?i:at)[\\])]")).select("doc_id", F.inline(F.array(*found))).where(F.size("value") > 0)
    each = each.select("doc_id", "kind", F.posexplode(F.arrays_zip("value", "gap")).alias("n", "x")).select(
        "doc_id", "kind", "n", F.col("x.value").alias("value"), F.char_length("x.gap").alias("gap"),
        F.right("x.gap", F.lit(24)).alias("before")).where("value IS NOT NULL").distinct()
    end = F.sum(F.col("gap") + F.char_length("value")).over(
        Window.partitionBy("doc_id", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0))
    return each.withColumn("end", end).select(
        "doc_id", "kind", (F.col("end") - F.char_length("value")).alias("start"), "end", "value", "before")


def _luhn(digits: Column) -> Column:
    def part(c: Column, i: Column) -> Column:
        d = F.try_to_number(c, F.lit("9")).cast("int") * (1 + i % 2)
        return d - F.when(d > 9, 9).otherwise(0)
    return F.aggregate(F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), part), F.lit(0), lambda a, x: a + x) % 10 == 0


def strict_spans(docs: DataFrame) -> DataFrame:
    """Spans that the fixed rules accept: IPv4 parts up to 255, 13 to 19 card digits with a valid check digit, 9 to 15 phone digits."""
    digits = F.regexp_replace("value", "[^0-9]", "")
    small = F.forall(F.split("value", r"\."), lambda p: p.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return spans(docs, STRICT).where(
        F.when(F.col("kind") == "email", True).when(F.col("kind") == "ip", small)
        .when(F.col("kind") == "phone", F.length(digits).between(9, 15))
        .otherwise(F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(False)))


def beside_strict(found: DataFrame, strict: DataFrame) -> DataFrame:
    """``found`` with ``touches``, which tells whether a strict span overlaps the found one.

    A span is overlapped if the furthest end of the strict spans that start before its own end lies beyond its start.
    One sorted pass over a document answers this for all its spans, also for a log with very many of them.
    """
    both = found.withColumn("mark", F.struct(F.col("end").alias("at"), F.lit(0).alias("side"))).unionByName(strict.select(
        "doc_id", F.struct(F.col("start").alias("at"), F.lit(1).alias("side")).alias("mark"), F.col("end").alias("strict_end")), allowMissingColumns=True)
    reach = F.max("strict_end").over(Window.partitionBy("doc_id").orderBy("mark").rowsBetween(Window.unboundedPreceding, 0))
    return both.withColumn("touches", F.coalesce(reach > F.col("start"), F.lit(False))).where("mark.side = 0").select(*found.columns, "touches")


def described(found: DataFrame) -> DataFrame:
    """Loose spans with the format and context features that the trees use."""
    count = lambda pattern: F.regexp_count("value", F.lit(pattern)).cast("double")
    return found.select(
        "*", F.char_length("value").cast("double").alias("chars"), count("[0-9]").alias("digits"), count(r"\.").alias("dots"),
        count("-").alias("hyphens"), count(" ").alias("spaces"), count("/").alias("slashes"), count(r"^\+").alias("plus"),
        count(r"\(").alias("bracket"), count("@").alias("at"),
        F.col("before").rlike(r"(?i)(?:mail|phone|tel|call|fax|mobile|card|visa|ip|host|contact)\W*$").cast("double").alias("cue"),
        F.col("value").rlike(r"(?i)(?:^[^/]+@|at[\])]\x20?)[\w-]+(?:\.[\w-]+)+$").cast("double").alias("domain"),
        F.col("value").rlike(r"^(?:(?:1[89]|20)[0-9]{2}(?:[./\x20-][0-9]{1,2}){2}(?![0-9])|[0-9]{1,2}[./-][0-9]{1,2}[./-](?:1[89]|20)?[0-9]{2}(?![0-9]))").cast("double").alias("dated"),
        F.char_length(F.regexp_extract("value", "([0-9]*)[^0-9]*$", 1)).cast("double").alias("last"))


def _shape(value: Column) -> Column:
    """The form of a candidate: every digit as 9, and every name in an address as one a."""
    return F.when(value.rlike("^[+(]?[0-9]") & ~value.rlike("[A-Za-z@]"), F.regexp_replace(value, "[0-9]", "9")).otherwise(
        F.regexp_replace(F.lower(value), r"[^\s@()\[\]/.]+(?:\.[^\s@()\[\]/.]+)*", "a"))


def rewritten(known: DataFrame) -> DataFrame:
    """Candidates made from confirmed ones (``value, before``): the same in other forms with label 1, and plain numbers and words in their place with 0.

    A phone loses its plus, its country code or its brackets, or gets 0 or 00 in front; an address gets a written at sign.
    """
    value = F.col("value")
    ten = F.regexp_replace(F.regexp_replace(value, "[^0-9]", ""), "^.*([0-9]{3})([0-9]{3})([0-9]{4})$", "($1) $2-$3")
    local = F.when(value.rlike(r"^\+[0-9]{1,3}[^0-9]"), F.regexp_replace(value, r"^\+[0-9]{1,3}[\x20.-]*", "")).otherwise(ten)
    groups = F.regexp_replace(F.regexp_replace(local, "^[^0-9]+", ""), "[^0-9]+", "-")
    phone = F.array(local, groups, F.translate(groups, "-", "."), F.translate(groups, "-", " "), F.concat(F.lit("0"), F.translate(groups, "-", " ")),
                    F.regexp_replace(value, r"^\+", ""), F.regexp_replace(value, r"^\+", "00"),
                    *(F.regexp_replace(F.regexp_replace(value, r"^\+", ""), "[^0-9]+", x) for x in ("-", " ")))
    address = F.array(*(F.replace(value, F.lit("@"), F.lit(x)) for x in ("[at]", "(at)", " [at] ", " (at) ")))
    other = F.when(value.startswith("+"), phone).when(value.contains("@"), address).otherwise(F.array().cast("array<string>"))
    made = lambda values, label: F.transform(values, lambda v: F.struct(v.alias("new"), F.lit(label).alias("label")))
    texts = known.select("before", F.inline(F.concat(made(other, 1.0), made(F.array(*map(F.lit, PLAIN)), 0.0)))).distinct()
    texts = stored(texts.select(F.xxhash64("before", "new").alias("doc_id"), F.concat("before", "new").alias("text"), "new", "label"), "rewritten")
    return described(spans(texts, LOOSE)).join(texts.select("doc_id", "new", "label"), "doc_id").where("value = new").drop("new")


def added_spans(docs: DataFrame, strict: DataFrame, sample_rows: int = 4000, precision: float = 0.99) -> DataFrame:
    """Candidates that touch no strict span and that the trees accept.

    At most ``sample_rows`` candidates of the corpus train and calibrate the trees, the first by a hash of their place,
    and a tenth of the confirmed ones are also rewritten. Candidates in the form of a rewritten one are not taken for
    clean. Where the strict rules decide a form in full, as for four dotted numbers and the check digits of cards,
    their verdict stands, and such candidates teach the trees nothing.
    """
    loose = described(stored(beside_strict(spans(docs, LOOSE), strict), "loose-spans"))
    rest = loose.where("NOT touches")
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    pick = F.xxhash64("doc_id", "start")
    digits = F.regexp_replace("value", "[^0-9]", "")
    card = (F.col("at") == 0) & (F.col("digits") >= 13) & ~F.col("value").rlike(r"^\(?(?:00|\+)")
    settled = F.col("value").rlike(r"^[0-9]+(?:\.[0-9]+){3}$") | F.when(card, ~_luhn(digits)).otherwise(False)
    yes = stored(loose.where("touches").where(~settled).orderBy(pick).limit(sample_rows // 2).withColumn("label", F.lit(1.0)), "confirmed")
    seeds = docs.sparkSession.createDataFrame([(v, b) for v in KNOWN for b in ("", "call ", "the ", "contact: ")], "value string, before string")
    new = stored(rewritten(yes.where("value LIKE '+%' OR value LIKE '%@%'").orderBy(pick).limit(sample_rows // 20).select("value", "before").union(seeds)), "variants")
    forms = new.where("label = 1").select(_shape(F.col("value")).alias("form")).distinct()
    no = rest.withColumn("form", _shape(F.col("value"))).join(forms, "form", "left_anti").drop("form")
    no = no.where(~settled).orderBy(pick).limit(sample_rows // 2).withColumn("label", F.lit(0.0))
    columns = [*FEATURES, "label", F.pmod(pick, F.lit(4)).alias("part")]
    sample = stored(reduce(DataFrame.union, (d.select(columns) for d in (yes, no, new))), "candidates")
    kind = F.when(F.col("kind") == "address", "email").when(card, "card").otherwise("phone")
    out = rest.where(~settled).withColumn("kind", kind)
    model = GBTClassifier(maxIter=8, maxDepth=5, stepSize=0.3, seed=7).fit(vector.transform(sample.where("part > 0")))
    score = vector_to_array("probability")[1]
    held = model.transform(vector.transform(sample.where("part = 0"))).select(score.alias("p"), "label").collect()
    cut, right = 1.1, 0
    for n, r in enumerate(sorted(held, key=lambda r: (-r.p, r.label)), 1):
        right += r.label
        if right >= precision * n:
            cut = r.p
    return model.transform(vector.transform(out)).where(score >= max(cut, 0.9)).select("doc_id", "kind", "start", "end")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id, kind, start, end, strict`` of all spans; null and empty texts have none."""
    strict = stored(strict_spans(docs).select("doc_id", "kind", "start", "end"), "strict-spans")
    return strict.withColumn("strict", F.lit(True)).union(added_spans(docs, strict).withColumn("strict", F.lit(False)))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind in angle brackets; overlapping spans become one."""
    reach = F.max("end").over(Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    found = find_personal_data(docs).withColumn("reach", reach).withColumn("new", F.col("reach").isNull() | (F.col("start") >= F.col("reach")))
    found = found.withColumn("group", F.sum(F.col("new").cast("int")).over(Window.partitionBy("doc_id").orderBy("start", "end")))
    found = found.groupBy("doc_id", "group").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("kind", "start").alias("kind"))
    found = found.withColumn("previous", F.coalesce(F.lag("end").over(Window.partitionBy("doc_id").orderBy("start")), F.lit(0)))
    # Written first, so that Spark knows their size and shuffles the texts only if it must.
    lists = stored(found.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "kind", "previous"))).alias("spans of the text")), "span-lists")
    cut = F.concat(F.array_join(F.transform("spans of the text", lambda s: F.concat(
        F.substring("text", s["previous"].cast("int") + 1, (s["start"] - s["previous"]).cast("int")), F.lit("<"), s["kind"], F.lit(">"))), ""),
        F.substring("text", F.element_at("spans of the text", -1)["end"].cast("int") + 1, F.char_length("text")))
    return docs.join(lists, "doc_id", "left").withColumn(
        "text", F.when(F.col("spans of the text").isNull(), F.col("text")).otherwise(cut)).select(docs.columns)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: counts and a digest of the strict spans, and the list of all spans."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    item = F.struct(rank.alias("rank"), "start", "end", F.concat_ws(":", "kind", "start", "end").alias("span"), "strict")
    joined = lambda c: F.concat_ws(",", F.transform(c, lambda x: x["span"]))
    lists = find_personal_data(docs).groupBy("doc_id").agg(F.sort_array(F.collect_list(item)).alias("all"))
    base = F.filter("all", lambda x: x["strict"])
    count = lambda n: F.coalesce(F.size(F.filter(base, lambda x: x["rank"] == n)), F.lit(0)).cast("long")
    return docs.select("doc_id").join(lists, "doc_id", "left").withColumn("all", F.coalesce("all", F.array())).select(
        "doc_id", *(count(i + 1).alias(f"n_{k}") for i, k in enumerate(KINDS)),
        F.sha2(joined(base), 256).alias("base_sha256"), joined("all").alias("spans"))
