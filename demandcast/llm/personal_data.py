"""Personal data in texts: exact formats, and look-alikes that boosted trees accept.

Generous patterns propose spans that may overlap. Those in an exact format
(with its checks on digits) are always kept. Rewritten into looser forms, they
also teach a model of boosted trees what such data looks like, by shape and
surrounding text, against candidates that fail clear checks. The model then
accepts further candidates whose format is slightly off. Its trees become
one SQL expression, so texts are searched in a single pass without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.session import stored
from demandcast.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
# The exact formats. Look-behinds and possessive repeats only spare the search hopeless starts:
# they find what the plain forms in the comments find, in time that is linear in the text.
FORMATS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    # [0-9]([\x20-]?[0-9])+ with 13 to 19 digits
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What must occur in a text for the format to be looked for.
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
# Look-alikes: addresses with a spelt-out or spaced "at", and longer runs of digits with any separators.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+(?:\x20?[\[(]at[\])]\x20?|\x20@\x20?|@\x20)[A-Za-z0-9-]{1,64}+(?:\.[A-Za-z0-9-]{1,64}+){1,8}+",
    "number": r"(?<![0-9])\(?[0-9](?:[\x20()./-]{0,2}+[0-9]){6,18}+(?![0-9])",
}
TREES, DEPTH = 10, 3
BINS = 256  # values of a feature that a tree can split at
PRECISION = 0.9  # share of personal data among what a threshold must let through
SPAN = "struct<start:bigint,end:bigint,hit:string,before:string,after:string>"


def digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the card checksum."""
    turned = F.reverse(number)
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    digit = lambda i: F.substring(turned, i, F.lit(1)).cast("int")
    total = F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda a, i: a + F.when(i % 2 == 0, doubled(digit(i))).otherwise(digit(i)))
    return total % 10 == 0


def passes(kind: str, hit: Column) -> Column:
    """The checks that a match of an exact format must pass."""
    n = F.length(digits(hit))
    if kind == "ip":
        part = lambda x: F.length(F.ltrim(x, F.lit("0"))) <= 3
        small = lambda x: F.coalesce(F.substring(F.ltrim(x, F.lit("0")), 1, 3).try_cast("int"), F.lit(0)) <= 255
        return F.forall(F.split(hit, r"\."), lambda x: part(x) & small(x))
    if kind == "card":
        return n.between(13, 19) & luhn(digits(hit))
    if kind == "phone":
        return n.between(9, 15)
    return F.lit(True)


def matches(docs: DataFrame, name: str, pattern: str, sign: str = "") -> DataFrame:
    """``docs`` with ``name``: all matches in ``text`` with their places (code points, end exclusive) and surroundings."""
    there = F.col("text").contains(sign) if sign else F.lit(True)
    hits, gaps = f"_{name}_hits", f"_{name}_gaps"
    docs = docs.withColumn(hits, F.when(there, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))))
    docs = docs.withColumn(gaps, F.when(F.size(hits) > 0, F.split("text", pattern, -1)))

    def step(state: Column, i: Column) -> Column:
        hit, gap = F.element_at(hits, i), F.element_at(gaps, i)
        start = state["at"] + F.length(gap)
        end = start + F.length(hit)
        span = F.struct(
            start.cast("bigint").alias("start"), end.cast("bigint").alias("end"), hit.alias("hit"),
            F.lower(F.right(gap, F.lit(24))).alias("before"), F.left(F.element_at(gaps, i + 1), F.lit(4)).alias("after"),
        )
        return F.struct(end.cast("bigint").alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
    found = F.aggregate(F.sequence(F.lit(1), F.size(hits)), start, step, lambda s: s["spans"])
    return docs.withColumn(name, F.when(F.size(hits) > 0, found).otherwise(none)).drop(hits, gaps)


def features(kind: Column, span: Column) -> list[Column]:
    """Shape and surroundings of a candidate; none of them is the checksum or the exact format itself."""
    hit, before, after = span["hit"], span["before"], span["after"]
    count = lambda x, pattern: F.length(x) - F.length(F.regexp_replace(x, pattern, ""))
    flag = lambda x: F.coalesce(x, F.lit(False)).cast("double")
    return [
        *(flag(kind == k) for k in KINDS),
        F.length(hit).cast("double"), count(hit, "[0-9]").cast("double"), count(hit, r"[\x20()-]").cast("double"), count(hit, r"\.").cast("double"),
        count(hit, "/").cast("double"), flag(hit.rlike(r"^[0-9]+$")), flag(hit.rlike(r"\)\x20?[0-9]{3}[\x20-][0-9]{4}$")),
        flag(before.rlike(r"\+[0-9]*\x20?$")), flag(before.rlike(r"[\p{L}0-9]$")), flag(before.rlike(r"(phone|tel|call|mobile|fax)[^0-9]{0,12}$")),
        flag(before.rlike(r"(card|visa|credit|account)[^0-9]{0,12}$")), flag(before.rlike(r"(mail|contact|write)[^@]{0,12}$")), flag(after.rlike(r"^[\p{L}0-9]")),
    ]


def number_kind(hit: Column) -> Column:
    """What a run of digits would be if it were personal data."""
    n = F.length(digits(hit))
    return F.when(hit.rlike(r"^[0-9]{1,3}([./-][0-9]{1,3}){3}$"), "ip").when(n >= 13, "card").otherwise("phone")


def _checked(kind: str):
    return lambda span: passes(kind, span["hit"])


def fails(kind: Column, span: Column) -> Column:
    """Whether a look-alike clearly isn't personal data of its kind."""
    hit = span["hit"]
    glued = span["before"].rlike(r"[\p{L}_]$") | span["after"].rlike(r"^[\p{L}_]")
    # Plain and decimal numbers, dates, and rows of single digits.
    number = hit.rlike(r"^[0-9]+([.][0-9]+)?$|^(19|20)[0-9]{2}([./-])[0-9]{1,2}\3[0-9]{1,2}(?![0-9])|[^0-9][0-9]([^0-9]|$)")
    return (
        F.when(kind == "email", ~hit.rlike(r"\.[A-Za-z]{2,}$"))
        .when(kind == "ip", ~passes("ip", F.regexp_replace(hit, "[/-]", ".")))
        .when(kind == "card", ~passes("card", hit))
        .otherwise(~passes("phone", hit) | glued | number)
    )


def loosened(kind: str, hit: Column) -> list[Column]:
    """An exact match in the looser forms that people write."""
    if kind == "email":
        return [F.regexp_replace(hit, "@", at) for at in (" [at] ", "(at)", " @ ")]
    if kind == "card":
        return [F.regexp_replace(digits(hit), "([0-9]{4})(?=[0-9])", f"$1{mark}") for mark in (".", "/")]
    if kind == "phone":
        bare, local = F.regexp_replace(hit, r"^\+", ""), F.regexp_replace(hit, r"^\+[0-9]+[\x20.-]*(?=\()|^\+[0-9]+[\x20.-]+", "")
        return [bare, local, *(F.regexp_replace(F.regexp_replace(x, r"^\(", ""), r"[\x20().-]+", mark) for x in (bare, local) for mark in (".", "-"))]
    return []


def _rewritten(kind: str):
    def rows(span: Column) -> Column:
        spans = [span.withField("hit", hit) for hit in loosened(kind, span["hit"])]
        return F.array(*(F.struct(F.lit(kind).alias("kind"), s.alias("span"), F.lit(1.0).alias("label")) for s in spans))

    return rows


def _placed(kind: str):
    return lambda span: F.struct(F.lit(KINDS.index(kind)).alias("no"), span["start"].alias("start"), span["end"].alias("end"))


def _candidates(docs: DataFrame) -> DataFrame:
    """``docs`` with an array column of accepted matches for each kind, and the look-alikes ``loose``."""
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    for kind in KINDS:
        docs = matches(docs, kind, FORMATS[kind], SIGNS[kind])
        docs = docs.withColumn(kind, F.filter(kind, _checked(kind)))
    docs = matches(matches(docs, "loose_email", LOOSE["email"]), "loose_number", LOOSE["number"])
    name = lambda kind: lambda s: F.struct(kind(s["hit"]).alias("kind"), s.alias("span"))
    return docs.withColumn(
        "loose", F.concat(F.transform("loose_email", name(lambda _: F.lit("email"))), F.transform("loose_number", name(number_kind)))
    ).drop("loose_email", "loose_number")


def _tree(node, inputs: list[Column]) -> Column:
    """A regression tree as nested conditions."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    left, right = _tree(node.leftChild(), inputs), _tree(node.rightChild(), inputs)
    return F.when(inputs[split.featureIndex()] <= float(split.threshold()), left).otherwise(right)


class Trees:
    """Fitted trees, and for each kind the score from which a candidate is accepted (None: never)."""

    def __init__(self, trees: list, weights: list[float], thresholds: dict[str, float | None]):
        self.trees, self.weights, self.thresholds = trees, weights, thresholds

    def score(self, inputs: list[Column]) -> Column:
        return reduce(lambda a, b: a + b, (F.lit(float(w)) * _tree(t, inputs) for t, w in zip(self.trees, self.weights, strict=True)), F.lit(0.0))

    def accepts(self, kind: Column, span: Column) -> Column:
        used = {k: t for k, t in self.thresholds.items() if t is not None}
        if not self.trees or not used:
            return F.lit(False)
        least = reduce(lambda c, k: c.when(kind == k, used[k]), used, F.when(F.lit(False), 0.0))
        return F.coalesce(self.score(features(kind, span)) >= least, F.lit(False))


def learn(docs: DataFrame) -> Trees:
    """Fit the trees on every candidate in ``docs`` (``text``).

    Exact matches in looser forms count as personal data, and look-alikes that
    fail clear checks don't. Other look-alikes could be either and teach nothing.
    Candidates that look the same to the trees become one row weighted by their
    number, so what is fitted grows with their variety and not with the texts.
    Each kind's threshold is the lowest score from which ``PRECISION`` of the
    candidates are personal data.
    """
    found = _candidates(docs.select("text"))
    rewritten = F.concat(*(F.flatten(F.transform(k, _rewritten(k))) for k in KINDS if loosened(k, F.lit(""))))
    every = F.concat(*KINDS)
    covered = lambda s: F.exists(every, lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"]))
    other = F.transform(F.filter("loose", lambda c: ~covered(c["span"])), lambda c: F.struct(c["kind"].alias("kind"), c["span"].alias("span"), F.lit(0.0).alias("label")))
    rows = found.select(F.explode(F.concat(rewritten, other)).alias("c")).select("c.*")
    rows = rows.where(fails(F.col("kind"), F.col("span")) == (F.col("label") == 0))
    inputs = F.array(*features(F.col("kind"), F.col("span")))
    alike = rows.select("kind", "label", inputs.alias("inputs")).groupBy("kind", "label", "inputs").agg(F.count("*").cast("double").alias("weight"))
    rows = stored(alike.coalesce(4), "training")
    if rows.select("label").distinct().count() < 2:
        return Trees([], [], {})
    fit = rows.select("label", "weight", array_to_vector("inputs").alias("features"))
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, weightCol="weight", seed=7, cacheNodeIds=False).fit(fit)
    trees = Trees([t._call_java("rootNode") for t in model.trees], list(model.treeWeights), {})
    scored = rows.withColumn("score", F.round(trees.score([F.element_at("inputs", i + 1) for i in range(17)]), 6))
    levels = scored.groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("weight")).alias("hits"), F.sum("weight").alias("rows")).collect()
    for kind in KINDS:  # at most 2^DEPTH leaves per tree: few distinct scores
        hits = rows_seen = 0
        best = None
        for level in sorted((x for x in levels if x.kind == kind), key=lambda x: -x.score):
            hits, rows_seen = hits + level.hits, rows_seen + level.rows
            best = level.score - 1e-6 if hits >= PRECISION * rows_seen else best
        trees.thresholds[kind] = best
    return trees


def find_spans(docs: DataFrame, trees: Trees) -> DataFrame:
    """``docs`` with ``base`` and ``spans``: arrays of ``kind, start, end``, by kind, then start.

    ``base`` holds the exact formats; ``spans`` adds the candidates that the
    trees accept and that overlap no exact one. Places count code points, ends
    are exclusive. A null text counts as empty and has neither.
    """
    names = docs.columns
    rows = _candidates(docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), "text"))
    rows = rows.withColumn("exact", F.concat(*(F.transform(k, _placed(k)) for k in KINDS)))
    free = lambda s: ~F.exists("exact", lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"]))
    more = F.filter("loose", lambda c: trees.accepts(c["kind"], c["span"]) & free(c["span"]) & ~fails(c["kind"], c["span"]))
    number = lambda k: (F.array_position(F.array(*map(F.lit, KINDS)), k) - 1).cast("int")
    more = F.transform(more, lambda c: F.struct(number(c["kind"]).alias("no"), c["span"]["start"].alias("start"), c["span"]["end"].alias("end")))
    kind = lambda s: F.struct(F.element_at(F.array(*map(F.lit, KINDS)), s["no"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    return rows.select(
        *(F.col("row").getField(c).alias(c) for c in names), F.transform("exact", kind).alias("base"),
        F.transform(F.array_sort(F.concat("exact", more)), kind).alias("spans"),
    )


def redact(docs: DataFrame, trees: Trees) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets; a null text stays null."""
    rest = [c for c in docs.columns if c != "text"] or ["text"]
    found = find_spans(docs.select(F.struct(*(F.col(f"`{c}`") for c in rest)).alias("rest"), "text"), trees)
    by_start = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    found = found.withColumn("_spans", by_start)
    cut = lambda at, to: F.substring("text", (at + 1).cast("int"), F.greatest(to - at, F.lit(0)).cast("int"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, s: Column) -> Column:  # a span that begins inside the last one only extends it
        parts = F.when(s["start"] >= state["at"], F.concat(state["parts"], F.array(cut(state["at"], s["start"]), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), parts.otherwise(state["parts"]).alias("parts"))

    text = F.aggregate("_spans", start, step, lambda s: F.concat(F.array_join(s["parts"], ""), cut(s["at"], F.length("text"))))
    text = F.when(F.size("_spans") > 0, text).otherwise(F.col("text"))
    return found.select(*((text if c == "text" else F.col("rest").getField(c)).alias(c) for c in docs.columns))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read_table(spark, data_dir, "documents")
    found = find_spans(docs.select("doc_id", "text"), learn(docs))
    written = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{k}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))
