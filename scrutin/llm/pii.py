"""Personal data in texts: email addresses, IP addresses, card and phone numbers.

Strict patterns find well-formed data, and everything they find is reported. They miss data
whose surroundings spoil the match, such as a card number right after a phone number. For
those, loose patterns propose candidate spans. Boosted trees, trained on candidates that the
strict patterns confirm or deny, score each candidate by its format and context, and a
threshold per kind, calibrated on candidates kept out of training, selects the further spans.

All of it runs in Spark SQL functions: the trees are written out as one column expression.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrutin.llm.bind import bind
from scrutin.session import cut_lineage

KINDS = ["email", "ip", "card", "phone"]
LOCAL = r"[A-Za-z0-9._%+-]"
# Well-formed data. The guards and possessive repeats only keep long runs of letters or digits
# from being tried again from each of their characters; they change no match.
STRICT = {
    "email": rf"(?:\G|(?<!{LOCAL})){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Loose candidates: parts of longer numbers, national phone numbers, written-out addresses.
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[a-z0-9-]{1,63}(?: ?(?:\.|\(dot\)|\[dot\]) ?[a-z0-9-]{2,63}){1,4}",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{2,7}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{4,5})(?![0-9])",
    "phone": r"(?:(?<![0-9])\+[0-9]{1,3}[ .-]?|(?<![0-9+])(?<![0-9]\.))\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-]?[0-9]{3,4}(?!\.?[0-9])",
}
CONTEXT = 24  # characters looked at before a span
PIECE = 4000
# Long texts are read in pieces that end with a character no pattern can match, so no span is cut.
PIECES = rf"(?s).{{{PIECE},}}?[^A-Za-z0-9._%+@()\[\] -]|.+"
HINTS = {
    "email": r"(?i)mail|contact|write|addr", "ip": r"(?i)\bip\b|host|server|addr", "card": r"(?i)card|visa|credit|carte|tarjeta|karte",
    "phone": r"(?i)tel|phone|call|fax|mobile|cell|gsm",
}
TREES, DEPTH = 10, 3
KNOWN_KEPT = 0.01  # share of confirmed candidates that may score below the threshold
FEATURES = ["kind", "length", "digits", "letters", "gaps", "plus", "check", "touches", "hint", "widest"]


def _digits(s: Column) -> Column:
    return F.regexp_replace(s, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 1, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda s, n: s + n) % 10 == 0


def _valid(kind: str, s: Column) -> Column:
    if kind == "ip":
        # longer parts than 9 digits are over 255 unless they start with zeros
        return F.forall(F.split(s, r"\."), lambda p: F.length(F.regexp_replace(p, "^0+", "")) <= 3) & F.forall(
            F.split(s, r"\."), lambda p: F.right(F.concat(F.lit("000"), p), F.lit(3)).cast("int") <= 255)
    if kind == "card":
        return F.when(F.length(_digits(s)).between(14, 19), luhn(_digits(s))).otherwise(False)
    if kind == "phone":
        return F.length(_digits(s)).between(10, 15)
    return F.lit(True)


def by_piece(text: Column, find: Callable[[Column, Column, Column], Column]) -> Column:
    """Array of ``find(piece, lead, at)`` for each piece of a text; ``lead`` is what precedes it, ``at`` where it starts.

    Work on the spans of a piece grows faster than their number, and a place late in a string takes
    long to reach. Pieces bound both, so time grows with the length of a text.
    """
    def each(parts: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all"))
        starts = F.aggregate(parts, start, lambda s, p: F.struct(
            (s["at"] + F.length(p)).alias("at"), F.concat(s["all"], F.array(s["at"])).alias("all")), lambda s: s["all"])
        return bind(starts, lambda at: F.transform(parts, lambda p, i: find(
            p, F.coalesce(F.right(F.get(parts, i - 1), F.lit(CONTEXT)), F.lit("")), F.get(at, i))))

    return bind(F.when(F.length(text) <= 2 * PIECE, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(PIECES), F.lit(0))), each)


def find_spans(text: Column, pattern: str, kind: str) -> Column:
    """Array of (start, kind number, end, found) for the matches of a pattern; code points, end exclusive.

    The text between matches and the matches themselves alternate, so adding up their lengths
    gives each place.
    """
    number = KINDS.index(kind)

    def place(hits: Column) -> Column:
        empty = F.array().cast("array<struct<start:int,kind:int,end:int,found:string>>")
        between = F.transform(F.split(text, pattern, -1), lambda s: F.length(s))

        def add(state: Column, gap_and_hit: Column) -> Column:
            start = state["at"] + gap_and_hit["gap"]
            end = start + F.length(gap_and_hit["hit"])
            span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), gap_and_hit["hit"].alias("found"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        pairs = F.filter(F.arrays_zip(between.alias("gap"), hits.alias("hit")), lambda p: p["hit"].isNotNull())
        walked = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda s: s["spans"])
        return F.when(F.size(hits) == 0, empty).otherwise(walked)

    return bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def strict_spans(text: Column) -> Column:
    """All spans of well-formed data."""
    def of(kind: str) -> Column:
        return F.filter(find_spans(text, STRICT[kind], kind), lambda s: _valid(kind, s["found"]))

    return F.concat(*map(of, KINDS))


def loose_spans(text: Column, strict: Column, lead: Column) -> Column:
    """Candidate spans with features; ``known`` tells whether the strict patterns found the same span.

    Spans of a kind that overlap a strict span of that kind without being it are left out. ``lead`` is what
    comes before the text.
    """
    def describe(s: Column) -> Column:
        before = F.substring(text, F.greatest(s["start"] - CONTEXT + 1, F.lit(1)), F.least(s["start"], F.lit(CONTEXT)))
        before = F.right(F.concat(lead, before), F.lit(CONTEXT))
        after = F.substring(text, s["end"] + 1, F.lit(1))
        found, digits = s["found"], _digits(s["found"])
        hint = F.lit(False)
        for i, k in enumerate(KINDS):
            hint = hint | ((s["kind"] == i) & before.rlike(HINTS[k]))
        check = F.when(s["kind"] == 2, luhn(digits)).when(s["kind"] == 1, _valid("ip", found)).otherwise(True)
        values = [s["kind"], F.length(found), F.length(digits), F.length(F.regexp_replace(found, "[^A-Za-z]", "")),
                  F.length(F.regexp_replace(found, "[^ ().-]", "")), found.startswith("+").cast("int"), check.cast("int"),
                  (F.right(before, F.lit(1)).rlike(r"[\p{L}\p{N}_]") | after.rlike(r"[\p{L}\p{N}_]")).cast("int"), hint.cast("int"),
                  F.array_max(F.transform(F.split(found, "[^0-9]+"), lambda p: F.length(p)))]
        known = F.exists(strict, lambda t: (t["start"] == s["start"]) & (t["end"] == s["end"]) & (t["kind"] == s["kind"]))
        return F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), known.alias("known"),
                        F.array(*(v.cast("double") for v in values)).alias("x"))

    found = F.concat(*(find_spans(text, p, k) for k, p in LOOSE.items()))
    clear = F.filter(found, lambda s: ~F.exists(strict, lambda t: (t["kind"] == s["kind"]) & (t["start"] < s["end"]) & (s["start"] < t["end"])
                                                & ~((t["start"] == s["start"]) & (t["end"] == s["end"]))))
    return F.transform(clear, describe)


def trees_as_column(model: GBTClassificationModel) -> Callable[[Column], Column]:
    """The model's probability as an expression over a feature array."""
    def tree(lines: list[str], x: Column) -> Column:
        head = lines.pop(0).strip()
        if head.startswith("Predict:"):
            return F.lit(float(head.split()[1]))
        feature, edge = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", head).groups()
        yes = tree(lines, x)
        lines.pop(0)  # Else
        return F.when(x[int(feature)] <= float(edge), yes).otherwise(tree(lines, x))

    def score(x: Column) -> Column:
        total = F.lit(0.0)
        for one, weight in zip(model.trees, model.treeWeights):
            total = total + tree(one.toDebugString.rstrip().split("\n")[1:], x) * weight
        return 1 / (1 + F.exp(-2 * total))

    return score


def _moved(spans: Column, at: Column) -> Column:
    """Spans without their further fields, ``at`` characters further on."""
    return F.transform(spans, lambda s: F.struct((s["start"] + at).alias("start"), s["kind"].alias("kind"), (s["end"] + at).alias("end")))


@dataclass
class Detector:
    """The trained score and the threshold of each kind; without a score only strict spans are reported."""

    score: Callable[[Column], Column] | None
    thresholds: list[float]

    def spans_of_piece(self, text: Column, lead: Column, at: Column) -> Column:
        """Struct of ``strict`` and ``all`` spans, each sorted by start and kind."""
        limits = F.array(*map(F.lit, self.thresholds))
        nothing = F.array().cast("array<struct<start:int,kind:int,end:int>>")

        def further(strict: Column) -> Column:
            order = strict if self.score is None else F.concat(strict, _moved(F.filter(
                loose_spans(text, strict, lead), lambda s: ~s["known"] & (self.score(s["x"]) >= F.get(limits, s["kind"]))), F.lit(0)))
            return F.struct(_moved(strict, at).alias("strict"), _moved(F.sort_array(order), at).alias("all"))

        found = bind(F.sort_array(_moved(strict_spans(text), F.lit(0))), further)
        return F.when(text.rlike("[0-9@]|(?i:[(\\[]at[)\\]])"), found).otherwise(F.struct(nothing.alias("strict"), nothing.alias("all")))

    def spans(self, text: Column) -> Column:
        """Struct of ``strict`` and ``all`` spans of a text, each sorted by start and kind."""
        return bind(by_piece(text, self.spans_of_piece), lambda found: F.struct(
            F.flatten(F.transform(found, lambda f: f["strict"])).alias("strict"), F.flatten(F.transform(found, lambda f: f["all"])).alias("all")))


def train(docs: DataFrame, text_col: str = "text") -> Detector:
    """Fit on every candidate of ``docs`` that the strict patterns confirm.

    Candidates with equal features are one row with their number as its weight, so the rows
    grow with the variety of formats, not with the corpus. A quarter of the candidates, chosen
    by text and place, calibrates the thresholds. Confirmed candidates are positive examples.
    The others are numbers that look alike: decoys made from the confirmed ones by breaking
    what makes them valid, so that there are always examples of both.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.where(text.rlike("[0-9@]")).select(
        F.xxhash64(text).alias("t"), F.explode(by_piece(text, lambda p, lead, at: F.struct(
            at.alias("at"), bind(strict_spans(p), lambda s: loose_spans(p, s, lead)).alias("spans")))).alias("p")).select(
        "t", "p.at", F.explode("p.spans").alias("s"))
    part = F.pmod(F.xxhash64("t", F.col("at") + F.col("s.start"), "s.kind"), F.lit(4)).alias("part")
    known = cut_lineage(found.where("s.known").select("s.kind", "s.x", part).groupBy("kind", "x", "part").agg(F.count(F.lit(1)).alias("n")))
    real = known.select("kind", "x", "part", "n", F.lit(1.0).alias("label"))

    def broken(feature: str, value: float) -> Column:
        return F.transform(F.col("x"), lambda v, i: F.when(i == FEATURES.index(feature), value).otherwise(v))

    decoys = F.array(broken("check", 0.0), broken("touches", 1.0), broken("widest", 30.0), broken("digits", 2.0))
    fake = known.where(~F.col("kind").isin(0)).select("kind", F.explode(decoys).alias("x"), "part", "n", F.lit(0.0).alias("label"))
    rows = real.unionAll(fake).where("part > 0")
    classes = {r["label"] for r in rows.select("label").distinct().collect()}
    if len(classes) < 2:
        return Detector(None, [1.0] * len(KINDS))
    fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=5, featuresCol="v", weightCol="weight").fit(
        rows.select("label", array_to_vector("x").alias("v"), F.col("n").cast("double").alias("weight")))
    score = trees_as_column(fitted)
    lowest = F.percentile(score(F.col("x")), F.lit(KNOWN_KEPT), F.col("n"))
    limits = {r["kind"]: max(0.5, r["p"] - 1e-6) for r in real.where("part = 0").groupBy("kind").agg(lowest.alias("p")).collect()}
    return Detector(score, [limits.get(k, 0.9) for k in range(len(KINDS))])


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(docs: DataFrame, detector: Detector, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets; texts that overlap share one mark. Null texts stay null."""
    text = F.col(text_col)
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))

    def rewrite(piece: Column, spans: Column) -> Column:
        def add(state: Column, s: Column) -> Column:
            new = F.concat(state["parts"], F.array(F.substring(piece, state["at"] + 1, s["start"] - state["at"]), F.get(names, s["kind"])))
            return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(s["start"] >= state["at"], new).otherwise(state["parts"]).alias("parts"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
        return F.aggregate(spans, start, add, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(piece, s["at"] + 1, F.length(piece))))

    def clean_piece(piece: Column, lead: Column, at: Column) -> Column:
        return bind(detector.spans_of_piece(piece, lead, F.lit(0))["all"], lambda s: F.when(F.size(s) == 0, piece).otherwise(rewrite(piece, s)))

    clean = F.array_join(by_piece(text, clean_piece), "")
    return docs.withColumn(text_col, F.when(text.isNotNull(), clean))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: counts and a digest of the strict spans, and the list of all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = train(docs).spans(F.coalesce(F.col("text"), F.lit("")))
    kinds = F.transform("f.strict", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return (docs.select("doc_id", F.explode(F.array(found)).alias("f"))
            .select("doc_id", *counts, F.sha2(listed(F.col("f.strict")), 256).alias("base_sha256"), listed(F.col("f.all")).alias("spans")))
