"""Personal data in texts: checked formats, and look-alikes that boosted trees accept.

Everything that reads texts is a DataFrame expression.  The trees are fitted by
Spark's own library on the examples of all documents, counted by their features.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import cut

#: Formats in the order in which spans with one start are listed.  A match may
#: begin only where its run of characters does or where the last match ended,
#: which finds the same spans as trying every character, in linear time.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Wide nets for what the formats miss: phone numbers without a plus, and written-out addresses.
PROPOSALS = {
    "local_phone": r"(?<![0-9A-Za-z])\(?(?:[0-9]{7,15}|[0-9]{1,5}(?:[\x20().-]{1,2}|\x20?/\x20?)(?:[0-9]{2,5}[\x20().-]{1,2}){0,4}[0-9]{2,12})(?![0-9A-Za-z])",
    "written_email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:\x20at\x20|\x20?[(\[](?:at|AT)[)\]]\x20?)[A-Za-z0-9-]++(?:(?:\.|\x20dot\x20|\x20?[(\[](?:dot|DOT)[)\]]\x20?)[A-Za-z0-9-]++)++",
}
#: Stands in every text that holds a written-out address.
_WRITTEN = r"\x20at\x20[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]|\x20dot\x20|\x20?[(\[](?:dot|DOT)[)\]])|[(\[](?:at|AT)[)\]]"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
_CONTEXT = 24
_GROUP = 128
_FAR = (1 << 31) - 1
_SPAN = "struct<kind:string,start:int,end:int,value:string,before:string>"
FEATURES = ["written", "digits", "separators", "brackets", "longest", "first", "last", "dated", "called", "counted", "glued", "domain", "named"]
#: Words that announce a phone number, and words that announce any other number.
_CALLED = r"(?i)(?:\b(?:tele?(?:ph?|f)?[oó]?n\w*|tel|phone|fon|call|dial|ring|text|sms|whatsapp|reach|fax|cell|mobile?|m[oó]vil|handy|hotline|anruf\w*|rufen|ll[aá]m\w+|appele[rz]|t[eé]l[eé]?\w*)\b|\b(?:my|your|his|her|our|their) number\b)[^0-9]*$"
_COUNTED = r"(?i)(?:\b(?:order|invoice|account|item|article|ticket|case|id|isbn|issn|no|nr|number|version|v|release|page|pages|section|chapter|serial|part|sku|code|about|total|dated?|since|from|until|between)\b[^0-9A-Za-z]*|[#$€£])$"
_DATED = r"^(?:(?:19|20)[0-9]{2}[\x20./-]?[01][0-9][\x20./-]?[0-3][0-9]|[0-3]?[0-9][\x20./-][0-3]?[0-9][\x20./-](?:19|20)?[0-9]{2})(?![0-9])"
#: How phone numbers are written without a plus, and other numbers that look alike; # is any digit, N one from 2 to 9.
LOCAL_FORMS = ["(N##) N##-####", "N##-N##-####", "N##.N##.####", "N## N## ####", "1-N##-N##-####", "N##-####", "0N# ### ####", "0N## ### ###", "0N ## ## ## ##", "(0N#) ### ####", "0N# #######", "0N# ########", "0N## #######", "0N##/######", "0N#-########", "0N### ######"]
#: Without separators only the words before tell phone numbers from others.
BARE_FORMS = ["N##N######", "1N##N######", "0N########", "0N#########", "N######", "N#######", "16########", "17###########", "#########", "############"]
OTHER_FORMS = [
    "20##-0#-1#", "19##-1#-0#", "1#.0#.20##", "0#-1#-19##", "1#.1#.##", "20##-0#-1# 1#", "19##-20##", "20## 20##", "#.##.##", "1#.##.###", "#.##.####", "##.##", "#.####",
    "## ###", "# ### ###", "N## ### ###", "##-##", "###-###", "## ## ##", "## ## ## ## ## ##", "978-#-##-####", "N##-##-####", "#### #### #### ####", "####-####-####-####",
    "1#/1#/20##", "0#/20##", "#.########", "##.######", "1##.######", "#####-####", "## ########", "20## ########", "20##0#1#",
]


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once."""
    return F.transform(F.array(value), use)[0]


def running(items: Column, combine: Callable[[Column, Column], Column], start: int) -> Column:
    """For each whole number of an array, what ``combine`` makes of all before it, from ``start`` on.

    An array grows by copying it, so each group of numbers has a short one of
    its own, and the groups' results are carried on.  ``start`` must change
    nothing when it is combined.
    """

    def scan(values: Column) -> Column:
        begin = F.struct(F.lit(start).alias("last"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(values, begin, lambda s, x: F.struct(combine(s["last"], x).alias("last"), F.concat(s["before"], F.array(s["last"])).alias("before")))

    def grouped(items: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_GROUP))
        return _once(F.transform(firsts, lambda i: scan(F.slice(items, i, _GROUP))), carried)

    def carried(groups: Column) -> Column:
        before = scan(F.transform(groups, lambda g: g["last"]))["before"]
        return F.flatten(F.zip_with(groups, before, lambda g, b: F.transform(g["before"], lambda x: combine(b, x))))

    return _once(items, grouped)


def matches(text: Column, kind: str, pattern: str, here: Column) -> Column:
    """All non-overlapping matches from left to right, with their places in code points.

    The pieces between matches give the places.  Where ``here`` is false, the
    text can't hold a match and isn't searched.
    """
    pieces = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), 0), lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))
    )

    def placed(pieces: Column) -> Column:
        lengths = F.transform(pieces, lambda p: F.length(p["gap"]) + F.length(p["value"]))
        return F.zip_with(pieces, running(lengths, lambda a, b: a + b, 0), span)

    def span(piece: Column, before: Column) -> Column:
        begin = before + F.length(piece["gap"])
        end = begin + F.length(piece["value"])
        return F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), piece["value"].alias("value"), F.right(piece["gap"], F.lit(_CONTEXT)).alias("before"))

    found = _once(F.filter(pieces, lambda p: p["value"].isNotNull()), placed)
    return F.when(here, found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _valid(span: Column) -> Column:
    """Whether a match passes its format's check."""
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    card = F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    return (
        F.when(span["kind"] == "ip", span["value"].rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"))
        .when(span["kind"] == "card", card)
        .when(span["kind"] == "phone", F.length(digits).between(10, 15))
        .otherwise(F.lit(True))
    )


def find_spans(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(doc_id, version, base, proposed)``: checked spans, and proposals with whether a phone number covers them."""
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    value = F.col("text")
    number, at = value.rlike("[0-9]"), F.contains(value, F.lit("@"))
    here = {"email": at, "ip": number, "card": number, "phone": number & F.contains(value, F.lit("+")), "local_phone": number, "written_email": value.rlike(_WRITTEN)}
    rows = rows.select(
        "doc_id", F.xxhash64("text").alias("version"),
        F.filter(F.concat(*[matches(value, k, p, here[k]) for k, p in FORMATS.items()]), _valid).alias("base"),
        F.concat(*[matches(value, k, p, here[k]) for k, p in PROPOSALS.items()]).alias("wide"),
    )

    return rows.select("doc_id", "version", "base", F.when(F.size("wide") > 0, compared(F.col("base"), F.col("wide"))).otherwise(F.array()).alias("proposed"))


def compared(base: Column, wide: Column) -> Column:
    """Proposals as ``(span, known, phone)``: whether they overlap any checked span, and a phone number.

    All spans are put in order.  A proposal overlaps a span that begins before
    it if the furthest end so far lies within or behind it, and one that begins
    later if the next start lies before its end.
    """

    def events_of(spans: Column, new: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(new).alias("new"), s.alias("span")))

    def reach(events: Column, kinds: list[str]) -> tuple[Column, Column]:
        def counts(e: Column) -> Column:
            return ~e["new"] & e["span"]["kind"].isin(kinds)

        ends = F.transform(events, lambda e: F.when(counts(e), e["span"]["end"]).otherwise(0))
        starts = F.transform(F.reverse(events), lambda e: F.when(counts(e), e["start"]).otherwise(_FAR))
        return running(ends, F.greatest, 0), F.reverse(running(starts, F.least, _FAR))

    def judged(events: Column) -> Column:
        (end, next_), (phone_end, next_phone) = reach(events, list(FORMATS)), reach(events, ["phone"])
        rows = F.zip_with(events, F.arrays_zip(end.alias("end"), next_.alias("next"), phone_end.alias("phone_end"), next_phone.alias("next_phone")), lambda e, r: F.struct(e.alias("event"), r.alias("reach")))
        return F.transform(F.filter(rows, lambda r: r["event"]["new"]), proposal)

    def proposal(r: Column) -> Column:
        own = r["event"]["span"]
        known, phone = ((r["reach"][end] > own["start"]) | (r["reach"][start] < own["end"]) for end, start in (("end", "next"), ("phone_end", "next_phone")))
        return F.struct(own.alias("span"), known.alias("known"), phone.alias("phone"))

    return _once(F.sort_array(F.concat(events_of(base, False), events_of(wide, True))), judged)


def features(spans: DataFrame) -> DataFrame:
    """Format and context features of ``(kind, value, before)`` rows, as a vector."""
    # A country code says nothing here: numbers without one are to be judged like those with one.
    own = F.when(F.col("kind") == "local_phone", F.regexp_replace("value", r"^\+?[0-9]{1,2}[\x20.-]+(?=\(?[0-9]{3}[^0-9])", "")).otherwise(F.col("value"))
    number = F.col("kind") == "local_phone"

    def count(pattern: str) -> Column:
        return F.length(own) - F.length(F.regexp_replace(own, pattern, ""))

    columns = {
        "written": F.col("kind") == "written_email",
        "digits": F.when(number, count("[0-9]")).otherwise(0),
        "separators": F.when(number, count("[^0-9]")).otherwise(0),
        "brackets": own.rlike(r"[(\[]"),
        "longest": F.when(number, F.array_max(F.transform(F.split(own, "[^0-9]+"), F.length))).otherwise(0),
        "first": F.when(number, F.length(F.regexp_extract(own, "[0-9]+", 0))).otherwise(0),
        "last": F.when(number, F.length(F.regexp_extract(own, "[0-9]+$", 0))).otherwise(0),
        "dated": number & F.col("value").rlike(_DATED),
        "called": number & F.col("before").rlike(_CALLED),
        "counted": number & F.col("before").rlike(_COUNTED),
        "glued": F.col("before").rlike(r"[^\s+(]$"),
        "domain": own.rlike(r"(?i)(?:com|org|net|edu|gov|info|[^a-z][a-z]{2})$"),
        "named": own.rlike("^[^ (\\[]*[0-9._]"),
    }
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(spans.withColumns({k: v.cast("double") for k, v in columns.items()}))


def made_numbers(seed: int = 1, copies: int = 40) -> list[tuple[str, str, str, float]]:
    """``(kind, value, before, label)`` of invented numbers in every form, after words that fit them or say nothing."""
    draw, found = random.Random(seed), []
    calls, counts, nothing = ["call ", "Tel. ", "phone: "], ["order ", "version ", "no. "], ["", "", ""]
    for forms, hints, label in ((LOCAL_FORMS, calls + nothing, 1.0), (BARE_FORMS, calls, 1.0), (BARE_FORMS, counts + nothing, 0.0), (OTHER_FORMS, calls + counts + nothing, 0.0)):
        for form in forms:
            for _ in range(copies):
                value = "".join(draw.choice("0123456789") if c == "#" else draw.choice("23456789") if c == "N" else c for c in form)
                found.append(("local_phone", value, f"and {draw.choice(hints)}", label))
    return found


def examples(found: DataFrame) -> DataFrame:
    """Labelled spans from a corpus's own checked ones, and made numbers, with whether they are ``made``.

    Number proposals are personal where they cover a checked phone number, and
    counterexamples where they cover another checked span.  What no checked
    span covers may be either, so nothing is learned from it.  Checked addresses are written out with "at" and "dot"; pairs of ordinary
    words before them, put together in the same way, are the counterexamples.
    """
    numbers = found.select(F.explode("proposed").alias("p")).where("p.span.kind = 'local_phone' and p.known").select("p.span.*", F.col("p.phone").cast("double").alias("label"))
    mails = found.select(F.explode("base").alias("b")).where("b.kind = 'email'").select("b.*")
    written = F.regexp_replace(F.regexp_replace("value", "@", " at "), r"\.(?=[A-Za-z0-9-]+$)", " dot ")
    words = F.regexp_replace(F.trim("before"), r"^.*?([^\W\d_]+)\W+([^\W\d_]+)\W*$", "$1 at $2.$1")
    columns = ["kind", "value", "before", "label"]
    told = [mails.withColumn("kind", F.lit("written_email")).withColumn("value", v).withColumn("label", F.lit(x)) for v, x in ((written, 1.0), (words, 0.0))]
    made = found.sparkSession.createDataFrame(made_numbers(), "kind string, value string, before string, label double")
    own = numbers.select(columns).unionByName(told[0].select(columns)).unionByName(told[1].select(columns))
    return own.withColumn("made", F.lit(False)).unionByName(made.withColumn("made", F.lit(True)))


def fit_trees(found: DataFrame, precision: float = 0.98, rounds: int = 8) -> tuple[GBTClassificationModel, dict[str, float]] | None:
    """Boosted trees and, for each kind, the lowest score that is right often enough on held-out examples.

    Every example counts.  Those with equal features are one row with a weight,
    so the trees see few rows however large the corpus is.  Made numbers weigh
    at least as much as the corpus's own examples, or a large corpus would
    drown the forms that only they show.
    """
    rows = features(examples(found)).withColumn("held", F.pmod(F.xxhash64("value", "before"), F.lit(10)) < 3)
    rows = cut(rows.groupBy("kind", "label", "made", "held", "features").agg(F.count("*").cast("double").alias("weight")))
    if rows.select("label").distinct().count() < 2:
        return None
    total = {r.made: r.total for r in rows.groupBy("made").agg(F.sum("weight").alias("total")).collect()}
    share = max(1.0, total.get(False, 0.0) / total[True])
    rows = rows.withColumn("weight", F.when(F.col("made"), F.col("weight") * share).otherwise(F.col("weight")))
    model = GBTClassifier(maxIter=rounds, maxDepth=3, stepSize=0.3, seed=1, weightCol="weight").fit(rows.where("not held").select("features", "label", "weight"))
    scored = model.transform(rows.where("held")).withColumn("score", F.floor(vector_to_array("probability")[1] * 50) / 50)
    buckets = scored.groupBy("kind", "score").agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all")).orderBy("kind", F.desc("score")).collect()
    thresholds: dict[str, float] = {}
    sums: dict[str, list[float]] = {}
    for row in buckets:
        own = sums.setdefault(row.kind, [0.0, 0.0])
        own[0] += row.right
        own[1] += row["all"]
        if own[0] >= precision * own[1] and row.score >= 0.5:
            thresholds[row.kind] = row.score
    return model, thresholds


def find_pii(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, base, added)`` for every row: spans in checked formats, and those the trees accept.

    Spans have ``kind``, ``start`` and ``end`` (code points, end exclusive) and
    ``value``.  ``added`` holds no span that overlaps a checked one.  The trees
    learn from all documents.  Null texts count as empty, and rows equal in id
    and text get the same spans.
    """
    found = cut(find_spans(docs, key, text))
    fitted = fit_trees(found)
    if not fitted or not fitted[1]:
        return found.select("doc_id", "base", F.expr("filter(base, x -> false)").alias("added"))
    model, thresholds = fitted
    least = F.coalesce(*[F.when(F.col("kind") == k, F.lit(v)) for k, v in thresholds.items()], F.lit(2.0))
    fresh = found.select("doc_id", "version", F.explode("proposed").alias("p")).where("not p.known").select("doc_id", "version", "p.span.*").distinct()
    taken = model.transform(features(fresh)).where(vector_to_array("probability")[1] >= least)
    span = F.struct("kind", "start", "end", "value", "before")
    added = taken.groupBy(F.col("doc_id").alias("other"), F.col("version").alias("own")).agg(F.collect_list(span).alias("added"))
    same = found.doc_id.eqNullSafe(added.other) & (found.version == added.own)
    return found.join(added, same, "left").select("doc_id", "base", F.coalesce("added", F.expr("filter(base, x -> false)")).alias("added"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans by start, then in the order of the kinds, joined by commas."""
    order = [*FORMATS, *PROPOSALS]
    ranked = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(F.array(*map(F.lit, order)), s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.concat_ws(",", F.transform(F.array_sort(ranked), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def counted(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
